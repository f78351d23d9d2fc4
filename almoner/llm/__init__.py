"""Preparing text corpora for language-model training: counting, identifying,
deduplicating, decontaminating, cleaning, formatting and packing, as Spark jobs."""
