"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut at two random places between its units (a run of ASCII letters, or any
other single character), and the parts are written with a mark before each: prefix,
suffix, middle, or suffix first. One regular expression per row counts off the units
of the prefix and of the middle with possessive groups, so the whole text is cut and
rearranged in a single match that never backtracks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = "[A-Za-z]+|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers from 0 to 2^32 - 1, a function of the seed and the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first: int = 20, seed: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, text, n_units, form, output``, one row per document.

    ``percent`` of the documents are rearranged, ``suffix_first`` percent of those in the
    form "spm" and the others in the form "psm". The rest, empty texts and texts that hold
    one of the marks are "plain": their output is the text. NULL counts as empty. Rows that
    repeat an id are documents of their own, cut by the same numbers; a NULL id draws like
    an empty one. Other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    drawn = rows.select("*", F.regexp_count("text", F.lit(UNIT)).cast("bigint").alias("n_units"), F.array(*_draws(F.col("doc_id"), seed)).alias("_draws"))
    one, other = (F.col("_draws")[i] % (F.col("n_units") + 1) for i in (0, 1))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (F.when((F.col("text") == "") | marked | (F.col("_draws")[2] % 100 >= percent), "plain")
            .when(F.col("_draws")[3] % 100 < suffix_first, "spm").otherwise("psm"))
    cut = drawn.select("doc_id", "text", "n_units", form.alias("form"), F.least(one, other).alias("_first"), F.greatest(one, other).alias("_last"))
    pattern = F.concat(F.lit(rf"(?s)\A((?:{UNIT}){{"), F.col("_first"), F.lit(rf"}}+)((?:{UNIT}){{"), F.col("_last") - F.col("_first"), F.lit(r"}+)(.*)\z"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    return cut.select("doc_id", "text", "n_units", "form", output.alias("output"))


def part_lengths(output: Column, form: Column) -> tuple[Column, Column]:
    """Characters of the prefix and of the middle, read from the marks; NULL for plain texts.
    No mark can begin inside another, so each occurs once."""
    prefix, suffix, middle = (F.locate(mark, output) for mark in (PREFIX, SUFFIX, MIDDLE))
    after = F.when(form == "psm", suffix).when(form == "spm", middle)
    return ((after - prefix - len(PREFIX)).cast("bigint"),
            F.when(form != "plain", F.char_length(output) - middle - len(MIDDLE) + 1).cast("bigint"))


def restored(output: Column, form: Column) -> Column:
    """The text as it was before :func:`fill_in_middle`."""
    return (F.when(form == "psm", F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)\z", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)\z", "$2$3$1"))
            .otherwise(output))
