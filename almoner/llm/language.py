"""Language of a text from several kinds of evidence, combined by Bayes' rule.

* The text: likelihood of its letter trigrams under each language.
* The markup: the language that the page declares, as reliable as declarations prove
  to be over the whole table.
* The address: how often its host has each language. A host with few pages leans on its
  domain, that on its suffix, and that on the whole table.

A text may also be in none of the languages: other languages and gibberish fit a blend of
all languages' trigrams and chance better than any one of them.

Every language that a row declares can be found. Its trigram frequencies are fitted on a
bounded sample of the rows that declare it.
Everything else is counted over all rows by grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.plans.workspace import new_run_dir, write_table

SAMPLE_ROWS = 1_000
"""About how many rows the trigram frequencies of each language are fitted on, if it has more."""
PRIOR_ROWS = 10.0
"""Weight, in rows, that a host, domain or suffix gives to the level above it."""
UNSEEN = 0.05
"""Probability that a language gives to all trigrams alike, those not seen in it included."""
LEAST_SHARE = 0.5
"""Posterior probability below which a text has no language."""

_NONE = ""
_BUCKETS = 1 << 16
_LETTERS = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], dtype=np.uint32)


def visible_text(html: Column) -> Column:
    """The text of a page: no scripts, styles, comments, navigation or tags."""
    hidden = r"(?is)<(script|style|nav|footer)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[a-z#0-9]+;"
    return F.regexp_replace(html, hidden, " ")


# The two-letter language codes of ISO 639-1. Pages declare thousands of other strings.
LANGUAGES = """
aa ab ae af ak am an ar as av ay az ba be bg bh bi bm bn bo br bs ca ce ch co cr cs cu cv cy da de dv dz ee el en eo es et eu
fa ff fi fj fo fr fy ga gd gl gn gu gv ha he hi ho hr ht hu hy hz ia id ie ig ii ik io is it iu ja jv ka kg ki kj kk kl km kn
ko kr ks ku kv kw ky la lb lg li ln lo lt lu lv mg mh mi mk ml mn mr ms mt my na nb nd ne ng nl nn no nr nv ny oc oj om or os
pa pi pl ps pt qu rm rn ro ru rw sa sc sd se sg si sk sl sm sn so sq sr ss st su sv sw ta te tg th ti tk tl tn to tr ts tt tw
ty ug uk ur uz ve vi vo wa wo xh yi yo za zh zu
""".split()


def _known(declared: Column) -> Column:
    return F.when(declared.isin(LANGUAGES), declared)


def declared_language(html: Column) -> Column:
    """Main part of the language that the ``html`` element names; NULL if none."""
    lang = F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    return F.when(lang != "", lang)


def host_of(url: Column) -> Column:
    """Host of a web address in lower case; NULL if it has none."""
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def _trigrams(text: str | None) -> np.ndarray:
    """Buckets of a text's letter trigrams; runs of other characters count as one space."""
    raw = _LETTERS[np.frombuffer((text or "").encode(), np.uint8)]
    raw = np.concatenate(([32], raw, [32])).astype(np.uint32)
    raw = raw[np.concatenate(([True], (raw[1:] != 32) | (raw[:-1] != 32)))]
    three = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
    return (three * np.uint32(0x9E3779B1)) >> np.uint32(16)


def fit_trigrams(rows: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray]:
    """The declared languages and, for each, the log probability of every trigram bucket, with
    a last row for texts in none of them, from about ``sample_rows`` of its rows of ``id, text, declared``, chosen by a hash of id and text."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by: dict[str, np.ndarray] = {}
            for name, text in zip(batch["declared"].to_pylist(), batch["text"].to_pylist()):
                by.setdefault(name, np.zeros(_BUCKETS, np.int64))
                by[name] += np.bincount(_trigrams(text), minlength=_BUCKETS)
            for name, n in by.items():
                found = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found), pa.array(n[found])],
                                                 ["declared", "bucket", "n"])

    labelled = rows.withColumn("declared", _known(F.col("declared"))).filter("declared IS NOT NULL").select("declared", "text", F.shiftrightunsigned(F.xxhash64("id", "text"), 1).alias("order"))
    # The share of hashes that gives a language its rows, and its first row in any case.
    share = F.least(F.lit(1.0), sample_rows / F.greatest(F.count("text"), F.lit(1))) * float(1 << 63)
    last = labelled.groupBy("declared").agg(F.greatest(F.min(F.when(F.col("text").isNotNull(), F.col("order"))), share.cast("bigint")).alias("last"))
    counts = (labelled.join(F.broadcast(last), "declared").filter(F.col("order") <= F.col("last")).select("declared", "text")
              .mapInArrow(count, "declared string, bucket bigint, n bigint").groupBy("declared", "bucket").agg(F.sum("n").alias("n")))
    # At most one number for each language and bucket.
    found = counts.toPandas()
    names = sorted(found["declared"].unique())
    table = np.zeros((len(names), _BUCKETS))
    for i, name in enumerate(names):
        own = found[found["declared"] == name]
        table[i, own["bucket"]] = own["n"] / own["n"].sum()
    blend = table.mean(axis=0, keepdims=True) / 2 + 0.5 / _BUCKETS if names else table
    return names, np.log(np.concatenate((table * (1 - UNSEEN) + UNSEEN / _BUCKETS, blend))).astype(np.float32)


def identify(rows: DataFrame, least_share: float = LEAST_SHARE, sample_rows: int = SAMPLE_ROWS,
             fitted: tuple[list[str], np.ndarray] | None = None) -> DataFrame:
    """One row per row of ``rows`` (``id, text, declared, host``; other columns are ignored):
    ``id, text_hash, language, probability, text_language, declared, host``.

    ``language`` is NULL where the text has no letters, is likely in none of the declared
    languages, or no language reaches ``least_share``, ``text_language`` is what the text alone suggests. NULL in
    ``declared`` or ``host`` means no evidence of that kind, as does a code that is not in :data:`LANGUAGES`; rows that repeat an id are
    judged each by its own text. Without any declared language nothing is identified.
    ``fitted`` is a result of :func:`fit_trigrams` to use instead of fitting anew.
    """
    spark = rows.sparkSession
    names, table = fitted or fit_trigrams(rows, sample_rows)
    names = [*names, _NONE] if names else []

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = []
            for text in batch["text"].to_pylist():
                found = _trigrams(text)
                # Neighbouring trigrams overlap, so each counts for a third.
                fits.append((table[:, found].sum(axis=1) / 3).tolist() if len(found) and len(names) else None)
            kept = [batch[c] for c in ("id", "text_hash", "declared", "host")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(fits, pa.list_(pa.float64()))], ["id", "text_hash", "declared", "host", "fit"])

    wanted = rows.select(F.col("id").cast("bigint").alias("id"), F.xxhash64("text").alias("text_hash"), _known(F.col("declared")).alias("declared"), "host", "text")
    scored = wanted.mapInArrow(score, "id bigint, text_hash bigint, declared string, host string, fit array<double>")
    scored = write_table(scored, f"{new_run_dir(spark, 'language')}/scores")
    number = F.array_position("fit", F.array_max("fit")).cast("int")
    known = F.array(*[F.lit(n) for n in names]).cast("array<string>")
    scored = scored.withColumn("text_language", F.when(F.col("fit").isNotNull(), F.get(known, number - 1)))
    scored = scored.withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)).withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1))

    # Rows in each language, by host, domain, suffix and over all.
    seen = scored.filter("text_language IS NOT NULL")
    hosts = seen.groupBy("host", "domain", "suffix", "text_language").agg(F.count(F.lit(1)).alias("n"))

    def counts(by: list[str], out: str) -> DataFrame:
        n = [F.sum(F.when(F.col("text_language") == x, F.col("n")).otherwise(0)).cast("double") for x in names]
        return hosts.groupBy(*by).agg(F.array(*n).cast("array<double>").alias(out))

    def smoothed(own: str, above: str) -> Column:
        total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(own, above, lambda n, p: (n + PRIOR_ROWS * p) / (total + PRIOR_ROWS))

    whole = counts([], "n_all").select(F.transform("n_all", lambda n: (n + 1) / (F.aggregate("n_all", F.lit(0.0), lambda a, x: a + x) + len(names))).alias("p_all"))
    suffixes = counts(["suffix"], "n").join(F.broadcast(whole)).select("suffix", smoothed("n", "p_all").alias("p_suffix"))
    domains = counts(["domain", "suffix"], "n").join(suffixes, "suffix").select("domain", smoothed("n", "p_suffix").alias("p_domain"))
    priors = counts(["host", "domain"], "n").filter("host IS NOT NULL").join(domains, "domain").select(F.col("host").alias("_host"), smoothed("n", "p_domain").alias("prior"))

    # How often texts in a language declare each language: one row for each pair.
    pairs = seen.filter("declared IS NOT NULL").groupBy("declared", "text_language").agg(F.count(F.lit(1)).alias("n"))
    per = pairs.groupBy("text_language").agg(F.sum("n").alias("of"))
    said = pairs.join(per, "text_language").groupBy(F.col("declared").alias("_declared")).agg(F.array(*[
        F.log(F.coalesce(F.sum(F.when(F.col("text_language") == x, (F.col("n") + 1) / (F.col("of") + len(names) + 1))), F.lit(1e-3))) for x in names
    ]).cast("array<double>").alias("said"))

    none = F.transform("fit", lambda _: F.lit(0.0))
    joined = (scored.join(priors, F.col("host") == F.col("_host"), "left").join(said, F.col("declared") == F.col("_declared"), "left")
              .withColumn("prior", F.coalesce(F.transform("prior", lambda p: F.log(p)), none)).withColumn("said", F.coalesce("said", none)))
    total = F.zip_with(F.zip_with("fit", "prior", lambda a, b: a + b), "said", lambda a, b: a + b)
    best = joined.withColumn("sum", total).withColumn("top", F.array_max("sum"))
    share = 1 / F.aggregate("sum", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    best = best.withColumn("probability", share).withColumn("likely", F.get(known, F.array_position("sum", F.col("top")).cast("int") - 1))
    return best.select("id", "text_hash", F.when(F.col("probability") >= least_share, F.nullif("likely", F.lit(_NONE))).alias("language"),
                       "probability", F.nullif("text_language", F.lit(_NONE)).alias("text_language"), "declared", "host")


def drop_unidentified(docs: DataFrame, key: str = "doc_id", text: str = "text", declared: str = "lang", host: str = "source") -> DataFrame:
    """The documents whose language is known, all columns as they are; all documents if none
    declares a language, as there is nothing to judge by."""
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(declared).alias("declared"), F.col(host).alias("host"))
    fitted = fit_trigrams(rows)
    if not fitted[0]:
        return docs
    unknown = identify(rows, fitted=fitted).filter("language IS NULL").select("id", "text_hash").distinct()
    return docs.join(unknown, docs[key].eqNullSafe(unknown["id"]) & (F.xxhash64(docs[text]) == unknown["text_hash"]), "left_anti")
