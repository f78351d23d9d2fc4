"""Credentials in texts: a wide net of candidates, and a random forest that drops the false ones.

Candidates are every value assigned to a secret word, every key in the format of a known
provider, and every other long unbroken run of key characters with a digit. The forest
weighs a candidate's length, how its characters follow each other, how much of it common words
cover, its format, the document's path and the words beside it. It is trained on findings that
people or provider formats have labelled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_ROWS = 20_000
"""Most distinct labelled findings that the forest is trained on, half of them for each label."""
COMMON_WORDS = 5_000
"""Size of the dictionary: the commonest words beside candidates."""

FEATURES = ("length", "digits", "capitals", "distinct", "changes", "letter_pairs", "dictionary", "path_depth",
            "path_sample", "secret_word", "assigned", "quoted", "sample_word", "known_format")

_RUN = re.compile(r"[A-Za-z0-9+/_-]{12,}={0,2}")
_DIGIT = re.compile(r"[0-9]")
_SECRET_WORDS = "key|secret|token|passw|passphrase|pwd|credential|auth|bearer"
_SECRET_WORD = re.compile(f"(?i){_SECRET_WORDS}")
_ASSIGNS = r"""["']?[^\S\n]*+(?:=>|:=|[=:]+|>)[^\S\n]*+"""
_ASSIGNED = re.compile(
    # A whole name that holds a secret word, and what assigns a value to it.
    rf"""(?i)(?<![\w-])(?=[\w-]++{_ASSIGNS})(?=[\w-]*(?:{_SECRET_WORDS}))[\w-]++{_ASSIGNS}(?:(?:bearer|basic)[^\S\n]++)?"""
    # The value, in quotes or up to a space, a closing tag or the next parameter of an address.
    r"""(?:"((?:[^"\\\n]|\\.)++)"|'((?:[^'\\\n]|\\.)++)'|(\S+?)(?=["',;]{0,3}(?:\s|$)|</|&\w+=))""")
_FORMAT = re.compile(
    r"(?<![A-Za-z0-9])(?:A(?:KIA|SIA)[0-9A-Z]{16}(?![0-9A-Za-z])|gh[oprsu]_[0-9A-Za-z]{36,}|github_pat_\w{22,}|glpat-[\w-]{20,}|xox[abeoprs]-[0-9A-Za-z-]{10,}"
    r"|[prs]k_(?:live|test)_[0-9A-Za-z]{16,}|sk-[\w-]{20,}|AIza[\w-]{35}|SG\.[\w-]{22}\.[\w-]{43}|npm_[0-9A-Za-z]{36}|hf_[0-9A-Za-z]{34}"
    r"|eyJ[\w-]++\.eyJ[\w-]++\.[\w-]*)"
    r"|://[^\s/:@]*+:([^\s/@]++)@"
    r"|-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]|-(?!----))*+(?:-----END [A-Z ]*PRIVATE KEY-----)?")
_SAMPLE_WORD = re.compile(r"(?i)example|sample|dummy|test|placeholder|changeme|fixture|docs?\b")
_WORD = re.compile(r"[a-z]{3,}")
_BESIDE = 40

_CANDIDATE = "doc_id bigint, start bigint, stop bigint, candidate string, before string, after string, path string"


def find_spans(text: str) -> list[tuple[int, int]]:
    """Start and stop of every candidate in order. A run inside an assigned value or a
    provider's key is not one of its own."""
    known = {m.span(m.lastindex or 0) for pattern in (_ASSIGNED, _FORMAT) for m in pattern.finditer(text)}
    runs = {m.span() for m in _RUN.finditer(text) if _DIGIT.search(m[0])} - known
    found, reach = [], 0
    for start, stop in sorted(known | runs, key=lambda s: (s[0], -s[1])):
        if (start, stop) in known:
            reach = max(reach, stop)
        elif stop <= reach:
            continue
        found.append((start, stop))
    return found


def find_candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """``doc_id, start, stop`` (code points), ``candidate``, the 40 characters ``before`` and
    ``after`` it, and ``path``. A NULL or empty text has none; rows that repeat an id
    are searched each for themselves."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 3 + [pa.string()] * 4
        names = [part.split()[0] for part in _CANDIDATE.split(", ")]
        for batch in batches:
            rows = [(doc, start, stop, own[start:stop], own[max(0, start - _BESIDE):start], own[stop:stop + _BESIDE], place)
                    for doc, own, place in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "path"))) if own
                    for start, stop in find_spans(own)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    wanted = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"), F.col(path).cast("string").alias("path"))
    return wanted.mapInArrow(find, _CANDIDATE)


def common_words(candidates: DataFrame, size: int = COMMON_WORDS) -> list[str]:
    """The ``size`` commonest words of three letters or more beside candidates."""
    beside = F.lower(F.concat_ws(" ", "before", "after"))
    words = candidates.select(F.explode(F.regexp_extract_all(beside, F.lit(r"\b[a-z]{3,}\b"), F.lit(0))).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size)
    return [r["word"] for r in top.collect()]


def _letter_pairs(words: list[str]) -> np.ndarray:
    """Log probability of each letter after another in ordinary words."""
    counts = np.ones((26, 26))
    for word in words:
        for a, b in zip(word, word[1:]):
            counts[ord(a) - 97, ord(b) - 97] += 1
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def describe(candidate: str, before: str, after: str, path: str, words: frozenset[str], pairs: np.ndarray) -> list[float]:
    """The values of :data:`FEATURES` for one candidate."""
    n = len(candidate)
    kinds = ["d" if c.isdigit() else "U" if c.isupper() else "l" if c.islower() else "o" for c in candidate]
    follow = [pairs[ord(a) - 97, ord(b) - 97] for run in re.findall(r"[a-z]{2,}", candidate.lower()) for a, b in zip(run, run[1:])]
    covered = 0
    for run in _WORD.findall(candidate.lower()):
        at = 0
        while at < len(run):
            size = next((k for k in range(min(12, len(run) - at), 2, -1) if run[at:at + k] in words), 0)
            covered, at = covered + size, at + max(1, size)
    near = before[-24:]
    return [n, kinds.count("d") / n, kinds.count("U") / n, len(set(candidate)) / n, sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
            float(np.mean(follow)) if follow else -6.0, covered / n, path.count("/"), float(bool(_SAMPLE_WORD.search(path))),
            float(bool(_SECRET_WORD.search(near))), float(bool(re.search(r"[=:>]\s*[\"']?$", near))), float(near[-1:] in ("'", '"')),
            float(bool(_SAMPLE_WORD.search(f"{before} {after}"))), float(bool(_FORMAT.match(candidate)))]


def with_features(candidates: DataFrame, words: list[str]) -> DataFrame:
    """The candidates with an array column ``features``."""
    known, pairs = frozenset(words), _letter_pairs(words)
    schema = candidates.schema

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = zip(*(batch[c].to_pylist() for c in ("candidate", "before", "after", "path")))
            rows = [describe(c, b or "", a or "", p or "", known, pairs) for c, b, a, p in own]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.list_(pa.float64()))], [*batch.schema.names, "features"])

    return candidates.mapInArrow(add, schema.simpleString()[7:-1] + ",features:array<double>")


def train(labelled: DataFrame, rows: int = LABELLED_ROWS) -> RandomForestClassificationModel | None:
    """A forest fitted on findings with ``features`` and ``label`` (1 for a secret); None
    unless there are findings of both labels, as one kind alone teaches nothing.

    A candidate counts once for each label, however often it occurs. Of each label, the
    ``rows / 2`` that come first by a hash of their text are taken.
    """
    if labelled.filter("label IS NOT NULL").select("label").distinct().count() < 2:
        return None
    distinct = labelled.filter("label IS NOT NULL").groupBy("candidate", F.col("label").cast("double").alias("label")).agg(F.min("features").alias("features"))
    secret, false = (distinct.filter(F.col("label") == label).orderBy(F.xxhash64("candidate"), "candidate").limit(rows // 2) for label in (1, 0))
    some = secret.unionByName(false).select(array_to_vector("features").alias("features"), "label")
    return RandomForestClassifier(numTrees=30, maxDepth=6, seed=17).fit(some)


def score(findings: DataFrame, forest: RandomForestClassificationModel | None, least: float = 0.5) -> DataFrame:
    """Each finding's ``probability`` of being a secret and whether it reaches ``least``; both
    are NULL without a forest."""
    if forest is None:
        return findings.select("doc_id", "start", "stop", "candidate", F.lit(None).cast("double").alias("probability"), F.lit(None).cast("boolean").alias("secret"))
    judged = forest.transform(findings.withColumn("features", array_to_vector("features")))
    return judged.withColumn("p", F.get(vector_to_array("probability"), F.lit(1))).select("doc_id", "start", "stop", "candidate", F.col("p").alias("probability"), (F.col("p") >= least).alias("secret"))
