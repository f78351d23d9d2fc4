"""Personal data in texts: addresses, numbers and accounts.

One Aho-Corasick automaton finds anchors: at-signs, schemes, plus signs, digits and
words that announce an account. At each anchor a small parser reads outwards to the
bounds of what it may belong to and validates it. Text without anchors costs one pass
of the automaton, and every parser takes time in proportion to what it reads.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "url", "account")
CUES = ("account", "acct", "iban", "passport", "customer id", "user id", "member id", "tax id")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"://[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*(?::[0-9]+)?(?:[/?#][^\s<>\"']*)?")
_ACCOUNT = re.compile(r"(?: (?:number|no\.?))?[ :=#]{1,3}((?=[A-Za-z]{0,4}[0-9])[A-Za-z0-9]{6,34})(?![A-Za-z0-9])")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor in ("@", "://", "+", *"0123456789"):
        found.add_word(anchor, (anchor, 0))
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.title(), cue.upper()):
            found.add_word(form, ("cue", len(form)))
    found.make_automaton()
    return found


def _luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(number) if c.isdecimal()]
    return sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points) of all personal data, by kind and start.

    Spans of a kind don't overlap: the leftmost candidate counts, and one that fails
    its check is passed over whole.
    """
    spans: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    after = dict.fromkeys(KINDS, 0)  # where the next candidate of a kind may start
    for end, (anchor, size) in _anchors().iter(text):
        if anchor == "@":
            start = end
            while start > after["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < end and (domain := _DOMAIN.match(text, end + 1)):
                spans["email"].append((start, domain.end()))
                after["email"] = domain.end()
        elif anchor == "://":
            start = end - 2
            while start > after["url"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < end - 2 and (rest := _URL.match(text, end - 2)):
                spans["url"].append((start, rest.end()))
                after["url"] = rest.end()
        elif anchor == "+":
            if end >= after["phone"] and (number := _PHONE.match(text, end)):
                after["phone"] = number.end()
                if 8 <= sum(c.isdecimal() for c in number[0]) <= 15:
                    spans["phone"].append(number.span())
        elif anchor == "cue":
            if (end < size or not text[end - size].isalnum()) and (number := _ACCOUNT.match(text, end + 1)):
                if number.start(1) >= after["account"]:
                    spans["account"].append(number.span(1))
                    after["account"] = number.end()
        else:
            if end >= after["card"]:
                if number := _CARD.match(text, end):
                    if 16 <= sum(c.isdecimal() for c in number[0]) <= 19 and _luhn(number[0]):
                        spans["card"].append(number.span())
                after["card"] = number.end() if number else end + 1
            if end >= after["ip"] and (end == after["ip"] or not "0" <= text[end - 1] <= "9"):
                if number := _IP.match(text, end):
                    after["ip"] = number.end()
                    if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in number[0].split(".")):
                        spans["ip"].append(number.span())
    return [(kind, *span) for kind in KINDS for span in spans[kind]]


def personal_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, kinds, starts, ends`` (arrays of equal length, by
    kind in the order of :data:`KINDS`, then start).

    A NULL or empty text has no spans. Rows that repeat an id are judged each by its
    own text; other columns are ignored.
    """
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [find_spans(t) if t else [] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array([[s[i] for s in own] for own in spans], pa.list_(t))
                                    for i, t in enumerate((pa.string(), pa.int64(), pa.int64()))]], ["doc_id", "kinds", "starts", "ends"])

    return docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        find, "doc_id bigint, kinds array<string>, starts array<bigint>, ends array<bigint>")


def mask_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with every span replaced by its kind in brackets, as in ``[email]``.
    Where spans of several kinds overlap, the one that starts first is replaced."""
    at = docs.columns.index(text)

    def mask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masked = []
            for own in batch.column(at).to_pylist():
                parts, done = [], 0
                for kind, start, end in sorted(find_spans(own) if own else [], key=lambda s: (s[1], -s[2])):
                    if start >= done:
                        parts += [own[done:start], f"[{kind}]"]
                        done = end
                masked.append("".join([*parts, own[done:]]) if parts else own)
            yield batch.set_column(at, batch.schema.field(at), pa.array(masked, batch.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)
