"""Chat turns rendered into training text that reads back exactly.

A turn is ``<|im_start|>role``, a line break, its text and ``<|im_end|>`` with a line
break. Each rendered turn is parsed again; if the parser does not return the very
turn, its text holds control strings (or what looks like escaped ones) and is escaped:
every ``<|`` gets a backslash between its characters, as does every such escape. The
parser takes one backslash away again.

Conversations are written in chunks of whole turns and streamed through sorted
partitions, so a conversation of any length needs no more memory than its longest turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
CHUNK_CHARS = 1_000_000

_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_MARK = re.compile(r"<\|im_(start|end)\|>")
_IN_ROLE = {"\\": "\\\\", "\n": "\\n", "|": "\\|"}

_TURN = "conv_id bigint, turn bigint, role string, text string"
_CHUNK = "conv_id bigint, chunk bigint, text string, loss array<struct<start: bigint, stop: bigint>>"


def _escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1|", text)


def _unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text) if "<\\" in text else text


def parse_turns(rendered: str) -> Iterator[tuple[str, str, int, int]]:
    """Role, text, and the span of the text in ``rendered``, of each turn. Raises
    ValueError where the text does not follow the grammar."""
    at = 0
    while at < len(rendered):
        line = rendered.find("\n", at)
        mark = _MARK.search(rendered, line + 1)
        if not rendered.startswith(START, at) or line < 0 or not mark or not rendered.startswith(END, mark.start()):
            raise ValueError(f"no turn at character {at}")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], rendered[at + len(START):line])
        yield role, _unescape(rendered[line + 1:mark.start()]), line + 1, mark.start()
        at = mark.start() + len(END)


def render_turn(role: str, text: str) -> str:
    """The turn as training text, escaped only if it would not read back as it is."""
    head = START + re.sub(r"[\\\n|]", lambda m: _IN_ROLE[m[0]], role) + "\n"
    try:
        if [t[:2] for t in parse_turns(head + text + END)] == [(role, text)]:
            return head + text + END
    except ValueError:
        pass
    return head + _escape(text) + END


def render_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, chunk, text, loss``: the rendered conversations, in chunks of whole
    turns; ``loss`` has the spans of the assistant's texts in the chunk.

    Turns are ordered by ``turn``, then role and text where numbers repeat. A NULL
    role or text counts as empty; rows without a conversation id form one
    conversation; other columns are ignored.
    """
    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, number, parts, loss, size = object(), 0, [], [], 0

        def chunk() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"conv_id": conv, "chunk": number, "text": "".join(parts), "loss": [{"start": a, "stop": b} for a, b in loss]}],
                schema=pa.schema([("conv_id", pa.int64()), ("chunk", pa.int64()), ("text", pa.string()),
                                  ("loss", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))]))

        for batch in batches:
            for own, role, text in zip(batch["conv_id"].to_pylist(), batch["role"].to_pylist(), batch["text"].to_pylist()):
                if parts and (own != conv or size >= CHUNK_CHARS):
                    yield chunk()
                    number, parts, loss, size = number + 1, [], [], 0
                if own != conv:
                    conv, number = own, 0
                turn = render_turn(role, text)
                if role == "assistant":
                    loss.append((size + turn.index("\n") + 1, size + len(turn) - len(END)))
                parts.append(turn)
                size += len(turn)
        if parts:
            yield chunk()

    clean = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = clean.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(chunks, _CHUNK)


def read_turns(rendered: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` parsed back from rendered chunks; ``turn`` numbers a
    chunk's turns behind its chunk number, so it orders a conversation."""
    def turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, chunk, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "chunk", "text"))):
                rows = [(conv, (chunk << 32) + i, role, own) for i, (role, own, _, _) in enumerate(parse_turns(text))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 2 + [pa.string()] * 2)],
                                                 ["conv_id", "turn", "role", "text"])

    return rendered.select("conv_id", "chunk", "text").mapInArrow(turns, _TURN)


def summarise(rendered: DataFrame) -> DataFrame:
    """One row per conversation, from its parsed chunks: ``conv_id, n_turns,
    turns_sha256`` (role, line break, text, line break of every turn), ``loss_chars,
    loss_sha256`` (the unescaped text under the loss spans) and ``formatted_chars``.

    A digest needs a conversation's chunks in order, so each conversation streams
    through one task, chunk by chunk.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, n, chars, formatted, turns, loss, rows = object(), 0, 0, 0, hashlib.sha256(), hashlib.sha256(), []
        for batch in batches:
            for own, text, spans in zip(*(batch[c].to_pylist() for c in ("conv_id", "text", "loss"))):
                if own != conv:
                    if n:
                        rows.append((conv, n, turns.hexdigest(), chars, loss.hexdigest(), formatted))
                    conv, n, chars, formatted, turns, loss = own, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                for role, said, _, _ in parse_turns(text):
                    n += 1
                    turns.update(f"{role}\n{said}\n".encode())
                for span in spans:
                    said = _unescape(text[span["start"]:span["stop"]])
                    chars += len(said)
                    loss.update(said.encode())
                formatted += len(text)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
        if n:
            rows = [(conv, n, turns.hexdigest(), chars, loss.hexdigest(), formatted)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return (rendered.repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
            .mapInArrow(sums, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"))
