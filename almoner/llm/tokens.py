"""Token ids of whole texts, encoding every distinct word once.

Natural text repeats its words, while byte-pair encoding costs microseconds a
word. :class:`TextEncoder` therefore cuts a text before every single space that
stands between two visible characters, at single line breaks and before closing
punctuation, encodes each distinct piece once, and joins the pieces' ids. The public
pre-tokenizers used here split at those places anyway (a piece keeps its leading
space), so the ids are those of the whole text.
"""

from __future__ import annotations

import os
import re
import struct
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHED_BYTES = 150_000_000
"""Most memory for the pieces that an encoder remembers; it forgets all of them beyond that."""
LONGEST_CACHED = 64
"""Longer pieces hardly repeat and are never remembered: texts without spaces are one piece."""

_CUT = re.compile(r"(?<=\S)(?= \S)")
_CLOSING = ".,;:!?)\"%&$"


def vocabulary(name: str, folder: str | None = None) -> str:
    """The tokenizer definition ``name`` as text, from ``folder`` or the folder
    that the environment variable TOKENIZER_DIR names. Tasks get the text itself,
    so the file need only exist where the job is started."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


class Remembered(dict):
    """Ids of pieces of text, within a limit of bytes."""

    held = 0

    def keep(self, piece: str, ids: bytes | None) -> bytes | None:
        """Remember the ids of a piece that isn't long, and return them."""
        if len(piece) <= LONGEST_CACHED:
            self[piece] = ids
            self.held += sys.getsizeof(piece) + sys.getsizeof(ids) + 100  # the entry itself
        return ids

    def trim(self) -> None:
        """Forget everything if the limit is reached."""
        if self.held > CACHED_BYTES:
            self.clear()
            self.held = 0


class _Words(Remembered):
    """Ids of the words between single spaces, found when first asked for.

    A text's first word has the key " word", as no space stands before it. The value is
    None for a word next to further white space. Words with closing punctuation, a line
    break inside, or capitals that the tokenizer lowers are put together from plain ones.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._tokenizer, self._model = tokenizer, tokenizer.model
        self._single: dict[str, bool] = {}
        shown = tokenizer.normalizer.normalize_str(" A") if tokenizer.normalizer else " A"
        # How the model sees a letter after a space: the mark for the space, and its case.
        *mark, letter = tokenizer.pre_tokenizer.pre_tokenize_str(shown)[0][0]
        self._mark, self._lowers = "".join(mark), letter == "a"
        self._line_break = self._stored(tokenizer.encode("\n", add_special_tokens=False).ids)

    @staticmethod
    def _stored(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, key: str) -> bytes | None:
        first = key[:1] == " "
        word = key[1:] if first else key
        if word.isascii() and word.isalpha():
            plain = word.lower() if self._lowers else word
            if plain != word:
                found = self[f" {plain}" if first else plain]
            else:
                found = self._stored([t.id for t in self._model.tokenize(word if first else self._mark + word)])
        elif not word or word[0].isspace() or word[-1].isspace():
            found = None
        else:
            found = self._joined(word, " " if first else "")
        return self.keep(key, found)

    def _stays_single(self, letter: str) -> bool:
        if letter not in self._single:
            normalizer = self._tokenizer.normalizer
            self._single[letter] = len(normalizer.normalize_str(letter)) == 1 if normalizer else True
        return self._single[letter]

    def _joined(self, word: str, first: str) -> bytes:
        """The ids of a word that is more than ASCII letters."""
        lines = word.split("\n")
        if len(lines) > 1 and all(x and not x[0].isspace() and not x[-1].isspace() for x in lines):
            return self._line_break.join([self[first + lines[0]], *(self[f" {x}"] for x in lines[1:])])
        stem = word.rstrip(_CLOSING)
        # Up to U+024F, letters and digits are the same in every version of Unicode. A letter
        # that the tokenizer turns into several (such as a capital I with a dot, which leaves a
        # combining dot) may join the punctuation.
        if stem != word and stem[-1:].isalnum() and stem[-1] < "\u0250" and self._stays_single(stem[-1]):
            return self[first + stem] + self[f" {word[len(stem):]}"]
        return self._stored(self._tokenizer.encode(word if first else f" {word}", add_special_tokens=False).ids)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; None counts as empty."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.size = self.tokenizer.get_vocab_size()
        self._words = _Words(self.tokenizer)
        self._pieces = Remembered()

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text, as bytes."""
        return [self._one(text) if text else b"" for text in texts]

    def _one(self, text: str) -> bytes:
        self._words.trim()
        self._pieces.trim()
        words = text.split(" ")
        words[0] = f" {words[0]}"
        try:
            return b"".join(map(self._words.__getitem__, words))
        except TypeError:
            return self._spaced(text)

    def _spaced(self, text: str) -> bytes:
        """The ids of a text with runs of white space."""
        pieces = _CUT.split(text)
        own = {piece: self._pieces.get(piece) for piece in pieces}
        new = [piece for piece, ids in own.items() if ids is None]
        own.update((piece, self._pieces.keep(piece, ids)) for piece, ids in zip(new, self._encode(new)))
        return b"".join(map(own.__getitem__, pieces))

    def _encode(self, pieces: list[str], at_once: int = 20_000) -> Iterator[bytes]:
        for i in range(0, len(pieces), at_once):
            some = pieces[i:i + at_once]
            code = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(code.ids, dtype="<u4").tobytes()
            ends = 4 * np.searchsorted(np.array(code.word_ids, dtype=np.int64), np.arange(len(some)), "right")
            start = 0
            for end in ends.tolist():
                yield ids[start:end]
                start = end


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """The encoder of this process for a definition, with what it remembers."""
    return TextEncoder(definition)


def encoded(batches: Iterable[pa.RecordBatch], definition: str, end_id: int | None = None,
            chars: int = 4_000_000) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Each batch with the ids of its ``text`` column, ``end_id`` appended to every
    text if given; batches are cut so that one holds about ``chars`` bytes of text."""
    end = b"" if end_id is None else np.array([end_id], dtype="<u4").tobytes()
    for batch in by_size(batches, "text", chars):
        yield batch, [ids + end for ids in encoder(definition).encode(batch["text"].to_pylist())]


def by_size(batches: Iterable[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``size`` bytes, one row at least."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(lengths) - lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            if stop > start:
                yield batch.slice(start, stop - start)
