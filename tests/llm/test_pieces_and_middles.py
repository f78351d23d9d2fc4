"""SentencePiece ids against the library, and fill-in-middle texts against plain Python."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2, sentencepiece_pb2

from almoner.llm import middle, pieces
from almoner.llm.tokens import Remembered

MODEL = "piece_bpe_32k.model"
# Made-up texts of characters that character maps replace, join or drop.
PARTS = [*"ab AB  \t\n.,'0", "é", "é", "́", "ﬁ", "½", "ｱ", "ﾞ", "한", "漢字", "🙂", "İ", "▁", "​", "　", "㌀", "Å", "й", "<s>", "\x00", "<0x41>"]


def with_rules(rules: str, remove_extra: bool) -> bytes:
    """The test model with another character map, as compiled by the library."""
    model = sentencepiece_model_pb2.ModelProto.FromString(pieces.model_file(MODEL))
    other = sentencepiece_model_pb2.ModelProto.FromString(SentencePieceNormalizer(rule_name=rules).serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = other.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = remove_extra
    return model.SerializeToString()


@pytest.mark.parametrize("rules, remove_extra", [("identity", False), ("identity", True), ("nfkc_cf", True), ("nfkc_cf", False), ("nmt_nfkc", True)])
def test_ids_and_spans_are_the_librarys(rules, remove_extra):
    model = with_rules(rules, remove_extra)
    own, library, rand = pieces.PieceEncoder(model), SentencePieceProcessor(model_proto=model), random.Random(3)
    texts = ["", " ", "a", " a  b ", "▁", "long" * 50 + " long", *("".join(rand.choices(PARTS, k=rand.randint(1, 40))) for _ in range(800))]
    for text in texts:
        ids, starts, ends = own.encode(text)
        found = library.encode(text, return_type="proto")
        found = sentencepiece_pb2.SentencePieceText.FromString(found).pieces if isinstance(found, bytes) else found.pieces
        assert ids.tolist() == [p.id for p in found], text
        # The library gives all bytes of an unknown character to the last of its pieces, and a
        # place before dropped characters to a space that it adds.
        known = [i for i, p in enumerate(found) if not re.fullmatch("<0x..>", p.piece) and (rules != "nmt_nfkc" or i)]
        assert [(starts[i], ends[i]) for i in known] == [(found[i].begin, found[i].end) for i in known], text


def test_spans_cover_the_text_byte_by_byte():
    text = "Größe 漢 \n ok"
    _, starts, ends = pieces.PieceEncoder(pieces.model_file(MODEL)).encode(text)
    assert starts[0] == 0 and ends[-1] == len(text.encode()) and (starts[1:] == ends[:-1]).all()


def test_documents_encode_and_decode(spark):
    rows = [(1, "Hello  world", "x"), (1, "Hello  world", "x"), (2, None, None), (None, "", "y"), (3, "ünï 漢字 \n" * 3000, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    model = pieces.model_file(MODEL)
    library = SentencePieceProcessor(model_proto=model)
    got = pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect()
    want = [(d, library.encode(t or ""), library.decode(library.encode(t or ""))) for d, t, _ in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    at_once = pieces.encode_pieces(docs, model, decode=True).select("doc_id", "ids", "decoded").collect()
    assert sorted(map(str, map(tuple, at_once))) == sorted(map(str, want))
    assert pieces.encode_pieces(docs.limit(0), model).count() == 0


def test_remembered_ids_stay_within_their_limit(monkeypatch):
    monkeypatch.setattr("almoner.llm.tokens.CACHED_BYTES", 10_000)
    known = Remembered()
    assert known.keep("x" * 5000, b"1") == b"1" and not known
    for i in range(1000):
        known.trim()
        known.keep(str(i), b"1234")
        assert known.held < 10_500
    assert 0 < len(known) < 100


def test_middles_are_cut_between_units(spark):
    texts = ["", None, "a", "word 12, more\nwords é🙂 " * 40, "holds <P> already", "<S", "$1 \\ {2}", "x" * 100_000, "<P<S<M" * 5]
    rows = [(i, texts[i % len(texts)], "psm") for i in range(300)] + [(None, "no id", None), (4, "other text", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form string")
    prefix, inside = middle.part_lengths(F.col("output"), F.col("form"))
    got = middle.fill_in_middle(docs).select("doc_id", "n_units", "form", "output", prefix, inside, middle.restored(F.col("output"), F.col("form")))
    want = []
    for doc, text, _ in rows:
        text = text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
        one, other, plain, form = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
        first, last = sorted((one % (len(units) + 1), other % (len(units) + 1)))
        p, m, s = "".join(units[:first]), "".join(units[first:last]), "".join(units[last:])
        if not text or re.search("<[PSM]>", text) or plain % 100 >= 90:
            want.append((doc, len(units), "plain", text, None, None, text))
        elif form % 100 < 20:
            want.append((doc, len(units), "spm", f"<S>{s}<P>{p}<M>{m}", len(p), len(m), text))
        else:
            want.append((doc, len(units), "psm", f"<P>{p}<S>{s}<M>{m}", len(p), len(m), text))
    assert Counter(map(tuple, got.collect())) == Counter(want)
    assert {w[2] for w in want} == {"plain", "spm", "psm"}
    assert middle.fill_in_middle(docs.limit(0)).count() == 0
