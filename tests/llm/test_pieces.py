"""SentencePiece encoding compared with the sentencepiece library itself."""

import os

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from lakehold.llm.pieces import Pieces, decoded_column, encoded_texts
from lakehold.llm.queries import encoded_documents

# Made up for the test: odd spaces, marks that a character map replaces, byte fallback and pieces' own names.
TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "plain words, twice: plain words",
    "\tline\r\nbreaks\n\n",
    "ﬁne ① á ＡＢＣ   　 ½™",
    "▁ own mark ▁▁",
    "<s> </s> <unk> <0x0A>",
    "\U0001f600\U0001f468‍\U0001f469 กำ ẛ̣ 가",
    "\x00 zero \x7f",
    "x" * 5000,
    "word " * 3000,
]


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def variant(rule=None, byte_pieces=True, **settings) -> bytes:
    """The model with another character map, other rules for spaces or without byte pieces."""
    proto = ModelProto()
    with open(model_path(), "rb") as f:
        proto.ParseFromString(f.read())
    if rule:
        other = ModelProto()
        other.ParseFromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
        proto.normalizer_spec.precompiled_charsmap = other.normalizer_spec.precompiled_charsmap
    if not byte_pieces:
        proto.trainer_spec.byte_fallback = False
        for piece in proto.pieces:
            piece.type = piece.CONTROL if piece.type == piece.BYTE else piece.type
    for name, value in settings.items():
        setattr(proto.normalizer_spec, name, value)
    return proto.SerializeToString()


@pytest.mark.parametrize(
    "model",
    [
        variant(),
        variant("nmt_nfkc", remove_extra_whitespaces=True),
        variant("nfkc_cf", add_dummy_prefix=False),
        variant(remove_extra_whitespaces=True),
        variant(byte_pieces=False),
    ],
    ids=["as it is", "replaced characters", "folded case", "single spaces", "unknown characters"],
)
def test_equals_the_library(model):
    pieces, library = Pieces(model), SentencePieceProcessor(model_proto=model)
    for text in TEXTS:
        ids, starts, ends = pieces.encode(text.encode())
        assert ids.tolist() == library.encode(text), text
        spans = library.encode(text, return_type="proto").pieces
        known = [i for i, n in enumerate(ids.tolist()) if not library.is_byte(n)]
        assert [(starts[i], ends[i]) for i in known] == [(spans[i].begin, spans[i].end) for i in known], text


def test_spans_of_plain_text_cover_it():
    text = "Café \U0001f600 end".encode()
    ids, starts, ends = Pieces(variant()).encode(text)
    assert b"".join(text[a:b] for a, b in zip(starts, ends, strict=True)) == text
    assert len(ids) == len(starts)


def test_texts_and_back(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None, TEXTS[3]])], "doc_id long, text string")
    found = docs.join(encoded_texts(docs, model_path()), "doc_id")
    rows = found.withColumn("decoded", decoded_column(F.col("ids"), model_path())).collect()
    assert len(rows) == len(TEXTS) + 2
    library = SentencePieceProcessor(model_file=model_path())
    for row in rows:
        ids = library.encode(row.text or "", add_eos=True)
        assert row.ids == ids and row.decoded == library.decode(ids)
        assert row.starts[-1] == row.ends[-1] == len((row.text or "").encode())
    assert encoded_texts(docs.limit(0), model_path()).collect() == []
    assert docs.limit(1).select(decoded_column(F.lit(None).cast("array<int>"), model_path())).first()[0] is None


def test_query_on_odd_tables(spark, odd_dir):
    from hashlib import sha256

    library = SentencePieceProcessor(model_file=model_path())
    texts = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    digest = lambda t: sha256(t.encode()).hexdigest()
    expected = []
    for doc_id, text in texts:
        ids = library.encode(text or "", add_eos=True)
        expected.append((doc_id, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids))))
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(map(tuple, encoded_documents(spark, odd_dir).collect()), key=key) == sorted(expected, key=key)
