"""SentencePiece encoding against the sentencepiece library."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from pagemill.llm.sentence_pieces import PieceEncoder, decode_pieces, encode_pieces

ODD_TEXTS = [None, "", " ", "   ", "\n\t ", "a", "▁", "<s> </s> <0x0A>", "日本語 😀\x00\x01", "x" * 3000, "aaaa" * 500 + "é", "word " * 2000, "É​ ﬁ"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_librarys(model_file):
    library, rng = SentencePieceProcessor(model_file=model_file), random.Random(3)
    pieces = [library.id_to_piece(rng.randrange(300, 32_000)) for _ in range(400)]
    letters = ["a", "b", "the", "ing", " ", " ", "  ", "\n", "\n\n", "\t", "▁", "é", "日", "😀", "\x00", "<s>", "aaaa", "====", "--", "1", "."]
    texts = ODD_TEXTS + ["".join(rng.choice(choice) for _ in range(rng.randint(1, 25))) for choice in (letters, pieces) for _ in range(4000)]
    for text, ids in zip(texts, PieceEncoder(library).encode(texts)):
        assert memoryview(ids).cast("i").tolist() == library.encode(text or ""), repr(text)


def test_tables_of_texts_there_and_back(spark, model_file):
    library = SentencePieceProcessor(model_file=model_file)
    rows = [(i, text, [i]) for i, text in enumerate(ODD_TEXTS)] + [(3, ODD_TEXTS[3], None), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>").repartition(3)
    got = decode_pieces(encode_pieces(docs, model_file), model_file).collect()
    want = [(i, library.encode(text or ""), library.decode(library.encode(text or ""))) for i, text, _ in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert decode_pieces(encode_pieces(docs.limit(0), model_file), model_file).count() == 0
    assert decode_pieces(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>"), model_file).first().text is None
