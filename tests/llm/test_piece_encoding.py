"""SentencePiece encoding: equal to the library's on whole texts, in chunks too, and reversible."""

import os
import random
from collections import defaultdict

import pytest
import sentencepiece

from tickerflow.llm.piece_encoding import SPACE, Pieces, boundary_states, compose, decode, encode, encoded_documents, read_model


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


WORDS = ["aaaa", "a", "ing", "representation", "  ", "    ", " ", "\n", "日本", "é", "0", "12", ".....", "ExecutionContext", "xq", "😀", "=="]


def test_any_cuts_give_the_library_encoding(model_file, library):
    pieces, rng = Pieces(read_model(model_file)), random.Random(6)
    for _ in range(300):
        plain = "".join(rng.choices(WORDS, k=rng.randrange(1, 30)))
        text, size = SPACE + plain.replace(" ", SPACE), rng.choice([1, 2, 3, 7, 20, 50])
        cuts = [*range(0, len(text), size), len(text)]
        matrices = [pieces.transfer(text, a, b) for a, b in zip(cuts, cuts[1:])]
        ends = [b + pieces.states(text, b)[s][1] for b, s in zip(cuts[1:], boundary_states(matrices))]
        ids = [i for a, b in zip([0, *ends], ends) for i in (pieces.processor.encode(text[a:b]) if a < b else [])]
        assert ids == library.encode(plain), (plain, size)
        if len(matrices) > 2:
            a, b, c = matrices[:3]
            assert (compose(compose(a, b), c) == compose(a, compose(b, c))).all()


def test_giant_and_odd_texts(spark, model_file, library):
    rng = random.Random(7)
    texts = ["", None, " ", "x", "a" * 700, "".join(rng.choices(WORDS, k=2000)), "b" * 300, "short one", "short one", "\x00\t <s></s>"]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "c d " * 200, None), (None, "c d " * 200, None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, part INT")
    found = defaultdict(list)
    for r in decode(encode(docs, model_file, chunk_chars=300), model_file).collect():
        found[r.doc_id].append((r.part, r.ids, r.text))
    for i, text in enumerate(texts):
        parts = sorted(found[i])
        assert [x for p in parts for x in p[1]] == library.encode(text or "")
        assert "".join(p[2] for p in parts) == (text or "")
    assert len(found[5]) > 3 and len(found[None]) == 2 * 3
    assert encode(docs.limit(0), model_file).count() == 0


def test_given_documents_read_back(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet").selectExpr("doc_id", "sha2(coalesce(text, ''), 256) AS own")
    found = encoded_documents(spark, root)
    assert found.count() == docs.count()
    assert found.join(docs, "doc_id").where("own <> text_sha256").count() == 0
