"""Piece ids and token files against the libraries they must agree with."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece as library
import zstandard
from tokenizers import Tokenizer

from snapshift.llm import sentencepiece, tokenfiles

ODD = ["", None, " ", "  a  b\n c ", "x" * 500, " " * 37 + "b", "日本語 テキスト 🎉é́", "<s> <0x0A> </s>", "a\x00b\tc", "A.B,c it's x.'s", "İ ΣΑΣ ς.", "<|endoftext|> a<|ENDOFTEXT|>b"]


def random_texts(letters: str, n: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.default_model()


def test_pieces_equal_the_library(pieces):
    model = library.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ODD + random_texts("abcdeilnorst  \n.é<0", 3000) + ["unfortunately internationalization " * 400]
    found = sentencepiece.encode_texts(pieces, pa.array(texts))
    assert found.to_pylist() == [model.encode(t or "") for t in texts]
    assert sentencepiece.decode_ids(pieces, found).to_pylist() == [t or "" for t in texts]


def test_pieces_replace_text_and_clashing_columns(spark, pieces):
    docs = spark.createDataFrame([(1, "hello", "old"), (1, "hello", "old"), (None, None, None)], "doc_id long, text string, pieces string")
    rows = sentencepiece.with_pieces(docs, pieces).orderBy("doc_id").collect()
    assert [(r.doc_id, r.decoded, r.n_pieces) for r in rows] == [(None, "", 0), (1, "hello", 2), (1, "hello", 2)]
    assert sentencepiece.with_pieces(docs.limit(0), pieces).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files_hold_every_document(spark, workdir, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    texts = ODD + random_texts("abst'. ,Éİ1-\n— <|>", 2000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    files = tokenfiles.write_token_files(docs, workdir, vocabulary, end_id=2)
    rows = tokenfiles.read_token_files(files).orderBy("doc_id").collect()
    want = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in texts]
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    assert [bytes(r.ids) for r in rows] == [w.tobytes() for w in want]
    assert [r.start for r in rows] == (np.cumsum([len(w) for w in want]) - [len(w) for w in want]).tolist()
    some = tokenfiles.read_token_files(files, wanted=[7, 400, 99999]).collect()
    assert {r.doc_id: bytes(r.ids) for r in some} == {i: want[i].tobytes() for i in (7, 400)}


def test_token_files_are_plain_zstandard_and_notice_damage(spark, workdir, vocabulary):
    docs = spark.createDataFrame([(3, "one two"), (None, None), (3, "one two")], "doc_id long, text string").coalesce(1)
    name = tokenfiles.write_token_files(docs, workdir, vocabulary, end_id=2).first()["file"]
    path = name.removeprefix("file://")
    assert [r[0] for r in tokenfiles.read_file(name)] == [None, 3, 3]
    with open(path, "rb") as f:
        data = f.read()
    with zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True) as whole:
        assert np.frombuffer(whole.read(4), "<u4").tolist() == [2]
    with open(path + ".damaged", "wb") as f:
        f.write(data[:-11] + bytes([data[-11] ^ 1]) + data[-10:])  # deliberately changed checksum
    with pytest.raises(ValueError, match="damaged"):
        list(tokenfiles.read_file(name + ".damaged"))


def test_no_documents_no_files(spark, workdir, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokenfiles.read_token_files(tokenfiles.write_token_files(docs, workdir, vocabulary, 2)).count() == 0
