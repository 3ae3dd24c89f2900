import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tasador.llm import jobs
from tasador.llm.piece_encoding import Vocabulary, decode_ids, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def known():
    return Vocabulary(MODEL)


def texts():
    random.seed(5)
    bits = ["the", "It's", "été", "Ünïcödé", "123", "4.5", "<s>", "</s>", "<0x0A>", "😀", "梦", "\n", "\t", "\r\n", "\x00", "▁", "▁▁", "  ", "     ",
            " ", "\xa0", "word,", "word).", "aaaa", "é!", "ﬁ", " ", "é", "̈", "\U0010ffff"]
    out = [None, "", " ", "  ", "▁", "\n", " x", "  x", "x ", "x   ", "a" * 5000, "ab" * 3000, " " * 3000]
    return out + ["".join(random.choice(bits) + random.choice(["", " "]) for _ in range(random.randint(1, 40))) for _ in range(500)]


def test_ids_equal_those_of_the_library(known, library):
    ids, offsets = known.encode(pa.array(texts()), end=True)
    for i, text in enumerate(texts()):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == library.encode(text or "") + [2], text


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=5))
def test_any_text(known, library, some):
    ids, offsets = known.encode(pa.array(some), end=False)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == library.encode(some)


def test_a_difference_from_the_library_stops_the_job():
    changed = Vocabulary(MODEL)
    del changed.scores["▁the"]
    with pytest.raises(ValueError, match="differently"):
        changed.encode(pa.array(["the thing"]), end=False)


def test_texts_come_back(spark, library):
    rows = [(i // 2 if i else None, t, "clash") for i, t in enumerate(texts())]
    encoded = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"), MODEL, end=False)
    got = decode_ids(encoded, MODEL).collect()
    key = lambda r: (r[0] is not None, *r)
    assert sorted([(r["doc_id"], r["text"]) for r in got], key=key) == sorted(
        [(d, library.decode(library.encode(t or ""))) for d, t, _ in rows], key=key)
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0


def test_job_digests_ids_and_decoded_texts(spark, library, tmp_path):
    rows = list(enumerate(texts()))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for doc_id, text in rows:
        ids = library.encode(text or "") + [2]
        want.append((doc_id, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids))))
    assert sorted(tuple(r) for r in jobs.encoded_pieces(spark, str(tmp_path)).collect()) == want
