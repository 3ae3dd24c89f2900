import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tasador.llm.packing import best_fit, pack_documents
from tasador.llm.token_ids import Encoder
from tasador.llm.token_store import read_tokens, token_index, write_tokens


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts():
    random.seed(4)
    bits = ["the", "It's", "don't", "été", "Ünïcödé", "é", "123", "4.5", "<|endoftext|>", "😀", "\n", "\n\n", "\t", "\r\n", "  ", "   ",
            " ", " ", "ΑΣ", "\x1c", "\x85", "...", "'s", "-", ".", ",", "word,", "word", "é!", "A:", "ñ?!"]
    out = [None, "", " ", "  ", "\n", "\n\n", " x", "  x", "x ", "x  ", "x \n", "\n \n", "x\n\n\ny", "a \n b"]
    out += ["".join(random.choice(bits) + random.choice(["", " ", " "]) for _ in range(random.randint(1, 40))) for _ in range(600)]
    return out + ["word " * 40000, " ".join(str(i) for i in range(3000))]


def plain_ids(name):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts()]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name):
    ids, offsets = Encoder(vocabulary(name)).encode(pa.array(texts()).slice(0), 2)
    want = plain_ids(name)
    for i, w in enumerate(want):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == w, texts()[i]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_store_gives_back_ids_and_places(spark, tmp_path):
    name = "word_bpe_49k.json"
    rows = [(1000 - i, t, "x", 1) for i, t in enumerate(texts())]
    path = str(tmp_path / "tokens")
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string, ids string, part int"), path, vocabulary(name), 2)
    want, start = [], 0
    for (doc_id, *_), ids in sorted(zip(rows, plain_ids(name))):
        want.append((doc_id, start, len(ids), crc(ids)))
        start += len(ids)
    assert [tuple(r) for r in token_index(spark, path).orderBy("doc_id").collect()] == want
    one = read_tokens(spark, path).where("doc_id = 994")
    assert one.first()["ids"] == plain_ids(name)[6]
    assert "EqualTo(doc_id,994)" in one._jdf.queryExecution().toString()


def test_every_token_is_packed_once(spark):
    name, capacity = "byte_bpe_50k.json", 64
    rows = [(i, t) for i, t in enumerate(texts())] + [(None, "no id"), (3, "repeated id")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    packed = pack_documents(df, vocabulary(name), 2, capacity).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        documents[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, ids in enumerate(plain_ids(name)):
        if i != 3:
            pieces = sorted(documents[i], key=lambda r: r["piece"])
            assert [p["piece"] for p in pieces] == list(range(-(-len(ids) // capacity)))
            assert sum(p["length"] for p in pieces) == len(ids)
            assert all(p["length"] == capacity for p in pieces[1:])
            assert all(crc(ids[p["start"] : p["start"] + p["length"]]) == p["ids_crc32"] for p in pieces)
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= 1.02 * sum(r["length"] for r in packed) / capacity + 1


def test_best_fit_is_as_tight_as_placing_one_by_one():
    random.seed(1)
    counts = {n: random.randint(0, 50) for n in range(1, 101)}
    free = []
    for n in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        fits = [g for g in free if g >= n]
        if fits:
            free.remove(min(fits))
            free.append(min(fits) - n)
        else:
            free.append(100 - n)
    plan = best_fit({n: c for n, c in counts.items() if c}, 100)
    by_length = defaultdict(list)
    for length, rank, first, _ in sorted(map(tuple, plan)):
        by_length[length].append((rank, first))
    last = 0
    for length, runs in by_length.items():
        for (rank, first), (end, _) in zip(runs, [*runs[1:], (counts[length], 0)]):
            last = max(last, first + end - rank)
    assert last <= len(free) + 1


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(none, vocabulary("byte_bpe_50k.json"), 2).count() == 0
    write_tokens(none, str(tmp_path / "none"), vocabulary("word_bpe_49k.json"), 2)
    assert token_index(spark, str(tmp_path / "none")).count() == 0
