"""Token ids of many texts with the tokenizers library.

Byte-pair vocabularies treat the words of a text one by one, and most words
recur. So a text is cut at blanks, every distinct piece is encoded once per
worker process, and the ids are put together with array operations. The ids
are those of the whole text: where white space could be split differently, the
whole text goes through the tokenizer.
"""

from __future__ import annotations

import os
import re
import sys
import types
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from tokenizers import Tokenizer

from tasador.llm import text_arrays as ta

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Pieces remembered per worker process, about 200 bytes each; when there are more, those last used stay.
REMEMBERED = 800_000
MARKS = (".", ",", "!", "?", ";", ":")
#: White space that a byte-level vocabulary joins into longer tokens than single pieces show.
LONG_SPACE = re.compile(r"\s\s(?:\s|\Z)")


def _process_store() -> dict:
    """A dictionary that outlives a task: functions shipped by value get new globals with each task, ``sys.modules`` stays."""
    return sys.modules.setdefault("tasador_worker_store", types.ModuleType("tasador_worker_store")).__dict__


class Encoder:
    """Encodes string columns; special tokens' names in a text are ordinary text."""

    def __init__(self, path: str):
        store = _process_store()
        if path not in store:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs as many tasks as there are cores
            tokenizer = Tokenizer.from_file(path)
            tokenizer.encode_special_tokens = True
            # A vocabulary without normaliser keeps white space, and a blank belongs to the word after it.
            store[path] = tokenizer, tokenizer.normalizer is None, {}
        self.tokenizer, self.keeps_space, self.known = store[path]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes()
                for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _lookup(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that follow a blank."""
        known = self.known
        if len(known) > REMEMBERED:
            used = {p: known[p] for p in pieces if p in known}
            known.clear()
            known.update(used)
        found = list(map(known.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if not missing:
            return found
        # A mark after a Latin letter is always a token of its own, so "word," needs no encoding beside "word".
        plain, marked = [], []
        for i in missing:
            p = pieces[i]
            (marked if p.endswith(MARKS) and p[-2:-1].isalpha() and p[-2] < "\u0250" else plain).append(p)
        new = list({*plain, *(p[:-1] for p in marked if p[:-1] not in known)})
        for i in range(0, len(new), 20_000):
            part = new[i : i + 20_000]
            known.update(zip(part, self._ids([" " + p if self.keeps_space and p[:1] != "\n" else p for p in part])))
        marks = dict(zip(MARKS, self._ids(list(MARKS))))
        known.update({p: known[p[:-1]] + marks[p[-1]] for p in marked})
        for i in missing:
            found[i] = known[pieces[i]]
        return found

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, with ``end_id`` after each text, and the offset of each text in them; a null text is empty."""
        texts = texts.fill_null("")
        whole = [i for i, t in enumerate(texts.to_pylist()) if LONG_SPACE.search(t)] if self.keeps_space else []
        if whole:
            mask = np.zeros(len(texts), bool)
            mask[whole] = True
            cut = pc.if_else(pa.array(mask), "", texts)
        else:
            cut = texts
        cut = pc.replace_substring(cut, "\n", " \n" if self.keeps_space else " ")
        lists = pc.split_pattern(cut, " ")
        first = np.asarray(lists.offsets)[: len(texts) + 1].astype(np.int64)
        coded = lists.values.dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        pieces = coded.dictionary.to_pylist()
        ids = self._lookup(pieces)
        if self.keeps_space:  # a text's first piece follows no blank
            codes[first[:-1]] = len(ids) + np.arange(len(texts))
            ids += self._ids(lists.values.take(pa.array(first[:-1])).to_pylist())
        if whole:
            codes[first[:-1][whole]] = len(ids) + np.arange(len(whole))
            ids += self._ids([texts[i].as_py() for i in whole])
        ids.append(np.uint32(end_id).tobytes())
        codes = np.insert(codes, first[1:], len(ids) - 1)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begins = np.cumsum(sizes) - sizes
        counts = sizes[codes]
        offsets = np.concatenate([[0], np.cumsum(counts)])[first + np.arange(len(first))]
        return np.frombuffer(b"".join(ids), np.uint32)[ta.spread(begins[codes], counts)], offsets


def checksums(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Unsigned crc32 of each span of ids as little-endian 32-bit integers."""
    raw = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
    return pa.array([zlib.crc32(raw[4 * s : 4 * e]) for s, e in zip(starts.tolist(), ends.tolist())], pa.int64())
