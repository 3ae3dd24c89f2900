"""SentencePiece ids of texts for vocabularies of the merge type, and texts from ids.

A text starts as single characters. Every pair of neighbours that is a piece
of the vocabulary stands on an agenda; the pair with the best score is joined
first, the leftmost among equals, and its new neighbours go on the agenda.
Characters left over that are no piece become bytes.

No piece reaches from a word into the space after it, so a text is cut there,
and every distinct segment is encoded once per worker process. Each Arrow
batch has its new segments checked against the sentencepiece library, which
also normalises the texts and decodes ids.
"""

from __future__ import annotations

import sys
from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tasador.llm import text_arrays as ta
from tasador.llm.token_ids import _process_store

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Segments remembered per worker process; when there are more, those last used stay.
REMEMBERED = 500_000
#: Ids decoded at once, about.
AT_ONCE = 1 << 20
#: The mark for a space.
SPACE = "▁"


class Vocabulary:
    """The pieces of one model file and what the process has encoded with them."""

    def __init__(self, path: str):
        library = self.library = SentencePieceProcessor(model_file=path)
        special = lambda i: library.is_control(i) or library.is_unknown(i) or library.is_byte(i)
        self.ids = {library.id_to_piece(i): i for i in range(library.vocab_size()) if not special(i)}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        in_bytes = library.is_byte(library.piece_to_id("<0x00>"))
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)] if in_bytes else None
        #: Characters that stand side by side in some piece; between others nothing is ever joined.
        self.neighbours = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.cut_at_spaces = not any(pair[1] == SPACE != pair[0] for pair in self.neighbours)
        #: Marks that normalisation puts before a text.
        self.lead = len(library.normalize("a")) - 1
        self.known: dict[str, bytes] = {}

    def merge(self, segment: str) -> list[str]:
        """The pieces of a segment by the agenda of neighbouring pairs; a character may be left that is no piece."""
        symbols, score = list(segment), self.scores.get
        agenda = [(-s, i, i + 1, 2) for i in range(len(symbols) - 1) if (s := score(segment[i : i + 2])) is not None]
        heapify(agenda)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))

        def propose(left: int, right: int) -> None:
            pair = symbols[left] + symbols[right]
            if (s := score(pair)) is not None:
                heappush(agenda, (-s, left, right, len(pair)))

        while agenda:
            _, left, right, size = heappop(agenda)
            a, b = symbols[left], symbols[right]
            if not a or not b or len(a) + len(b) != size:
                continue  # One of the two has been joined with another neighbour since.
            symbols[left], symbols[right] = a + b, ""
            following = after[left] = after[right]
            if following < len(symbols):
                before[following] = left
                propose(left, following)
            if before[left] >= 0:
                propose(before[left], left)
        return [s for s in symbols if s]

    def _encode(self, segment: str) -> list[int]:
        out = []
        for piece in self.merge(segment):
            if piece in self.ids:
                out.append(self.ids[piece])
            elif self.bytes:
                out.extend(self.bytes[b] for b in piece.encode())
            elif not out or out[-1] != self.library.unk_id():  # A run of unknown characters is one token.
                out.append(self.library.unk_id())
        return out

    def _learn(self, segments: list[str]) -> None:
        """Encodes new segments and compares them with the library's ids."""
        found = [self._encode(s) for s in segments]
        # The library adds the leading mark itself, and gives nothing for an empty text.
        for segment, ids, expected in zip(segments, found, self.library.encode([s[self.lead :] for s in segments], num_threads=1)):
            if ids != expected and len(segment) > self.lead:
                raise ValueError(f"the sentencepiece library encodes {segment[:100]!r} differently")
        self.known.update(zip(segments, [array("i", ids).tobytes() for ids in found]))

    def lookup(self, segments: list[str]) -> list[bytes]:
        """Ids of segments, as the bytes of 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known = {s: self.known[s] for s in segments if s in self.known}
        new = [s for s in segments if s not in self.known]
        # A last character that no piece joins to the one before is encoded apart: few "word," are new where "word" is known.
        parts = {s: (s[:-1], s[-1]) for s in new if len(s) > 2 and s[-2:] not in self.neighbours and self.bytes}
        whole = {*(s for s in new if s not in parts), *(head for head, _ in parts.values())}
        self._learn([s for s in whole if s not in self.known])
        for s, (head, last) in parts.items():
            self.known[s] = self.known[head] + array("i", self._encode(last)).tobytes()
        return [self.known[s] for s in segments]

    def encode(self, texts: pa.Array, end: bool) -> tuple[np.ndarray, np.ndarray]:
        """All ids and the offset of each text in them; a null text is empty."""
        texts = pa.array(self.library.normalize(texts.fill_null("").to_pylist()), pa.string())
        data, first = ta.text_bytes(texts)
        space = np.zeros(len(data) + 3, bool)
        if self.cut_at_spaces and len(data):
            a, b, c = SPACE.encode()
            space[3:-2] = (data[:-2] == a) & (data[1:-1] == b) & (data[2:] == c)
        begins = np.flatnonzero(space[3:] & ~space[:-3])
        begins = np.union1d(begins, first[:-1][np.diff(first) > 0])
        edges = pa.array(np.append(begins, len(data)).astype(np.int32))
        coded = pa.StringArray.from_buffers(len(begins), edges.buffers()[1], pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
        ids = self.lookup(coded.dictionary.to_pylist())
        ids.append(np.int32(self.library.eos_id()).tobytes() if end else b"")
        ends = np.searchsorted(begins, first)
        codes = np.insert(coded.indices.to_numpy().astype(np.int64), ends[1:], len(ids) - 1)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, counts = np.cumsum(sizes) - sizes, sizes[codes]
        offsets = np.concatenate([[0], np.cumsum(counts)])[ends + np.arange(len(ends))]
        return np.frombuffer(b"".join(ids), np.int32)[ta.spread(starts[codes], counts)], offsets


def vocabulary(path: str) -> Vocabulary:
    """The model of a file, loaded once per process."""
    store = _process_store()
    if path not in store:
        store[path] = Vocabulary(path)
    return store[path]


def encode_texts(docs: DataFrame, model: str, end: bool = True) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and ``ids`` by a SentencePiece model file, with the end id after them if ``end``.

    The ids are those of the library's own encoding. A null text is empty and
    has no ids but the end. Rows that repeat a doc_id are encoded each; other
    columns are ignored.
    """
    def run(batches):
        known = vocabulary(model)
        for batch in batches:
            for rows in ta.slices(batch):
                ids, offsets = known.encode(rows.column("text"), end)
                yield pa.record_batch({"doc_id": rows.column("doc_id"),
                                       "ids": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` that the ids stand for; null ids give an empty text."""
    def run(batches):
        library = vocabulary(model).library
        for batch in batches:
            lists = batch.column("ids")
            ids, offsets = lists.values.to_numpy(zero_copy_only=False), np.asarray(lists.offsets)
            row = 0
            while row < batch.num_rows:
                end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + AT_ONCE, "right")) - 1)
                texts = [library.decode(ids[offsets[i] : offsets[i + 1]].tolist()) for i in range(row, end)]
                part = batch.slice(row, end - row)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": part.column("ids"), "text": pa.array(texts, pa.string())})
                row = end

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
