"""A hidden Markov language model over words.

Latent states take on languages, registers and kinds of junk; each emits every
word of the training texts with its own frequency. One share is kept for words
never seen, so the probabilities of all texts add up to one.

Texts are turned into word ranks once, in blocks. Emission rows of the ``HEAD``
most frequent words go to every task. Those of the rest, however many, stay
distributed: in each Baum-Welch pass, every block sends its expected counts of
rarer words to where the word is summed up, and gets the sums back. They are
rounded to a fine grid, on which most are zero or whole, so they store small.
What a pass stored goes once the next one is stored. Scoring runs the scaled
forward recursion over each whole text.
"""

from __future__ import annotations

import math
import sys
from contextlib import contextmanager
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm import text_arrays as ta
from tasador.session import dealt_out, land, scratch_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words whose emission probabilities are known in every task; those of all others are sent where they are needed.
HEAD = 1 << 15
STATES = 8
#: Baum-Welch ends when a pass raises the log-likelihood by less than this share of it.
TOLERANCE = 1e-3
#: In training, long texts are taken in stretches of so many words.
STRETCH, AT_ONCE = 128, 4096
#: Occurrences of the overall word frequencies that are added to each state's own.
PRIOR = 200.0
#: Occurrences of each word that are spread over the states by size, so that a word seen once is not tied to one state.
SPREAD = 1.0
#: Expected counts of rarer words that are summed up in one task, about.
GROUP = 1 << 21
#: Expected counts of rarer words are rounded to this part of an occurrence; a word's still add up to its occurrences.
GRID = 1 / 256
#: Has Spark remove the shuffle files of a query once it is done.
TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Blocks that one task of a Baum-Welch pass takes, about. A block is large, so tasks must not hold more of them as the input grows.
TOGETHER = 6
#: Rows of the stored tables are blocks too: a reader takes in as many at once as lie in one row group.
FEW_ROWS = {"parquet.block.row.count.limit": 8}
#: Identifies the end of a text among the word hashes.
END = 1


class Vocabulary(NamedTuple):
    """Word hashes in ascending order with their ranks by frequency; ``slots`` finds where a hash would be."""

    words: np.ndarray
    ranks: np.ndarray
    slots: np.ndarray
    counts: np.ndarray  # by rank
    n_tokens: int
    n_words: int

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Ranks, or the size of the head for words outside it."""
        slot = (hashes >> np.uint64(44)).astype(np.int64)
        at, end = self.slots[slot], self.slots[slot + 1]
        out = np.full(len(hashes), len(self.counts), np.int32)
        open_ = np.flatnonzero(at < end)
        at = at[open_]
        while len(open_):
            hit = self.words[at] == hashes[open_]
            out[open_[hit]] = self.ranks[at[hit]]
            more = ~hit & (at + 1 < end[open_])
            open_, at = open_[more], at[more] + 1
        return out


class Model(NamedTuple):
    start: np.ndarray
    moves: np.ndarray
    #: One row per frequent word, one column per state; the last row is that of words never seen.
    emits: np.ndarray
    #: What the weights of a rarer word are divided by, per state.
    norm: np.ndarray = np.ones(1)
    #: The states' overall shares and the number of training tokens, from which a rarer word's counts become weights.
    shares: np.ndarray = np.full(STATES, 1 / STATES)
    n_tokens: int = 1


class Stored:
    """A table in a folder of its own, made here and removable when nothing reads it any more."""

    def __init__(self, rows: DataFrame, name: str, options: dict[str, int] | None = None):
        self._spark = rows.sparkSession
        self._path = scratch_path(self._spark, name)
        with _tidy_shuffles(self._spark):
            self.rows = land(rows, self._path, options=options)

    def remove(self) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def _tidy_shuffles(spark: SparkSession):
    """Queries that write a table in here leave no shuffle files: only the table is read later."""
    before = spark.conf.get(TIDY, "false")
    spark.conf.set(TIDY, "true")
    try:
        yield
    finally:
        spark.conf.set(TIDY, before)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each followed by ``END``, and each text's offset in them."""
    words = ta.find_words(texts)
    hashes = np.insert(ta.word_hashes(words, fold_case=True), words.first[1:], np.uint64(END))
    return hashes, words.first + np.arange(len(words.first))


def _count(batches):
    for batch in batches:
        for part in ta.slices(batch, limit=4 * ta.BLOCK):
            words, n = np.unique(_tokens(part.column("text"))[0], return_counts=True)
            yield pa.record_batch({"word": ta.signed(words), "n": pa.array(n)})


def word_counts(texts: DataFrame) -> Stored:
    """(word, n) of every distinct word hash in a column of texts."""
    counts = texts.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return Stored(counts, "word-counts")


def vocabulary(counts: DataFrame) -> Vocabulary:
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = counts.orderBy(F.desc("n"), "word").limit(HEAD).toArrow()
    words, n = head["word"].to_numpy().view(np.uint64), head["n"].to_numpy()
    rank = np.lexsort((words, -n))
    words, n = words[rank], n[rank]
    order = np.argsort(words)
    slots = np.searchsorted(words[order], np.arange(1 << 20, dtype=np.uint64) << np.uint64(44))
    return Vocabulary(words[order], order.astype(np.int32), np.append(slots, len(words)), n, n_tokens, n_words)


def _rank_words(shared):
    """Blocks of texts: a word is its rank, or ``HEAD`` + 1 and its place among the block's different rarer ``words``."""

    def run(batches):
        known, block = Vocabulary(*shared.value), TaskContext.get().partitionId() << 20
        for batch in batches:
            for part in ta.slices(batch):
                hashes, offsets = _tokens(part.column("text"))
                ranks = known.lookup(hashes)
                rare = np.flatnonzero(ranks == len(known.counts))
                words, place = np.unique(hashes[rare], return_inverse=True)
                ranks[rare] = HEAD + 1 + place
                yield pa.record_batch({
                    "block": pa.array([block]), "doc_ids": _row(part.column("doc_id")), "held_out": _row(part.column("held_out")),
                    "offsets": _row(pa.array(offsets)), "ranks": _row(pa.array(ranks)), "words": _row(ta.signed(words))})
                block += 1

    return run


def _row(values: pa.Array) -> pa.Array:
    """An array column of one row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _blocks(batches):
    """Of each block: its record, ranks, offsets of the texts and the expected counts of its rarer words, None before the first pass."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {c: batch.column(c)[i] for c in batch.schema.names}
            ranks, offsets = (row[c].values.to_numpy() for c in ("ranks", "offsets"))
            sums = None
            if "sent" in row:
                # Groups and words are both in order of the hash.
                sent = {x["part"].as_py(): _unpack(x["counts"].as_py()) for x in row["sent"].values} if row["sent"].is_valid else {}
                sums = np.concatenate([np.zeros((0, STATES), np.float32), *(sent[part] for part in sorted(sent))])
            yield row, ranks, offsets, sums


def _emissions(model: Model, sums: np.ndarray | None, n_words: int) -> np.ndarray:
    """Emission rows by rank in a block; a word without expected counts was never seen."""
    if sums is None:  # Before the first pass, rarer words tell nothing of the state.
        return np.concatenate([model.emits, np.ones((n_words, STATES))])
    rare = np.where(sums.any(1)[:, None], _weights(sums, model.shares, model.n_tokens) / model.norm, model.emits[-1])
    return np.concatenate([model.emits, rare])


def _weights(counts: np.ndarray, shares: np.ndarray, n_tokens: int) -> np.ndarray:
    """Emission weights from expected counts (one row per word), drawn towards the states' overall ``shares``."""
    n = counts.sum(1, keepdims=True)
    return n / (n + SPREAD) * (counts + SPREAD * shares) + PRIOR * n / n_tokens


def first_states(classes: np.ndarray, offsets: np.ndarray, overall: np.ndarray) -> np.ndarray:
    """A state for each text, by which of as many random directions its words lean to most; similar texts share one."""
    lean = np.random.default_rng(1).normal(size=(len(overall), STATES))
    lean -= overall @ lean
    return np.add.reduceat(lean[classes], offsets[:-1]).argmax(1)


def _begin(overall: np.ndarray):
    """Word counts of one task by the first state of their text: a row of state sums per frequent word."""

    def run(batches):
        seen = np.zeros(len(overall) * STATES)
        for row, ranks, offsets, _ in _blocks(batches):
            classes = np.minimum(ranks, HEAD).astype(np.int64)
            states = first_states(classes, offsets, overall)
            states[row["held_out"].values.to_numpy(zero_copy_only=False)] = -1
            states = np.repeat(states, np.diff(offsets))
            seen += np.bincount((classes * STATES + states)[states >= 0], minlength=len(seen))
        sums = seen.reshape(-1, STATES)
        yield pa.record_batch({"cell": pa.array(np.arange(len(sums))), **{f"s{k}": pa.array(np.ascontiguousarray(sums[:, k])) for k in range(STATES)}})

    return run


def _expect(shared, parts: int):
    """Baum-Welch expectations of one task, in ``parts`` groups.

    Those of rarer words go by hash, with the block that waits for their sums. Those of frequent words, transitions and starts are summed up in
    the task, with the log-likelihood, and cut into as many pieces.
    """

    def run(batches):
        model = Model(*shared.value)
        moves, start = model.moves.astype(np.float32), model.start.astype(np.float32)
        head = np.zeros((HEAD, STATES))
        moved, began, likelihood = np.zeros((STATES, STATES)), np.zeros(STATES), np.zeros(STATES)
        for row, classes, offsets, sums in _blocks(batches):
            words = row["words"].values.to_numpy().view(np.uint64)
            rows = _emissions(model, sums, len(words))
            pad = len(rows)
            emits = np.concatenate([rows, np.ones((1, STATES))]).astype(np.float32)
            seen = np.zeros((STATES, pad + 1))
            learned = ~row["held_out"].values.to_numpy(zero_copy_only=False)
            firsts, lasts = offsets[:-1][learned], offsets[1:][learned]
            counts = -(-(lasts - firsts) // STRETCH)
            begins = np.repeat(firsts, counts) + ta.spread(np.zeros(len(firsts), np.int64), counts) * STRETCH
            ends = np.minimum(begins + STRETCH, np.repeat(lasts, counts))
            classes = np.append(classes, pad)
            for i in range(0, len(begins), AT_ONCE):
                at = begins[i : i + AT_ONCE] + np.arange(STRETCH)[:, None]
                seq = classes[np.where(at < ends[i : i + AT_ONCE], at, len(classes) - 1)]
                ahead = np.empty((*seq.shape, STATES), np.float32)
                scale = np.empty(seq.shape, np.float32)
                state = np.broadcast_to(start, (seq.shape[1], STATES))
                for t in range(STRETCH):
                    state = (state if t == 0 else state @ moves) * emits[seq[t]]
                    scale[t] = state.sum(1)
                    state = ahead[t] = state / scale[t][:, None]
                likelihood[0] += np.log(scale[seq != pad], dtype=np.float64).sum()
                back = np.ones((seq.shape[1], STATES), np.float32)
                for t in range(STRETCH - 1, 0, -1):
                    after = back * emits[seq[t]] / scale[t][:, None]
                    moved += ahead[t - 1].T @ (after * (seq[t] != pad)[:, None])
                    ahead[t] *= back
                    back = after @ moves.T
                ahead[0] *= back
                began += ahead[0].sum(0)
                for k in range(STATES):
                    seen[k] += np.bincount(seq.ravel(), ahead[..., k].ravel(), pad + 1)
            head += seen[:, :HEAD].T
            n = np.bincount(classes[:-1][np.repeat(learned, np.diff(offsets))], minlength=pad)[HEAD + 1 : pad]
            rare = _on_grid(seen[:, HEAD + 1 : pad].T, n)
            cuts = np.searchsorted(_part(words, parts), np.arange(parts + 1))
            for part in np.flatnonzero(np.diff(cuts)):
                a, b = cuts[part], cuts[part + 1]
                yield _sent(part, row["block"].as_py(), words[a:b], rare[a:b], np.zeros(0))
        cells = np.concatenate([head, moved * model.moves, began[None], likelihood[None]])
        for part, piece in enumerate(np.array_split(cells, parts)):
            yield _sent(part, -1, np.zeros(0, np.uint64), np.zeros((0, STATES)), piece)

    return run


def _on_grid(counts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Rounded ``counts`` whose rows add up to ``n``; the largest of a row takes the difference."""
    counts = np.rint(counts / GRID) * GRID
    counts[np.arange(len(n)), counts.argmax(1)] += n - counts.sum(1)
    return counts


_SENT = "part int, block long, words array<long>, counts binary, cells array<double>"


def _part(words: np.ndarray, parts: int) -> np.ndarray:
    return ((words >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _pack(counts: np.ndarray) -> bytes:
    """Compressed counts, state by state, after their size in bytes."""
    raw = np.ascontiguousarray(counts.T, "<f4").tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    raw = pa.decompress(data[8:], size, "zstd", asbytes=True) if size else b""
    return np.frombuffer(raw, "<f4").reshape(STATES, size // (4 * STATES)).T


def _sent(part: int, block: int, words: np.ndarray, counts: np.ndarray, cells: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int64()), "words": _row(ta.signed(words)),
                            "counts": pa.array([_pack(counts)], pa.binary()), "cells": _row(pa.array(cells.ravel()))})


def _combine(shares: np.ndarray, n_tokens: int):
    """Sums up one group: the sums for each block that sent counts, and a row for the model with the total weights."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        words, cells = (table[c].combine_chunks() for c in ("words", "cells"))
        found, place = np.unique(words.flatten().to_numpy(), return_inverse=True)
        counts = np.concatenate([_unpack(x) for x in table["counts"].to_pylist()])
        sums = np.stack([np.bincount(place, counts[:, k], len(found)) for k in range(STATES)], 1)
        part, ends = table["part"][0].as_py(), np.cumsum(np.diff(np.asarray(words.offsets)))
        none = np.zeros(0, np.uint64)
        out = [_sent(part, block, none, sums[place[a:b]], np.zeros(0))
               for block, a, b in zip(table["block"].to_pylist(), np.append(0, ends), ends) if block >= 0]
        total = sum(x.values.to_numpy() for x in cells if len(x))
        return pa.Table.from_batches([*out, _sent(part, -1, none, np.zeros((0, STATES)), np.append(total, _weights(sums, shares, n_tokens).sum(0)))])

    return run


def _with_counts(blocks: DataFrame, stored: Stored | None) -> DataFrame:
    if stored is None:
        return blocks
    tasks = max(1, math.ceil(blocks.count() / TOGETHER))
    sent = stored.rows.where("block >= 0").select("block", "part", "counts").repartition(tasks, "block").groupBy("block").agg(
        F.collect_list(F.struct("part", "counts")).alias("sent"))
    return blocks.repartition(tasks, "block").join(dealt_out(sent), "block", "left")


def first_guess(blocks: DataFrame, overall: np.ndarray) -> Model:
    """States that start from groups of similar texts."""
    sums = blocks.mapInArrow(_begin(overall), "cell long, " + ", ".join(f"s{k} double" for k in range(STATES)))
    sums = sums.groupBy("cell").agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(STATES)]).toArrow().sort_by("cell")
    seen = np.stack([sums[f"s{k}"].to_numpy() for k in range(STATES)], 1) if len(sums) else np.zeros((HEAD + 1, STATES))
    emits = seen + PRIOR * overall[:, None]
    moves = np.full((STATES, STATES), 0.02 / (STATES - 1))
    np.fill_diagonal(moves, 0.98)
    norm = emits.sum(0)
    return Model(np.full(STATES, 1 / STATES), moves, emits / norm, norm)


def train(blocks: DataFrame, known: Vocabulary) -> tuple[Model, Stored]:
    """Baum-Welch over every text of ``blocks`` that is not held out: the model, and the expected counts of each block's rarer words."""
    spark = blocks.sparkSession
    n_tokens = max(1, known.n_tokens)
    overall = np.zeros(HEAD + 1)
    overall[: len(known.counts)] = known.counts
    overall[-1] = known.n_tokens - known.counts.sum() + 1
    overall /= overall.sum()
    model, stored = first_guess(blocks, overall), None
    parts = 8 + int(known.n_tokens - known.counts.sum()) // GROUP
    before = 0.0
    for done in count():
        shares = model.norm / model.norm.sum()
        counts = _with_counts(blocks, stored).mapInArrow(_expect(spark.sparkContext.broadcast(tuple(model)), parts), _SENT)
        last, stored = stored, Stored(counts.groupBy("part").applyInArrow(_combine(shares, n_tokens), _SENT), "expected-counts")
        if last:
            last.remove()
        pieces = [np.array(r["cells"]).reshape(-1, STATES) for r in stored.rows.where("block < 0").orderBy("part").select("cells").collect()]
        if not pieces:
            break
        head, moves, (start, (likelihood, *_)) = np.split(np.concatenate([x[:-1] for x in pieces]), [HEAD, HEAD + STATES])
        emits = np.concatenate([_weights(head, shares, n_tokens), (shares + PRIOR / n_tokens)[None]])
        norm = emits.sum(0) + sum(x[-1] for x in pieces)
        moves, start = moves + 1 / STATES, start + 1
        model = Model(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / norm, norm, shares, n_tokens)
        # The first pass leaves rarer words out, so its likelihood compares with no other.
        if done > 1 and not likelihood - before > TOLERANCE * abs(before):
            break
        before = likelihood
    return model, stored


def forward(model: Model, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """log10 of each sequence's probability, all sequences side by side; none may be empty."""
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    begins, alive = offsets[:-1][order], np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
    state = np.tile(model.start, (len(sizes), 1))
    out = np.zeros(len(sizes))
    for t, n in enumerate(alive):
        state = (state[:n] if t == 0 else state[:n] @ model.moves) * model.emits[classes[begins[:n] + t]]
        total = state.sum(1)
        state /= total[:, None]
        out[:n] += np.log10(total)
    result = np.empty(len(sizes))
    result[order] = out
    return result


def _score(shared):
    def run(batches):
        known, model = (kind(*values) for kind, values in zip((Vocabulary, Model), shared.value))
        for row, ranks, offsets, sums in _blocks(batches):
            emits = _emissions(model, sums, len(row["words"].values))
            # Occurrences in training, by rank in the block.
            seen = np.zeros(len(emits))
            seen[: len(known.counts)] = known.counts
            seen[HEAD + 1 :] = np.rint(sums.sum(1, dtype=np.float64))
            total = lambda x: np.add.reduceat(x[ranks], offsets[:-1], dtype=np.float64)
            n = np.diff(offsets)
            yield pa.record_batch({
                "doc_id": row["doc_ids"].values, "held_out": row["held_out"].values,
                "n_tokens": pa.array(n), "n_known": pa.array(total(seen > 0).astype(np.int64)),
                "train_tokens": pa.array(np.full(len(n), known.n_tokens)),
                "base_score": pa.array(total(np.log10(seen + 1)) - n * math.log10(known.n_tokens + known.n_words + 1)),
                "score": pa.array(forward(model._replace(emits=emits), ranks, offsets)),
            })

    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, held_out): tokens, and log10 probabilities by word frequency and by the model.

    Learns from the rows that are not ``held_out``. Words are folded to lower
    case from A to Z; the end of a text is a token, the only one of a null or
    empty text. Returns doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (add-one word frequencies) and score.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    counts = word_counts(docs.where("not held_out"))
    known = vocabulary(counts.rows)
    counts.remove()
    blocks = Stored(docs.mapInArrow(_rank_words(spark.sparkContext.broadcast(tuple(known))), "block long, doc_ids array<long>, "
                                    "held_out array<boolean>, offsets array<long>, ranks array<int>, words array<long>"), "word-ranks", FEW_ROWS)
    model, stored = train(blocks.rows, known)
    scored = Stored(_with_counts(blocks.rows, stored).mapInArrow(
        _score(spark.sparkContext.broadcast((tuple(known), tuple(model)))),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"), "text-scores")
    blocks.remove()
    stored.remove()
    return scored.rows
