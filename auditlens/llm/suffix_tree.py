"""Score texts with a probabilistic suffix tree over bytes.

A text is read as its words, each followed by a space, and then an end mark.  The tree holds contexts of up to
`depth` preceding bytes.  A context is kept if it is frequent enough to tell its next-byte distribution, and if that
diverges from the distribution of its longest kept suffix.  Each distribution is smoothed with that of its suffix.  A
byte is scored in the state of the longest kept context that ends before it.

Frequent enough means `support` times the square root of the number of training positions.  So the tree grows with the
corpus and its distributions become more exact as well, and it has at most sqrt(positions) / support contexts of each
length.  Counts cover every training text; tasks count their own rows first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from auditlens.llm.words import NOT_SPACE, Words, find_words, joined, pieces
from auditlens.session import materialize

DEPTH = 5
#: Least occurrences of a kept context, as a multiple of the square root of all training positions.
SUPPORT = 0.05
#: Least Kullback-Leibler divergence, in nats, between a kept context and its longest kept suffix.
MIN_DIVERGENCE = 0.005
#: Weight of the suffix's distribution, in observations.
SMOOTHING = 2.0
#: Words with at least this share of all training tokens are looked up in a table that every task holds.
COMMON_SHARE = 2e-6
_LANE = 512


@dataclass
class SuffixTree:
    """The tree as an automaton: `scores[state, kind]` is the log10 probability of a byte of that kind, `follow[turns[state], kind]` the next state.

    States of the longest contexts have no longer ones to go to, and share the row of their suffix in `follow`.
    """

    depth: int
    kinds: np.ndarray
    turns: np.ndarray
    follow: np.ndarray
    scores: np.ndarray

    def score(self, words: Words) -> np.ndarray:
        """log10 probability of each text.  The text is read in many lanes; `depth` bytes before a lane give its state."""
        text, _, offsets = joined(words, begin=self.depth)
        lanes = -(-len(text) // _LANE)
        padded = np.full(self.depth + lanes * _LANE, 10, np.uint8)
        padded[self.depth:self.depth + len(text)] = text
        kinds = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(self.kinds[padded], self.depth + _LANE)[::_LANE].T)
        width, follow, scores = self.follow.shape[1], self.follow.ravel(), self.scores.ravel()
        state, out = np.zeros(lanes, np.int32), np.empty((_LANE, lanes), np.float32)
        for i, kind in enumerate(kinds):
            if i >= self.depth:
                scores.take(state * width + kind, out=out[i - self.depth], mode="clip")
            state = follow.take(self.turns.take(state, mode="clip") * width + kind, mode="clip")
        score = out.T.ravel()[:len(text)].astype(np.float64)
        for k in range(self.depth):
            score[offsets[:-1] + k] = 0
        return np.add.reduceat(score, offsets[:-1])


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate(keys), return_inverse=True)
    return keys, np.bincount(where, weights=np.concatenate(counts), minlength=len(keys)).astype(np.int64)


class _Counter:
    """Counts of integer keys, summed whenever many have gathered."""

    def __init__(self) -> None:
        self.keys, self.counts, self.size = [], [], 0

    def add(self, keys: np.ndarray) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)
        self.size += len(keys)
        if self.size > 2_000_000:
            self.sum()

    def sum(self) -> tuple[np.ndarray, np.ndarray]:
        if self.keys:
            keys, counts = _summed(self.keys, self.counts)
            self.keys, self.counts, self.size = [keys], [counts], 0
            return keys, counts
        return np.zeros(0, np.int64), np.zeros(0, np.int64)


def corpus_counts(texts: DataFrame, text: str = "text", depth: int = DEPTH) -> DataFrame:
    """`kind, key, n` over all texts: runs of depth + 1 bytes (kind 0, key: the bytes), words (1, hash), ends (2) and tokens (3)."""
    schema = to_arrow_schema(T.StructType([T.StructField("kind", T.ByteType()), T.StructField("key", T.LongType()), T.StructField("n", T.LongType())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, tokens, texts, total = _Counter(), _Counter(), 0, 0
        for batch in pieces(batches):
            words = find_words(batch.column("text"), NOT_SPACE)
            data, _, offsets = joined(words, begin=depth)
            code = np.zeros(len(data) - depth, np.int64)
            for k in range(depth + 1):
                code = code << 8 | data[k:len(data) - depth + k]
            real = np.ones(len(code), bool)
            for k in range(depth):  # the newlines before a text are no positions of it
                real[np.maximum(offsets[1:-1] + k - depth, 0)] = False
            runs.add(code[real])
            tokens.add(words.hashes().view(np.int64))
            texts, total = texts + batch.num_rows, total + len(words.starts) + batch.num_rows
        for kind, (keys, counts) in enumerate([runs.sum(), tokens.sum(), (np.zeros(1, np.int64), np.array([texts])), (np.zeros(1, np.int64), np.array([total]))]):
            for at in range(0, len(keys), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys[part]), kind, np.int8)), pa.array(keys[part]), pa.array(counts[part])], schema=schema)

    return (texts.select(F.col(text).alias("text")).mapInArrow(run, "kind tinyint, key bigint, n bigint")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")).where("n > 0"))


def fit_suffix_tree(counts: DataFrame, depth: int = DEPTH, support: float = SUPPORT, min_divergence: float = MIN_DIVERGENCE) -> SuffixTree:
    """Build the tree from `corpus_counts`.  Without training texts every byte is equally likely.

    The counts of frequent contexts reach the driver as Arrow columns, whatever the session's settings: as row objects they
    would take many times the room of the tree.
    """
    runs = counts.where("kind = 0")
    total = runs.agg(F.sum("n")).first()[0] or 0
    levels, level = [], runs.select(F.col("key").alias("run"), "n")
    for length in range(depth, -1, -1):  # each length is counted from the one above
        level = level.groupBy(F.expr(f"run & {(1 << 8 * (length + 1)) - 1}L").alias("run")).agg(F.sum("n").alias("n"))
        levels.append(level.select(F.expr(f"tinyint({length})").alias("length"), "run", "n"))
    frequent = (F.col("length") == 0) | (F.col("all") >= support * total ** 0.5)
    rows = (reduce(DataFrame.unionByName, levels).withColumn("all", F.sum("n").over(Window.partitionBy("length", F.expr("shiftright(run, 8)"))))
            .where(frequent).select("length", "run", "n").toArrow())
    lengths, runs, times = (rows[name].to_numpy() for name in ("length", "run", "n"))
    root = np.zeros(256)
    root[runs[lengths == 0]] = times[lengths == 0]
    # bytes that were never seen are of one kind, 0
    seen = root > 0
    kinds = np.where(seen, np.cumsum(seen), 0).astype(np.int32)
    example = np.append(np.argmin(seen), np.flatnonzero(seen))
    share = ((root + 0.5) / (root.sum() + 128)).astype(np.float32)
    kept, above, expected = [], np.arange(256), share
    for length in range(1, depth + 1):
        here = np.flatnonzero(lengths == length)
        here = here[np.argsort(runs[here])]
        run, n = runs[here], times[here]
        suffix = expected[np.searchsorted(above, run & (1 << 8 * length) - 1)]
        above, expected, level = run, *_diverging(run, n, suffix, min_divergence)
        kept.append(level)
    return _automaton(share[example], kept, kinds)


@dataclass
class _Level:
    """Kept contexts of one length, in order, with their occurrences, and the probability of each byte seen after them."""

    contexts: np.ndarray
    sizes: np.ndarray
    runs: np.ndarray
    shares: np.ndarray


def _diverging(runs: np.ndarray, times: np.ndarray, suffix: np.ndarray, min_divergence: float) -> tuple[np.ndarray, _Level]:
    """Which contexts to keep, and the probability of each run's last byte in the longest kept context.

    `suffix` has that probability without the first byte of the run.
    """
    contexts = runs >> 8
    first = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1])[:len(runs)])
    if not len(first):
        return suffix, _Level(contexts, times, runs, suffix)
    sizes, lasts = np.add.reduceat(times, first), np.diff(np.append(first, len(runs)))
    share = times / np.repeat(sizes, lasts)
    keep = np.add.reduceat(share * np.log(share / suffix), first) >= min_divergence
    inside = np.repeat(keep, lasts)
    smoothed = (np.float32(SMOOTHING) * suffix + times).astype(np.float32) / np.repeat(sizes + SMOOTHING, lasts).astype(np.float32)
    return np.where(inside, smoothed, suffix), _Level(contexts[first][keep], sizes[keep], runs[inside], smoothed[inside])


def _automaton(root: np.ndarray, kept: list[_Level], kinds: np.ndarray) -> SuffixTree:
    """States are the beginnings of kept contexts, so that reading one more byte always leads to a state."""
    depth, names = len(kept), [np.zeros(0, np.int64)]
    for level in reversed(kept):
        names.insert(0, np.union1d(level.contexts, names[0] >> 8))
    names = [np.zeros(1, np.int64), *names[:-1]]
    begin = np.cumsum([0, *map(len, names)])
    turning = begin[depth]
    shorter = np.zeros(begin[-1], np.int64)
    scores, follow = np.empty((begin[-1], len(root)), np.float32), np.zeros((turning, len(root)), np.int32)
    scores[0] = root
    for length, states in enumerate(names):
        here = slice(begin[length], begin[length + 1])
        for k in range(1, length if len(states) else 0):  # the longest suffix that is a state comes last
            suffix = states & (1 << 8 * k) - 1
            at = np.minimum(np.searchsorted(names[k], suffix), len(names[k]) - 1)
            shorter[here] = np.where(names[k][at] == suffix, begin[k] + at, shorter[here])
        if length:
            level = kept[length - 1]
            np.take(scores, shorter[here], axis=0, out=scores[here], mode="clip")
            weight = np.ones(len(states), np.float32)
            weight[np.searchsorted(states, level.contexts)] = np.float32(SMOOTHING) / (level.sizes + SMOOTHING).astype(np.float32)
            scores[here] *= weight[:, None]
            scores[begin[length] + np.searchsorted(states, level.runs >> 8), kinds[level.runs & 255]] = level.shares
        if length < depth:
            np.take(follow, shorter[here], axis=0, out=follow[here], mode="clip")
            longer = names[length + 1]
            follow[begin[length] + np.searchsorted(states, longer >> 8), kinds[longer & 255]] = begin[length + 1] + np.arange(len(longer))
    np.log10(scores, out=scores)
    return SuffixTree(depth, kinds, np.append(np.arange(turning), shorter[turning:]).astype(np.int32), follow, scores)


def score_texts(documents: DataFrame, tree: SuffixTree, id: str = "doc_id", text: str = "text") -> DataFrame:
    """`id, n_tokens, score` of every row: words and one end; log10 probability of the whole text.  Null is empty."""
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("n_tokens", T.LongType()), T.StructField("score", T.DoubleType())])
    arrow, shared = to_arrow_schema(schema), documents.sparkSession.sparkContext.broadcast((tree.depth, tree.kinds, tree.turns, tree.follow, tree.scores))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = SuffixTree(*shared.value)
        for batch in pieces(batches):
            words = find_words(batch.column("text"), NOT_SPACE)
            yield pa.RecordBatch.from_arrays([batch.column("id").cast(arrow[0].type), pa.array(words.counts + 1), pa.array(held.score(words))], schema=arrow)

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id)


def _word_places(rows: DataFrame, common: np.ndarray) -> DataFrame:
    """`word, train, ids, times`: for each word that is not common and each task, the documents that hold it."""
    schema = T.StructType([T.StructField("word", T.LongType()), T.StructField("train", T.LongType()),
                           T.StructField("ids", T.ArrayType(rows.schema["id"].dataType)), T.StructField("times", T.ArrayType(T.IntegerType()))])
    arrow, shared = to_arrow_schema(schema), rows.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = find_words(batch.column("text"), NOT_SPACE)
            hashes, row = words.hashes().view(np.int64), words.rows()
            at = np.minimum(np.searchsorted(shared.value, hashes), max(len(shared.value) - 1, 0))
            rare = shared.value[at] != hashes if len(shared.value) else np.ones(len(hashes), bool)
            order = np.lexsort((row[rare], hashes[rare]))
            hashes, row = hashes[rare][order], row[rare][order]
            if not len(hashes):
                continue
            new_word = np.append(True, hashes[1:] != hashes[:-1])
            new_pair = np.flatnonzero(new_word | np.append(True, row[1:] != row[:-1]))
            times = np.diff(np.append(new_pair, len(hashes)))
            words_at = np.flatnonzero(new_word[new_pair])
            train = batch.column("train").to_numpy(zero_copy_only=False).astype(np.int64)[row[new_pair]] * times
            offsets = pa.array(np.append(words_at, len(new_pair)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes[new_pair][words_at]), pa.array(np.add.reduceat(train, words_at)),
                pa.ListArray.from_arrays(offsets, batch.column("id").take(pa.array(row[new_pair]))).cast(arrow[2].type),
                pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())).cast(arrow[3].type)], schema=arrow)

    return rows.mapInArrow(run, schema)


def unigram_scores(documents: DataFrame, counts: DataFrame, train: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """`id, n_known, train_tokens, base_score`: the texts under smoothed counts of single tokens, to compare a model with.

    `counts` are the `corpus_counts` of the rows where the column `train` is true.  Common words are looked up in
    every task.  The others are counted by word, and each word's documents then get its share of their score.
    """
    totals = {r["kind"]: r for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()}
    tokens, ends = (totals[k]["n"] if k in totals else 0 for k in (3, 2))
    distinct = (totals[1]["distinct"] if 1 in totals else 0) + (ends > 0)
    common = counts.where((F.col("kind") == 1) & (F.col("n") >= max(1.0, COMMON_SHARE * tokens))).select("key", "n").toArrow().sort_by("key")
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"), F.coalesce(F.col(train), F.lit(False)).alias("train"))
    schema = T.StructType([rows.schema["id"], T.StructField("n_known", T.LongType()), T.StructField("logs", T.DoubleType()), T.StructField("n_tokens", T.LongType())])
    arrow, keys = to_arrow_schema(schema), common["key"].to_numpy()
    shared = documents.sparkSession.sparkContext.broadcast((keys, np.log10(common["n"].to_numpy() + 0.5)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words, (keys, logs) = find_words(batch.column("text"), NOT_SPACE), shared.value
            hashes = words.hashes().view(np.int64)
            at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
            known = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
            score = np.where(known, logs[at], 0.0) if len(keys) else np.zeros(len(hashes))
            row = words.rows()
            yield pa.RecordBatch.from_arrays([
                batch.column("id").cast(arrow[0].type), pa.array(np.bincount(row[known], minlength=batch.num_rows) + int(ends > 0)),
                pa.array(np.bincount(row, weights=score, minlength=batch.num_rows) + np.log10(ends + 0.5)), pa.array(words.counts + 1)], schema=arrow)

    rare = (_word_places(rows, keys).withColumn("total", F.sum("train").over(Window.partitionBy("word")))
            .select("total", F.explode(F.arrays_zip("ids", "times")).alias("place"))
            .select(F.col("place.ids").alias("id"), F.expr("if(total > 0, bigint(place.times), 0L)").alias("n_known"),
                    (F.col("place.times") * F.log10(F.col("total") + 0.5)).alias("logs"), F.lit(0).cast("long").alias("n_tokens")))
    return (rows.mapInArrow(run, schema).unionByName(rare).groupBy("id")
            .agg(F.sum("n_known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                 (F.sum("logs") - F.sum("n_tokens") * F.log10(F.lit(tokens + 0.5 * (distinct + 1)))).alias("base_score"))
            .withColumnRenamed("id", id))


def held_out_scores(documents: DataFrame, folds: int = 5, held_out: int = 1) -> DataFrame:
    """Score every document with a tree learned from those whose crc32(doc_id) mod `folds` is not `held_out`.

    Returns `doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`.  Rows that share an id, or have
    none, count as parts of one document: their figures are added.  Documents without an id are not learned from.
    """
    rows = documents.select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % folds == held_out).alias("held_out"))
    rows = rows.withColumn("train", ~F.col("held_out"))
    counts = materialize(corpus_counts(rows.where("train")))
    scores = score_texts(rows, fit_suffix_tree(counts)).groupBy("doc_id").agg(F.sum("n_tokens").alias("n_tokens"), F.sum("score").alias("score"))
    base = unigram_scores(rows, counts, "train")
    return (scores.join(base, scores["doc_id"].eqNullSafe(base["doc_id"])).drop(base["doc_id"])
            .select("doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out, F.lit(True)).alias("held_out"),
                    "n_tokens", "n_known", "train_tokens", "base_score", "score"))
