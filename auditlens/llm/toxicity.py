"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Reviewers confirm toxic texts, but a text without a mark need not be clean.  Non-negative positive-unlabelled learning
allows for that.  With the share `prior` of toxic texts in the corpus, the risk of a classifier is

    prior * loss(toxic as toxic) + max(0, loss(unlabelled as clean) - prior * loss(toxic as clean)),

where the second part estimates the loss on clean texts alone, and is kept from falling below zero by overfitting.

A text is the set of its words and of the short byte runs inside them.  A linear classifier is trained in numpy on each of
several samples, one sample to a Spark task, and their weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from auditlens.llm.words import ALPHANUMERIC, Words, find_words, pieces, prefix_hashes, range_hashes

#: Each classifier learns from up to so many confirmed toxic and so many unlabelled texts, chosen by a hash of their id.
TOXIC_TEXTS = 1_000
UNLABELLED_TEXTS = 4_000
#: Up to so many classifiers are trained.
CLASSIFIERS = 4
#: Longer texts are scored, but not learned from.
LEARN_CHARS = 50_000

FEATURE_BITS = 22
#: Texts are read in steps of so many bytes, or one longer text.
STEP_BYTES = 1 << 20
RUN_BYTES = (4, 6)
#: A feature is used if its counts in toxic and unlabelled texts differ by so much (log-likelihood ratio).
LEAST_EVIDENCE = 20.0
STEPS = 400
RATE = 0.05
SHRINK = 1e-6


@dataclass
class ToxicityModel:
    """A bias, and the weight of each feature that was found to matter."""

    bias: float
    features: np.ndarray
    weights: np.ndarray


def text_features(words: Words, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs; only features marked in `used`, if given."""
    prefix, rows, room = prefix_hashes(words.data), words.rows(), words.ends - words.starts
    found = []
    for size in (0, *RUN_BYTES):
        if size:
            counts = np.maximum(room - size + 1, 0)
            word = np.repeat(np.arange(len(room)), counts)
            starts = words.starts[word] + np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
            ends, of = starts + size, rows[word]
        else:
            starts, ends, of = words.starts, words.ends, rows
        # the length is part of a run's hash, so that a word and an equal run inside another word differ
        features = (range_hashes(prefix, starts, ends) + np.uint64(size * 0x9E3779B97F4A7C15 % 2**64) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        keep = slice(None) if used is None else used[features]
        found.append(of[keep] << FEATURE_BITS | features[keep])
    pairs = np.unique(np.concatenate(found))
    return pairs >> FEATURE_BITS, pairs & (1 << FEATURE_BITS) - 1


def evidence(toxic: np.ndarray, other: np.ndarray, toxic_texts: int, other_texts: int) -> np.ndarray:
    """Log-likelihood ratio of the features' counts in two sets of texts."""
    share = (toxic + other) / (toxic_texts + other_texts)

    def part(count: np.ndarray, texts: int) -> np.ndarray:
        absent = texts - count
        return count * np.log(np.maximum(count, 1) / np.maximum(texts * share, 1e-9)) + absent * np.log(np.maximum(absent, 1) / np.maximum(texts * (1 - share), 1e-9))

    return 2 * (part(toxic, toxic_texts) + part(other, other_texts))


def train(texts: pa.Array, toxic: np.ndarray, prior: float) -> ToxicityModel:
    """Minimise the non-negative risk over confirmed toxic and unlabelled texts."""
    parts = list(pieces([pa.record_batch({"text": texts, "row": np.arange(len(texts))})], most_bytes=STEP_BYTES))
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for part in parts:
        rows, features = text_features(find_words(part.column("text"), ALPHANUMERIC))
        confirmed = toxic[part.column("row").to_numpy()][rows]
        for side in (0, 1):
            counts[side] += np.bincount(features[confirmed == side], minlength=1 << FEATURE_BITS).astype(np.int32)
    n_toxic, n_other = int(toxic.sum()), int((~toxic).sum())
    used = np.flatnonzero(counts.sum(axis=0) > 1)
    used = used[evidence(counts[1, used], counts[0, used], n_toxic, n_other) >= LEAST_EVIDENCE]
    strong = np.zeros(1 << FEATURE_BITS, bool)
    strong[used] = True
    found = [text_features(find_words(part.column("text"), ALPHANUMERIC), strong) for part in parts]
    rows = np.concatenate([part.column("row").to_numpy()[of] for part, (of, _) in zip(parts, found)])
    column = np.searchsorted(used, np.concatenate([features for _, features in found]))

    weights, bias = np.zeros(len(used)), np.log(prior / (1 - prior))
    mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    side = np.where(toxic, prior / max(n_toxic, 1), 1 / max(n_other, 1))
    for step in range(1, STEPS + 1):
        z = bias + np.bincount(rows, weights[column], len(toxic))
        p = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
        # the loss is the probability given to the wrong side, so its slope is p * (1 - p) towards either
        slope = side * p * (1 - p)
        if side[~toxic] @ p[~toxic] >= side[toxic] @ p[toxic]:
            slope[toxic] *= -2
        else:
            # the risk on clean texts fell below zero: undo what the model has learned by heart
            slope[~toxic] *= -1
        gradient = np.append(np.bincount(column, slope[rows], len(used)) + SHRINK * weights, slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        move = RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel(float(bias), used, weights)


def learn_toxicity(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel | None:
    """Train on the documents that `labels` marks as toxic (1) and on a sample of all documents, whose marks are not looked at.

    The share of toxic texts is taken from the labels.  Null labels, ids and texts are ignored.  Without any toxic text
    there is nothing to learn, and the model is None.
    """
    marks = labels.select(F.col(id).alias("id"), F.col(toxic).alias("toxic")).where("id is not null and toxic is not null").groupBy("id").agg(F.max("toxic").alias("toxic"))
    marked, positive = marks.agg(F.count("*"), F.count(F.when(F.col("toxic") == 1, 1))).first()
    if not positive:
        return None
    prior = min(max(positive / marked, 1e-3), 0.9)
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text")).where((F.col("id").isNotNull()) & (F.length("text").between(1, LEARN_CHARS)))
    bags = min(max(positive // 400, 1), CLASSIFIERS)
    ids = rows.select("id").distinct()
    # the unlabelled texts stand for the whole corpus: some are toxic, and confirmed ones may be among them
    chosen = [some.orderBy(F.xxhash64("id"), "id").limit(bags * most).withColumn("confirmed", F.lit(confirmed))
              for some, most, confirmed in ((ids.join(marks.where("toxic = 1"), "id", "left_semi"), TOXIC_TEXTS, True), (ids, UNLABELLED_TEXTS, False))]
    # few ids are chosen however many texts there are, so the texts need not be shuffled to find theirs
    sample = rows.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").withColumn("bag", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(bags)))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["text", "confirmed"]).sort_values(["id", "confirmed"])
        model = train(pa.array(rows["text"], pa.large_string()), rows["confirmed"].to_numpy(bool), prior)
        return pd.DataFrame({"feature": np.append(model.features, -1), "weight": np.append(model.weights, model.bias)})

    fitted = sample.groupBy("bag").applyInPandas(fit, "feature long, weight double").groupBy("feature").agg((F.sum("weight") / bags).alias("weight")).toPandas().sort_values("feature")
    return ToxicityModel(float(fitted["weight"].iloc[0]), fitted["feature"].to_numpy()[1:], fitted["weight"].to_numpy()[1:])


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """`id, score` of every row, from its whole text alone.

    The score estimates the probability that the text is toxic.  Null and empty texts get the score of a text without
    any telling feature.  Without a model every score is 0.
    """
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("score", T.DoubleType())])
    arrow, shared = to_arrow_schema(schema), documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        used = np.zeros(1 << FEATURE_BITS, bool)
        if model:
            used[model.features] = True
        for batch in pieces(batches, most_bytes=STEP_BYTES):
            scores = np.zeros(batch.num_rows)
            if model:
                of, features = text_features(find_words(batch.column("text"), ALPHANUMERIC), used)
                z = model.bias + np.bincount(of, model.weights[np.searchsorted(model.features, features)], batch.num_rows)
                scores = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("id").cast(arrow[0].type), pa.array(scores)], schema=arrow)

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id)


def held_out_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 4, held_out_fold: int = 2, threshold: float = 0.3) -> DataFrame:
    """Score every document with a model that has seen nothing of those whose crc32(doc_id) mod `folds` is `held_out_fold`."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out_fold, F.lit(True))
    model = learn_toxicity(documents.where(~held_out), labels.where(~held_out))
    return (score_toxicity(documents, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
