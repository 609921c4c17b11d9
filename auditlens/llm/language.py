"""Language identification with unigram piece models that sum over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.  The probability of a word is the sum,
over all ways to cut it into pieces, of the product of their probabilities.  A forward pass over the word gives it:
alpha[i] = sum of alpha[i - k] * p(piece of k bytes that ends at i).  A text's words are independent, so each distinct
word is scored once per task.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from auditlens.llm.words import ALPHANUMERIC, LOWER, Words, find_words, pieces, prefix_hashes, range_hashes, utf8

#: Labelled documents that each language is learned from, chosen by a hash of their id.
LEARN_DOCUMENTS = 2_000
#: Longest piece used, in bytes.
PIECE_BYTES = 8
#: Longer words are scored in parts of so many bytes, so that probabilities stay within the range of floats.
PART_BYTES = 32
UNDETERMINED = "und"


def vocabulary_hashes(path: str) -> np.ndarray:
    """Sorted hashes of the pieces of a rank file: those of up to PIECE_BYTES bytes, in lower case."""
    with open(path, "rb") as lines:
        tokens = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    tokens = [t for t in tokens if len(t) <= PIECE_BYTES and bytes(LOWER[np.frombuffer(t, np.uint8)]) == t]
    ends = np.cumsum([len(t) for t in tokens])
    return np.unique(range_hashes(prefix_hashes(np.frombuffer(b"".join(tokens), np.uint8)), ends - [len(t) for t in tokens], ends))


def default_vocabulary() -> str:
    """The multilingual rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@dataclass
class _Parts:
    """Words cut into parts; `piece[k, i]` is the piece of k + 1 bytes at byte i, or the number of pieces if there is none."""

    starts: np.ndarray
    sizes: np.ndarray
    first: np.ndarray
    piece: np.ndarray


def _parts(words: Words, chosen: np.ndarray, vocabulary: np.ndarray) -> _Parts:
    """The chosen words, each with a leading space."""
    sizes = words.ends[chosen] - words.starts[chosen] + 1
    begin = np.concatenate([[0], np.cumsum(sizes)])
    data = words.data[np.repeat(words.starts[chosen] - 1 - begin[:-1], sizes) + np.arange(begin[-1])]
    data[begin[:-1]] = 32
    counts = -(-sizes // PART_BYTES)
    first = np.concatenate([[0], np.cumsum(counts)])
    starts = np.repeat(begin[:-1], counts) + PART_BYTES * (np.arange(first[-1]) - np.repeat(first[:-1], counts))
    ends = np.append(starts[1:], begin[-1])
    room = np.repeat(ends, ends - starts) - np.arange(len(data))
    prefix = prefix_hashes(data)
    piece = np.full((PIECE_BYTES, len(data)), len(vocabulary), np.int32)
    for k in range(PIECE_BYTES):
        at = np.flatnonzero(room > k)
        hashes = range_hashes(prefix, at, at + k + 1)
        found = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        piece[k, at] = np.where(vocabulary[found] == hashes, found, len(vocabulary))
    return _Parts(starts, ends - starts, first, piece)


def _log_probabilities(parts: _Parts, probabilities: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language, summed over all segmentations."""
    order = np.argsort(-parts.sizes, kind="stable")
    starts, sizes = parts.starts[order], parts.sizes[order]
    alpha = np.zeros((int(sizes[0]) + 1, len(starts), probabilities.shape[1]))
    alpha[0] = 1
    for end in range(1, int(sizes[0]) + 1):
        n = int(np.searchsorted(-sizes, -end, side="right"))
        for k in range(min(PIECE_BYTES, end)):
            found = parts.piece[k, starts[:n] + end - k - 1]
            at = np.flatnonzero(found < len(probabilities) - 1)
            alpha[end, at] += alpha[end - k - 1, at] * probabilities[found[at]]
    out = np.empty((len(starts), probabilities.shape[1]))
    out[order] = np.log(alpha[sizes, np.arange(len(starts))])
    return np.add.reduceat(out, parts.first[:-1])


class LanguageModel:
    """Piece probabilities of each language (`probabilities`: a row per piece, and a last row of zeros)."""

    def __init__(self, languages: list[str], vocabulary: np.ndarray, probabilities: np.ndarray):
        self.languages, self.vocabulary, self.probabilities = languages, vocabulary, probabilities
        self.words, self.scores = np.zeros(0, np.uint64), np.zeros((0, len(languages)))

    def scored(self, words: Words) -> np.ndarray:
        """Log-probability of each text in each language.  Scores of words are remembered."""
        distinct, example, where = np.unique(words.hashes(), return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.words, assume_unique=True)
        if new.any():
            if len(self.words) > 2_000_000:
                self.words, self.scores, new = self.words[:0], self.scores[:0], np.ones(len(distinct), bool)
            fresh = np.flatnonzero(new)
            scores = np.concatenate([_log_probabilities(_parts(words, example[fresh[at:at + 50_000]], self.vocabulary), self.probabilities)
                                     for at in range(0, len(fresh), 50_000)])
            keys = np.concatenate([self.words, distinct[fresh]])
            order = np.argsort(keys, kind="stable")
            self.words, self.scores = keys[order], np.concatenate([self.scores, scores])[order]
        by_word = self.scores[np.searchsorted(self.words, distinct)][where]
        out = np.zeros((len(words.first) - 1, len(self.languages)))
        filled = np.flatnonzero(words.counts)
        if len(filled):
            out[filled] = np.add.reduceat(by_word, words.first[filled])
        return out


def _has_letter(texts: pa.Array) -> np.ndarray:
    data, offsets = utf8(texts)
    ascii_letters = np.concatenate([[0], np.cumsum((data | 32) - np.uint8(97) < 26)])
    found = ascii_letters[offsets[1:]] > ascii_letters[offsets[:-1]]
    for i in np.flatnonzero(~found & (offsets[1:] > offsets[:-1])):
        found[i] = any(map(str.isalpha, texts[int(i)].as_py()))
    return found


def learn_languages(labelled: DataFrame, vocabulary_path: str | None = None, id: str = "doc_id", text: str = "text", lang: str = "lang",
                    learn_documents: int = LEARN_DOCUMENTS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Count the pieces of each language in up to `learn_documents` labelled documents.

    Every place where a piece stands in a word counts, whatever the segmentation.  Rows without text or label are
    ignored.  Returns the languages, the vocabulary and the piece probabilities; no languages if nothing is labelled.
    """
    vocabulary = vocabulary_hashes(vocabulary_path or default_vocabulary())
    rows = labelled.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null")
    chosen = (rows.select("id", "lang").withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")))
              .where(F.col("place") <= learn_documents).select("id"))
    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("piece", T.IntegerType()), T.StructField("n", T.LongType())])
    arrow = to_arrow_schema(schema)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            for language in pc.unique(batch.column("lang")).to_pylist():
                words = find_words(batch.filter(pc.equal(batch.column("lang"), language)).column("text"), ALPHANUMERIC)
                if not len(words.starts):
                    continue
                _, example, times = np.unique(words.hashes(), return_index=True, return_counts=True)
                parts = _parts(words, example, vocabulary)
                weights = np.repeat(times, np.add.reduceat(parts.sizes, parts.first[:-1]))
                n = np.bincount(parts.piece.ravel(), weights=np.tile(weights, PIECE_BYTES), minlength=len(vocabulary) + 1)[:-1]
                found = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), pa.array(found, pa.int32()), pa.array(n[found].astype(np.int64))], schema=arrow)

    counts = rows.join(chosen, "id", "left_semi").select("lang", "text").mapInArrow(count, schema).groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(vocabulary) + 1, len(languages)), 0.5)
    table[counts["piece"], np.searchsorted(languages, counts["lang"]) if languages else []] += counts["n"]
    table[-1] = 0
    return languages, vocabulary, table / table.sum(axis=0) if languages else table


def predict_language(documents: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], id: str = "doc_id", text: str = "text") -> DataFrame:
    """`id, lang_pred, score` of every row from its whole text alone.

    The score is the language's share of the probability of the text under all languages.  Null texts, texts
    without a letter, and all texts if no language was learned, are `und` with score 0.
    """
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    arrow, shared = to_arrow_schema(schema), documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = LanguageModel(*shared.value)
        for batch in pieces(batches):
            known = _has_letter(batch.column("text")) & bool(held.languages)
            best, share = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            if known.any():
                logs = held.scored(find_words(batch.column("text"), ALPHANUMERIC))
                best = logs.argmax(axis=1)
                share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            names = np.array([*held.languages, UNDETERMINED], dtype=object)
            yield pa.RecordBatch.from_arrays([batch.column("id").cast(arrow[0].type), pa.array(names[np.where(known, best, -1)], pa.string()),
                                              pa.array(np.where(known, share, 0.0))], schema=arrow)

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id)


def held_out_languages(documents: DataFrame, vocabulary_path: str | None = None, folds: int = 5) -> DataFrame:
    """Predict every document with a model learned from labelled documents whose crc32(doc_id) mod `folds` is not 0."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(True))
    return (predict_language(documents, learn_languages(documents.where(~held_out), vocabulary_path))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
