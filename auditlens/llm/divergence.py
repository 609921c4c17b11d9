"""How the sources of each language differ in their use of words.

Each language has a vocabulary of the terms that enough of its documents hold, without a bound on its size.  A document
is a sparse vector of term counts, and a source the sum of its documents' vectors.  A source gives each term t of the
vocabulary a smoothed share in billionths,

    p(t) = 1 + floor(10^9 * (count(t) + 1) / (all counts + size of the vocabulary)),

and the divergence of two sources is the sum of floor((p - q)^2 / q) over the vocabulary.  Terms that neither source
holds all contribute the same, so only those that both hold are looked up together.  All arithmetic is on integers.

Vocabularies and vectors are tables: no language's vocabulary passes through Spark's driver or has to fit into a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from auditlens.llm.words import find_words, pieces
from auditlens.session import materialize

#: Bytes of terms: ASCII letters and all non-ASCII characters.
LETTERS = np.ones(256, dtype=bool)
LETTERS[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = False

#: A term belongs to a language's vocabulary if so many of its documents hold it.
LEAST_DOCUMENTS = 3
#: So many telling terms are listed for each source.
TOP_TERMS = 200

SHARES = 1_000_000_000
_COUNTS = T.StructType([T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()), T.StructField("term", T.StringType()),
                        T.StructField("times", T.LongType()), T.StructField("documents", T.LongType())])


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the vectors of the documents of a batch that share language and source."""
    arrow = to_arrow_schema(_COUNTS)
    for batch in pieces(batches):
        words = find_words(batch.column("text"), LETTERS)
        if not len(words.starts):
            continue
        offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
        spelled = pa.LargeStringArray.from_buffers(len(words.starts), pa.py_buffer(offsets), pa.py_buffer(words.data[LETTERS[words.data]]))
        terms = spelled.dictionary_encode()
        size = len(terms.dictionary)
        # a document's vector: its distinct terms and how often each stands there
        vectors, times = np.unique(words.rows() * size + terms.indices.to_numpy(), return_counts=True)
        groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"]).to_pylist()
        numbers = {}
        group_of = np.array([numbers.setdefault((g["lang"], g["source"]), len(numbers)) for g in groups])
        summed, where = np.unique(group_of[vectors // size] * size + vectors % size, return_inverse=True)
        of_group = pa.array(summed // size)
        yield pa.RecordBatch.from_arrays([
            pa.array([lang for lang, _ in numbers], pa.string()).take(of_group), pa.array([source for _, source in numbers], pa.string()).take(of_group),
            terms.dictionary.take(pa.array(summed % size)).cast(pa.string()), pa.array(np.bincount(where, times).astype(np.int64)),
            pa.array(np.bincount(where).astype(np.int64))], schema=arrow)


def count_terms(documents: DataFrame) -> DataFrame:
    """`lang, source, term, times, documents`: how often each source holds each term, and in how many documents."""
    return (documents.mapInArrow(_counted, _COUNTS).groupBy("lang", "source", "term")
            .agg(F.sum("times").alias("times"), F.sum("documents").alias("documents")))


def _over(a: Column, b: Column) -> Column:
    """Whole part of a / b, exact."""
    return F.call_function("div", a, b)


def _share(times: Column, total: Column, size: Column) -> Column:
    """Smoothed share of a term.  Decimals, because a billion times a count can exceed 64 bits."""
    return _over((times.cast("decimal(20,0)") + 1) * SHARES, (total + size).cast("decimal(20,0)")) + 1


def _excess(p: Column, q: Column) -> Column:
    return _over((p - q) * (p - q), q)


def _ranked(rows: DataFrame, part: str, most: int | None = None) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    rows = rows.withColumn("rank", place)
    return (rows if most is None else rows.where(F.col("rank") <= most)).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """`lang, source, part, item, value, rank` for every source of every language.

    Part `pair` has the divergence from each other source of the language (`item`), largest first.  Part `term` has the
    `top_terms` terms that the source uses more than the language as a whole does, by what each adds to the divergence
    from it.  Ties are in byte order of the item.

    Null texts, languages and sources count as empty.  A source without terms has pairs but no terms; if a language has
    no vocabulary, its pairs have value 0.  A language's only source has no rows, and an empty table gives none.
    """
    rows = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    of_term = Window.partitionBy("lang", "term")
    held = materialize(count_terms(rows).select("lang", "source", "term", "times", F.sum("documents").over(of_term).alias("documents"),
                                                F.sum("times").over(of_term).alias("lang_times"), F.min("source").over(of_term).alias("first_source"))
                       .where(F.col("documents") >= least_documents).drop("documents"))

    # one row per source: the shares of terms that it does not hold are all `absent`
    first = F.when(F.col("source") == F.col("first_source"), 1).otherwise(0)
    totals = held.groupBy("lang", "source").agg(F.sum("times").alias("total"), F.sum(first).alias("size"))
    size, lang_total, total = (F.sum(F.coalesce(name, F.lit(0))).over(Window.partitionBy(*keys)) for name, keys in
                               [("size", ["lang"]), ("total", ["lang"]), ("total", ["lang", "source"])])
    sources = (rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
               .select("lang", "source", total.alias("total"), size.alias("size"), lang_total.alias("lang_total"))
               .withColumn("absent", F.when(F.col("size") > 0, _share(F.lit(0), F.col("total"), F.col("size"))).otherwise(1)))
    sources = materialize(sources)
    cells = held.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "absent", _share(F.col("times"), F.col("total"), F.col("size")).alias("p"),
        _share(F.col("lang_times"), F.col("lang_total"), F.col("size")).alias("lang_p"))

    terms = cells.where("p > lang_p").select("lang", "source", F.col("term").alias("item"), _excess(F.col("p"), F.col("lang_p")).alias("value"))

    # f(p, q) summed over the vocabulary: as if both sources held nothing, then corrected for the terms of either and of both
    p, q, p0, q0 = F.col("p"), F.col("q"), F.col("p0"), F.col("q0")
    neither = _excess(p0, q0)
    one = sources.select("lang", "source", F.col("absent").alias("p0"), "size")
    other = sources.select("lang", F.col("source").alias("item"), F.col("absent").alias("q0"))
    shares = cells.groupBy("lang", "source", "absent", "p").agg(F.count("*").alias("n"))
    differ = F.col("source") != F.col("item")
    sums = [
        one.join(other, "lang").where(differ).select("lang", "source", "item", (F.col("size") * neither).alias("value")),
        shares.withColumnRenamed("absent", "p0").join(other, "lang").where(differ)
        .select("lang", "source", "item", (F.col("n") * (_excess(p, q0) - neither)).alias("value")),
        shares.select("lang", F.col("source").alias("item"), F.col("absent").alias("q0"), F.col("p").alias("q"), "n").join(one, "lang").where(differ)
        .select("lang", "source", "item", (F.col("n") * (_excess(p0, q) - neither)).alias("value")),
        cells.select("lang", "source", "term", F.col("absent").alias("p0"), "p")
        .join(cells.select("lang", F.col("source").alias("item"), "term", F.col("absent").alias("q0"), F.col("p").alias("q")), ["lang", "term"]).where(differ)
        .select("lang", "source", "item", (_excess(p, q) - _excess(p0, q) - _excess(p, q0) + neither).alias("value")),
    ]
    # each is added up on its own first, so that only one row per pair of sources is shuffled
    added = [part.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")) for part in sums]
    pairs = added[0].unionByName(added[1]).unionByName(added[2]).unionByName(added[3]).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(pairs, "pair").unionByName(_ranked(terms, "term", top_terms))
