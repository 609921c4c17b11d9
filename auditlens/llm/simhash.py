"""Near copies by SimHash: documents whose 64-bit fingerprints differ in few bits.

Two fingerprints that differ in at most d bits differ in at most d of their eight bytes, so they share at
least 8 - d positional bytes.  An inverted index on single bytes would put one fingerprint in 256 on every
list and tally a number of pairs that grows with the square of the corpus.  The index here is on every set of
8 - d byte positions together: a pair stands on a common list exactly if its tally of shared positional bytes
reaches the minimum.  Members of a list differ only in the other d bytes, and are verified by their bits.

Equal fingerprints are one entry of the index, however many documents have them, and a list yields one link
per member, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from auditlens.llm.components import connected_components
from auditlens.llm.words import NOT_SPACE, Words, find_words, joined, pieces
from auditlens.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of each text's shingles, words joined by one space; and where each text's shingles begin."""
    text, ends, _ = joined(words)
    buffer, starts = text.tobytes(), ends - (words.ends - words.starts)
    counts = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    begin = np.concatenate([[0], np.cumsum(counts)])
    low = np.arange(begin[-1]) + np.repeat(words.first[:-1] - begin[:-1], counts)
    high = np.minimum(low + size, np.repeat(words.first[1:], counts)) - 1
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(buffer[a:b], 42) for a, b in zip(starts[low].tolist(), ends[high].tolist())), np.uint64, begin[-1]), begin


def simhash(words: Words, size: int) -> np.ndarray:
    """Fingerprint of each text: a bit is set if over half of the shingle hashes have it; 0 without words."""
    hashes, begin = _shingles(words, size)
    out = np.zeros(len(begin) - 1, np.uint64)
    filled = np.flatnonzero(np.diff(begin))
    if len(filled):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, begin[filled], axis=0, dtype=np.int32)
        out[filled] = np.packbits(2 * ones > np.diff(begin)[filled, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


def simhash_fingerprints(documents: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`id, fingerprint` (64 bits as bigint) of every row's whole text; A-Z count as a-z; null and blank texts have 0."""
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("fingerprint", T.LongType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            prints = simhash(find_words(batch.column("text"), NOT_SPACE), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column("id").cast(arrow[0].type), pa.array(prints.view(np.int64))], schema=arrow)

    return rows.mapInArrow(run, schema)


def _classes(members: list[int], changes: list[int], distance: int) -> Iterator[tuple[int, int]]:
    """Link each fingerprint of a list to one of its class; a class is held together by steps of at most `distance` bits."""
    left = set(members)
    while left:
        first = left.pop()
        todo = [first]
        while todo:
            x = todo.pop()
            near = ([x ^ c for c in changes if x ^ c in left] if len(changes) < len(left)
                    else [y for y in left if (x ^ y).bit_count() <= distance])
            left.difference_update(near)
            todo += near
            yield from ((first, y) for y in near)


def fingerprint_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links `a, b` that join all distinct values of `fingerprint` that differ in at most `max_distance` bits.

    Values further apart are joined only through others.  Every value stands on one list for each choice of
    8 - max_distance byte positions.  A list holds at most 256**max_distance values.
    """
    free = [sum(0xFF << (8 * k) for k in chosen) for chosen in combinations(range(8), max_distance)]
    signed = [x - (1 << 64) if x >> 63 else x for x in free]
    lists = (fingerprints.select("fingerprint").distinct()
             .select("fingerprint", F.posexplode(F.array(*[F.lit(x) for x in signed])).alias("positions", "free"))
             .groupBy("positions", F.expr("fingerprint & ~free").alias("shared"))
             .agg(F.collect_list("fingerprint").alias("members")).where("size(members) > 1"))
    flips = {i: [sum(1 << b for b in bits) for n in range(1, max_distance + 1)
                 for bits in combinations([b for b in range(64) if mask >> b & 1], n)] for i, mask in enumerate(free)}

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [link for i, members in zip(frame["positions"], frame["members"])
                     for link in _classes(members.astype(np.uint64).tolist(), flips[i], max_distance)]
            yield pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).astype(np.int64), columns=["a", "b"])

    return lists.select("positions", "members").mapInPandas(run, "a bigint, b bigint").distinct()


def near_copies(documents: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                max_distance: int = MAX_DISTANCE) -> DataFrame:
    """`id, fingerprint, component_id` of every document.

    Documents whose fingerprints differ in at most `max_distance` bits are linked.  The component is the
    smallest id that can be reached over links.  Texts without words have fingerprint 0 and are linked like
    any other.  Repeated rows stay, in one component.  Rows without an id are grouped but never name a component.
    """
    prints = materialize(simhash_fingerprints(documents, id, text, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    classes = materialize(distinct.join(
        connected_components(fingerprint_links(distinct, max_distance)).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("class")))
    components = classes.join(classes.groupBy("class").agg(F.min("least").alias("component_id")), "class").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")


def near_copy_report(documents: DataFrame) -> DataFrame:
    """Near copies with the fingerprint as 16 hexadecimal digits."""
    return near_copies(documents).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
