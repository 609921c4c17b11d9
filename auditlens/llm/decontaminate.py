"""Find passages of benchmark items in documents with a Wu-Manber search over words.

An item's windows are its runs of `window` consecutive words; a shorter item is one window.  All
windows of one length are searched together:

* a table of shifts, indexed by the hash of the two words at a position, says how far the search
  can move on because no window has these two words nearer to its end;
* where the shift is zero, the same hash selects the windows that end in these words;
* the words of the text and of the selected windows are then compared directly.

The windows are the stated query set.  They are sent to the tasks in blocks of bounded size, and
every block passes over the documents in the same job, so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from auditlens.llm.words import ALPHANUMERIC, find_words, mixed, pieces

WINDOW = 10
#: Windows sent to the tasks at once; more windows take more passes over a task's rows.
BLOCK_WINDOWS = 200_000
_LANE = 512
_TABLE_BITS = 20
_PAIR = np.uint64(0x9FB21C651E98DF25)


class WindowSearch:
    """Shift and bucket tables for windows of one length (`words`: a row of word hashes for each window)."""

    def __init__(self, words: np.ndarray, items: list[np.ndarray]):
        order = np.argsort(self._slots(words, words.shape[1] - 1), kind="stable")
        self.words, self.items, self.size = words[order], [items[i] for i in order], words.shape[1]
        self.least = min(1, self.size - 1)  # the first word at which two words (or the only one) can end
        self.shift = np.full(1 << _TABLE_BITS, self.size - self.least, np.int64)
        for end in range(self.least, self.size):
            self.shift[self._slots(words, end)] = self.size - 1 - end
        self.slots = self._slots(self.words, self.size - 1)

    @staticmethod
    def _slots(words: np.ndarray, end: int) -> np.ndarray:
        """Table index of the two words that end at `end` in each row."""
        return WindowSearch._slot(words[:, end - 1] if words.shape[1] > 1 else None, words[:, end])

    @staticmethod
    def _slot(previous: np.ndarray | None, last: np.ndarray) -> np.ndarray:
        pair = last if previous is None else mixed(previous * _PAIR + last)
        return (pair >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def ends(self, text: np.ndarray) -> np.ndarray:
        """Positions where a window may end: those whose shift is zero.  The text is read in many lanes at once."""
        at = np.arange(self.size - 1, len(text), _LANE)
        to = np.minimum(at + _LANE, len(text))
        found = []
        while len(at):
            shift = self.shift[self._slot(text[at - 1] if self.size > 1 else None, text[at])]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < to
            at, to = at[going], to[going]
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and window of every occurrence."""
        ends = self.ends(text)
        slots = self._slot(text[ends - 1] if self.size > 1 else None, text[ends])
        low, high = np.searchsorted(self.slots, slots), np.searchsorted(self.slots, slots, side="right")
        starts = np.repeat(ends - self.size + 1, high - low)
        first = np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low) if len(ends) else low
        windows = first + np.arange(len(starts))
        same = np.ones(len(starts), bool)
        for k in range(self.size):
            same[same] = text[starts[same] + k] == self.words[windows[same], k]
        return starts[same], windows[same]


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: `words` (array of words) and `items` (sorted ids, as text, that hold it)."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.expr("filter(split(lower, '[\\\\x00-\\\\x2F\\\\x3A-\\\\x60\\\\x7B-\\\\x7F]+'), w -> w <> '')")
    return (benchmark.select(F.col(item).cast("string").alias("item"), lower.alias("lower")).where("item is not null")
            .select("item", words.alias("all")).where("size(all) > 0")
            .select("item", F.explode(F.expr(
                f"transform(sequence(1, greatest(1, size(all) - {window - 1})), i -> slice(all, i, {window}))")).alias("words"))
            .groupBy("words").agg(F.sort_array(F.collect_set("item")).alias("items")))


def _searches(rows: list) -> list[WindowSearch]:
    by_size: dict[int, tuple[list[str], list[np.ndarray]]] = {}
    for row in rows:
        texts, items = by_size.setdefault(len(row["words"]), ([], []))
        texts.append(" ".join(row["words"]))
        items.append(np.array(row["items"], dtype=object))
    return [WindowSearch(find_words(pa.array(texts), ALPHANUMERIC).hashes().reshape(len(texts), size), items)
            for size, (texts, items) in sorted(by_size.items())]


def _scan(searches: list[WindowSearch], schema: pa.Schema) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add what one block of windows hits to what earlier blocks found; the text goes on only if the schema has it."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = find_words(batch.column("text"), ALPHANUMERIC)
            text, first = words.hashes(), words.first
            edge = np.zeros(len(text) + 1, np.int64)  # +1 where a hit passage begins, -1 where it ends
            items: dict[int, set[str]] = {}
            if "hit_words" in batch.schema.names:
                before = batch.column("hit_words")
                hit = before.flatten().to_numpy() + np.repeat(first[:-1], before.value_lengths().to_numpy())
                edge[hit] += 1
                edge[hit + 1] -= 1
                items = {i: set(x) for i, x in enumerate(batch.column("items").to_pylist()) if x}
            for search in searches:
                starts, windows = search.occurrences(text)
                rows = np.searchsorted(first, starts, side="right") - 1
                inside = starts + search.size <= first[rows + 1]
                starts, windows, rows = starts[inside], windows[inside], rows[inside]
                np.add.at(edge, starts, 1)
                np.add.at(edge, starts + search.size, -1)
                for row, window in set(zip(rows.tolist(), windows.tolist())):
                    items.setdefault(row, set()).update(search.items[window])
            hit = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
            bounds = np.searchsorted(hit, first)
            columns = {
                "id": batch.column("id"), "text": batch.column("text"), "n_words": pa.array(words.counts, pa.int64()),
                "hit_words": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(
                    hit - np.repeat(first[:-1], np.diff(bounds)), pa.int32())),
                "items": pa.array([sorted(items.get(i, ())) for i in range(batch.num_rows)], pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) for f in schema], schema=schema)
    return scan


def find_passages(documents: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                  window: int = WINDOW, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """One row per document: id, `n_words`, `hit_words` (positions of words inside benchmark passages), `items`.

    Null and empty texts have no words and no hits.  Repeated documents each get their row.  Items without
    words, or without an id, are never found; an empty benchmark leaves every document clean.  Other columns
    of either table are ignored.
    """
    found = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    blocks = list(_blocks(benchmark_windows(benchmark, window=window).toLocalIterator(), block_windows))
    for i, block in enumerate(blocks, 1):
        columns = [found.schema["id"], *([found.schema["text"]] if i < len(blocks) else []), T.StructField("n_words", T.LongType()),
                   T.StructField("hit_words", T.ArrayType(T.IntegerType())), T.StructField("items", T.ArrayType(T.StringType()))]
        schema = T.StructType(columns)
        found = found.mapInArrow(_scan(block, to_arrow_schema(schema)), schema)
    return found.withColumnRenamed("id", id)


def _blocks(rows: Iterable, size: int) -> Iterator[list[WindowSearch]]:
    """Searches for up to `size` windows each; one without windows if there are no rows."""
    rows = iter(rows)
    block = list(islice(rows, size))
    while True:
        yield _searches(block)
        block = list(islice(rows, size))
        if not block:
            return


def contamination_report(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items they come from (count and digest), and a verdict."""
    return find_passages(documents, benchmark, window=window).select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))
