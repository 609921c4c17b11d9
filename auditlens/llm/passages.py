"""Remove passages that other documents already hold.

Two kinds of units are compared:

* **Paragraphs**, the lines of a text.  MinHash signatures of their five-word shingles are cut into bands; paragraphs
  that share a band are joined, and kept as a pair if the exact Jaccard similarity of their shingles is high enough.
* **Segments**, for passages that stand within longer paragraphs.  Their borders depend only on the words nearby, so a
  repeated passage is cut alike wherever it stands.  Equal segments are repeats.

Connected paragraphs, and equal segments, form components.  The first place of each component stays, and the words of
all others are marked.  Each marked run is then laid beside the place that stays, and grows on both sides over equal
words, and over small edits while the two stretches remain similar enough.  Runs of at least `min_words` words are
passages to remove.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from auditlens.llm.components import connected_components
from auditlens.llm.words import NOT_SPACE, Words, find_words, mixed, pieces, prefix_hashes, range_hashes
from auditlens.session import Scratch, free_finished

SIMILARITY = 0.8
SHINGLE_WORDS = 5
#: Shorter repeats, such as headings and stock phrases, stay.
MIN_WORDS = 25
ROWS_PER_BAND = 2
#: Share of pairs at the least similarity that meet in some band.
RECALL = 0.99
#: A segment begins where a word's hash is the least among so many words on either side.
_NEAR = 4
#: Up to so many paragraphs that share a rare shingle are compared with each other at once; larger groups are linked to one of theirs first.
SMALL_GROUP = 32
#: Paragraphs of a larger group that one task compares with the whole group.
PART_SETS = 1_000
#: Words read at first on either side of a marked run; the few runs that grow to the end of them are read further.
REACH = 24
#: Most words that an edit changes.
_EDIT_WORDS = 3
#: Words left out of either text at an edit, the smallest edits first.
_EDITS = sorted(((a, b) for a in range(_EDIT_WORDS + 1) for b in range(_EDIT_WORDS + 1) if a or b), key=lambda e: (max(e), sum(e)))


def bands_for(similarity: float = SIMILARITY, rows: int = ROWS_PER_BAND, recall: float = RECALL) -> int:
    """Fewest bands with which a pair of the given similarity shares one with probability `recall`."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def _segment_starts(words: Words, hashes: np.ndarray) -> np.ndarray:
    """First word of every segment; each text begins one."""
    place = np.arange(len(hashes)) + _NEAR * (words.rows() + 1)
    spread = np.full(len(hashes) + _NEAR * (len(words.first) + 1), np.iinfo(np.uint64).max)
    spread[place] = hashes
    near = np.lib.stride_tricks.sliding_window_view(spread, _NEAR)
    least = (hashes < near[place - _NEAR].min(axis=1)) & (hashes <= near[place + 1].min(axis=1))
    least[words.first[:-1][words.counts > 0]] = True
    return np.flatnonzero(least)


def _paragraph_starts(words: Words) -> np.ndarray:
    lines = np.cumsum(words.data == 10)[words.starts]
    new = np.ones(len(lines), bool)
    new[1:] = lines[1:] != lines[:-1]
    new[words.first[:-1][words.counts > 0]] = True
    return np.flatnonzero(new)


def _signatures(shingles: np.ndarray, starts: np.ndarray, bands: int) -> np.ndarray:
    """A hash for each band of each paragraph, whose shingles begin at `starts`."""
    seeds = mixed(np.arange(1, 2 * bands * ROWS_PER_BAND + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.empty((len(starts), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(starts), band, np.uint64)
        for row in range(ROWS_PER_BAND):
            k = 2 * (band * ROWS_PER_BAND + row)
            values = shingles * seeds[k]
            key = mixed(key * seeds[k + 1] + np.minimum.reduceat(values ^ (values >> np.uint64(29)), starts))
        out[:, band] = key
    return out


def text_units(documents: DataFrame, min_words: int = MIN_WORDS, bands: int | None = None) -> DataFrame:
    """`id, first, words, content, bands` of every segment (no bands) and every paragraph of at least `min_words` words.

    `first` is the place of the unit's first word in its text, `content` a 64-bit hash of its words.
    """
    bands = bands or bands_for()
    schema = T.StructType([documents.schema["id"], T.StructField("first", T.IntegerType()), T.StructField("words", T.IntegerType()),
                           T.StructField("content", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = find_words(batch.column("text"), NOT_SPACE)
            hashes = words.hashes()
            if not len(hashes):
                continue
            prefix, row = prefix_hashes(hashes), words.rows()
            for paragraphs in (False, True):
                starts = _paragraph_starts(words) if paragraphs else _segment_starts(words, hashes)
                ends = np.append(starts[1:], len(hashes))
                long = ends - starts >= (min_words if paragraphs else SHINGLE_WORDS)
                starts, ends = starts[long], ends[long]
                if not len(starts):
                    continue
                keys = None
                if paragraphs:
                    sizes = np.maximum(ends - starts - SHINGLE_WORDS + 1, 1)
                    begin = np.cumsum(sizes) - sizes
                    at = np.arange(sizes.sum()) + np.repeat(starts - begin, sizes)
                    keys = _signatures(range_hashes(prefix, at, np.minimum(at + SHINGLE_WORDS, np.repeat(ends, sizes))), begin, bands)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(row[starts])).cast(arrow[0].type), pa.array(starts - words.first[row[starts]], pa.int32()),
                    pa.array(ends - starts, pa.int32()), pa.array(range_hashes(prefix, starts, ends).view(np.int64)),
                    pa.nulls(len(starts), arrow[4].type) if keys is None else
                    pa.ListArray.from_arrays(pa.array(np.arange(len(starts) + 1) * bands, pa.int32()), pa.array(keys.ravel().view(np.int64))).cast(arrow[4].type)], schema=arrow)

    return documents.select("id", "text").mapInArrow(run, schema)


def _shingles(documents: DataFrame, places: DataFrame) -> DataFrame:
    """`content, shingles` of the units at `places (id, first, words, content)`: hashes of all their shingles."""
    wanted = places.groupBy("id").agg(F.collect_list(F.struct("first", "words", "content")).alias("units"))
    schema = to_arrow_schema(T.StructType([T.StructField("content", T.LongType()), T.StructField("shingles", T.ArrayType(T.LongType()))]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = find_words(batch.column("text"), NOT_SPACE)
            prefix, found = prefix_hashes(words.hashes()), {}
            for begin, units in zip(words.first, batch.column("units").to_pylist()):
                for unit in units:
                    at = begin + unit["first"] + np.arange(max(unit["words"] - SHINGLE_WORDS + 1, 1))
                    ends = np.minimum(at + SHINGLE_WORDS, begin + unit["first"] + unit["words"])
                    if ends[-1] < len(prefix):
                        found[unit["content"]] = np.unique(range_hashes(prefix, at, ends)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), schema[1].type)], schema=schema)

    return documents.join(wanted, "id").select("text", "units").mapInArrow(run, "content bigint, shingles array<bigint>").dropDuplicates(["content"])


def _rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """`content, size, rest, n, shingle`: the rarest shingles of each of the `sets (content, shingles)`.

    Two sets that are similar enough share at least ceil(similarity * size) shingles of either, so they meet in the first
    size - ceil(similarity * size) + 1 of each, in whatever order.  With the rarest first, the filled-in words of a form
    bring its copies together, and not all forms.  `n` sets hold the shingle, and `rest` shingles of the set are not before it.
    """
    size = F.size("shingles")
    items = sets.select("content", size.alias("size"), F.ceil(size * F.lit(similarity) - 1e-9).alias("common"), F.explode("shingles").alias("shingle"))
    shared = items.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    # shingles of one set only come first, and meet nothing
    return (items.join(shared, "shingle").groupBy("content", "size", "common").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("all"))
            .where(F.size("all") >= F.col("common"))
            .select("content", "size", F.size("all").alias("held"), F.posexplode(F.expr("slice(all, 1, int(size(all) - common + 1))")).alias("place", "at"))
            .select("content", "size", (F.col("held") - F.col("place")).alias("rest"), "at.*"))


def _meeting(x: DataFrame, y: DataFrame, on: list[str], similarity: float) -> DataFrame:
    """`x` joined with `y`, both rows of `_rare_shingles`, without pairs that are too different.

    At the first shingle that two similar sets share, what is left of either holds all that they share.
    """
    enough = F.lit(similarity / (1 + similarity)) * (F.col("x.size") + F.col("y.size")) - 1e-9
    return (x.alias("x").join(y.alias("y"), [F.col(f"x.{name}") == F.col(f"y.{name}") for name in on])
            .where(F.least("x.rest", "y.rest") >= enough))


def _between_components(scratch: Scratch, large: DataFrame, links: DataFrame, similarity: float) -> DataFrame:
    """Pairs `a, b` that share a shingle of the `large` groups, and that `links` do not connect already.

    The sets outside a group's largest component are dealt into parts, each of which meets the whole group, so that no
    task compares a group of any size alone.
    """
    components = connected_components(links).withColumnRenamed("node", "content")
    members = scratch.write(large.join(components, "content", "left").withColumn("component", F.coalesce("component", "content")))
    main = (members.groupBy("shingle", "component").agg(F.count("*").alias("sets")).groupBy("shingle")
            .agg(F.max_by("component", F.struct("sets", "component")).alias("main"), (F.sum("sets") - F.max("sets")).alias("others")).where("others > 0"))
    parts = F.ceil(F.col("others") / F.lit(PART_SETS))
    split = members.join(main, "shingle").withColumns({"other": F.col("component") != F.col("main"), "parts": parts})
    others = split.where("other").withColumn("part", F.pmod(F.xxhash64("content"), F.col("parts")))
    everyone = split.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    pairs = (_meeting(others, everyone, ["shingle", "part"], similarity)
             .where("x.component <> y.component and (x.content > y.content or not y.other)"))
    found = scratch.write(pairs.select(F.greatest("x.content", "y.content").alias("a"), F.least("x.content", "y.content").alias("b")).distinct())
    scratch.drop(members)
    return found


def similar_paragraphs(documents: DataFrame, units: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links `a, b` between different paragraph contents that share a band and are similar enough.

    In each band, every paragraph is compared with the one of the least hash, so that thousands of variants of one
    paragraph give as many pairs, not their square.  Where a band holds more than two, its paragraphs are also compared
    with those that share a rare shingle, because two of them can be similar to each other and not to the least.  If many
    share it, they are compared with one of them first, and then with all to which no chain of links leads yet.
    """
    scratch = Scratch(documents.sparkSession, "similar-paragraphs")
    distinct = scratch.write(units.where("bands is not null").groupBy("content")
                           .agg(F.min(F.struct("id", "first", "words")).alias("place"), F.any_value("bands").alias("bands")))
    keyed = distinct.select("content", F.explode("bands").alias("band"))
    least = keyed.groupBy("band").agg(F.min("content").alias("least"), F.count("*").alias("n")).where("n > 1")
    met = scratch.write(keyed.join(least, "band").groupBy("content", "least").agg(F.max("n").alias("n")))
    ends = met.groupBy("content").agg((F.max("n") > 2).alias("crowded"))
    sets = scratch.write(_shingles(documents, distinct.join(ends, "content").select("place.*", "content")).join(ends, "content"))
    scratch.drop(distinct)

    def similar(pairs: DataFrame) -> DataFrame:
        common = F.size(F.array_intersect("x", "y"))
        return scratch.write(pairs.join(sets.select(F.col("content").alias("a"), F.col("shingles").alias("x")), "a")
                             .join(sets.select(F.col("content").alias("b"), F.col("shingles").alias("y")), "b")
                             .where(common >= F.lit(similarity) * (F.size("x") + F.size("y") - common)).select("a", "b"))

    rare = scratch.write(_rare_shingles(sets.where("crowded"), similarity))
    few, large = rare.where(F.col("n") <= SMALL_GROUP), rare.where(F.col("n") > SMALL_GROUP)
    chosen = large.groupBy("shingle").agg(F.min_by("content", F.xxhash64("content", "shingle")).alias("chosen"))
    pairs = scratch.write(
        met.where("content <> least").select(F.col("content").alias("a"), F.col("least").alias("b"))
        .unionByName(_meeting(few, few, ["shingle"], similarity).where("x.content > y.content").select(F.col("x.content").alias("a"), F.col("y.content").alias("b")))
        .unionByName(large.join(chosen, "shingle").where("content <> chosen").select(F.greatest("content", "chosen").alias("a"), F.least("content", "chosen").alias("b")))
        .distinct())
    links = similar(pairs)
    scratch.drop(met, pairs)
    if not large.isEmpty():
        between = _between_components(scratch, large, links, similarity)
        links = links.unionByName(similar(between))
        scratch.drop(between)
    scratch.drop(rare, sets)
    return links


def _equal_stretches(x: np.ndarray, y: np.ndarray, edits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """How far both word lists agree from their beginning: the place in each where every stretch of equal words ends."""
    i = j = 0
    out = []
    while True:
        n = min(len(x) - i, len(y) - j)
        other = np.flatnonzero(x[i:i + n] != y[j:j + n])
        n = int(other[0]) if len(other) else n
        i, j = i + n, j + n
        out.append((i, j))
        for a, b in edits:
            after = x[i + a:i + a + SHINGLE_WORDS]
            if len(after) == SHINGLE_WORDS and np.array_equal(after, y[j + b:j + b + SHINGLE_WORDS]):
                i, j = i + a, j + b
                break
        else:
            return out


def _growth(n_words: int, sides: list[tuple[np.ndarray, np.ndarray, bool]], similarity: float, reach: int) -> tuple[int, int, bool]:
    """Words by which a run of `n_words` grows to the left and to the right, and whether more than `reach` words are needed to tell.

    Each side has the words next to the run, those next to the place that stays, both outwards, and whether the two
    places are in one document.  There, edits must not shift one place towards the other, or a text would match itself.
    """
    ends = [_equal_stretches(x, y, [e for e in _EDITS if e[0] == e[1] or not same]) for x, y, same in sides]
    if any(len(near) == reach and at + _EDIT_WORDS + SHINGLE_WORDS > reach for side, end in zip(sides, ends) for near, at in zip(side, end[-1])):
        return 0, 0, True
    core = list(range(-min(n_words, 2 * SHINGLE_WORDS), 0))
    inside = n_words - len(core)

    def shingles(which: int) -> set[tuple[int, ...]]:
        left, right = (side[which][:end[-1][which]].tolist() for side, end in zip(sides, ends))
        stretch = left[::-1] + core + right
        return {tuple(stretch[i:i + SHINGLE_WORDS]) for i in range(max(len(stretch) - SHINGLE_WORDS + 1, 1))}

    while max(map(len, ends)) > 1:
        a, b = shingles(0), shingles(1)
        if len(a & b) + inside >= similarity * (len(a | b) + inside):
            break
        # give up the edit that gained the fewest words
        min((end for end in ends if len(end) > 1), key=lambda end: end[-1][0] - end[-2][0]).pop()
    return ends[0][-1][0], ends[1][-1][0], False


def _words_beside(documents: DataFrame, places: DataFrame, reach: int) -> DataFrame:
    """`id, at, after, near`: hashes of up to `reach` words before, or after, each of the `places (id, at, after)`, outwards."""
    wanted = places.distinct().groupBy("id").agg(F.collect_list(F.struct("at", "after")).alias("places"))
    schema = T.StructType([documents.schema["id"], T.StructField("at", T.IntegerType()), T.StructField("after", T.BooleanType()), T.StructField("near", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = find_words(batch.column("text"), NOT_SPACE)
            hashes, rows, found = words.hashes().astype(np.uint32), [], []
            for i, places in enumerate(batch.column("places").to_pylist()):
                text = hashes[words.first[i]:words.first[i + 1]]
                for place in places:
                    at = place["at"]
                    near = text[at:at + reach] if place["after"] else text[max(at - reach, 0):at][::-1]
                    rows.append(i)
                    found.append((at, place["after"], near.tobytes()))
            at, after, near = zip(*found)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)).cast(arrow[0].type), pa.array(at, pa.int32()), pa.array(after), pa.array(near, arrow[3].type)], schema=arrow)

    return documents.join(wanted, "id").select("id", "text", "places").mapInArrow(run, schema).dropDuplicates(["id", "at", "after"])


def _merged(marked: DataFrame) -> DataFrame:
    """Number the runs of `marked (id, first, end)` places that overlap or touch, in a column `run`."""
    by_place = Window.partitionBy("id").orderBy("first", "end")
    return (marked.withColumn("reached", F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("run", F.sum(F.when(F.col("first") <= F.col("reached"), 0).otherwise(1)).over(by_place.rowsBetween(Window.unboundedPreceding, 0))))


def _sides(runs: DataFrame) -> DataFrame:
    """`id, first, end, after, at, kept`: where each run begins and ends, and the same place where it stays."""
    return runs.select("id", "first", "end", F.explode(F.array(
        F.struct(F.lit(False).alias("after"), F.col("first").alias("at"), F.col("left").alias("kept")),
        F.struct(F.lit(True).alias("after"), F.col("end").alias("at"), F.col("right").alias("kept")))).alias("side")).select("id", "first", "end", "side.*")


def _growths(near: DataFrame, runs: DataFrame, sides: DataFrame, similarity: float, reach: int) -> DataFrame:
    """`id, first, end, more_left, more_right, open` of the `runs`: what `_growth` returns for each, given the words `near` their `sides`."""
    kept = near.select(F.struct("id", "at").alias("kept"), "after", F.col("near").alias("kept_near"))
    both = (sides.join(near, ["id", "at", "after"]).join(kept, ["kept", "after"]).groupBy("id", "first", "end")
            .agg(F.sort_array(F.collect_list(F.struct("after", "near", "kept_near", (F.col("kept.id") == F.col("id")).alias("same")))).alias("sides")))
    schema = T.StructType([runs.schema["id"], *[T.StructField(name, T.IntegerType()) for name in ("first", "end", "more_left", "more_right")],
                           T.StructField("open", T.BooleanType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            more = [_growth(end - first, [(np.frombuffer(s["near"], np.uint32), np.frombuffer(s["kept_near"], np.uint32), s["same"]) for s in sides], similarity, reach)
                    for first, end, sides in zip(*(batch.column(name).to_pylist() for name in ("first", "end", "sides")))]
            yield pa.RecordBatch.from_arrays([*[batch.column(name).cast(arrow.field(name).type) for name in ("id", "first", "end")],
                                              *[pa.array([m[k] for m in more], arrow[3 + k].type) for k in range(3)]], schema=arrow)

    return both.mapInArrow(run, schema)


def _grown(scratch: Scratch, documents: DataFrame, runs: DataFrame, similarity: float) -> DataFrame:
    """The `runs (id, first, end, left, right, ...)` with the words on both sides that the places that stay hold too.

    `left` and `right` are the `id, at` where the places that stay begin and end.
    """
    done, reach = [], REACH
    while True:
        sides = _sides(runs)
        near = scratch.write(_words_beside(documents, sides.select("id", "at", "after").unionByName(sides.select("kept.*", "after")), reach))
        tried = scratch.write(runs.join(_growths(near, runs, sides, similarity, reach), ["id", "first", "end"]))
        scratch.drop(near)
        done.append(tried.where("not open"))
        runs, reach = tried.where("open").drop("more_left", "more_right", "open"), 4 * reach
        if runs.isEmpty():
            break
    return (reduce(DataFrame.unionByName, done)
            .withColumn("first", F.col("first") - F.col("more_left")).withColumn("end", F.col("end") + F.col("more_right")))


def repeated_passages(documents: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                      similarity: float = SIMILARITY) -> DataFrame:
    """`id, first_word, n_words, kept_id, component` of every passage that an earlier place already holds.

    Words end at white space and count from 0; A-Z count as a-z.  The place with the smallest id, then the first
    word, keeps a passage.  `kept_id` is the smallest document that holds some of it.  Null and empty texts have no
    passages.  Rows without an id are ignored, and rows that share one are read as one document.
    """
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text")).where("id is not null")
    scratch = Scratch(documents.sparkSession, "repeated-passages")
    units = scratch.write(text_units(rows, min_words))
    links = scratch.write(connected_components(similar_paragraphs(rows, units, similarity)))
    free_finished(documents.sparkSession)
    classes = units.join(links.withColumnRenamed("node", "content"), "content", "left")
    classes = classes.select("id", "first", "words", F.coalesce("component", "content").alias("component"))
    kept = classes.groupBy("component").agg(F.min(F.struct("id", "first")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    marked = (classes.join(kept, "component").where("id <> kept.id or first <> kept.first")
              .select("id", "first", (F.col("first") + F.col("words")).alias("end"), "kept", "component"))
    runs = scratch.write(_merged(marked).groupBy("id", "run").agg(
        F.min("first").alias("first"), F.max("end").alias("end"), F.min("kept.id").alias("kept_id"), F.min("component").alias("component"),
        F.min_by(F.struct("kept.id", F.col("kept.first").alias("at")), F.struct("first", "end")).alias("left"),
        F.max_by(F.struct("kept.id", (F.col("kept.first") + F.col("end") - F.col("first")).alias("at")), F.struct("end", "first")).alias("right")).drop("run"))
    scratch.drop(units, links)
    return (_merged(_grown(scratch, rows, runs, similarity)).groupBy("id", "run")
            .agg(F.min("first").alias("first_word"), (F.max("end") - F.min("first")).alias("n_words"),
                 F.min("kept_id").alias("kept_id"), F.min("component").alias("component"))
            .where(F.col("n_words") >= min_words).select(F.col("id").alias(id), "first_word", "n_words", "kept_id", "component"))


def remove_passages(documents: DataFrame, passages: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the words of their `passages`; all columns stay.

    Text around a gap is joined by a line break.  A document that held nothing else is dropped.  Documents without
    passages stay as they are, null and empty texts too.
    """
    # names longer than those of all columns clash with none
    gap_id, gaps = (name + "_" * max(map(len, documents.columns)) for name in ("id", "gaps"))
    joined = documents.join(passages.groupBy(F.col(id).alias(gap_id)).agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(gaps)),
                            F.col(id) == F.col(gap_id), "left").drop(gap_id)
    whole = joined.where(F.col(gaps).isNull()).drop(gaps)
    schema, arrow = documents.schema, to_arrow_schema(documents.schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            words = find_words(batch.column(text), NOT_SPACE)
            out = []
            for i, (cuts, old) in enumerate(zip(batch.column(gaps).to_pylist(), batch.column(text).to_pylist())):
                data, kept, at = (old or "").encode(), [], 0
                starts = np.append(words.starts[words.first[i]:words.first[i + 1]] - words.offsets[i], len(data))
                for gap in cuts:
                    first = min(gap["first_word"], len(starts) - 1)
                    kept.append(data[at:starts[first]])
                    at = starts[min(first + gap["n_words"], len(starts) - 1)]
                kept.append(data[at:])
                out.append("\n".join(x for x in (part.decode().strip() for part in kept) if x))
            yield pa.RecordBatch.from_arrays([pa.array(out, f.type) if f.name == text else batch.column(f.name).cast(f.type) for f in arrow], schema=arrow)

    return whole.unionByName(joined.where(F.col(gaps).isNotNull()).mapInArrow(run, schema).where(F.col(text) != ""))
