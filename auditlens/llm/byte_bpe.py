"""Byte-level BPE with a public vocabulary: texts to token ids and back.

Each task keeps an in-memory DuckDB database with the vocabulary and its merge table.  New words go through one
recursive query for all of them: token-position rows join the merge table, each word's leftmost pair of the lowest
rank is contracted, and words without a pair are done.  Ids are decoded by an aggregation ordered by position.

Texts repeat their words, so a worker encodes each distinct word once.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from auditlens.llm.words import pieces

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer words are merged one by one: the query's work on a word grows with the square of its length.
LONG_BYTES = 256
#: Words that a worker remembers, and words or tokens that one query reads; both bound memory only.
_MOST_REMEMBERED = 450_000
_QUERY_WORDS = 50_000
_QUERY_TOKENS = 250_000
_BATCH_BYTES = 6 << 20

_MERGE = """
WITH RECURSIVE steps AS (
    SELECT word, place, token, lead(place) OVER w AS next, lead(token) OVER w AS after, 0 AS step
    FROM bytes WINDOW w AS (PARTITION BY word ORDER BY place)
    UNION ALL
    (WITH lowest AS (SELECT word, min((merged::BIGINT << 32) | (place << 16) | next) AS best FROM steps JOIN merges ON a = token AND b = after GROUP BY word),
          pairs AS (SELECT word, (best >> 32)::INTEGER AS merged, ((best >> 16) & 65535)::INTEGER AS first, (best & 65535)::INTEGER AS second FROM lowest),
          joined AS MATERIALIZED (SELECT pairs.*, next AS third, after AS behind FROM pairs JOIN steps ON steps.word = pairs.word AND place = second)
     SELECT word, place, CASE WHEN place = first THEN merged ELSE token END, CASE WHEN place = first THEN third ELSE next END,
            CASE WHEN place = first THEN behind WHEN next = first THEN merged ELSE after END, step + 1
     FROM steps JOIN joined USING (word) WHERE place <> second)),
kept AS MATERIALIZED (SELECT word, place, token, step FROM steps), last AS (SELECT word, max(step) AS step FROM kept GROUP BY word)
SELECT word, list(token ORDER BY place) AS ids FROM kept JOIN last USING (word, step) GROUP BY word ORDER BY word
"""

#: White space behind a space, where a space need not begin a piece.
_UNEVEN = re.compile(r" \s")

_DECODE = "SELECT word, string_agg(hex, '' ORDER BY place) AS hex FROM tokens LEFT JOIN vocabulary USING (id) GROUP BY word ORDER BY word"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def default_ranks() -> str:
    """The multilingual rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _places(words: list) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(w) for w in words], np.int64)
    return np.repeat(np.arange(len(words), dtype=np.int32), sizes), (np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)


class Codec:
    """Encodes and decodes words with one vocabulary, and remembers them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.split = ranks, regex.compile(PATTERN)
        self.database = duckdb.connect(":memory:", config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        self.spaced: dict[str, bytes] = {}

    def _load(self, name: str, **columns) -> None:
        self.database.register("given", pa.table(columns))
        self.database.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")

    def _prepare_merges(self) -> None:
        ranks = self.ranks
        merges = np.array([(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                           if t[:i] in ranks and t[i:] in ranks], np.int32).reshape(-1, 3)
        self._load("merges", a=merges[:, 0], b=merges[:, 1], merged=merges[:, 2])
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def _merge_long(self, word: bytes) -> list[int]:
        """The same contraction for one long word, with a heap of pairs."""
        ranks, parts = self.ranks, {i: word[i:i + 1] for i in range(len(word))}
        after, before = {i: i + 1 for i in parts}, {i: i - 1 for i in parts}
        heap = [(ranks[word[i:i + 2]], i, 2) for i in range(len(word) - 1) if word[i:i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after.get(i)
            if i not in parts or j not in parts or len(parts[i]) + len(parts[j]) != size:
                continue
            parts[i] += parts.pop(j)
            after[i] = after[j]
            before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left in parts and right in parts and (pair := parts[left] + parts[right]) in ranks:
                    heapq.heappush(heap, (ranks[pair], left, len(pair)))
        return [ranks[parts[i]] for i in sorted(parts)]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers; a word that is a token is that token."""
        if not hasattr(self, "single"):
            self._prepare_merges()
        out = [b""] * len(words)
        rest = []
        for i, word in enumerate(words):
            if word in self.ranks:
                out[i] = self.ranks[word].to_bytes(4, "little")
            elif len(word) > LONG_BYTES:
                out[i] = np.array(self._merge_long(word), "<u4").tobytes()
            else:
                rest.append(i)
        for at in range(0, len(rest), _QUERY_WORDS):
            part = rest[at:at + _QUERY_WORDS]
            chosen = [words[i] for i in part]
            word, place = _places(chosen)
            self._load("bytes", word=word, place=place, token=self.single[np.frombuffer(b"".join(chosen), np.uint8)])
            ids = self.database.sql(_MERGE).to_arrow_table()["ids"].combine_chunks()
            ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
            data, ends = ids.flatten().to_numpy().astype("<u4").tobytes(), (4 * np.cumsum(ids.value_lengths().to_numpy())).tolist()
            for i, begin, end in zip(part, [0, *ends], ends):
                out[i] = data[begin:end]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers.

        A space before a visible character always begins a piece of the split pattern.  So a text is cut at
        these spaces first, and only distinct cuts go through the pattern.
        """
        if len(self.spaced) > _MOST_REMEMBERED:
            self.spaced = {}
        cuts = [regex.split(r" (?=\S)", t) if "  " in t or _UNEVEN.search(t) else t.split(" ") for t in texts]
        ends = [c[-1] if t.endswith(" ") and len(c) > 1 and not c[-1] else None for c, t in zip(cuts, texts)]
        for i, end in enumerate(ends):  # a space that ends the text stands before nothing
            if end is not None:
                cuts[i] = [*cuts[i][:-2], cuts[i][-2] + " "]
        firsts = {c[0] for c in cuts}
        new = list(set().union(*(c[1:] for c in cuts)) - self.spaced.keys())
        split = [[p.encode() for p in self.split.findall(x)] for x in [*(" " + x for x in new), *firsts]]
        distinct = list({p for parts in split for p in parts})
        ids = dict(zip(distinct, self.encode_words(distinct)))
        coded = [b"".join([ids[p] for p in parts]) for parts in split]
        self.spaced.update(zip(new, coded))
        first = dict(zip(firsts, coded[len(new):]))
        return [first[c[0]] + b"".join(map(self.spaced.__getitem__, c[1:])) for c in cuts]

    def decode(self, streams: list[bytes]) -> list[bytes]:
        """Bytes of each stream of ids."""
        if not hasattr(self, "decodes"):
            self._load("vocabulary", id=np.array(list(self.ranks.values()), np.uint32), hex=[token.hex() for token in self.ranks])
            self.decodes = True
        # a long stream goes through several queries, so that none needs more memory than another
        most = 4 * _QUERY_TOKENS
        parts = [(i, x[at:at + most]) for i, x in enumerate(streams) for at in range(0, len(x), most)]
        out, at = [[] for _ in streams], 0
        while at < len(parts):
            to, size = at, 0
            while to < len(parts) and (to == at or size + len(parts[to][1]) <= most):
                size, to = size + len(parts[to][1]), to + 1
            ids = [x for _, x in parts[at:to]]
            word, place = _places([np.frombuffer(x, "<u4") for x in ids])
            self._load("tokens", word=word, place=place, id=np.frombuffer(b"".join(ids), "<u4"))
            texts = dict(self.database.execute(_DECODE).fetchall())
            for k, (i, _) in enumerate(parts[at:to]):
                out[i].append(bytes.fromhex(texts[k]))
            at = to
        return [b"".join(x) for x in out]


def _codec(held: dict) -> Codec:
    """The worker's codec.  A Python worker keeps a broadcast value from task to task, and with it the words it knows."""
    if "codec" not in held:
        held["codec"] = Codec(held["ranks"])
    return held["codec"]


def encode_texts(documents: DataFrame, ranks_path: str | None = None, id: str = "doc_id", text: str = "text", with_decoded: bool = False) -> DataFrame:
    """`id, n_tokens, ids` of every row's whole text; `ids` holds little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens.  No special tokens are added or recognised.  With `with_decoded`, the column
    `decoded` holds the bytes that the ids decode to; one worker then does both, where `decode_tokens` starts a second.
    """
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
                           *([T.StructField("decoded", T.BinaryType())] if with_decoded else [])])
    arrow, shared = to_arrow_schema(schema), documents.sparkSession.sparkContext.broadcast({"ranks": read_ranks(ranks_path or default_ranks())})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in pieces(batches, most_bytes=_BATCH_BYTES):
            ids = codec.encode([x or "" for x in batch.column("text").to_pylist()])
            decoded = [pa.array(codec.decode(ids), pa.binary())] if with_decoded else []
            yield pa.RecordBatch.from_arrays([batch.column("id").cast(arrow[0].type), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), *decoded], schema=arrow)

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id)


def decode_tokens(encoded: DataFrame, ranks_path: str | None = None, ids: str = "ids") -> DataFrame:
    """Replace the column `ids` by `decoded`, the bytes that the ids stand for; other columns stay.  Null has no bytes."""
    schema = T.StructType([*(f for f in encoded.schema if f.name != ids), T.StructField("decoded", T.BinaryType())])
    arrow, shared = to_arrow_schema(schema), encoded.sparkSession.sparkContext.broadcast({"ranks": read_ranks(ranks_path or default_ranks())})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in pieces(batches, text=ids, most_bytes=2 * _BATCH_BYTES):
            decoded = codec.decode([x or b"" for x in batch.column(ids).to_pylist()])
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name).cast(f.type) for f in arrow if f.name != "decoded"), pa.array(decoded, pa.binary())], schema=arrow)

    return encoded.mapInArrow(run, schema)


def round_trip(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode every text, decode its ids, and return `doc_id, n_tokens` and digests of the ids and of the decoded bytes."""
    coded = encode_texts(documents, ranks_path, with_decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
