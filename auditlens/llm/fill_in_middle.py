"""Rearranges documents so that a model learns to fill in what is missing in their middle.

A document is cut, between lines, into prefix, middle and suffix.  The middle is moved to the end behind markers:

    psm:  <P>prefix<S>suffix<M>middle        spm:  <S>suffix<P>prefix<M>middle

Documents travel as compressed pieces of at most PIECE_CHARS characters.  Spark sorts them by document and place in the output, so a
task puts outputs together piece by piece, however long a document is.  The original is restored from the output alone: its
markers tell which part a piece belongs to, and a second sort brings the parts back into order.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE_CHARS = 1 << 16
#: Characters of so many texts help to compress the pieces of all, which are often too short to compress well alone.
SAMPLE_TEXTS, SAMPLE_CHARS = 200, 160
UNIT = re.compile(r"[^\n]*\n|[^\n]+")
#: Markers, and the place of their parts in the original text.
MARKERS = {"<P>": 0, "<M>": 1, "<S>": 2}
#: Each marker stands before its part.
LAYOUTS = {"plain": [""], "psm": ["<P>", "<S>", "<M>"], "spm": ["<S>", "<P>", "<M>"]}


@dataclass(frozen=True)
class Choices:
    """How documents are cut: everything follows from the seed and the document's id.

    `percent` of the documents are rearranged, and `spm_percent` of these put the suffix first.
    """

    seed: int = 7
    percent: int = 100
    spm_percent: int = 50

    def cut(self, doc_id: int | None, text: str) -> tuple[str, int, int, int]:
        """Form, number of lines, and where prefix and middle end."""
        digest = hashlib.sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        first, second, kept, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
        ends = [0, *(unit.end() for unit in UNIT.finditer(text))]
        low, high = sorted((first % len(ends), second % len(ends)))
        plain = not text or any(marker in text for marker in MARKERS) or kept % 100 >= self.percent
        return "plain" if plain else "spm" if order % 100 < self.spm_percent else "psm", len(ends) - 1, ends[low], ends[high]


@dataclass(frozen=True)
class Packing:
    """Compression of pieces by the words of some sample texts."""

    words: bytes

    def pack(self, text: str) -> bytes:
        packer = zlib.compressobj(wbits=-15, zdict=self.words)
        return packer.compress(text.encode()) + packer.flush()

    def unpack(self, piece: bytes) -> bytes:
        return zlib.decompressobj(wbits=-15, zdict=self.words).decompress(piece)


def _cut_rows(choices: Choices, packing: Packing):
    """Pieces of each row, keyed by row number and place in the output; a head with the row's facts comes first."""
    def run(partition: int, rows: Iterable) -> Iterator[tuple]:
        for number, (doc_id, text) in enumerate(rows):
            row, place = (partition << 40) + number, 0
            form, n, low, high = choices.cut(doc_id, text)
            chars = (None, None) if form == "plain" else (low, high - low)
            yield (row, 0), (doc_id, n, form, *chars)
            parts = {"": text, "<P>": text[:low], "<M>": text[low:high], "<S>": text[high:]}
            for marker in LAYOUTS[form]:
                part = parts[marker]
                for at in range(0, max(len(part), 1), PIECE_CHARS):
                    place += 1
                    yield (row, place), ("" if at else marker, packing.pack(part[at:at + PIECE_CHARS]))
    return run


def output_pieces(documents: DataFrame, choices: Choices = Choices(), id: str = "doc_id", text: str = "text") -> tuple[RDD, Packing]:
    """Outputs as `((row, place), (marker, packed piece))`, each row's together and in order, and how to unpack them.

    Place 0 holds `(id, lines, form, prefix_chars, middle_chars)`.  A piece that follows a marker has it in front.  Rows are
    told apart by their place in the table, so repeated ids and repeated rows each have their output.  Null texts are empty.
    """
    texts = documents.select(id, F.coalesce(text, F.lit("")).alias("text"))
    packing = Packing("".join(r[0] for r in texts.select(F.substring("text", 1, SAMPLE_CHARS)).limit(SAMPLE_TEXTS).collect()).encode())
    rows = texts.rdd
    pieces = rows.mapPartitionsWithIndex(_cut_rows(choices, packing))
    return pieces.repartitionAndSortWithinPartitions(max(1, rows.getNumPartitions()), lambda key: key[0]), packing


def _joined(packing: Packing):
    """Whole outputs."""
    def run(pieces: Iterable[tuple]) -> Iterator[tuple]:
        head, held = None, []
        for (_, place), value in pieces:
            if place:
                held.append(value[0].encode() + packing.unpack(value[1]))
                continue
            if head:
                yield *head, b"".join(held).decode()
            head, held = value, []
        if head:
            yield *head, b"".join(held).decode()
    return run


def _keyed_by_part(packing: Packing):
    """Digest each output, and key its pieces by row, part and place, as only its markers tell."""
    def run(pieces: Iterable[tuple]) -> Iterator[tuple]:
        head = None
        for (row, place), value in pieces:
            if not place:
                if head:
                    yield (last, -1, 0), (*head, digest.hexdigest())
                last, head, digest, part = row, value, hashlib.sha256(), 0
                continue
            marker, piece = value
            digest.update(marker.encode() + packing.unpack(piece))
            part = MARKERS.get(marker, part)
            yield (row, part, place), piece
        if head:
            yield (last, -1, 0), (*head, digest.hexdigest())
    return run


def _restored(packing: Packing):
    """Digest each restored text."""
    def run(pieces: Iterable[tuple]) -> Iterator[tuple]:
        head = None
        for (_, part, _), value in pieces:
            if part >= 0:
                digest.update(packing.unpack(value))
                continue
            if head:
                yield *head, digest.hexdigest()
            head, digest = value, hashlib.sha256()
        if head:
            yield *head, digest.hexdigest()
    return run


def _schema(documents: DataFrame, id: str, *more: str) -> T.StructType:
    return T.StructType([T.StructField(id, documents.schema[id].dataType), T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
                         T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()), *(T.StructField(name, T.StringType()) for name in more)])


def rearrange_documents(documents: DataFrame, choices: Choices = Choices(), id: str = "doc_id", text: str = "text") -> DataFrame:
    """`id, n, form, prefix_chars, middle_chars, output` of every row.

    `n` is the number of lines.  Empty texts and texts that hold a marker stay as they are (`plain`, without lengths).
    """
    outputs, packing = output_pieces(documents, choices, id, text)
    return documents.sparkSession.createDataFrame(outputs.mapPartitions(_joined(packing)), _schema(documents, id, "output"), verifySchema=False)


def round_trip(documents: DataFrame, choices: Choices = Choices(), id: str = "doc_id", text: str = "text") -> DataFrame:
    """As `rearrange_documents`, but with the digests of each output and of the text restored from it."""
    outputs, packing = output_pieces(documents, choices, id, text)
    restored = (outputs.mapPartitions(_keyed_by_part(packing)).repartitionAndSortWithinPartitions(outputs.getNumPartitions(), lambda key: key[0])
                .mapPartitions(_restored(packing)))
    return documents.sparkSession.createDataFrame(restored, _schema(documents, id, "output_sha256", "restored_sha256"), verifySchema=False)
