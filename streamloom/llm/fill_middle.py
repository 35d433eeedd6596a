"""Fill-in-the-middle training texts: a document is cut twice and its parts are put in another order.

A text is cut between units, each a run of non-blank characters with the blanks before
it; blanks at the end of the text are a unit of their own.  The classes of all bytes of
many texts go into one wavelet matrix.  Ranks of the classes that can end a unit add up
to the number of unit ends before any place, and bisection on that number finds the
place of a cut, so a text is never made into a list of its units.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamloom.llm.common import TextSlice, free_name, read_table, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Classes of bytes: blanks, first and later bytes of other characters, and such bytes that end a unit.
BLANK, FIRST, LATER, FIRST_LAST, LATER_LAST = range(5)
CLASS_BITS = 3

_BLANKS = np.zeros(256, dtype=bool)
_BLANKS[[9, 10, 11, 12, 13, 32]] = True


class WaveletMatrix:
    """A sequence of small numbers that counts any of them before any place in a few steps."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        for bit in reversed(range(bits)):
            ones = ((symbols >> bit) & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(packed) // 8 + 1, dtype="<u8")
            words.view(np.uint8)[:len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each place of ``ends``."""
        places = np.append(ends, 0)
        for bit, words, before, zeros in self.levels:
            at = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[at] + np.bitwise_count(words[at] & below)
            places = zeros + ones if symbol >> bit & 1 else places - ones
        return places[:-1] - places[-1]


def byte_classes(piece: TextSlice) -> np.ndarray:
    """The class of each byte of a slice."""
    blank = _BLANKS[piece.data]
    last = np.ones(len(blank), dtype=bool)
    last[:-1] = blank[1:]
    ends = piece.offsets[1:]
    last[ends[ends > 0] - 1] = True
    classes = np.where((piece.data & 0xC0) == 0x80, LATER, FIRST).astype(np.uint8)
    classes[last] += FIRST_LAST - FIRST
    classes[blank] = BLANK
    return classes


class Cuts:
    """Unit and character counts of the texts of a slice, and the places of cuts in them."""

    def __init__(self, piece: TextSlice):
        self.starts, self.ends = piece.offsets[:-1], piece.offsets[1:]
        self.matrix = WaveletMatrix(byte_classes(piece), CLASS_BITS)
        self.first = self._unit_ends(self.starts)
        self.found = self._unit_ends(self.ends) - self.first
        full = self.ends > self.starts
        trailing = np.zeros(len(full), dtype=np.int64)
        trailing[full] = _BLANKS[piece.data[self.ends[full] - 1]]
        self.units = self.found + trailing

    def _unit_ends(self, places: np.ndarray) -> np.ndarray:
        return self.matrix.rank(FIRST_LAST, places) + self.matrix.rank(LATER_LAST, places)

    def after(self, units: np.ndarray) -> np.ndarray:
        """Where each text's first ``units`` units end."""
        low, high = self.starts.copy(), self.ends.copy()
        while (low < high).any():
            middle = (low + high) // 2
            reached = self._unit_ends(middle) - self.first >= units
            high, low = np.where(reached, middle, high), np.where(reached | (low == high), low, middle + 1)
        return np.where(units > self.found, self.ends, low)

    def characters(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        later = [self.matrix.rank(LATER, x) + self.matrix.rank(LATER_LAST, x) for x in (begin, end)]
        return end - begin - (later[1] - later[0])


def _rewritten(piece: TextSlice, draws: np.ndarray, rate: int, suffix_first: int) -> list[pa.Array]:
    """Units, form, prefix and middle lengths and output of each text; ``draws`` holds four numbers a text."""
    cuts = Cuts(piece)
    chosen = np.sort(draws[:, :2] % (cuts.units + 1)[:, None], axis=1)
    one, two = cuts.after(chosen[:, 0]), cuts.after(chosen[:, 1])
    data = piece.data.tobytes()
    form, output = [], []
    for row, (a, b, c, d) in enumerate(zip(cuts.starts.tolist(), one.tolist(), two.tolist(), cuts.ends.tolist())):
        text = data[a:d]
        if not text or draws[row, 2] % 100 >= rate or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)):
            form.append("plain")
            output.append(text)
            continue
        prefix, suffix = PREFIX.encode() + data[a:b], SUFFIX.encode() + data[c:d]
        form.append("spm" if draws[row, 3] % 100 < suffix_first else "psm")
        parts = (suffix, prefix) if form[-1] == "spm" else (prefix, suffix)
        output.append(b"".join([*parts, MIDDLE.encode(), data[b:c]]))
    plain = np.array([f == "plain" for f in form], dtype=bool)
    return [pa.array(cuts.units), pa.array(form, pa.string()), pa.array(cuts.characters(cuts.starts, one), mask=plain),
            pa.array(cuts.characters(one, two), mask=plain), pa.array(output, pa.binary()).cast(pa.string())]


def rearrange(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, rate: int = 50,
              suffix_first: int = 80) -> DataFrame:
    """All columns of ``docs`` plus the text for fill-in-the-middle training.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of those with the suffix before the
    prefix.  Cuts and choices depend on ``seed`` and ``key`` alone, so copies of a row get the same ones.  New
    columns, which replace any of the same name: ``units``, ``form`` (plain, psm or spm), ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``.  A null text counts as empty and a null key as the empty
    text.  Empty texts and those that hold a marker stay plain.  Texts are read whole, however long; an empty
    table gives no rows.
    """
    added = [T.StructField("units", T.LongType()), T.StructField("form", T.StringType()),
             T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
             T.StructField("output", T.StringType())]
    kept = [f for f in docs.schema.fields if f.name not in {a.name for a in added}]
    names = [f.name for f in kept]
    drawn = F.unhex(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256))
    source = docs.select(*(F.col(f"`{n}`") for n in names), F.col(text).cast("string").alias(free_name(docs, "body")),
                         drawn.alias(free_name(docs, "draws")))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *_, body, draws = batch.columns
            for piece in text_slices(body):
                n = piece.last - piece.first
                numbers = np.frombuffer(b"".join(draws.slice(piece.first, n).to_pylist()), ">u4").reshape(n, 8)
                new = _rewritten(piece, numbers[:, :4].astype(np.int64), rate, suffix_first)
                yield pa.RecordBatch.from_arrays([*(c.slice(piece.first, n) for c in batch.columns[:-2]), *new],
                                                 names=[*names, *(a.name for a in added)])

    return source.mapInArrow(rows, T.StructType([*kept, *added]))


def original(output: Column, form: Column) -> Column:
    """The text that :func:`rearrange` made ``output`` from."""
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    prefix_first = F.concat(F.substring_index(F.substring_index(head, SUFFIX, 1), PREFIX, -1), middle,
                            F.substring_index(head, SUFFIX, -1))
    suffix_first = F.concat(F.substring_index(head, PREFIX, -1), middle,
                            F.substring_index(F.substring_index(head, PREFIX, 1), SUFFIX, -1))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)


def rearranged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checksums of all documents' training texts and of the texts rebuilt from them."""
    made = rearrange(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
