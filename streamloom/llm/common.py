"""Helpers shared by the text operators: table access and word hashing over whole Arrow buffers.

The heavy loops of these operators run in numpy over the UTF-8 bytes of many
texts at once.  A column of texts is cut into slices of a few megabytes (a
single longer text is a slice of its own), words are found by byte class, and
every word gets a 64-bit hash from one running sum, so no Python object is made
per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.config import materialize, ship_package, work_dir

#: Bytes of text that are worked on at once.
SLICE_BYTES = 1 << 20
#: Words in a shingle.
SHINGLE_WORDS = 5

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of a word after lower-casing: digits, a to z, and all of any non-ASCII character.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[97:123] = ALNUM[128:] = True


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored table with every column it has; Python workers get this package."""
    ship_package(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, which cuts its lineage."""
    return materialize(df, f"{work_dir(df.sparkSession, job)}/table")


def free_name(df: DataFrame, base: str) -> str:
    """A column name made from ``base`` that ``df`` doesn't have in any case."""
    taken = {c.lower() for c in df.columns}
    while base in taken:
        base += "_"
    return base


def id_remainder(id_column: Column, divisor: int) -> Column:
    """crc32 of the id's text modulo ``divisor``; a null id counts as the empty text."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % divisor


@dataclass
class TextSlice:
    """Consecutive rows of a batch and the bytes of their texts."""

    first: int
    last: int
    data: np.ndarray
    #: Where each row's text starts in ``data``; one entry more than rows.
    offsets: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``limit`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, n)
        yield TextSlice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer text comes."""

    def __init__(self):
        self.up = np.ones(1, dtype=_U)
        self.down = np.ones(1, dtype=_U)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, dtype=_U)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of a common integer hash)."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


@dataclass
class Words:
    """Words of a slice: byte bounds, the row each lies in, and 64-bit hashes."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    hashes: np.ndarray
    #: Index of the first word of each row; one entry more than rows.
    bounds: np.ndarray


def find_words(piece: TextSlice, letters: np.ndarray = ALNUM) -> Words:
    """Maximal runs of ``letters`` bytes in the lower-cased texts of a slice."""
    low = LOWER[piece.data]
    inside = np.zeros(len(low) + 1, dtype=bool)
    inside[:-1] = letters[low]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = piece.offsets[1:-1]
    edges = edges[edges < len(low)]
    begins[edges] = inside[edges]
    stops = inside[:-1] & (~inside[1:] | begins[1:])
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(stops) + 1
    up, down = _POWERS.get(len(low) + 1)
    sums = np.zeros(len(low) + 1, dtype=_U)
    np.cumsum((low.astype(_U) + _U(1)) * up[:-1], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    bounds = np.searchsorted(starts, piece.offsets)
    row = np.repeat(np.arange(len(piece.offsets) - 1), np.diff(bounds))
    return Words(starts, ends, row, hashes, bounds)


def shingle_hashes(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, their first word, and row bounds.

    A row of fewer words has one shingle of all its words; a row without words has none.
    """
    n = len(words.hashes)
    counts = np.diff(words.bounds)
    keep = np.zeros(n, dtype=bool)
    total = np.zeros(n, dtype=_U)
    if n >= size:
        m = n - size + 1
        for k in range(size):
            total[:m] = total[:m] * _BASE + words.hashes[k:k + m]
        keep[:m] = words.row[:m] == words.row[size - 1:]
    for r in np.flatnonzero((counts > 0) & (counts < size)):
        a, b = words.bounds[r], words.bounds[r + 1]
        value = _U(b - a)
        with np.errstate(over="ignore"):
            for h in words.hashes[a:b]:
                value = value * _BASE + h
        total[a], keep[a] = value, True
    first = np.flatnonzero(keep)
    bounds = np.searchsorted(first, words.bounds)
    return mix(total[first]), first, bounds


def hash_texts(texts: list[str]) -> tuple[Words, TextSlice]:
    """Words of a few texts at hand, hashed as in :func:`find_words`."""
    piece = next(text_slices(pa.array(texts, pa.string()), 1 << 62))
    return find_words(piece), piece


def in_sorted(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in the sorted ``table``, and whether it is there at all."""
    if not len(table):
        return np.zeros(len(values), dtype=np.int64), np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values
