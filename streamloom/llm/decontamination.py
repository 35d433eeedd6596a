"""Benchmark passages in documents, found by SimHash over item-sized windows.

Each benchmark item has a 64-bit SimHash of its five-word shingles.  Every window
of a document that is as long as an item gets one too, and a multi-index over
blocks of the fingerprint gives all items within a Hamming radius: if all eight
blocks of a pair differed in three or more bits, the pair would differ in 24 or
more, so looking up each block with up to two bits changed misses none within 23.
Candidates are then compared exactly by the weighted Jaccard similarity of their
shingle counts.  A window that shares no shingle with any item has similarity 0,
so windows are only taken around shared shingles; the result is the same.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.llm.common import (SHINGLE_WORDS, TextSlice, find_words, hash_texts, in_sorted, read_table,
                                   shingle_hashes, text_slices)

BLOCKS, BLOCK_CHANGES = 8, 2
RADIUS = BLOCKS * (BLOCK_CHANGES + 1) - 1
SIMILARITY = 0.8
#: Items that are broadcast at once; more items take further passes over the documents.
ITEMS_AT_ONCE = 20_000
#: Windows that are fingerprinted at once.
WINDOWS_AT_ONCE = 1 << 14

_ONES = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)


def _signs(hashes: np.ndarray) -> np.ndarray:
    """One row of 64 values, 1 or -1, for each hash."""
    bits = np.unpackbits(np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int32) * 2 - 1


def weighted_jaccard(a: Counter, b: Counter) -> float:
    """Sum of smaller counts over sum of larger counts."""
    shared = sum(min(n, b[x]) for x, n in a.items() if x in b)
    return shared / (a.total() + b.total() - shared) if shared else 0.0


class ItemIndex:
    """Fingerprints, shingles and the multi-index of a block of benchmark items."""

    def __init__(self, ids: list, texts: list[str]):
        words, _ = hash_texts(texts)
        self.ids = ids
        self.shingles: dict[int, Counter] = {}
        by_length: dict[int, list[int]] = {}
        for i, n in enumerate(np.diff(words.bounds)):
            if n:
                by_length.setdefault(int(n), []).append(i)
        self.lengths: list[int] = []
        self.items: list[np.ndarray] | np.ndarray = []
        self.prints: list[np.ndarray] | np.ndarray = []
        grams: dict[int, list] = {}
        for length, items in by_length.items():
            size = min(length, SHINGLE_WORDS)
            hashes, _, bounds = shingle_hashes(words, size)
            prints = []
            for i in items:
                own = hashes[bounds[i]:bounds[i + 1]]
                self.shingles[i] = Counter(own.tolist())
                grams.setdefault(size, []).append(own)
                prints.append(np.packbits(_signs(own).sum(axis=0) > 0))
            self.lengths.append(length)
            self.items.append(np.array(items))
            self.prints.append(np.array(prints))
        # One table per block for all lengths: place 256 * length's number + block value.
        self.tables = []
        near = [np.flatnonzero(_ONES[np.arange(256) ^ v] <= BLOCK_CHANGES) for v in range(256)]
        for b in range(BLOCKS):
            lists: list[list[int]] = [[] for _ in range(256 * len(self.lengths))]
            number = 0
            for group, prints in enumerate(self.prints):
                for v in prints[:, b]:
                    for w in near[v]:
                        lists[256 * group + w].append(number)
                    number += 1
            self.tables.append((np.cumsum([0, *map(len, lists)]), np.array([k for x in lists for k in x], dtype=np.int64)))
        self.items = np.concatenate([np.zeros(0, dtype=np.int64), *self.items])
        self.prints = np.concatenate([np.zeros((0, 8), dtype=np.uint8), *self.prints])
        self.grams = {size: np.unique(np.concatenate(x)) for size, x in grams.items()}

    def lookup(self, group: np.ndarray, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of a window and an item of the window's length that lie within the radius."""
        found = []
        for b, (starts, listed) in enumerate(self.tables):
            value = 256 * group + prints[:, b]
            count = starts[value + 1] - starts[value]
            window = np.repeat(np.arange(len(value)), count)
            inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            found.append(window * len(self.items) + listed[np.repeat(starts[value], count) + inner])
        window, item = np.divmod(np.unique(np.concatenate(found)), len(self.items))
        close = _ONES[prints[window] ^ self.prints[item]].sum(axis=1) <= RADIUS
        yield from zip(window[close].tolist(), self.items[item[close]].tolist())

    def search(self, piece: TextSlice) -> Iterator[tuple[int, int, float, int, int]]:
        """Row, item, similarity, first word and length of the best window of each item in each row."""
        words = find_words(piece)
        for size, grams in self.grams.items():
            hashes, first, bounds = shingle_hashes(words, size)
            hit = in_sorted(hashes, grams)[1]
            for row in np.unique(words.row[first[hit]]) if hit.any() else ():
                a, b = bounds[row], bounds[row + 1]
                for item, (similarity, start, n) in sorted(self._search_row(hashes[a:b], hit[a:b], size).items()):
                    yield int(row), item, similarity, start, n

    def _search_row(self, hashes: np.ndarray, hit: np.ndarray, size: int) -> dict[int, tuple[float, int, int]]:
        n = len(hashes)
        before = np.concatenate([[0], np.cumsum(hit)])
        low, high = int(np.argmax(hit)), n - int(np.argmax(hit[::-1]))
        groups, starts, stops = [], [], []
        for group, length in enumerate(self.lengths):
            if min(length, SHINGLE_WORDS) != size:
                continue
            per = length - size + 1
            # Windows may start before the text or end after it, as a passage may be cut there.
            stop = np.arange(low + 1, high + per)
            start, stop = np.maximum(stop - per, 0), np.minimum(stop, n)
            # An item shares at least SIMILARITY of its shingles with any window that is as similar.
            full = np.flatnonzero(before[stop] - before[start] >= SIMILARITY * per - 1e-9)
            groups.append(np.full(len(full), group))
            starts.append(start[full])
            stops.append(stop[full])
        group, start, stop = map(np.concatenate, (groups, starts, stops))
        best: dict[int, tuple[float, int, int]] = {}
        if not len(group):
            return best
        order = np.argsort(start, kind="stable")
        for part in range(0, len(order), WINDOWS_AT_ONCE):
            own = order[part:part + WINDOWS_AT_ONCE]
            a, b = start[own], stop[own]
            first, last = a.min(), b.max()
            sums = np.zeros((last - first + 1, 64), dtype=np.int32)
            np.cumsum(_signs(hashes[first:last]), axis=0, out=sums[1:])
            prints = np.packbits(sums[b - first] - sums[a - first] > 0, axis=1)
            for window, item in self.lookup(group[own], prints):
                i, j = int(a[window]), int(b[window])
                similarity = weighted_jaccard(Counter(hashes[i:j].tolist()), self.shingles[item])
                if similarity >= SIMILARITY and similarity > best.get(item, (0.0,))[0]:
                    best[item] = (similarity, i, j - i + size - 1)
        return best


def _indexes(items: DataFrame, key: str, text: str) -> Iterator[ItemIndex]:
    rows = items.select(key, F.coalesce(F.col(text), F.lit(""))).toLocalIterator()
    while block := list(islice(rows, ITEMS_AT_ONCE)):
        yield ItemIndex([r[0] for r in block], [r[1] for r in block])


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, nearly or exactly, with the best place of each.

    One row per row of ``docs`` and item with a window of similarity 0.8 or more.  Case
    and punctuation don't count.  Texts or items that are null or have no words match
    nothing; repeated rows each give their own rows; without items there are none.
    """
    narrow = docs.select(docs[key].alias("doc_id"), docs[text].cast("string").alias("text"))
    kinds = [narrow.schema["doc_id"].dataType.simpleString(), items.schema[item_key].dataType.simpleString()]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, first_word long, n_words long"
    found = None
    for index in _indexes(items, item_key, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in text_slices(batch.column(1)):
                    rows = list(shared.value.search(piece))
                    if rows:
                        row, item, similarity, start, n = zip(*rows)
                        ids = batch.column(0).slice(piece.first, piece.last - piece.first)
                        yield pa.RecordBatch.from_arrays(
                            [ids.take(pa.array(row)), pa.array([shared.value.ids[i] for i in item]),
                             pa.array(similarity), pa.array(start, pa.int64()), pa.array(n, pa.int64())],
                            names=["doc_id", "item_id", "similarity", "first_word", "n_words"])

        part = narrow.mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                      item_text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    column = docs.columns.index(text)
    for index in _indexes(items, item_key, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                for piece in text_slices(batch.column(column)):
                    for row, *_ in shared.value.search(piece):
                        clean[piece.first + row] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents that hold an item of the benchmark table."""
    return find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
