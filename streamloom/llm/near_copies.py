"""Near-copies by improved consistent weighted sampling (Ioffe, 2010).

A text is a weighted set of five-word shingles: how often a shingle occurs, times
a mild inverse document frequency.  Each sample picks one shingle of the set such
that two sets pick the same one with a probability equal to their weighted
Jaccard similarity.  Samples are banded; texts that agree on a whole band are
compared exactly.

The texts of each bucket are sent to one task, or to one for each pair of slices of a
large bucket.  There a text is compared only with texts that are in other groups by then,
and one similar pair joins two groups.  So the rows sent grow with the texts, not with
their pairs, and no link between groups is lost.  Equal texts are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.llm.common import TextSlice, find_words, free_name, mix, read_table, shingle_hashes, stored, text_slices
from streamloom.plans.components import connected_components

SIMILARITY = 0.8
#: 12 bands of 4 samples find a pair of similarity 0.8 with probability 0.998, one of 0.9 almost surely.
BANDS, BAND_SAMPLES = 12, 4
#: Bytes and number of the texts in a slice of a bucket, on average.
SLICE_TEXT_BYTES, SLICE_TEXTS = 1 << 22, 2048
#: Bytes of the texts of whole blocks that are compared at once.
COMPARED_BYTES = 1 << 22
#: Document frequencies are kept per hash bucket; their share of all documents does not depend on corpus size.
FREQUENCY_BUCKETS, BLOCK = 1 << 18, 1 << 12
#: Weight that a shingle gains for each factor of ten by which it is rarer.
RARITY = 0.05

_U = np.uint64
_ID_BITS = 44


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Values of r, ln c and beta for 12 random bits each, and a multiplier for each sample.

    r and c are Gamma(2, 1), whose distribution function 1 - (1 + x) exp(-x) is inverted on a grid.
    """
    x = np.linspace(0, 25, 1 << 18)
    part = (np.arange(4096) + 0.5) / 4096
    gamma = np.interp(part, 1 - (1 + x) * np.exp(-x), x)
    odd = mix(np.arange(1, BANDS * BAND_SAMPLES + 1, dtype=_U)) | _U(1)
    return gamma.astype(np.float32), np.log(gamma).astype(np.float32), part.astype(np.float32), odd


def weighted_shingles(piece: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle ids of each row of a slice, their counts, and row bounds."""
    hashes, _, bounds = shingle_hashes(find_words(piece))
    rows = np.repeat(np.arange(len(bounds) - 1, dtype=_U), np.diff(bounds))
    keys = np.sort((rows << _U(_ID_BITS)) | (hashes >> _U(64 - _ID_BITS)))
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0) if len(keys) else np.zeros(0, dtype=np.int64)
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    bounds = np.searchsorted(keys, np.arange(len(bounds), dtype=_U) << _U(_ID_BITS))
    return keys & _U((1 << _ID_BITS) - 1), counts, bounds


def samples(ids: np.ndarray, weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Weighted samples [sample, row] of rows that have shingles; equal numbers mean the same pick."""
    r_of, log_c_of, beta_of, odd = _tables()
    log_weight = np.log(weights).astype(np.float32)
    out = np.empty((len(odd), len(bounds) - 1), dtype=np.uint32)
    for k, factor in enumerate(odd):
        x = (ids + _U(k + 1)) * factor
        x ^= x >> _U(29)
        x *= _U(0xBF58476D1CE4E5B9)
        r = r_of[(x >> _U(52)).astype(np.intp)]
        log_c = log_c_of[((x >> _U(40)) & _U(4095)).astype(np.intp)]
        beta = beta_of[((x >> _U(28)) & _U(4095)).astype(np.intp)]
        level = np.floor(log_weight / r + beta)
        out[k] = np.minimum.reduceat(log_c - r * (level - beta + 1), bounds[:-1]).view(np.uint32)
    return out


def document_weights(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Weight of each frequency bucket, from how many of all rows have a shingle in it."""
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(FREQUENCY_BUCKETS, dtype=np.int64), 0
        for batch in batches:
            total += batch.num_rows
            for piece in text_slices(batch.column(0)):
                ids, _, _ = weighted_shingles(piece)
                np.add.at(found, (ids % _U(FREQUENCY_BUCKETS)).astype(np.int64), 1)
        salt = TaskContext.get().partitionId() % 16
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, FREQUENCY_BUCKETS // BLOCK)), pa.array([salt] * (FREQUENCY_BUCKETS // BLOCK + 1)),
             pa.array([np.array([total]).tobytes(), *(b.tobytes() for b in found.reshape(-1, BLOCK))])],
            names=["block", "salt", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, value in zip(batch.column(0).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(value, np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(sums), pa.array([v.tobytes() for v in sums.values()])],
                                             names=["block", "counts"])

    parts = docs.select(F.col(text).cast("string")).mapInArrow(local, "block long, salt long, counts binary")
    once = parts.repartition("block", "salt").mapInArrow(add, "block long, counts binary")
    found, total = np.zeros(FREQUENCY_BUCKETS, dtype=np.int64), 1
    for block, value in once.collect():
        if block < 0:
            total += int(np.frombuffer(value, np.int64)[0])
        else:
            found[block * BLOCK:(block + 1) * BLOCK] += np.frombuffer(value, np.int64)
    return (1 + RARITY * np.log10(total / np.clip(found, 1, total))).astype(np.float32)


def _digest(text: str) -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text).cast("string"), F.lit(""))))


def _sampled(texts: DataFrame, weights) -> DataFrame:
    """Samples and length of each text that has words: (digest, picks, bytes)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                ids, times, bounds = weighted_shingles(piece)
                full = np.flatnonzero(np.diff(bounds))
                if len(full):
                    weight = times * weights.value[(ids % _U(FREQUENCY_BUCKETS)).astype(np.int64)]
                    picks = samples(ids, weight, np.append(bounds[full], bounds[-1])).T
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(full + piece.first)),
                                                      pa.array([p.tobytes() for p in picks]), pa.array(np.diff(piece.offsets)[full])],
                                                     names=["digest", "picks", "bytes"])

    return texts.mapInArrow(rows, "digest binary, picks binary, bytes long")


def _buckets(sampled: DataFrame) -> DataFrame:
    """One row per text and band: (bucket, digest, bytes)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            picks = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(n, BANDS, BAND_SAMPLES).astype(_U)
            value = np.tile(np.arange(BANDS, dtype=_U), (n, 1))
            for k in range(BAND_SAMPLES):
                value = mix(value * _U(0x9E3779B97F4A7C15) + picks[:, :, k])
            of = pa.array(np.repeat(np.arange(n), BANDS))
            yield pa.RecordBatch.from_arrays([pa.array(value.ravel().view(np.int64)), batch.column(0).take(of), batch.column(2).take(of)],
                                             names=["bucket", "digest", "bytes"])

    return sampled.select("digest", "picks", "bytes").mapInArrow(rows, "bucket long, digest binary, bytes long")


class _Shingles:
    """Weighted shingles of many texts, numbered so that one text can be compared with many at once."""

    def __init__(self, texts: pa.Array, weights: np.ndarray):
        found = [weighted_shingles(piece) for piece in text_slices(texts)]
        ids = np.concatenate([f[0] for f in found])
        self.weight = np.concatenate([f[1] for f in found]) * weights[(ids % _U(FREQUENCY_BUCKETS)).astype(np.int64)]
        self.sizes = np.concatenate([np.diff(f[2]) for f in found])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.total = np.add.reduceat(self.weight, self.starts)
        distinct, self.ids = np.unique(ids, return_inverse=True)
        self.of_one = np.zeros(len(distinct))

    def alike(self, one: int, others: np.ndarray) -> np.ndarray:
        """Whether each of ``others`` has a weighted Jaccard similarity of 0.8 or more with ``one``."""
        own = slice(self.starts[one], self.starts[one] + self.sizes[one])
        self.of_one[self.ids[own]] = self.weight[own]
        sizes = self.sizes[others]
        begin = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[others] - begin, sizes)
        shared = np.add.reduceat(np.minimum(self.weight[at], self.of_one[self.ids[at]]), begin)
        self.of_one[self.ids[own]] = 0
        return shared >= SIMILARITY * (self.total[others] + self.total[one] - shared) * (1 - 1e-6)


def _joining(blocks: DataFrame, weights) -> DataFrame:
    """Links (src, dst) that join all similar texts of each block of (block, side, digest, text).

    Rows of a block come one after the other.  Texts of different sides are compared, or all if the side is 0.
    """
    def links(part: pa.RecordBatch) -> list[tuple[int, int]]:
        block, side = (part.column(i).to_numpy() for i in range(2))
        shingles, found = _Shingles(part.column(3), weights.value), []
        cuts = np.flatnonzero(np.diff(block)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(block)]):
            group, total = np.arange(b - a), shingles.total[a:b]
            for one in range(b - a - 1):
                own, least = slice(one + 1, None), SIMILARITY * (1 - 1e-6)
                near = (group[own] != group[one]) & (total[own] >= least * total[one]) & (total[one] >= least * total[own])
                if side[a]:
                    near &= side[a:b][own] != side[a + one]
                others = one + 1 + np.flatnonzero(near)
                if len(others):
                    others = others[shingles.alike(a + one, a + others)]
                    joined, first = np.unique(group[others], return_index=True)
                    found += [(a + other, a + one) for other in others[first]]
                    group[np.isin(group, joined)] = group[one]
        return found

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0

        def made(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            part = pa.concat_batches(parts)
            ends = zip(*links(part)) if part.num_rows else ()
            src, dst = ([part.column(2).take(pa.array(x)) for x in ends] or [pa.array([], pa.binary())] * 2)
            return pa.RecordBatch.from_arrays([src, dst], names=["src", "dst"])

        for batch in batches:
            block = batch.column(0).to_numpy()
            cuts = np.flatnonzero(np.diff(block)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(block)] if len(block) else []):
                if size >= COMPARED_BYTES and waiting[-1].column(0)[-1].as_py() != block[a]:
                    yield made(waiting)
                    waiting, size = [], 0
                waiting.append(batch.slice(a, b - a))
                size += pc.sum(pc.binary_length(waiting[-1].column(3))).as_py() or 0
        if waiting:
            yield made(waiting)

    return blocks.mapInArrow(rows, "src binary, dst binary")


def _links_in_buckets(buckets: DataFrame, texts: DataFrame, weights) -> DataFrame:
    """Links (src, dst) that put texts of one bucket into one group wherever similar texts lead from one to the other."""
    slices = F.ceil(F.greatest(F.sum("bytes") / SLICE_TEXT_BYTES, F.count("*") / SLICE_TEXTS)).alias("slices")
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n"), slices).where("n > 1").select("bucket", "slices")
    own, other = F.pmod(F.xxhash64("digest"), "slices"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    placed = stored(buckets.join(shared, "bucket").select("*", own.alias("own"), other.alias("other"))
                    .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("block"),
                            F.signum(F.col("own") - F.col("other")).cast("int").alias("side"), "digest"), "near_copy_members")
    needed = stored(texts.join(placed.select("digest").distinct(), "digest", "left_semi").dropDuplicates(["digest"]), "near_copy_texts")
    blocks = placed.join(needed, "digest").select("block", "side", "digest", "text")
    return stored(_joining(blocks.repartition("block").sortWithinPartitions("block"), weights), "near_copy_links")


def _links(docs: DataFrame, text: str) -> DataFrame:
    """Verified links between different texts: (src, dst) digests."""
    weights = docs.sparkSession.sparkContext.broadcast(document_weights(docs, text))
    texts = docs.select(_digest(text).alias("digest"), F.col(text).cast("string").alias("text"))
    sampled = stored(_sampled(texts, weights).dropDuplicates(["digest"]), "near_copy_samples")
    return _links_in_buckets(_buckets(sampled), texts, weights)


def _groups(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per different text: its digest, its smallest id and row count, and its group's."""
    rows = docs.select(_digest(text).alias("id"), F.col(key).alias("own_id"))
    nodes = stored(rows.groupBy("id").agg(F.min("own_id").alias("own_id"), F.count("*").alias("own_rows")), "near_copy_nodes")
    labelled = stored(nodes.join(connected_components(nodes.select("id"), _links(docs, text)), "id"), "near_copy_nodes")
    groups = stored(labelled.groupBy("component").agg(
        F.min("own_id").alias("group_id"), F.sum("own_rows").alias("group_rows"), F.count("*").alias("group_texts"),
        F.min(F.struct(F.col("own_id").isNull(), "own_id", "id"))["id"].alias("keeper")), "near_copy_nodes")
    return stored(labelled.join(groups, "component"), "near_copy_nodes")


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group of every row of ``docs``: copies, near-copies and what they link.

    ``group_id`` is the smallest id in the group (null if it has none), ``class_id``
    names the group, ``group_rows`` and ``group_texts`` count its rows and different
    texts.  Null and empty texts are copies of each other; texts without words are
    grouped only with equal ones.  Other columns are not read; an empty table gives
    no rows.
    """
    groups = _groups(docs, key, text).select(
        F.col("id").alias("digest"), "group_id", F.lower(F.hex("component")).alias("class_id"), "group_rows", "group_texts")
    rows = docs.select(F.col(key).alias("doc_id"), _digest(text).alias("digest"))
    return rows.join(groups, "digest").drop("digest")


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group, with all its columns: that of the smallest id, or any of several such rows."""
    digest, own = free_name(docs, "digest"), free_name(docs, "own_id")
    keepers = _groups(docs, key, text).where("id = keeper").select(F.col("id").alias(digest), F.col("own_id").alias(own))
    first = docs.withColumn(digest, _digest(text)).join(keepers, digest).where(F.col(key).eqNullSafe(F.col(own)))
    return first.dropDuplicates([digest]).select(*docs.columns)


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of copies and near-copies among all documents."""
    return group_near_copies(read_table(spark, base_dir, "documents"))
