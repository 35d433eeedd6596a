"""Toxic texts by a linear classifier on character n-grams, scaled by naive Bayes (Wang and Manning, 2012).

A feature is the share of an n-gram among the characters of a text, times the logarithm
of how much more of it toxic texts hold than others.  So n-grams that say nothing weigh
nothing from the start, and logistic regression learns how far to trust the rest.  The
model is linear in the shares: scoring adds up one number for each n-gram of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamloom.llm.common import LOWER, TextSlice, free_name, id_remainder, read_table, stored, text_slices

#: Characters in an n-gram, and hash buckets for all of them.
LENGTHS, BUCKET_BITS = (3, 4, 5), 20
#: Most labelled texts that are learned from, per label; they are chosen by a hash of their ids.
LEARN_PER_LABEL = 2000
#: Labels are chosen twice over, as some ids have no document.
SPARE = 2
#: An n-gram becomes a feature if this many texts hold it and one label holds it e times as often as the other.
LEAST_TEXTS, LEAST_RATIO = 3, 1.0
#: Characters among which an n-gram that occurs once has the value 1; it counts no more than that in the ratio.
UNIT = 200

_U = np.uint32


def characters(piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character of a slice, letters A to Z in lower case and all blanks alike; and its row."""
    data = LOWER[piece.data]
    data[(data >= 9) & (data <= 13)] = 32
    first = np.flatnonzero((data & 0xC0) != 0x80)
    value = data[first].astype(_U)
    more = np.diff(np.append(first, len(data))) - 1
    for k in range(1, min(3, int(more.max(initial=0))) + 1):
        longer = np.flatnonzero(more >= k)
        value[longer] = value[longer] << _U(8) | data[first[longer] + k]
    return value, np.searchsorted(piece.offsets, first, side="right") - 1


def occurrences(piece: TextSlice, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and bucket of each n-gram of a slice that falls into a ``wanted`` bucket; what one counts in each row."""
    value, row = characters(piece)
    total, rows, buckets = np.zeros(len(value), dtype=_U), [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=_U)]
    for k in range(min(max(LENGTHS), len(value))):
        m = len(value) - k
        total = total[:m] * _U(0x01000193) + value[k:] + _U(1)
        if k + 1 in LENGTHS:
            bucket = ((total ^ (total >> _U(15))) * _U(0x85EBCA6B)) >> _U(32 - BUCKET_BITS)
            keep = np.flatnonzero((row[:m] == row[k:]) & wanted[bucket])
            rows.append(row[keep])
            buckets.append(bucket[keep])
    return np.concatenate(rows), np.concatenate(buckets), UNIT / np.maximum(1, np.bincount(row, minlength=len(piece.offsets) - 1))


def features(piece: TextSlice, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and value of each distinct ``wanted`` n-gram of each text of a slice."""
    row, bucket, one = occurrences(piece, wanted)
    found, times = np.unique(row << BUCKET_BITS | bucket, return_counts=True)
    row = found >> BUCKET_BITS
    return row, found & ((1 << BUCKET_BITS) - 1), (times * one[row]).astype(np.float32)


@dataclass
class ToxicityModel:
    """A weight for each bucket, the ratio times what was learned for it; most are 0."""

    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self.used = self.weights != 0

    def score(self, piece: TextSlice) -> np.ndarray:
        """Probability that each text of a slice is toxic."""
        row, bucket, one = occurrences(piece, self.used)
        logit = self.bias + np.bincount(row, self.weights[bucket], len(one)) * one
        return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def _sample(docs: DataFrame, labels: DataFrame, label: str, key: str, text: str, per_label: int) -> DataFrame:
    """At most ``per_label`` labelled texts of each label: (label, text)."""
    clean = (labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label"))
             .where("id is not null and label in (0, 1)").groupBy("id")
             .agg(F.min("label").alias("label"), F.max("label").alias("other")).where("label = other"))
    order = F.xxhash64("id")
    some = [clean.where(F.col("label") == v).orderBy(order, "id").limit(per_label * SPARE).select("id", "label") for v in (0, 1)]
    known = stored(docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
                   .join(F.broadcast(some[0].unionByName(some[1])), "id"), "toxicity_sample")
    kept = [known.where(F.col("label") == v).orderBy(order, "id", "text").limit(per_label) for v in (0, 1)]
    return stored(kept[0].unionByName(kept[1]).select("label", "text"), "toxicity_sample")


def _totals(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many texts hold each bucket, then how much of it each label has; and the number of texts of each label."""
    everything = np.ones(1 << BUCKET_BITS, dtype=bool)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = np.zeros((3, 1 << BUCKET_BITS), dtype=np.float32), np.zeros(2, dtype=np.int64)
        for batch in batches:
            label = batch.column(0).to_numpy()
            texts += np.bincount(label, minlength=2)
            for piece in text_slices(batch.column(1)):
                row, bucket, value = features(piece, everything)
                held[0] += np.bincount(bucket, minlength=1 << BUCKET_BITS)
                for v in (0, 1):
                    own = label[piece.first + row] == v
                    held[v + 1] += np.bincount(bucket[own], np.minimum(1, value[own]), 1 << BUCKET_BITS)
        if texts.any():
            yield pa.RecordBatch.from_arrays([pa.array([held.tobytes()]), pa.array([texts.tobytes()])], names=["held", "texts"])

    held, texts = np.zeros((3, 1 << BUCKET_BITS)), np.zeros(2, dtype=np.int64)
    for r in sample.coalesce(4).mapInArrow(rows, "held binary, texts binary").collect():
        held += np.frombuffer(r["held"], np.float32).reshape(3, -1)
        texts += np.frombuffer(r["texts"], np.int64)
    return held, texts


def _collected(sample: DataFrame, wanted: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Label, wanted buckets and their values of each text of a bounded sample."""
    shared = sample.sparkSession.sparkContext.broadcast(wanted)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                row, bucket, value = features(piece, shared.value)
                cuts = np.searchsorted(row, np.arange(1, piece.last - piece.first))
                parts = [[p.tobytes() for p in np.split(x, cuts)] for x in (bucket.astype(np.int32), value)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(piece.first, len(parts[0])), *map(pa.array, parts)],
                                                 names=["label", "buckets", "values"])

    made = sorted(sample.mapInArrow(rows, "label int, buckets binary, values binary").collect(), key=tuple)
    return [(r["label"], np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["values"], np.float32)) for r in made]


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text",
          per_label: int = LEARN_PER_LABEL, epochs: int = 10, rate: float = 0.2, seed: int = 7) -> ToxicityModel:
    """Learn from at most ``per_label`` texts of each label.

    Ids with a null label or both labels are left out.  Without texts of both labels the model knows only which
    label there is, and with none it scores every text 0.
    """
    sample = _sample(docs, labels, label, key, text, per_label)
    held, texts = _totals(sample)
    weights = np.zeros(1 << BUCKET_BITS)
    if not texts.all():
        return ToxicityModel(weights, float("-inf") if not texts[1] else float("inf"))
    share = (held[1:] + 1) / (texts + 2)[:, None]
    ratio = np.log(share[1] / share[0])
    ratio[(held[0] < LEAST_TEXTS) | (np.abs(ratio) < LEAST_RATIO)] = 0
    data = _collected(sample, ratio != 0)
    steps, bias = np.ones(1 << BUCKET_BITS), 0.0
    rng = np.random.default_rng(seed)
    balance = texts.sum() / 2 / texts
    for _ in range(epochs):
        for i in rng.permutation(len(data)):
            y, bucket, value = data[i]
            value = value * ratio[bucket]
            error = balance[y] * (1 / (1 + np.exp(-np.clip(bias + weights[bucket] @ value, -30, 30))) - y)
            change = error * value
            steps[bucket] += change * change
            weights[bucket] -= rate * change / np.sqrt(steps[bucket])
            bias -= 0.02 * error
    return ToxicityModel(weights * ratio, bias)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """All columns of ``docs`` plus the probability that the text is toxic, which replaces a column of that name.

    Texts are read whole, however long; a null text counts as empty, and an empty text gets the value that the
    model gives a text without features.  An empty table gives no rows.
    """
    kept = [f for f in docs.schema.fields if f.name != into]
    names = [f.name for f in kept]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(*(F.col(f"`{n}`") for n in names), F.col(text).cast("string").alias(free_name(docs, "body")))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(piece) for piece in text_slices(batch.columns[-1])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                                             names=[*names, into])

    return source.mapInArrow(rows, T.StructType([*kept, T.StructField(into, T.DoubleType())]))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents; learns only from ids whose crc32 is not 0 modulo 5."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(id_remainder(F.col("doc_id"), 5) != 0)
    return score(docs, train(docs, labels)).select(
        "doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
