"""Document quality from supervised subword embeddings.

Every word and every run of 3 to 5 characters hashes to a learned vector.  The
vectors of a document are averaged and a softmax layer reads the average, all
trained together by stochastic gradient descent in numpy.  As averaging and the
layer are linear, a trained model folds into one number per hash bucket, so
scoring reads a text once and needs no matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from streamloom.llm.common import TextSlice, find_words, id_remainder, read_table, stored, text_slices

#: Hash buckets for words and for character runs.
WORD_BITS, CHAR_BITS = 16, 17
CHAR_RUNS = (3, 4, 5)
#: Most labelled documents that are learned from, per label.
LEARN_PER_LABEL = 1500
#: Labelled documents are chosen by id, twice as many as are learned from, as some ids have no document.
SPARE = 2

_NOT_SPACE = np.ones(256, dtype=bool)
_NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


def _features(piece: TextSlice) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
    """Buckets and rows of all features of a slice, words first; and the number of rows.

    A word that only repeats the one before goes to bucket 0, so that repetition has a vector of its own.
    """
    words = find_words(piece, _NOT_SPACE)
    bucket = (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64) | 1
    same = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (words.row[1:] == words.row[:-1])) + 1
    bucket[same] = 0
    out = [(bucket, words.row)]
    data = piece.data.astype(np.uint32)
    rows = np.repeat(np.arange(len(piece.offsets) - 1, dtype=np.int32), np.diff(piece.offsets))
    total = np.zeros(len(data), dtype=np.uint32)
    for k in range(max(CHAR_RUNS)):
        m = len(data) - k
        if m <= 0:
            break
        total = total[:m] * np.uint32(0x01000193) + data[k:]
        if k + 1 in CHAR_RUNS:
            inside = rows[:m] == rows[k:]
            value = (total ^ (total >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            out.append(((value[inside] >> np.uint32(32 - CHAR_BITS)).astype(np.int64), rows[:m][inside]))
    return out, len(piece.offsets) - 1


@dataclass
class QualityModel:
    """A trained model folded into one weight per bucket."""

    words: np.ndarray
    chars: np.ndarray
    bias: float

    def score(self, piece: TextSlice) -> np.ndarray:
        """Probability of label 1 for each row; a text without features has only the bias."""
        groups, n = _features(piece)
        logit = np.full(n, self.bias)
        sums, counts = np.zeros(n), np.zeros(n)
        for i, (bucket, row) in enumerate(groups):
            table = self.chars if i else self.words
            part, size = np.bincount(row, table[bucket], n), np.bincount(row, minlength=n)
            if i == 0:
                logit += part / np.maximum(size, 1)
            else:
                sums += part
                counts += size
        logit += sums / np.maximum(counts, 1)
        return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def _sparse(docs: DataFrame) -> DataFrame:
    """Distinct buckets and their shares for each row of (label, text)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                groups, n = _features(piece)
                words, chars = groups[0], tuple(np.concatenate(x) for x in zip(*groups[1:])) if len(groups) > 1 else None
                out = []
                for row in range(n):
                    parts = []
                    for shift, group in ((0, words), (1 << WORD_BITS, chars)):
                        if group is not None:
                            mine = group[0][group[1] == row]
                            bucket, count = np.unique(mine, return_counts=True)
                            parts.append((bucket + shift, count / max(1, len(mine))))
                    out.append(tuple(np.concatenate(x) for x in zip(*parts)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, n),
                     pa.array([x[0].astype(np.int32).tobytes() for x in out], pa.binary()),
                     pa.array([x[1].astype(np.float32).tobytes() for x in out], pa.binary())],
                    names=["label", "buckets", "shares"])

    return docs.mapInArrow(rows, "label int, buckets binary, shares binary")


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
          per_label: int = LEARN_PER_LABEL, width: int = 8, epochs: int = 6, rate: float = 2.0,
          seed: int = 7) -> QualityModel:
    """Learn from at most ``per_label`` documents of each label, chosen by a hash of their ids.

    Ids with a null or contradictory label are left out.  The probability is set
    right for the share of each label among all ``labels``.  Without documents of
    both labels the model knows only that share.
    """
    clean = (labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
             .where("_key is not null and _label in (0, 1)").groupBy("_key")
             .agg(F.min("_label").alias("label"), F.max("_label").alias("_other")).where("label = _other"))
    totals = {r["label"]: r["count"] for r in clean.groupBy("label").count().collect()}
    order = F.xxhash64("_key")
    chosen = [clean.where(F.col("label") == v).orderBy(order, "_key").limit(per_label * SPARE).select("_key", "label")
              for v in (0, 1)]
    known = (docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("text"))
             .join(F.broadcast(chosen[0].unionByName(chosen[1])), "_key"))
    sample = [known.where(F.col("label") == v).orderBy(order, F.length("text")).limit(per_label).select("label", "text")
              for v in (0, 1)]
    # Read part by part, so that the driver's JVM never holds all features at once.
    features = stored(_sparse(sample[0].unionByName(sample[1]).repartition(16)), "quality_features")
    rows = sorted(features.toLocalIterator(), key=tuple)
    rng = np.random.default_rng(seed)
    size = (1 << WORD_BITS) + (1 << CHAR_BITS)
    prior = np.log((totals.get(1, 0) + 1) / (totals.get(0, 0) + 1))
    got = [sum(r["label"] == v for r in rows) for v in (0, 1)]
    if not all(got):
        return QualityModel(np.zeros(1 << WORD_BITS, np.float32), np.zeros(1 << CHAR_BITS, np.float32), float(prior))
    vectors = rng.normal(0, 0.1, (size, width)).astype(np.float32)
    layer, bias = np.zeros((width, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    layer[:, 1] = rng.normal(0, 1, width)
    layer[:, 0] = -layer[:, 1]
    data = [(r["label"], np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["shares"], np.float32)) for r in rows]
    weight = [len(data) / 2 / max(1, x) for x in got]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(data)):
            y, bucket, share = data[i]
            own = vectors[bucket]
            hidden = share @ own
            logit = hidden @ layer + bias
            p = np.exp(logit - logit.max())
            p /= p.sum()
            p[y] -= 1
            p *= step * weight[y]
            change = layer @ p
            layer -= 0.1 * np.outer(hidden, p)
            bias -= 0.1 * p
            vectors[bucket] = own - np.outer(share, change) * 10
    folded = vectors @ (layer[:, 1] - layer[:, 0])
    return QualityModel(folded[:1 << WORD_BITS].astype(np.float32), folded[1 << WORD_BITS:].astype(np.float32),
                        float(bias[1] - bias[0] + prior))


def score(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "score") -> DataFrame:
    """All columns of ``docs`` plus the probability of label 1, which replaces a column of that name.

    A null text counts as empty.
    """
    docs = docs.drop(into)
    schema = StructType([*docs.schema.fields, StructField(into, DoubleType())])
    column = docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(p) for p in text_slices(batch.column(column))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                names=[*batch.schema.names, into])

    return docs.mapInArrow(rows, schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of all documents; learns only from ids whose crc32 is not 1 modulo 3.

    A null id counts as the empty text there; such a document has no label of its own.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(id_remainder(F.col("doc_id"), 3) != 1)
    scored = score(docs, train(docs, labels))
    return scored.select("doc_id", (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
