"""Document likelihood under a language model that sums over all subword segmentations.

A text is a sequence of words and one end mark.  A word's probability comes from
how often the training documents hold it, discounted, and for the rest from a
lattice: every way to cut the word into pieces of an existing subword vocabulary
counts with the product of its pieces' probabilities, summed by a forward
recursion in log space.  So unseen words get a probability from their parts.

Piece scores start from the vocabulary's own order of merges and are fitted to all
training words by expectation maximisation.  Word counts are exact and may be
of any number: the most frequent words go to every task, all others are joined.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.llm.common import id_remainder, mix, read_table, stored, text_slices

#: The end of a text, as a token; no word can be equal to it.
END = b"\n"
#: Most frequent words whose counts every task gets, and the longest such word in bytes.
HEAD_WORDS, HEAD_LENGTH = 1 << 18, 64
#: Part of each word's count that goes to the lattice.
DISCOUNT = 0.75
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 400_000
#: Words that a lattice is computed for at once, and cells of its table of pieces.
WORDS_AT_ONCE, TABLE_CELLS = 1 << 14, 12 << 20

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)


def tokens(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case."""
    return text.lower().split()


@dataclass
class PieceLattice:
    """Pieces of a subword vocabulary, found by hash, with log probabilities; the last score ends a word."""

    keys: np.ndarray
    scores: np.ndarray
    #: Lengths in bytes that pieces have, ascending; all up to the longest if not given.
    lengths: tuple[int, ...] = tuple(range(1, 129))

    @classmethod
    def from_ranks(cls, path: str) -> PieceLattice:
        """Pieces of a rank file (base64 piece, blank, rank per line), without blanks and capitals."""
        pieces: dict[bytes, int] = {}
        with open(path, "rb") as lines:
            for line in lines:
                piece, rank = line.split()
                piece = base64.b64decode(piece).strip().lower()
                if piece and len(piece.split()) == 1:
                    pieces.setdefault(piece, int(rank))
        pieces |= {bytes([b]): pieces.get(bytes([b]), b) for b in range(256)}
        keys = np.array([_piece_key(p) for p in pieces], dtype=_U)
        order = np.argsort(keys)
        weight = 1 / (np.fromiter(pieces.values(), float) + 100)[order]
        return cls(keys[order], np.log(np.append(weight / weight.sum() * 0.7, 0.3)), tuple(sorted({len(p) for p in pieces})))

    def _edges(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Piece number of each word [word], end and length, or the number of pieces where there is none."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        width = int(sizes.max(initial=0))
        data = np.zeros((len(words), width), dtype=np.uint8)
        data[np.arange(width) < sizes[:, None]] = np.frombuffer(b"".join(words), np.uint8)
        edges = np.full((min(width, self.lengths[-1]), width + 1, len(words)), len(self.keys), dtype=np.int32)
        total = np.zeros((len(words), width), dtype=_U)
        longest = 0
        for k in range(len(edges)):
            total = total[:, :width - k] * _BASE + data[:, k:] + _U(1)
            if k + 1 not in self.lengths:
                continue
            key = mix(total)
            inside = np.arange(k, width) < sizes[:, None]
            own = key[inside]
            at = np.minimum(np.searchsorted(self.keys, own), len(self.keys) - 1)
            if not len(own):
                continue
            found = np.full(key.shape, len(self.keys), dtype=np.int32)
            found[inside] = np.where(self.keys[at] == own, at, len(self.keys))
            edges[k, k + 1:] = found.T
            if (found < len(self.keys)).any():
                longest = k + 1
        return edges[:longest], sizes

    def _forward(self, edges: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Log probability of each prefix [end, word]."""
        alpha = np.full(edges.shape[1:], -np.inf)
        alpha[0] = 0
        for end in range(1, len(alpha)):
            ways = np.stack([alpha[end - k - 1] + scores[edges[k, end]] for k in range(min(end, len(edges)))])
            top = ways.max(axis=0)
            top[np.isneginf(top)] = 0
            with np.errstate(divide="ignore"):
                alpha[end] = top + np.log(np.exp(ways - top).sum(axis=0))
        return alpha

    def _batches(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
        start = 0
        while start < len(order):
            length = len(words[order[start]]) + 8
            size = max(1, min(WORDS_AT_ONCE, TABLE_CELLS // (length * max(12, min(length, self.lengths[-1])))))
            own = order[start:start + size]
            while len(own) > 1 and len(words[own[-1]]) > 2 * len(words[own[0]]) + 8:
                own = own[:len(own) // 2]
            yield own, *self._edges([words[i] for i in own])
            start += len(own)

    def score(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word over all its segmentations."""
        out = np.zeros(len(words))
        scores = np.append(self.scores[:-1], -np.inf)
        for own, edges, sizes in self._batches(words):
            out[own] = self._forward(edges, scores)[sizes, np.arange(len(own))] + self.scores[-1]
        return out

    def expected(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in the words, each counted ``counts`` times."""
        uses = np.zeros(len(self.keys) + 1)
        scores = np.append(self.scores[:-1], -np.inf)
        for own, edges, sizes in self._batches(words):
            alpha = self._forward(edges, scores)
            column = np.arange(len(own))
            beta = np.full_like(alpha, -np.inf)
            beta[sizes, column] = 0
            whole = alpha[sizes, column]
            for end in range(len(alpha) - 1, 0, -1):
                for k in range(min(end, len(edges))):
                    piece = edges[k, end]
                    way = scores[piece] + beta[end]
                    beta[end - k - 1] = np.logaddexp(beta[end - k - 1], way)
                    share = np.exp(alpha[end - k - 1] + way - whole) * counts[own]
                    uses += np.bincount(piece, share, len(uses))
        return uses[:-1]

    def fitted(self, uses: np.ndarray, words: float) -> PieceLattice:
        """The lattice with scores from expected uses; every piece keeps a little probability."""
        weight = np.append(uses + 0.01, max(words, 1.0))
        return PieceLattice(self.keys, np.log(weight / weight.sum()), self.lengths)


def _piece_key(piece: bytes) -> int:
    total = 0
    for b in piece:
        total = (total * int(_BASE) + b + 1) & (1 << 64) - 1
    return int(mix(np.array([total], dtype=_U))[0])


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word, and the end of a text, occurs in all rows: (word, n)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def batch_of() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                counts.update(tokens(value.as_buffer().to_pybytes()))
                if len(counts) > COUNTED_WORDS:
                    yield batch_of()
                    counts.clear()
            counts[END] += batch.num_rows
        yield batch_of()

    text_bytes = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    return text_bytes.mapInArrow(rows, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


def fit_pieces(lattice: PieceLattice, counts: DataFrame, rounds: int = 2) -> PieceLattice:
    """Fit piece scores to all counted words; each round is one pass over the distinct words.

    Each word counts once, as the lattice stands for words that are rare or new.
    """
    words = counts.where(F.col("word") != F.lit(END))
    for _ in range(rounds):
        shared = counts.sparkSession.sparkContext.broadcast(lattice)

        def rows(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            uses, total = np.zeros(len(shared.value.keys)), 0
            for batch in batches:
                uses += shared.value.expected(batch.column(0).to_pylist(), np.ones(batch.num_rows))
                total += batch.num_rows
            piece = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(piece, -1)), pa.array(np.append(uses[piece], total))],
                                             names=["piece", "uses"])

        found = words.mapInArrow(rows, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas()
        uses = np.zeros(len(lattice.keys))
        real = found[found["piece"] >= 0]
        uses[real["piece"]] = real["uses"]
        lattice = lattice.fitted(uses, float(found.loc[found["piece"] < 0, "uses"].sum()))
    return lattice


def score_documents(docs: DataFrame, training: DataFrame, ranks_path: str, key: str = "doc_id",
                    text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Score every row's whole text with a model of the texts in ``training``.

    ``score`` is the log10 probability of the text's words and its end.  ``base_score``
    is that of a plain add-half word model, for comparison.  ``n_known`` counts tokens
    that the training texts hold.  A null or empty text is only its end.  Rows with
    equal keys are scored apart; besides ``carry`` no other column is read.  Without
    training texts, all words are unknown and piece scores are the vocabulary's own.
    """
    spark = docs.sparkSession
    counts = stored(count_words(training, text), "word_counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_all, distinct = int(totals[0]), int(totals[1])
    lattice = PieceLattice.from_ranks(ranks_path)
    if distinct:
        lattice = fit_pieces(lattice, counts)
    in_head = F.octet_length("word") <= HEAD_LENGTH
    top = counts.where(in_head).orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toArrow()
    words, n = top.column("word").to_pylist(), top.column("n").to_numpy()

    def model_score(c: np.ndarray, log_lattice: np.ndarray) -> np.ndarray:
        """log10 of the discounted share plus the lattice's part."""
        spare = (DISCOUNT * distinct / n_all) if n_all else 1.0
        seen = np.maximum(c - DISCOUNT, 0) / max(n_all, 1)
        with np.errstate(divide="ignore"):
            return np.logaddexp(np.log(seen), np.log(spare) + log_lattice) / np.log(10)

    def base_score(c):
        return np.log10((c + 0.5) / (n_all + 0.5 * (distinct + 1)))

    # The end of a text has no letters; its part of the lattice is that of an empty word.
    head = spark.sparkContext.broadcast((
        {w: i for i, w in enumerate(words)}, base_score(n), model_score(n, lattice.score([b"" if w == END else w for w in words])),
        lattice))

    fields = ["uid", "doc_id", *carry, "word", "own", "times", "known", "base", "model"]
    numbered = docs.select(F.monotonically_increasing_id().alias("uid"), F.col(key).alias("doc_id"), *carry,
                           F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text with all that its frequent words give, and a row per other word of it."""
        number, base, model, pieces = head.value
        end = number.get(END)
        if end is None:
            final = base_score(np.zeros(1))[0], model_score(np.zeros(1), pieces.score([b""]))[0], 0
        else:
            final = base[end], model[end], 1
        for batch in batches:
            for piece in text_slices(batch.column(batch.num_columns - 1), 4 << 20):
                part = batch.slice(piece.first, piece.last - piece.first)
                sums, rare_row, rare_word, rare_times = [], [], [], []
                for i, (a, b) in enumerate(zip(piece.offsets[:-1].tolist(), piece.offsets[1:].tolist())):
                    found = Counter(tokens(piece.data[a:b].tobytes()))
                    at = np.fromiter((number.get(w, -1) for w in found), np.int64, len(found))
                    times = np.fromiter(found.values(), np.int64, len(found))
                    rare = np.flatnonzero(at < 0)
                    if len(rare):
                        listed = list(found)
                        rare_row.append(np.full(len(rare), i))
                        rare_word += [listed[j] for j in rare]
                        rare_times.append(times[rare])
                    at, known = at[at >= 0], times[at >= 0]
                    sums.append((int(times.sum()) + 1, int(known.sum()) + final[2],
                                 float(known @ base[at]) + final[0], float(known @ model[at]) + final[1]))
                uid = part.column(0).to_numpy()
                # Such a key is no word, and each is different, so these rows spread evenly in the join.
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array([b"\n%d" % u for u in uid], pa.binary()), pa.array([True] * len(uid)),
                     *map(pa.array, zip(*sums))], names=fields)
                if rare_word:
                    row, different = np.concatenate(rare_row), {w: j for j, w in enumerate(dict.fromkeys(rare_word))}
                    lattices = pieces.score(list(different))[[different[w] for w in rare_word]]
                    nothing = np.zeros(len(row))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(uid[row]), *(pa.nulls(len(row), c.type) for c in part.columns[1:-1]),
                         pa.array(rare_word, pa.binary()), pa.array([False] * len(row)), pa.array(np.concatenate(rare_times)),
                         pa.array(nothing.astype(np.int64)), pa.array(nothing), pa.array(lattices)], names=fields)

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in numbered.schema.fields[:-1])
    found = numbered.mapInArrow(rows, f"{kept}, word binary, own boolean, times long, known long, base double, model double")
    c = F.coalesce(F.col("n"), F.lit(0))
    seen = F.greatest(c - DISCOUNT, F.lit(0.0)) / max(n_all, 1)
    log_spare = float(np.log(DISCOUNT * distinct / n_all)) if n_all else 0.0
    lattice_part = F.col("model") + log_spare
    rare_score = F.when(seen > 0, F.log10(seen + F.exp(lattice_part))).otherwise(lattice_part / float(np.log(10)))
    rare_base = F.log10((c + 0.5) / (n_all + 0.5 * (distinct + 1)))
    own = F.col("own")
    return (found.join(counts, "word", "left").groupBy("uid").agg(
        *(F.max(name).alias(name) for name in ("doc_id", *carry)),
        F.sum(F.when(own, F.col("times")).otherwise(0)).alias("n_tokens"),
        F.sum(F.when(own, F.col("known")).when(c > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        F.sum(F.when(own, F.col("base")).otherwise(F.col("times") * rare_base)).alias("base_score"),
        F.sum(F.when(own, F.col("model")).otherwise(F.col("times") * rare_score)).alias("score")).drop("uid"))


def document_likelihood(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Likelihood of all documents under a model of those whose id's crc32 is not 1 modulo 5.

    ``tokenizer_dir`` holds the piece vocabulary ``byte_bpe_50k.tiktoken``; it
    defaults to the environment variable TOKENIZER_DIR.  A null id counts as the
    empty text there.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", "text", (id_remainder(F.col("doc_id"), 5) == 1).alias("held_out"))
    return score_documents(docs, docs.where("not held_out"), path, carry=("held_out",))
