"""Packing token sequences by harmonic classes (Lee and Lee's online bin packing).

Piece lengths fall into reciprocal-capacity classes: a piece of class k is at
most 1/k of the capacity, and k pieces fill a sequence.  Each task keeps one
open sequence per class and needs no other task's state, so packing is one pass
without a shuffle.

As texts may be cut, each document is first cut where classes waste nothing:
into whole sequences, then halves, quarters and so on down to ``finest`` tokens.
Only the last few tokens of a document fall into a class that they do not fill
exactly.  Sequences still open at the end of a task are closed: those of equal
power-of-two pieces as shorter power-of-two sequences, which need no padding, and
the remaining small pieces together.
"""

from __future__ import annotations

import os
import sys
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from streamloom.llm.common import read_table, text_slices

#: Words whose ids a worker remembers, and the longest such word in characters.
CACHED_WORDS, CACHED_LENGTH = 1_200_000, 48
#: Sequences that one task may number.
TASK_SPAN = 1 << 33
SCHEMA = ("doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, sequence_length long")


class WordCachingEncoder:
    """Token ids of whole texts as little-endian 32-bit bytes, remembering the ids of words.

    Byte-level BPE never joins a character with a blank or line feed after it, so a
    text may be encoded in chunks of blanks plus the word behind them.  Texts with
    any other white space or with one of the vocabulary's added tokens, which may take in
    blanks around them, are encoded whole.
    """

    def __init__(self, tokenizer_path: str):
        import re

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.chunks = re.compile(r"[ \n]*[^ \n]+|[ \n]+").findall
        self.other_space = re.compile(r"[^\S \n]").search
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        ids = [array("I", e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if sys.byteorder == "big":
            for a in ids:
                a.byteswap()
        return [a.tobytes() for a in ids]

    def _chunks(self, text: str) -> list[str] | None:
        whole = self.other_space(text) or any(token in text for token in self.added)
        return None if whole else self.chunks(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self._chunks(t) for t in texts]
        new = list(set().union(*filter(None, split)).difference(self.known))
        fresh = dict(zip(new, self._encode(new)))
        self.known.update(fresh)
        out = []
        for text, chunks in zip(texts, split):
            out.append(self._encode([text])[0] if chunks is None else b"".join(map(self.known.__getitem__, chunks)))
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        else:
            for c in new:
                if len(c) > CACHED_LENGTH:
                    del self.known[c]
        return out


@lru_cache(maxsize=2)
def _encoder(tokenizer_path: str) -> WordCachingEncoder:
    return WordCachingEncoder(tokenizer_path)


def cut(total: int, capacity: int, finest: int) -> list[int]:
    """Lengths of the pieces of a document of ``total`` tokens, in order."""
    pieces = [capacity] * (total // capacity)
    rest, size = total % capacity, capacity // 2
    while size >= finest:
        if rest >= size:
            pieces.append(size)
            rest -= size
        size //= 2
    if rest:
        pieces.append(rest)
    return pieces


class HarmonicPacker:
    """Open sequences of one task, one per class; ``place`` gives a piece its sequence."""

    def __init__(self, capacity: int, finest: int, first_sequence: int):
        self.capacity, self.finest, self.next = capacity, finest, first_sequence
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        length = sum(p[2] for p in pieces)
        offset = 0
        for p in pieces:
            yield (*p, self.next, offset, length)
            offset += p[2]
        self.next += 1

    def place(self, piece: tuple) -> Iterator[tuple]:
        """Rows of the sequence that ``piece`` completes, if it completes one."""
        k = self.capacity // piece[2]
        waiting = self.open.setdefault(k, [])
        waiting.append(piece)
        if len(waiting) == k:
            del self.open[k]
            yield from self._close(waiting)

    def finish(self) -> Iterator[tuple]:
        """Close what is open: exact power-of-two sequences first, then all small pieces together."""
        small: list[tuple] = []
        for _, waiting in sorted(self.open.items()):
            if waiting[0][2] < self.finest:
                small += waiting
                continue
            while waiting:
                count = 1 << (len(waiting).bit_length() - 1)
                yield from self._close(waiting[:count])
                waiting = waiting[count:]
        together: list[tuple] = []
        filled = 0
        for piece in small:
            if filled + piece[2] > self.capacity:
                yield from self._close(together)
                together, filled = [], 0
            together.append(piece)
            filled += piece[2]
        if together:
            yield from self._close(together)
        self.open = {}


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, finest: int = 32, end_id: int = 1,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole texts and pack their pieces; one row per piece.

    ``capacity`` and ``finest`` are powers of two.  ``end_id`` closes every document,
    so a null or empty text is one piece of one token.  Rows with equal keys are
    packed as separate documents; other columns are not read; an empty table gives no
    rows.  ``sequence_length`` is the filled length of the piece's sequence.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_length"]
    narrow = docs.select(docs[key].alias("doc_id"), docs[text].cast("string").alias("text"))
    schema = SCHEMA.format(key=narrow.schema["doc_id"].dataType.simpleString())
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        packer = HarmonicPacker(capacity, finest, TaskContext.get().partitionId() * TASK_SPAN)
        id_type = None

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])], names=names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for piece in text_slices(batch.column(1)):
                part = batch.slice(piece.first, piece.last - piece.first)
                rows: list[tuple] = []
                for doc, ids in zip(part.column(0).to_pylist(),
                                    encoder.encode([t or "" for t in part.column(1).to_pylist()])):
                    ids += end
                    total, start = len(ids) // 4, 0
                    for length in cut(total, capacity, finest):
                        crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                        rows.extend(packer.place((doc, start, length, crc, total)))
                        start += length
                if rows:
                    yield table(rows)
        rows = list(packer.finish())
        if rows:
            yield table(rows)

    return narrow.mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of at most 2048 tokens of the byte-level vocabulary.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; it defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
