"""Licence notices found with a generalised suffix automaton.

The automaton holds every run of words of every licence text.  Reading a file
through it gives, at each word, the longest run ending there that any licence
text holds too (its matching statistics).  Long matches that keep the order of a
licence text are chained, and a chain that covers enough of the text marks a
span.  A match of ``min_match`` words needs as many consecutive word pairs of the
licence texts, so the automaton only reads stretches that have them; what it finds
is the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from streamloom.llm.common import find_words, hash_texts, in_sorted, read_table, text_slices
from streamloom.llm.licence_texts import PHRASES, TEMPLATES

#: Shortest match in words that can be part of a chain.
MIN_MATCH = 4
#: Share of a licence text that a chain must cover.
MIN_COVER = 0.6
#: Most words that a file may add or leave out between two matches of a chain.
MAX_GAP = 30


class SuffixAutomaton:
    """Generalised suffix automaton of sequences of word numbers, with all end positions per state."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, sequence in enumerate(sequences):
            last = 0
            for position, word in enumerate(sequence):
                last = self._extend(last, word)
                self.ends[last].add((number, position))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for exactly ``state`` plus ``word``, cut out of a state for longer runs if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[int], least: int) -> Iterator[tuple[int, int, set[tuple[int, int]]]]:
        """Longest matches that the next word does not lengthen: last word, length, places in the sequences."""
        state, length = 0, 0
        for i, word in enumerate(words):
            before = (state, length)
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if length != before[1] + 1 and before[1] >= least:
                yield i - 1, before[1], self.ends[before[0]]
        if length >= least:
            yield len(words) - 1, length, self.ends[state]


class LicenceIndex:
    """Word numbers, word pairs, phrases and the automaton of a set of licence texts."""

    def __init__(self, templates: list[tuple[str, str]], phrases: dict[str, str]):
        words, _ = hash_texts([t for _, t in templates] + list(phrases))
        self.vocabulary = np.unique(words.hashes)
        numbers = np.searchsorted(self.vocabulary, words.hashes)
        rows = [numbers[a:b].tolist() for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        self.texts = rows[:len(templates)]
        self.labels = [label for label, _ in templates]
        self.phrases = list(zip(rows[len(templates):], phrases.values()))
        self.automaton = SuffixAutomaton(self.texts)
        self.pairs = np.unique(np.array([a * len(self.vocabulary) + b for t in self.texts for a, b in zip(t, t[1:])]))

    def chains(self, matches: list[tuple[int, int, set]]) -> Iterator[tuple[str, int, int, float]]:
        """Best chain of each licence text: label, first and last word in the file, share covered."""
        by_text: dict[int, list[tuple[int, int, int]]] = {}
        for last, length, places in matches:
            for number, end in places:
                by_text.setdefault(number, []).append((last, end, length))
        for number, found in by_text.items():
            found.sort()
            best: list[tuple[int, int]] = []
            recent = 0
            for i, (last, end, length) in enumerate(found):
                covered, first = length, last - length + 1
                while found[recent][0] < first - MAX_GAP:
                    recent += 1
                for j in range(recent, i):
                    before, before_end, _ = found[j]
                    fresh = min(length, last - before, end - before_end)
                    if fresh > 0 and end - length - before_end <= MAX_GAP and best[j][0] + fresh > covered:
                        covered, first = best[j][0] + fresh, best[j][1]
                best.append((covered, first))
            for (covered, first), (last, _, _) in zip(best, found):
                if covered >= MIN_COVER * len(self.texts[number]):
                    yield self.labels[number], first, last, min(1.0, covered / len(self.texts[number]))


@lru_cache(maxsize=1)
def _index() -> LicenceIndex:
    return LicenceIndex(TEMPLATES, PHRASES)


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence phrases and notices of every whole text; one row per row of ``docs``.

    ``n_base`` counts places of the phrases, ``labels`` adds those of covered notices,
    ``spans`` lists the notices as label:first:last in words, and ``score`` is the
    largest share of a notice that is covered, or at least 0.5 where a phrase stands.
    A null or empty text has no words and no labels.  Other columns are not read; an
    empty table gives no rows.
    """
    narrow = docs.select(docs[key].alias("doc_id"), docs[text].cast("string").alias("text"))
    kind = narrow.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index()
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                words = find_words(piece)
                n = piece.last - piece.first
                at, known = in_sorted(words.hashes, index.vocabulary)
                ids = np.where(known, at, -1)
                places: dict[int, list[int]] = {}
                base: dict[int, set[str]] = {}
                for phrase, label in index.phrases:
                    k = len(phrase)
                    if len(ids) < k:
                        continue
                    m = len(ids) - k + 1
                    hit = words.row[:m] == words.row[k - 1:]
                    for j, word in enumerate(phrase):
                        hit &= ids[j:j + m] == word
                    for i in np.flatnonzero(hit):
                        row = int(words.row[i])
                        places.setdefault(row, []).append(int(i - words.bounds[row]))
                        base.setdefault(row, set()).add(label)
                pair = np.zeros(len(ids) + 1, dtype=bool)
                if len(ids) > 1:
                    both = (ids[:-1] >= 0) & (ids[1:] >= 0) & (words.row[:-1] == words.row[1:])
                    pair[1:-1] = both & in_sorted(ids[:-1] * len(index.vocabulary) + ids[1:], index.pairs)[1]
                steps = np.diff(pair.astype(np.int8))
                begins, stops = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1) + 1
                matches: dict[int, list] = {}
                for a, b in zip(begins, stops):
                    if b - a >= MIN_MATCH:
                        row = int(words.row[a])
                        shift = int(a - words.bounds[row])
                        matches.setdefault(row, []).extend(
                            (i + shift, length, ends)
                            for i, length, ends in index.automaton.matches(ids[a:b].tolist(), MIN_MATCH))
                spans = {row: sorted(set(index.chains(found))) for row, found in matches.items()}
                rows = []
                for row in range(n):
                    found, where = spans.get(row, []), places.get(row, [])
                    own = base.get(row, set())
                    rows.append((
                        len(where), min(where, default=None), max(where, default=None), ",".join(sorted(own)),
                        ",".join(sorted(own | {s[0] for s in found})),
                        max([0.5 if where else 0.0, *(s[3] for s in found)]),
                        ",".join(f"{label}:{first}:{last}" for label, first, last, _ in found)))
                columns = list(zip(*rows))
                long, string = pa.int64(), pa.string()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, n), pa.array(np.diff(words.bounds), long),
                     *(pa.array(c, t) for c, t in zip(columns, (long, long, long, string, string, pa.float64(), string)))],
                    names=names)

    return narrow.mapInArrow(scan, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
                                   "base_labels string, labels string, score double, spans string")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence labels of all documents."""
    return scan_licences(read_table(spark, base_dir, "documents"))
