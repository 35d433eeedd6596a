"""Spelling variants: words one edit apart, found by composing automata, and the common form of each.

The words of a language model's corpus, misspelt ones included, are a finite language.
Its smallest automaton, composed with a transducer that makes one edit and with the
automaton again, accepts exactly the pairs of words that are one edit apart.  The walk
through the composed machine is cut by where it starts: two words that differ at one
place agree before and after it, so the words are dealt by the parts around a range of
places, and each group has initial states of its own.  Groups that are still too large
get narrower ranges, down to a single place, so no group grows with the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import combinations, groupby
from math import ceil, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamloom.llm.common import stored

#: Characters of a word after A to Z were lower-cased.
LETTERS = "a-zÀ-ÿ"
#: Characters of a text that are searched at once.
PART = 1 << 20
#: Different words that a task counts before it hands them on.
COUNTED = 500_000
#: Places of an edit in a group, words in a group, and words whose automata are kept at once.
PLACES, GROUP_WORDS, KEPT_WORDS = 8, 20_000, 200_000
#: Longer words are replaced by a checksum until the end, as they take part in many groups.
LONG_WORD = 64

_END = 0


def text_parts(text: str, letters: str = LETTERS) -> Iterator[str]:
    """The text with A to Z in lower case, in parts that don't cut words."""
    text = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    outside, start = re.compile(f"[^{letters}]"), 0
    while start < len(text):
        cut = outside.search(text, start + PART)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def count_words(docs: DataFrame, text: str = "text", least_length: int = 7, letters: str = LETTERS) -> DataFrame:
    """How often each word of ``least_length`` or more letters occurs: (word, n).  Null texts count as empty."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, counts = re.compile(f"[{letters}]{{{least_length},}}"), Counter()
        for batch in batches:
            for value in batch.column(0):
                for part in text_parts(value.as_py() or "", letters):
                    counts.update(word.findall(part))
                if len(counts) >= COUNTED:
                    yield made(counts)
                    counts = Counter()
        yield made(counts)

    def made(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                          names=["word", "n"])

    return docs.select(F.col(text).cast("string")).mapInArrow(rows, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


# ---------------------------------------------------------------- the composed machine

class Words:
    """The smallest automaton of many lists of words, each list of one length and with an initial state of its own.

    Equal endings share states, also between lists.  An arc holds the character, the next state and how many words
    of the state come before those of the arc, so a path spells a word and adds up to its place in the list.
    """

    def __init__(self):
        self.arcs: list[tuple[tuple[str, int, int], ...]] = [()]
        self.sizes = [1]
        self.by_character: list[dict[str, tuple[int, int]]] = [{}]
        self.known: dict[tuple, int] = {}
        self.results: dict[tuple, list[tuple[int, int]]] = {}

    def initial(self, words: list[str], first: int = 0, last: int | None = None, depth: int = 0) -> int:
        """The state that accepts what follows the first ``depth`` characters of a range of different, sorted words."""
        last = len(words) if last is None else last
        if depth == len(words[first]):
            return _END
        arcs, start = [], first
        while start < last:
            character, end = words[start][depth], start + 1
            while end < last and words[end][depth] == character:
                end += 1
            arcs.append((character, self.initial(words, start, end, depth + 1), start - first))
            start = end
        key = tuple(arcs)
        if key not in self.known:
            self.known[key] = len(self.arcs)
            self.arcs.append(key)
            self.sizes.append(last - first)
            self.by_character.append({c: (state, before) for c, state, before in arcs})
        return self.known[key]

    def equal(self, one: int, two: int) -> list[tuple[int, int]]:
        """Places of the words that both states accept."""
        if one == two:
            return [(i, i) for i in range(self.sizes[one])]
        key = ("equal", one, two)
        if key not in self.results:
            other, found = self.by_character[two], []
            for character, state, before in self.arcs[one]:
                if character in other:
                    found += self._moved(self.equal(state, other[character][0]), before, other[character][1])
            self.results[key] = found
        return self.results[key]

    def replaced(self, state: int) -> list[tuple[int, int]]:
        """Places of the words of a state that differ in one replaced character, each pair once."""
        key = ("replaced", state)
        if key not in self.results:
            found = []
            for _, after, before in self.arcs[state]:
                found += self._moved(self.replaced(after), before, before)
            for (_, one, before), (_, two, later) in combinations(self.arcs[state], 2):
                found += self._moved(self.equal(one, two), before, later)
            self.results[key] = found
        return self.results[key]

    def longer(self, one: int, two: int, at_end: bool) -> list[tuple[int, int]]:
        """Places of the words of ``one`` that are a word of ``two`` with one more character, each pair once.

        Of a run of equal characters the last counts as the added one.  One added after the whole word counts only
        ``at_end``; elsewhere more characters follow, so that another group finds the pair.
        """
        key = ("longer", one, two, at_end)
        if key not in self.results:
            other, found = self.by_character[two], []
            for added, state, before in self.arcs[one]:
                if added in other:
                    found += self._moved(self.longer(state, other[added][0], at_end), before, other[added][1])
                if state == two == _END and at_end:
                    found.append((before, 0))
                for character, after, inner in self.arcs[state]:
                    if character != added and character in other:
                        found += self._moved(self.equal(after, other[character][0]), before + inner, other[character][1])
            self.results[key] = found
        return self.results[key]

    @staticmethod
    def _moved(pairs: list[tuple[int, int]], one: int, two: int) -> list[tuple[int, int]]:
        return [(i + one, j + two) for i, j in pairs] if one or two else pairs


# ---------------------------------------------------------------- groups of words that may be one edit apart

def _halves(key: bytes, middle: str, added: bool, at_end: bool) -> list[tuple[bytes, str, bool]]:
    """The groups (key, middle, at the end) of a word for edits in the first and in the second half of ``middle``."""
    half = (len(middle) - added) // 2
    cut = half + added
    return [(blake2b(b"<" + key + middle[cut:].encode(), digest_size=16).digest(), middle[:cut], False),
            (blake2b(b">" + key + middle[:half].encode(), digest_size=16).digest(), middle[half:], at_end)]


def word_groups(word: str) -> Iterator[tuple[bytes, str, bool, bool]]:
    """Groups (key, middle, added, at the end) of a word; two words one edit apart meet in exactly one.

    All words of a group agree outside ``middle``, which has one character more if ``added``.
    """
    for added in (False, True):
        shorter = len(word) - added
        start = (str(shorter).encode(), word, True)
        open_groups = _halves(*start[:2], added, True) if shorter > 1 else [start]
        while open_groups:
            key, middle, at_end = open_groups.pop()
            if len(middle) - added > PLACES:
                open_groups += _halves(key, middle, added, at_end)
            else:
                yield key, middle, added, at_end


_GROUP = "key binary, middle string, added boolean, at_end boolean, word string, n long"
_NAMES = ["key", "middle", "added", "at_end", "word", "n"]


def _grouped(words: DataFrame) -> DataFrame:
    """The groups of all words, none of more than ``GROUP_WORDS`` words unless its edits have one place."""
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, counts = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            rows = [(*group, names[i], counts[i]) for i, w in enumerate(batch.column(0).to_pylist()) for group in word_groups(w)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=_NAMES) if rows else batch.slice(0, 0)

    def narrower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, middle, added, at_end, word, n) for old, part, added, end, word, n in zip(*(c.to_pylist() for c in batch.columns))
                    for key, middle, at_end in _halves(old, part, added, end)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=_NAMES)

    groups = stored(words.select("word", "name", "n").mapInArrow(first, _GROUP), "variant_groups")
    while True:
        large = stored(groups.groupBy("key").agg(F.count("*").alias("words"), F.max(F.length("middle")).alias("places"))
                       .where((F.col("words") > GROUP_WORDS) & (F.col("places") > 2)).select("key"), "variant_groups")
        if large.isEmpty():
            return groups
        split = groups.join(large, "key", "left_semi").select(*_NAMES).mapInArrow(narrower, _GROUP)
        groups = stored(groups.join(large, "key", "left_anti").select(*_NAMES).unionByName(split), "variant_groups")


def _pairs(machine: Words, members: list[tuple]) -> Iterable[tuple[int, int]]:
    """Members of a group, given as rows ordered by ``added`` and ``middle``, that are one edit apart."""
    plain = sum(not m[2] for m in members)
    middles = [m[1] for m in members]
    short = machine.initial(middles[:plain]) if plain else None
    if plain > 1:
        yield from machine.replaced(short)
    if plain and plain < len(members):
        for i, j in machine.longer(machine.initial(middles[plain:]), short, members[0][3]):
            yield i + plain, j


def near_words(words: DataFrame, ratio: int) -> DataFrame:
    """What each group says of a word: (word, n_near, form, form_n).

    ``n_near`` counts near words.  ``form`` is a near word that is ``ratio`` times as frequent and has the largest
    count of its group; if several have it, each gets a row.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, read, out = Words(), 0, []
        lines = (line for batch in batches for line in zip(*(c.to_pylist() for c in batch.columns)))
        for _, group in groupby(lines, key=lambda line: line[0]):
            members = list(group)
            if len(members) == 1:
                continue
            near: dict[int, list[int]] = {}
            for i, j in _pairs(machine, members):
                near.setdefault(i, []).append(j)
                near.setdefault(j, []).append(i)
            for i, others in near.items():
                most = max(members[j][5] for j in others)
                forms = [members[j][4] for j in others if members[j][5] == most] if most >= ratio * members[i][5] else [None]
                out += [(members[i][4], 0 if k else len(others), form, most if form else None) for k, form in enumerate(forms)]
            read += len(members)
            if read >= KEPT_WORDS or len(out) >= KEPT_WORDS:
                yield made(out)
                machine, read, out = Words(), 0, []
        yield made(out)

    def made(out: list[tuple]) -> pa.RecordBatch:
        columns = zip(*out) if out else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))],
                                          names=["word", "n_near", "form", "form_n"])

    dealt = _grouped(words).repartition("key").sortWithinPartitions("key", "added", "middle")
    return dealt.select(*_NAMES).mapInArrow(rows, "word string, n_near long, form string, form_n long")


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """The last word that each word's forms lead to, at most ``steps`` forms away: (word, root)."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "variant_roots")
    for _ in range(ceil(log(max(1, steps), 2))):
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        reached = stored(reached.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")), "variant_roots")
    return reached


def group_variants(docs: DataFrame, text: str = "text", least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Frequent words of the texts with the common word that each is a variant of.

    Words are runs of letters (A to Z in lower case) with ``least_length`` letters and ``least_count`` occurrences
    or more.  Two are near if one inserted, deleted or replaced character makes one the other.  One row a word:
    ``form``, its most frequent near word (the first in code-point order on ties) if that is ``ratio`` times as
    frequent, else null; ``root``, the word that following the forms ends at, or the word itself; ``n``, ``n_near``
    and ``form_n``, the occurrences, near words and occurrences of the form.  Null and empty texts add nothing,
    repeated rows count each time, other columns are not read, and an empty table gives no rows.
    """
    words = stored(count_words(docs, text, least_length).where(F.col("n") >= least_count), "variant_words")
    words = words.withColumn("name", F.when(F.length("word") > LONG_WORD, F.concat(F.lit("#"), F.md5(F.col("word").cast("binary"))))
                             .otherwise(F.col("word")))
    long_words = words.where(F.length("word") > LONG_WORD).select(F.col("name").alias("form"), F.col("word").alias("spelt"))
    found = (near_words(words, ratio).join(long_words, "form", "left")
             .groupBy("word", "form_n").agg(F.sum("n_near").alias("n_near"), F.min(F.coalesce("spelt", "form")).alias("form"))
             .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.max(F.struct("form_n", "form")).alias("best")))
    found = stored(words.join(found.withColumnRenamed("word", "name"), "name", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best.form", "best.form_n"), "variant_words")
    most = found.agg(F.max("n")).first()[0] or 1
    roots = _roots(found.where("form is not null"), int(log(most, ratio)) + 1)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
