"""Near words and common forms against a comparison of all words with each other."""

import random
from collections import Counter

import pytest

from streamloom.llm import spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, ratio=10):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * counts[w]:
            form[w] = best
    out = set()
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, counts[w], len(near[w]), counts[form[w]] if w in form else None))
    return out


@pytest.fixture(scope="module")
def counts():
    """Made-up words over few letters, so many are near each other; some are very long, two of them in ties."""
    rng = random.Random(11)
    words = Counter({"".join(rng.choices("aabé", k=rng.randint(7, 9))): rng.choice([2, 3, 20, 30, 300, 5000]) for _ in range(500)})
    long = "".join(rng.choices("abcdefgh", k=900))
    words.update({long: 2, long[:500] + "z" + long[500:]: 40, long[:700] + "y" + long[701:]: 40, long + "h": 3, "aaaaaaaaaaaaaa": 2,
                  "aaaaaaaaaaaaaaa": 50})
    return words


@pytest.mark.parametrize("group_words", [20_000, 10])
def test_equals_comparing_all_words(spark, counts, monkeypatch, group_words):
    monkeypatch.setattr(spelling_variants, "GROUP_WORDS", group_words)
    texts = [(" ".join([w.upper() if w.isascii() and n == 20 else w] * n), 1) for w, n in counts.items()]
    texts += [(None, 1), ("", 1), ("Short w0rds, once-only: singular", 1)]
    got = spelling_variants.group_variants(spark.createDataFrame(texts, "text string, n int")).collect()
    assert len(got) == len(counts) and {tuple(r) for r in got} == expected(counts)


def test_near_words_share_one_group(counts):
    groups = {w: {(g[0], g[2], g[3], w2) for g in [*spelling_variants.word_groups(w)] for w2 in [g[1]]} for w in counts}
    for a in counts:
        for b in counts:
            if one_edit(a, b):
                assert {g[0] for g in groups[a]} & {g[0] for g in groups[b]}


def test_words_are_not_cut_between_parts(monkeypatch):
    monkeypatch.setattr(spelling_variants, "PART", 5)
    text = "Überlänge, straße; " * 4 + "x" * 30
    assert "".join(spelling_variants.text_parts(text)) == text.replace("S", "s")
    assert any(p.endswith("straße") or "straße" in p for p in spelling_variants.text_parts(text))


def test_empty_table(spark):
    assert spelling_variants.group_variants(spark.createDataFrame([], "text string")).count() == 0
