"""Groups of near-copies against a comparison of all texts with each other."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from streamloom.llm import near_copies


def similarity(a, b):
    """Jaccard similarity of counted five-word shingles; equal to the weighted one if all are equally rare."""
    one, two = (Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in (a.split(), b.split()))
    return sum((one & two).values()) / sum((one | two).values())


def components(texts, linked):
    group = {t: t for t in texts}
    for a, b in combinations(texts, 2):
        if group[a] != group[b] and linked(a, b):
            old, new = group[a], group[b]
            group = {t: new if g == old else g for t, g in group.items()}
    return {frozenset(t for t in texts if group[t] == g) for g in group.values()}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: three chains of copies of copies, so the ends of a chain are unlike, and texts of their own."""
    rng, out = random.Random(2), []
    for start in range(3):
        words = [f"w{start}{rng.randrange(10_000)}" for _ in range(120)]
        for _ in range(15):
            out.append(" ".join(words))
            words[rng.randrange(120)] = f"v{rng.randrange(10_000)}"
            words[rng.randrange(120)] = f"v{rng.randrange(10_000)}"
    return out + [" ".join(f"u{rng.randrange(10_000)}" for _ in range(60)) for _ in range(15)]


@pytest.fixture(scope="module")
def weights(spark):
    return spark.sparkContext.broadcast(np.ones(near_copies.FREQUENCY_BUCKETS, dtype=np.float32))


@pytest.mark.parametrize("slice_texts", [2048, 9])
def test_crowded_bucket_loses_no_link(spark, texts, weights, monkeypatch, slice_texts):
    """All texts share one bucket; cutting it into slices changes nothing."""
    monkeypatch.setattr(near_copies, "SLICE_TEXTS", slice_texts)
    digest = {i.to_bytes(16, "big"): t for i, t in enumerate(texts, 1)}
    stored = spark.createDataFrame(list(digest.items()), "digest binary, text string")
    rows = [(7, d, len(t)) for d, t in digest.items()]
    buckets = spark.createDataFrame(rows + [(8, *rows[0][1:])], "bucket long, digest binary, bytes long")
    links = {(bytes(a), bytes(b)) for a, b in near_copies._links_in_buckets(buckets, stored, weights).collect()}
    assert all(similarity(digest[a], digest[b]) >= 0.8 for a, b in links)
    assert len(links) < len(texts) * math.ceil(len(texts) / slice_texts)
    got = components(list(digest), lambda a, b: (a, b) in links or (b, a) in links)
    assert got == components(list(digest), lambda a, b: similarity(digest[a], digest[b]) >= 0.8)


def test_groups_of_a_table(spark, texts):
    rows = [(i, t, "own", 1.0) for i, t in enumerate(texts)] + [(500, texts[0], "own", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _own string, digest double")
    got = {}
    for r in near_copies.group_near_copies(docs).collect():
        got.setdefault(r.class_id, set()).add(r.doc_id)
    want = components(texts, lambda a, b: similarity(a, b) >= 0.81)
    assert {frozenset(rows[i][1] for i in g if i < 500) for g in got.values()} == want
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(rows[min(g)] for g in got.values())


def test_one_very_long_text(spark):
    long = " ".join(f"w{i % 977}x{i % 1009}" for i in range(300_000))
    docs = spark.createDataFrame([(1, long), (2, long + " end"), (3, "short text of a few words"), (4, None)], "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in near_copies.group_near_copies(docs).collect()} == {1: 1, 2: 1, 3: 3, 4: 4}
