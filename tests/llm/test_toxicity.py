"""The toxicity classifier on labelled texts that it has not seen, and on odd ones."""

import random

import pytest

from streamloom.llm import toxicity


@pytest.fixture(scope="module")
def rows():
    # Invented words; "zorkel" and words made from it stand for insults.  Accented letters take two bytes.
    rng = random.Random(5)
    parts = ["ba", "lo", "mi", "né", "ru", "ta", "vo", "ci", "dé", "fu"]
    def text(n, insults):
        words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n)]
        for _ in range(insults):
            words.insert(rng.randrange(n), "Zorkel" + rng.choice(parts))
        return " ".join(words)
    return [(i, text(n := rng.randint(30, 300), n // 30 if i % 4 == 0 else 0), int(i % 4 == 0)) for i in range(400)]


@pytest.fixture(scope="module")
def model(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    known = docs.where("doc_id % 5 != 0").select("doc_id", "toxic")
    # Ids with a null label, both labels or no document are left out.
    odd = spark.createDataFrame([(1, None), (2, 1), (9999, 1), (None, 1)], "doc_id long, toxic int")
    return toxicity.train(docs.select("doc_id", "text"), known.unionByName(odd))


def test_held_out_texts(spark, rows, model):
    docs = spark.createDataFrame([r for r in rows if r[0] % 5 == 0], "doc_id long, text string, toxic int")
    scored = toxicity.score(docs, model).collect()
    assert len(scored) == 80 and sum((r.score >= 0.5) == (r.toxic == 1) for r in scored) >= 76


def test_scores_by_brute_force(rows, model):
    import pyarrow as pa

    from streamloom.llm.common import text_slices

    def bucket(gram):
        total = 0
        for c in gram:
            value = int.from_bytes(c.encode(), "big")
            total = (total * 0x01000193 + value + 1) & 0xFFFFFFFF
        return ((total ^ total >> 15) * 0x85EBCA6B & 0xFFFFFFFF) >> 32 - toxicity.BUCKET_BITS

    texts = [r[1] for r in rows[:8]] + ["", "é"]
    got = model.score(next(text_slices(pa.array(texts))))
    for text, score in zip(texts, got):
        text = text.lower()
        grams = [text[i:i + n] for n in toxicity.LENGTHS for i in range(len(text) - n + 1)]
        logit = model.bias + sum(model.weights[bucket(g)] for g in grams) * toxicity.UNIT / max(1, len(text))
        assert score == pytest.approx(1 / (1 + 2.718281828459045 ** -logit), abs=1e-6)


def test_odd_texts(spark, model):
    docs = spark.createDataFrame([(1, None, 3), (2, "", 3), (2, "", 3), (3, "Zorkelta " * 200_000, 3)], "doc_id long, text string, score int")
    got = {(r.doc_id, r.score) for r in toxicity.score(docs, model).collect()}
    assert len(got) == 3 and all(0 <= s <= 1 for _, s in got) and max(got)[1] > 0.5
    assert len({s for i, s in got if i < 3}) == 1
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_no_labels(spark, rows):
    docs = spark.createDataFrame(rows[:5], "doc_id long, text string, toxic int")
    none = toxicity.train(docs.limit(0), docs.limit(0))
    one = toxicity.train(docs, docs.where("toxic = 1"))
    assert {round(r.score, 9) for r in toxicity.score(docs, none).collect()} == {0.0}
    assert {round(r.score, 9) for r in toxicity.score(docs, one).collect()} == {1.0}
