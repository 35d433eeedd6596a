"""Fill-in-the-middle texts against a brute-force version, and the way back."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamloom.llm import fill_middle

# Invented texts with odd rows: blanks of all kinds, markers, accents, copies, null, empty and one very long text.
TEXTS = [(i, t) for i, t in enumerate([
    "one two  three", " leading and trailing \n", "\t\r\n ", "", None, "x", "naïve façade 日本 語 🙂 end", "holds <M> already",
    "non breaking is no blank", "same text", "same text", "a<b <S<P text> >", "long tale " * 100_000, "<<"] * 6)] + [(None, "no id")]


def expected(key, text, seed=42, rate=50, suffix_first=80):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rate, suffix_first", [(50, 80), (100, 0), (0, 50)])
def test_equals_cutting_a_list_of_units(spark, rate, suffix_first):
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in TEXTS], "doc_id long, text string, form string, body long")
    made = fill_middle.rearrange(docs, rate=rate, suffix_first=suffix_first)
    assert made.columns == ["doc_id", "text", "body", "units", "form", "prefix_chars", "middle_chars", "output"]
    rows = made.withColumn("back", fill_middle.original(F.col("output"), F.col("form"))).collect()
    got = sorted(((r.doc_id, r.units, r.form, r.prefix_chars, r.middle_chars, r.output) for r in rows), key=str)
    assert got == sorted(((i, *expected(i, t, 42, rate, suffix_first)) for i, t in TEXTS), key=str)
    assert all(r.back == (r.text or "") for r in rows)


def test_empty_table(spark):
    assert fill_middle.rearrange(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_ranks_are_counts():
    symbols = np.random.default_rng(3).integers(0, 5, 1000)
    matrix, places = fill_middle.WaveletMatrix(symbols, 3), np.arange(1001)
    for s in range(5):
        assert (matrix.rank(s, places) == np.concatenate([[0], np.cumsum(symbols == s)])).all()
