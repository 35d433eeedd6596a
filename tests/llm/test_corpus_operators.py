"""Small made-up texts with odd rows for each corpus operator, against brute force or an exact round trip."""

import base64
import math
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from streamloom.llm import (decontamination, harmonic_packing, jump_shards, lattice_lm, licence_scan, near_copies,
                            page_text, pii_tagger, projection_forest, quality_classifier)

# Invented prose; the last documents are odd on purpose: copies, empty, null, no words, one very long text, a null id.
BASE = " ".join(f"word{i} of story" for i in range(60))
ROWS = [(1, BASE), (2, BASE), (3, BASE.replace("word30", "other")), (4, "quite another text about boats and rain today"),
        (5, ""), (6, None), (7, "*** !!!"), (8, "long tale " * 40_000), (None, "no id here"), (4, "same id, new text")]
SCHEMA = "doc_id long, text string, score double, label string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0.5, "x") for i, t in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_page_text(spark):
    page = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><nav>menu</nav>{}"
            "<footer>foot</footer></body></html>")
    pages = [(1, "http://a.example/1", page.format("<article><h1>A &amp; B</h1><p>one\n two<br>x<p>three</article>")),
             (2, "http://a.example/2", page.format("<div>Site name</div><div>own text</div>")),
             (3, "http://a.example/3", page.format("<div>Site name</div><div>its text</div>")),
             (4, None, None), (5, "http://a.example/5", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_main_text(df).collect()}
    assert got[1] == ("A & B\none two x\nthree", 21)
    assert got[4] == got[5] == ("", 0)
    assert got[2][0].endswith("own text") and got[3][0].endswith("its text")
    assert page_text.extract_main_text(df.limit(0)).count() == 0


@pytest.mark.parametrize("body, want", [
    ('<div class="layout has-sidebar"><article><p>one</p></article></div>', "one"),
    ('<div class="sidebar-layout"><main><p>one</p><p class="share">send</p></main><div>tail</div></div>', "one"),
    ('<article><ul><li class="share">send<li>one</ul><p>two</article>', "one\ntwo"),
    ('<article><p class="notice"><b>old<div>one</div></article>', "one"),
    ('<article>one</article><div class="sidebar"><article>another article, longer</article></div>', "one"),
    ('<div>one</div><div class="comments"><article>a reader wrote this</article></div>', "one"),
    ('<div>one long text</div><div class="sidebar"><article>teaser</article></div>', "one long text")])
def test_marks_around_and_unclosed_marks_in_an_article(body, want):
    lines = page_text.page_lines(f"<html><body>{body}</body></html>")
    marked = any(x.in_article for x in lines)
    assert "\n".join(x.text for x in lines if x.in_article or not marked) == want


def _texts_of_plain_pages(spark, numbers):
    page = "<html><body><div>Site name</div><div>text {}</div></body></html>"
    pages = [(i, f"http://a.example/{i:05}", page.format(n)) for i, n in enumerate(numbers)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    return [r.text for r in page_text.extract_main_text(df).orderBy("page_id").collect()]


def test_pages_are_compared_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert _texts_of_plain_pages(spark, range(10)) == [f"text {i}" for i in range(10)]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_all_copies_of_a_page_get_one_text(spark):
    assert _texts_of_plain_pages(spark, [0] * 1500 + [1, 2]) == ["text 0"] * 1500 + ["text 1", "text 2"]


def test_common_lines():
    assert page_text.common_lines([1, 2, 3, 4], [2, 9, 4]) == [(1, 0), (3, 2)]


def test_lattice_sums_all_segmentations():
    keys = {p: lattice_lm._piece_key(p) for p in (b"a", b"b", b"ab")}
    order = sorted(keys, key=keys.get)
    lattice = lattice_lm.PieceLattice(np.array([keys[p] for p in order], np.uint64), np.log([0.2, 0.2, 0.2, 0.4]))
    want = [0.4, 0.2 * 0.4, (0.2 + 0.2 * 0.2) * 0.4]
    assert np.allclose(np.exp(lattice.score([b"", b"a", b"ab"])), want)


def test_lattice_holds_long_pieces(tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate([b"international", b"x"])))
    lattice = lattice_lm.PieceLattice.from_ranks(str(path))
    whole = lattice.scores[np.flatnonzero(lattice.keys == np.uint64(lattice_lm._piece_key(b"international")))[0]]
    assert lattice.score([b"international"])[0] >= whole + lattice.scores[-1]


def test_likelihood(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    got = lattice_lm.score_documents(docs, docs.where("doc_id = 1"), path).collect()
    counts = defaultdict(int)
    for w in BASE.lower().split() + [""]:
        counts[w] += 1
    total, kinds = sum(counts.values()), len(counts)
    assert len(got) == len(ROWS)
    three = next(r for r in got if r.doc_id == 3)
    words = [*ROWS[2][1].split(), ""]
    want = sum(math.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
    assert abs(three.base_score - want) < 1e-6 and three.n_known == len(words) - 1
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
    assert lattice_lm.score_documents(empty, empty, path).count() == 0


def test_benchmark_passages(spark, docs, empty):
    item = " ".join(f"word{i} of story" for i in range(10, 25))
    items = spark.createDataFrame([(7, item.upper()), (8, None), (9, "")], "item_id long, text string")
    got = decontamination.find_passages(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in got) == [(1, 7, 1.0), (2, 7, 1.0), (3, 7, 1.0)]
    assert decontamination.drop_contaminated(docs, items).count() == len(ROWS) - 3
    assert decontamination.find_passages(empty, items).count() == 0
    assert decontamination.find_passages(docs, items.limit(0)).count() == 0


def test_shards(docs, empty):
    got = jump_shards.assign_shards(docs, 4).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 4)
    assert len(got) == len(ROWS) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert jump_shards.assign_shards(empty, 4).count() == 0


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    want = sorted(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in ROWS)
    got = harmonic_packing.pack_documents(docs, path).collect()
    assert sum(r.length for r in got) == sum(want)
    filled = defaultdict(list)
    for r in got:
        filled[r.sequence_id].append((r.offset, r.length))
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    one = next(r for r in got if r.doc_id == 5)
    assert (one.length, one.ids_crc32) == (1, zlib.crc32(b"\1\0\0\0"))
    assert harmonic_packing.pack_documents(empty, path).count() == 0


def test_packed_ids_are_the_tokenizers(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [BASE * 9, "ends<|endoftext|> in it", "<|endoftext|>", " \n two  blanks\tand a tab ", "<|endof text|>", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = defaultdict(list)
    for r in harmonic_packing.pack_documents(df, path).collect():
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for start, length, crc in sorted(pieces[i]):
            assert start == at and crc == zlib.crc32(ids[start:start + length].tobytes())
            at += length
        assert at == len(ids)


def test_near_copies(docs, empty):
    got = {(r.doc_id, r.group_id, r.group_rows) for r in near_copies.group_near_copies(docs).collect()}
    assert {(1, 1, 3), (2, 1, 3), (3, 1, 3), (5, 5, 2), (6, 5, 2), (7, 7, 1), (None, None, 1)} <= got
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == 7
    assert near_copies.group_near_copies(empty).count() == 0


def test_licences(spark, empty):
    texts = [(1, "Text. Licensed under the Apache License, Version 2.0."), (2, "mit licensed"), (3, None), (4, "CC-BY cc by")]
    got = {r.doc_id: r for r in licence_scan.scan_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert (got[1].base_labels, got[1].n_base, got[1].first_word, got[1].score) == ("apache", 1, 4, 1.0)
    assert (got[2].n_base, got[2].first_word, got[3].n_words) == (0, None, 0)
    assert (got[4].n_base, got[4].first_word, got[4].last_word) == (2, 0, 2)
    assert licence_scan.scan_licences(empty).count() == 0


def test_nearest(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 6))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [0.0] * 6), (1000, [float("nan")] * 6)]
    got = projection_forest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), lambda i: i % 50 == 0)
    found = defaultdict(list)
    for r in sorted(got.collect(), key=lambda r: (r.query_id, r["rank"])):
        found[r.query_id].append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert sorted(found) == list(range(0, 400, 50)) and found[50] == [51, 52, 53, 54, 55]
    right = sum(len(set(np.argsort(-np.delete(unit @ unit[q], q), kind="stable")[:5] + 0) &
                    {v - (v > q) for v in found[q]}) for q in found if q != 50)
    assert right >= 0.9 * 5 * 7


def test_quality_on_held_out(spark, empty):
    good = [(i, f"calm words number {i} make a good plain line", 1) for i in range(60)]
    bad = [(i + 100, f"BUY!! NOW!! {i} CHEAP!! DEAL!!", 0) for i in range(60)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality_classifier.train(rows.select("doc_id", "text"), rows.where("doc_id % 3 != 0").select("doc_id", "quality"))
    scored = quality_classifier.score(rows, model).where("doc_id % 3 = 0").collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in scored) >= 0.9 * len(scored)
    odd = quality_classifier.score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    assert quality_classifier.score(empty, quality_classifier.train(empty, rows.limit(0))).count() == 0


def test_personal_data_patterns(docs, empty):
    # Made-up addresses and numbers.
    text = "mail a.b@host.example.org, 10.0.0.256 10.0.0.25 card 4111 1111 1111 1111 call +49 (170) 123-4567"
    spans = [(pii_tagger.KINDS[k], text[a:b]) for k, a, b in pii_tagger.pattern_spans(text)]
    assert spans == [("email", "a.b@host.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+49 (170) 123-4567")]
    got = pii_tagger.find_personal_data(docs, None).collect()
    assert len(got) == len(ROWS) and not any(r.n_email + r.n_card for r in got)
    assert pii_tagger.train(empty) is None and pii_tagger.redact(empty, None).count() == 0


def test_at_signs_written_by_hand_are_read():
    class AllEmail(pii_tagger.TaggerModel):
        def decode(self, codes):
            return (codes < 129).astype(np.int64)

    # Made-up addresses.
    texts = ["ann.lee(at)host.org", "ann.lee [at] host.org", "ann.lee at mail.host.org", "we met at noon", None]
    found = {t: spans for _, own, both in pii_tagger._in_parts(pa.array(texts), AllEmail({})) for t, (_, spans) in zip(own, both)}
    assert found == {t: [(0, 0, len(t))] for t in texts[:3]}


def test_tagger_gradient():
    model = pii_tagger.TaggerModel.new(3, 1)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    rng = np.random.default_rng(0)
    codes, tags = rng.integers(0, 130, (2, 6)), rng.integers(0, 5, (2, 6))
    grads = model.gradient(codes, tags)[1]
    for name in ("rec_f", "rec_b", "out", "move"):
        model.weights[name][1, 2] += 1e-4
        up = model.gradient(codes, tags)[0]
        model.weights[name][1, 2] -= 2e-4
        assert abs((up - model.gradient(codes, tags)[0]) / 2e-4 - grads[name][1, 2]) < 1e-5
        model.weights[name][1, 2] += 1e-4
