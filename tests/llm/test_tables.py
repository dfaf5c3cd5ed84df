"""Archives, vector search and the pipeline. All rows are made up."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from logloom.llm import topk, warc


def test_archives_round_trip(spark, scratch):
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, long), (5, long), (5, long), (3, long), (2, "short"), (4, "short"), (6, None), (7, ""), (None, long), (8, "x" * 300_000)]
    source = f"{scratch}/pages"
    spark.createDataFrame([(i, f"http://a.example/{i} b\n", h, "z") for i, h in rows], "page_id bigint, url string, html string, digest string").write.parquet(source)
    records = warc.resolve_revisits(spark.read.parquet(source))
    warc.write_archives(records, f"{scratch}/archives")
    found = warc.archived_pages(spark, f"{scratch}/archives").collect()
    assert len(found) == len(rows)
    raw = {i: (h or "").encode() for i, h in rows}
    assert all(r.payload_bytes == len(raw[r.page_id]) and r.payload_digest == hashlib.sha1(raw[r.page_id]).hexdigest() for r in found)
    revisits = [(r.page_id, r.refers_to) for r in found if r.record_type == "revisit"]
    assert sorted(revisits, key=str) == sorted([(1, 5), (5, 5), (3, 5), (None, 5)], key=str)
    texts = {r.record_id: r.payload.decode() for r in warc.read_archives(spark, f"{scratch}/archives").where("record_type = 'response'").collect()}
    assert sorted(texts.values()) == sorted([long, "short", "short", "", "", "x" * 300_000])


def test_revisits_stay_right_when_the_table_is_split_anew(spark, scratch):
    pages = [(i, "http://a.example/", "ab"[i % 2] * 2000 if i % 3 else f"{i} " * 900) for i in range(200)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(7).write.parquet(f"{scratch}/pages")
    records = warc.resolve_revisits(spark.read.parquet(f"{scratch}/pages"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        warc.write_archives(records, f"{scratch}/archives")
        found = warc.archived_pages(spark, f"{scratch}/archives").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r.page_id: r.payload_digest for r in found} == {i: hashlib.sha1(html.encode()).hexdigest() for i, _, html in pages}
    assert {r.refers_to for r in found} == {None, 199, 196 + 2 * (196 % 3 == 0)}


@pytest.mark.parametrize("spread", [1, 50])
def test_search_matches_brute_force(spark, spread):
    draw = np.random.default_rng(spread)
    x = draw.integers(-spread, spread + 1, (300, 24)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [float("nan")] * 24), (902, [1.0, None] * 12), (903, []), (904, [1.0, 2.0]), (None, [1.0] * 24)]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, vector array<double>")
    found = topk.nearest(vectors, vectors.where("vec_id % 10 = 0"), k=4).collect()
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found}
    wanted = {}
    for q in range(0, 300, 10):
        score = x @ x[q]
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:4]
        wanted |= {(q, n + 1): (i, score[i]) for n, i in enumerate(best)}
    assert got == wanted


def test_segment_statistics_bound_the_product():
    draw = np.random.default_rng(6)
    a, b = draw.normal(size=(2, 50, 37))
    for cuts in topk.resolutions(37):
        bound = topk.segment_statistics(a, cuts) @ topk.segment_statistics(b, cuts).T
        assert (bound >= a @ b.T - 1e-9).all()


@pytest.mark.parametrize("clusters,most", [(40, 0.1), (0, 0.25)])
def test_few_pairs_need_their_exact_product(clusters, most):
    draw = np.random.default_rng(9)
    x = draw.normal(size=(20_000, 64))
    if clusters:
        x = x / 10 + draw.normal(size=(clusters, 64))[draw.integers(clusters, size=len(x))]
    x = np.floor(256 * x / np.linalg.norm(x, axis=1, keepdims=True))
    ids, asked = np.arange(len(x)), np.arange(0, len(x), 200)
    best = topk.Best(asked, x[asked], 5)
    for first in range(0, len(x), 1000):
        best.add(ids[first : first + 1000], x[first : first + 1000])
    assert best.compared < most * len(asked) * len(x)
    scores = x[asked] @ x.T
    scores[np.arange(len(asked)), asked] = -np.inf
    wanted = np.stack([np.lexsort((ids, -own))[:5] for own in scores])
    assert (best.found == wanted).all()


@pytest.mark.parametrize("at_once", [7, 1000])
def test_search_in_blocks_answers_every_query(spark, monkeypatch, at_once):
    monkeypatch.setattr(topk, "QUERIES_AT_ONCE", at_once)
    vectors = spark.createDataFrame([(i, [float(i % 5), float(i)]) for i in range(40)], "vec_id bigint, vector array<double>")
    found = topk.nearest(vectors, vectors.where("vec_id % 2 = 0"), k=1).collect()
    assert {r.query_id: r.vec_id for r in found} == {0: 1} | {i: 39 if i else 1 for i in range(2, 40, 2)}
    assert topk.nearest(vectors.limit(0), vectors.limit(0)).collect() == []


def test_pipeline_packs_what_its_stages_keep(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf0001)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert len(ids) > 0.8 * docs.select("text").distinct().count()
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "language"
