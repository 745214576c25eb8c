"""WARC archives, vectors and the corpus pipeline, on small rows that the tests build."""

import base64
import hashlib
import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from pricelake.llm import embeddings, queries, warc


def test_captures_round_trip_with_revisits(spark, tmp_path):
    # Made up for the test: equal, empty, missing and odd pages.
    html = ["<p>é</p>", "same", "same", None, "", "a\r\n\r\nb", "x" * 300_000, "same"]
    rows = [(k, f"http://host.test/{k}\r\nX: y" if k else None, h) for k, h in enumerate(html)]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r for r in queries.archived_pages(spark, str(tmp_path)).collect()}
    assert len(got) == len(html)
    for k, text in enumerate(html):
        payload = (text or "").encode()
        last = max(j for j, other in enumerate(html) if (other or "") == (text or ""))
        expected = (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if k == last else "revisit", None if k == last else last)
        assert (got[k].payload_bytes, got[k].payload_digest, got[k].record_type, got[k].refers_to) == expected


def test_pages_are_measured_as_read(spark, tmp_path):
    """A body damaged in the archive shows, in the response and in what revisits it."""
    rows = [(1, "http://a.test", "same"), (2, "http://b.test", "same"), (3, "http://c.test", "other é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = warc.read_records(warc.write_archives(pages, f"file:{tmp_path}/warc"))
    html = {r.payload.decode() for r in records.where("record_type = 'response'").collect()}
    assert html == {"same", "other é"}
    damaged = records.withColumn("payload", F.when(F.col("payload") == F.lit(b"same"), F.lit(b"sam")).otherwise(F.col("payload")))
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.refers_to) for r in queries.pages_in(damaged).collect()}
    digest = {t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode() for t in ("sam", "other é")}
    assert got == {1: (3, digest["sam"], 2), 2: (3, digest["sam"], None), 3: (8, digest["other é"], None)}
    assert queries.pages_in(warc.read_records(warc.write_archives(pages.limit(0), f"file:{tmp_path}/none"))).collect() == []


def test_vector_groups_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((40, 16))
    near = np.repeat(base[:4], 30, axis=0) + rng.standard_normal((120, 16)) * 0.12
    x = np.concatenate([base, near, near[:5], near[:3] * 7])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows = [(k, v, "x") for k, v in enumerate([*x.tolist(), *odd])]
    got = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    link = unit @ unit.T >= 0.9
    group = np.arange(len(x))
    for _ in range(20):
        group = np.array([group[row].min() for row in link])
    found = sum(got[k].n_links for k in range(len(x)))
    assert embeddings.near_duplicates(spark.createDataFrame(rows[:0], "vec_id long, embedding array<double>")).collect() == []
    assert found >= 0.99 * (link.sum() - len(x)) and all(got[k].n_links <= link[k].sum() - 1 for k in range(len(x)))
    assert [got[k].component_id for k in range(len(x))] == group.tolist()
    n = len(x)
    assert [got[n + k].n_links for k in range(8)] == [0] * 6 + [1, 1] and got[n + 7].component_id == n + 6 and not got[n + 7].kept


def test_codes_estimate_cosines_without_bias_and_within_bounds():
    rng = np.random.default_rng(7)
    for dim in (33, 64):
        x = rng.standard_normal((2000, dim))
        x[1000:] = x[:1000] + rng.standard_normal((1000, dim)) * rng.uniform(0.1, 2, (1000, 1))
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        known = embeddings.Estimates(embeddings.coded(unit, embeddings.buckets(unit, 3)), dim)
        i, j = np.arange(1000), np.arange(1000, 2000)
        cosine = np.einsum("ij,ij->i", unit[i], unit[j])
        assert abs(np.mean(known.cosines(i, j) - cosine)) < 0.01
        assert np.mean(known.upper_bounds(i, j) >= cosine) > 0.999


def test_pipeline_keeps_columns_and_drops_repeats(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    out = corpus_pipeline.run(spark, tables)
    assert out.columns == [*docs.columns, "tokens"]
    rows = out.select("doc_id", "text").collect()
    assert 0 < len(rows) < docs.count() and len({r.text for r in rows}) == len(rows)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0


def test_pipeline_keeps_documents_of_a_corpus_without_languages(spark, tmp_path):
    rows = spark.createDataFrame([(1, "plain words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.known_language(spark, rows, str(tmp_path)).count() == 2


def test_pipeline_tells_documents_apart_without_ids(spark, tmp_path):
    """Missing, repeated and negative ids: one of each group of copies stays, that with the smallest id."""
    copied = "these words stand here several times over and are the same every time"
    rows = [(None, "one text without an id"), (None, "quite another text that has none"), (7, "first of two under seven"), (7, "the second has nothing in common"),
            (9, copied), (-3, copied), (None, copied), (-3, copied)]
    docs = spark.createDataFrame([(k, t, None, "x") for k, t in rows], "doc_id long, text string, lang string, chosen_key string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, rows[1][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = sorted(map(str, rows))
    assert sorted(str((r.doc_id, r.text)) for r in corpus_pipeline.good_quality(spark, docs, str(tmp_path)).collect()) == expected
    single = corpus_pipeline.without_near_duplicates(spark, docs, str(tmp_path))
    assert single.columns == docs.columns
    assert sorted(str((r.doc_id, r.text)) for r in single.collect()) == sorted(map(str, [*rows[:4], rows[5]]))
    clean = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert sorted(str((r.doc_id, r.text)) for r in clean.collect()) == sorted(map(str, [rows[0], *rows[2:]]))
