"""Benchmark hits, periodic runs and clusters against plain loops, on made-up rows."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest

from callstream.llm import clusters, contamination, periodic_runs

ITEMS = [("q1", "What is the capital of the old kingdom of Ba-Ko, and who built it?"),
         ("q2", "short answer"), ("q3", ""), ("q4", None), ("q5", "École normale"),
         ("q6", "is the capital of the old kingdom of ba ko and who"), ("q6", "Short answer")]


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                      re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts that quote the items above, and odd rows."""
    quote = ITEMS[0][1]
    rows = [quote, f"so: WHAT, is ({quote}", quote[:30] + " never " + quote[30:], "x short\nanswer short  answer",
            "shorts answer", "in the école NORMALE", "École normale", None, "", " \n", "... !", "a " * 5000,
            f"{'lorem ipsum ' * 40000}{quote} {'dolor ' * 9}{quote}", quote, "naïve 漢字 ½ 7"]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id BIGINT, text STRING")
    # Extra columns whose names the operators use themselves.
    return df.selectExpr("*", "text AS hits", "doc_id AS n_words", "text AS runs").repartition(3).cache()


@pytest.mark.parametrize("part_bytes", [500_000, 40])
def test_benchmark_hits(spark, texts, part_bytes):
    items = spark.createDataFrame(ITEMS, "item_id STRING, text STRING")
    got = {r.doc_id: r for r in contamination.benchmark_hits(texts, items, part_bytes=part_bytes).collect()}
    assert len(got) == texts.count()
    for row in texts.collect():
        words, want = plain_words(row.text), {}
        for item, text in ITEMS:
            w = plain_words(text)
            for window in {tuple(w[k:k + 10]) for k in range(max(len(w) - 9, 1))} if w else ():
                for k in range(len(words) - len(window) + 1):
                    if words[k] == window[0] and tuple(words[k:k + len(window)]) == window:
                        want.setdefault(item, set()).update(range(k, k + len(window)))
        r = got[row.doc_id]
        found = {}
        for h in r.hits or []:
            found.setdefault(h.item_id, set()).update(range(h.first_word, h.end_word))
            quoted = (row.text or "").encode()[h.first_byte:h.end_byte].decode()
            assert plain_words(quoted) == words[h.first_word:h.end_word]
        assert (r.n_words, found) == (len(words), want), row.text


def test_contamination_digest(spark, texts, tmp_path):
    texts.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(ITEMS, "item_id STRING, text STRING").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {r.doc_id: r for r in contamination.document_contamination(spark, str(tmp_path)).collect()}
    assert (rows[0].n_words, rows[0].n_hit, rows[0].n_items) == (15, 15, 2)
    assert rows[0].items_sha256 == sha256(b"q1,q6").hexdigest() and rows[0].contaminated
    assert (rows[3].n_hit, rows[3].n_items) == (4, 2)
    assert (rows[7].n_words, rows[7].n_hit, rows[7].items_sha256, rows[7].contaminated) == (
        0, 0, sha256(b"").hexdigest(), False)


def brute_runs(words, least=6, times=4):
    runs = []
    for q in range(1, len(words) // times + 1):
        k = 0
        while k + q < len(words):
            end = k
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[k:end + q]
            if len(run) >= max(least, times * q) and not any(
                    run[d:] == run[:-d] for d in range(1, q)):
                runs.append((k, len(run), q))
            k = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    rng = np.random.default_rng(3)
    for n in range(300):
        part = rng.integers(0, 3, rng.integers(1, 9)).tolist()
        ids = rng.integers(0, 3, n % 40).tolist() + part * int(rng.integers(0, 9)) + rng.integers(0, 2, n % 25).tolist()
        for least, times in ((6, 4), (2, 2), (5, 3)):
            assert periodic_runs.find_runs(np.array(ids, np.int64), least, times) == \
                brute_runs(ids, least, times), ids


def test_collapsed_texts(spark, texts, monkeypatch):
    monkeypatch.setattr(periodic_runs, "SLICE_WORDS", 50)
    more = [(100, "x " + "a\x85b c " * 5 + "a\x85b"), (101, "ha " * 7 + "ho " * 6), (102, "ha " * 5), (102, "b b b b b b")]
    df = texts.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id BIGINT, text STRING"))
    rows = periodic_runs.collapse_runs(df).collect()
    assert len(rows) == df.count()
    text = {(r.doc_id, r.text) for r in df.collect()}
    want = []
    for doc_id, t in text:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        if len(words) > 20000:  # too long for the plain search; its runs are known
            runs = [(0, 80000, 2), (80014, 9, 1)]
        else:
            runs = brute_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        want.append((doc_id, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in rows) == sorted(want)


def test_run_digests(spark):
    df = spark.createDataFrame([(1, "a " + "b c " * 4 + "d d d d d d"), (2, None)], "doc_id BIGINT, text STRING")
    one, two = sorted(periodic_runs.run_digests(df).collect())
    assert tuple(one)[1:6] == (2, 1, 8, 2, 4000)
    assert one.runs_sha256 == sha256(b"1,8,2\n9,6,1\n").hexdigest()
    assert one.collapsed_sha256 == sha256(b"a b c d").hexdigest()
    assert tuple(two)[1:] == (0, None, None, None, None, sha256(b"").hexdigest(), sha256(b"").hexdigest())


def brute_clusters(rows, k, rounds):
    x = {i: [int(np.floor(256.0 * v)) for v in e] for i, e in rows}
    centre = [x[i] for i in sorted(x, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())[:k]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centre))

    for _ in range(rounds):
        own = {i: near(v)[1] for i, v in x.items()}
        for n in range(len(centre)):
            some = [x[i] for i in x if own[i] == n]
            if some:
                centre[n] = [sum(c) // len(some) for c in zip(*some)]
    return {i: near(v)[::-1] for i, v in x.items()}, centre


def test_clusters(spark, tmp_path):
    rng = np.random.default_rng(5)  # made-up vectors, with copies and ties
    good = [(i, v.tolist()) for i, v in enumerate(rng.normal(0, 0.3, (150, 64)).astype(np.float32))]
    good += [(200 + i, good[i % 3][1]) for i in range(30)]
    bad = [(900, None), (901, [0.5] * 63), (902, [float("nan")] * 64), (903, [None] * 64), (904, []),
           (905, [float("inf")] * 64), (906, [0.5] * 65), (907, [1e30] * 64)]
    df = spark.createDataFrame(good + bad, "vec_id BIGINT, embedding ARRAY<FLOAT>").selectExpr("*", "vec_id AS x")
    want, centre = brute_clusters(good, 40, 5)
    found, centroids = clusters.cluster_vectors(df)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == want and centroids == centre
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = clusters.embedding_clusters(spark, str(tmp_path)).collect()
    assert len(rows) == len(good) and {r.inertia for r in rows} == {sum(d for _, d in want.values())}
    for r in rows:
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.centroid_sha256 == sha256(",".join(map(str, centre[r.cluster])).encode()).hexdigest()


def test_few_and_no_rows(spark, tmp_path):
    schema = "vec_id BIGINT, embedding ARRAY<FLOAT>"
    found, centroids = clusters.cluster_vectors(spark.createDataFrame([(7, [0.1] * 64), (None, [0.1] * 64)], schema))
    assert [tuple(r)[1:] for r in found.collect()] == [(0, 0), (0, 0)] and len(centroids) == 2
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert clusters.embedding_clusters(spark, str(tmp_path)).count() == 0
    docs = spark.createDataFrame([], "doc_id BIGINT, text STRING")
    items = spark.createDataFrame([], "item_id STRING, text STRING")
    assert contamination.benchmark_hits(docs, items).count() == 0
    assert periodic_runs.collapse_runs(docs).count() == 0
    one = spark.createDataFrame([(1, "no items at all")], "doc_id BIGINT, text STRING")
    assert contamination.benchmark_hits(one, items).first().n_words == 4
