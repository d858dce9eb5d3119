"""Exact search, clustering and infilling against plain Python on small rows built here."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardscope.llm import centroids, infilling, inner_products

VECTORS = "vec_id long, embedding array<double>"


def whole(vector):
    return np.floor(1024 * np.array(vector, dtype=np.float64)).astype(np.int64)


def usable(vector, width=None):
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector) and width in (None, len(vector))


def odd_vectors(width):
    return [None, [None] + [1.0] * (width - 1), [float("nan")] * width, [float("inf")] * width, [0.0] * width, [1e300] * width]


def vectors_of(spark, vectors):
    rows = spark.createDataFrame(list(enumerate(vectors)), VECTORS)
    for name in ("width", "length", "rank", "score", "cluster", "chunk", "first", "label"):
        rows = rows.withColumn(name, F.lit("x"))
    return rows


def best_by_hand(vectors, query, k):
    scores = [(-int(whole(vectors[query]) @ whole(v)), i) for i, v in enumerate(vectors)
              if i != query and usable(v) and max(map(abs, v), default=0) < 1e6 and len(v) == len(vectors[query])]
    return [(i, -score) for score, i in sorted(scores)[:k]]


@pytest.mark.parametrize("spread", [0.0, 2.5])
def test_best_products_equal_brute_force(spark, monkeypatch, spread):
    # Small chunks, parts and buckets, so that queries and vectors meet in many of them.
    monkeypatch.setattr(inner_products, "CHUNK_NUMBERS", 2000)
    monkeypatch.setattr(inner_products, "PART_NUMBERS", 300)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 16))
    vectors = [((centres[i % 20] + rng.standard_normal(16) * 0.2) * np.exp(rng.normal(0, spread))).tolist()
               for i in range(1500)]
    vectors += [vectors[0]] * 30 + odd_vectors(16) + [[1.0, 2.0]] * 4 + [[]]
    rows = vectors_of(spark, vectors)
    found = {}
    for row in inner_products.top_products(rows, rows.filter("vec_id % 25 = 0 OR vec_id > 1530")).collect():
        found.setdefault(row["query_id"], []).append((row["rank"], row["vec_id"], row["score"]))
    expected = {}
    for query, vector in enumerate(vectors):
        if (query % 25 == 0 or query > 1530) and usable(vector) and max(map(abs, vector), default=0) < 1e6:
            best = best_by_hand(vectors, query, 10)
            if best:
                expected[query] = [(rank, *hit) for rank, hit in enumerate(best, 1)]
    assert {query: sorted(hits) for query, hits in found.items()} == expected


def test_large_components_are_multiplied_exactly():
    left, right = np.array([[3_000_000_001, 7]]), np.array([[2_999_999_999, 5]])
    assert inner_products.products(left, right, 9.1e18).tolist() == [[3_000_000_001 * 2_999_999_999 + 35]]


def clusters_by_hand(vectors, clusters=8, rounds=10):
    kept = {i: whole(v).astype(object) for i, v in enumerate(vectors) if usable(v, 64) and max(map(abs, v)) < 131072}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]
    places = [kept[i] for i in first]

    def assign():
        return {i: min((int(((v - c) ** 2).sum()), k) for k, c in enumerate(places)) for i, v in kept.items()}

    for _ in range(rounds):
        own = assign()
        for k in range(len(places)):
            members = [kept[i] for i, (_, number) in own.items() if number == k]
            if members:
                places[k] = sum(members) // len(members)
    own = assign()
    return {i: (k, d, sum(x for x, n in own.values() if n == k), sum(x for x, _ in own.values()),
                places[k].tolist()) for i, (d, k) in own.items()}


@pytest.mark.parametrize("count, size", [(400, 1.0), (5, 1.0), (60, 30_000.0)])
def test_clusters_equal_plain_rounds(spark, count, size):
    rng = np.random.default_rng(count)
    vectors = (rng.standard_normal((count, 64)) * size).tolist()
    vectors += [vectors[0]] * 3 + odd_vectors(64) + [[1.0] * 63, []]
    found = {r["vec_id"]: tuple(r)[1:] for r in centroids.cluster_vectors(vectors_of(spark, vectors).repartition(3)).collect()}
    assert found == clusters_by_hand(vectors)


def test_vector_operators_on_empty_tables(spark):
    rows = vectors_of(spark, odd_vectors(64)[:4])
    for empty in (rows, rows.filter("false")):
        assert inner_products.top_products(empty, empty).count() == 0
        assert centroids.cluster_vectors(empty).count() == 0


def infilled_by_hand(doc_id, text):
    text = text or ""
    h1, h2, h3, h4 = (int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[8 * k:8 * k + 8], 16) for k in range(4))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_equals_plain_slices_and_restores(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choice("ab<PSM>é😀\n ") for _ in range(rng.randrange(12))) for _ in range(600)]
    texts += [None, "", "x", "a <P> b", "<S>", "<M", "word " * 50_000]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, form string, n string")
    docs = docs.unionByName(docs.filter("doc_id = 5"))
    arranged = infilling.fill_in_middle(docs)
    found = arranged.collect()
    assert len(found) == len(texts) + 1
    for row in found:
        n, form, prefix, middle, output = infilled_by_hand(row["doc_id"], texts[row["doc_id"]])
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == (n, form, prefix, middle, output)
        assert row["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert sum(piece["length"] for piece in row["pieces"]) == len(output)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    for row in infilling.restored_digests(arranged).collect():
        assert row["restored_sha256"] == hashlib.sha256((texts[row["doc_id"]] or "").encode()).hexdigest()
    assert infilling.restored_digests(infilling.fill_in_middle(docs.filter("false"))).count() == 0


def test_pieces_of_a_table_are_cut_and_joined():
    table = infilling.PieceTable({"text": "abcdef"}, [infilling.Piece("text", 0, 6)])
    for position in (2, 2, 6, 4):
        table.cut(position)
    assert list(table.stretches()) == ["ab", "", "cd", "ef", ""]
    with pytest.raises(IndexError):
        table.cut(7)
