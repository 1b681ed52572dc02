import hashlib
import math

import numpy as np
from callgate.llm.centroid_clusters import cells_of, clustered, embedding_clusters, whole_vectors


def plain_clusters(vectors, k=16, rounds=3, dims=64):
    """(cluster, distance) by id, and the centroids, in plain Python numbers."""
    kept = {
        i: [math.floor(64 * x) for x in v] for i, v in vectors if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)
    }
    starts = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [kept[i] for i in starts]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))[::-1] for i, v in kept.items()}

    for _ in range(rounds):
        of = assign()
        for n in range(len(centroids)):
            members = [kept[i] for i in kept if of[i][0] == n]
            if members:
                centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    return assign(), centroids


def some_vectors():
    random = np.random.default_rng(5)
    middles = random.normal(0, 0.4, (9, 64))
    vectors = [(i, (middles[i % 9] + random.normal(0, 0.05 + 0.2 * (i % 2), 64)).astype(np.float32).tolist()) for i in range(600)]
    vectors += [(600 + i, vectors[0][1]) for i in range(50)]  # copies
    odd = [None, [], [0.0] * 63, [0.0] * 65, [None] * 64, [math.nan] * 64, [math.inf] + [0.0] * 63]
    return vectors + [(1000 + i, v) for i, v in enumerate(odd)] + [(2000, [0.0] * 64), (2001, [-1.0] * 64)]


def test_clusters_equal_plain_ones(spark, tmp_path):
    vectors = some_vectors()
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = embedding_clusters(spark, str(tmp_path)).collect()
    expected, centroids = plain_clusters(vectors)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found} == expected
    assert len(found) == len(expected)
    assert {r["inertia"] for r in found} == {sum(d for _, d in expected.values())}
    for r in found:
        assert r["cluster_inertia"] == sum(d for c, d in expected.values() if c == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_approximations_settle_separate_clusters_and_lose_no_centroid(spark):
    vectors = spark.createDataFrame(some_vectors(), "vec_id long, embedding array<float>")
    whole = whole_vectors(vectors, 64)
    cells = cells_of(whole, 64)
    values = np.array([r["values"] for r in whole.collect()], np.int64)
    centroids = values[[0, 1, 2, 3, 4]]
    possible = cells.candidates(cells.approximate(values), centroids)
    distances = ((values[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert possible[np.arange(len(values)), distances.argmin(axis=1)].all()
    assert (possible.sum(axis=1) == 1).mean() > 0.5  # these need no full vector


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    found, centroids = clustered(spark.createDataFrame([], schema), 2)
    assert found.count() == 0 and len(centroids) == 0
    found, centroids = clustered(spark.createDataFrame([(1, [0.5, 0.25]), (1, [0.5, 0.25]), (None, [9.0, 9.0])], schema), 2)
    assert sorted(r["distance"] for r in found.collect()) == [0, 0, 0]
