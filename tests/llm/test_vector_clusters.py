import numpy as np
import pytest

from ringledger.llm.vector_clusters import approach, cluster_vectors


def plain_clusters(vectors, centroids, rounds):
    """Every distance measured in every round, in Python's integers."""
    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        groups = [[v for v in vectors if nearest(v)[1] == i] for i in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return centroids, [nearest(v)[::-1] for v in vectors]


@pytest.mark.parametrize("spread", [3, 400])
def test_equals_measuring_everything(spark, spread):
    """Close vectors with many ties, and spread ones; a centroid that no vector is near stays empty."""
    draws = np.random.default_rng(spread)
    vectors = (draws.integers(-spread, spread, (900, 5)) + 2 * spread * draws.integers(0, 3, (900, 1))).tolist()
    start = vectors[:6] + [[10_000_000] * 5]
    table = spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<long>").repartition(3)
    found = cluster_vectors(table, start, rounds=7)
    centroids, members = plain_clusters(vectors, start, 7)
    assert found.centroids.tolist() == centroids
    assert [r[1:] for r in sorted(found.members.collect())] == members


def test_a_moving_centroid_comes_no_nearer_than_allowed():
    draws = np.random.default_rng(1)
    tighter = 0
    for _ in range(300):
        centre, old, new = draws.normal(0, 3, (3, 4))
        radius = draws.uniform(0, 4)
        points = draws.normal(size=(400, 4))
        points = centre + radius * points / np.linalg.norm(points, axis=1)[:, None] * draws.uniform(0.5, 1, (400, 1))
        gains = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)
        allowed, way = approach(centre, radius, old, new), np.linalg.norm(new - old)
        assert gains.max() <= allowed <= way
        tighter += allowed < 0.9 * way
    assert tighter > 100


def test_odd_rows(spark):
    """Missing and repeated ids stay, one centroid moves to (2, 2), and empty tables give empty results."""
    rows = spark.createDataFrame([(None, [1, 2]), ("a", [1, 2]), ("a", [5, 2])], "id string, vector array<int>")
    assert sorted(r[1:] for r in cluster_vectors(rows, [[0, 0]], 2).members.collect()) == [(0, 1), (0, 1), (0, 9)]
    assert cluster_vectors(rows.where("false"), [[0, 0]], 2).members.count() == 0
    assert cluster_vectors(rows, [], 2).members.count() == 0
    with pytest.raises(Exception, match="needs 3 components"):
        cluster_vectors(rows, [[0, 0, 0]], 1)
