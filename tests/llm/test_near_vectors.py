"""Groups of near vectors against all products."""

import numpy as np
import pytest

from windrow.llm import near_vectors as nv
from windrow.llm.vector_search import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def brute_force(rows, cosine=0.93):
    """Links counted and followed over every pair of rows."""
    usable = [k for k, (_, v, label, _) in enumerate(rows) if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    links = {k: [] for k in range(len(rows))}
    for length, label in {(len(rows[k][1]), rows[k][2]) for k in usable}:
        own = [k for k in usable if len(rows[k][1]) == length and rows[k][2] == label]
        unit = np.array([rows[k][1] for k in own], np.float32).astype(np.float64)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(unit @ unit.T >= cosine)):
            if a != b:
                links[own[a]].append(own[b])
    found = []
    for k, (vec_id, *_) in enumerate(rows):
        group, open_ = {k}, [k]
        while open_:
            new = set(links[open_.pop()]) - group
            group |= new
            open_ += new
        least = min(rows[j][0] for j in group)
        found.append((vec_id, len(links[k]), least, vec_id == least))
    return sorted(found)


def vectors(seed, groups, each, dimensions=16, spread=0.06):
    """Invented vectors: loose ones, tight groups, chains between groups, equal copies, and odd rows."""
    rng = np.random.default_rng(seed)
    middles = rng.normal(size=(groups, dimensions))
    middles /= np.linalg.norm(middles, axis=1, keepdims=True)
    near = np.repeat(middles, each, axis=0) + rng.normal(scale=spread, size=(groups * each, dimensions))
    loose = rng.normal(size=(groups * each, dimensions))
    body = np.concatenate([near * rng.uniform(0.1, 9, (len(near), 1)), loose, near[:40]]).astype(np.float32)
    rows = [(int(k) * 7 % 100_003, list(map(float, v)), int(k) % 2 if k % 50 else None, "own") for k, v in enumerate(body)]
    odd = [None, [], [0.0] * dimensions, [float("nan")] + [1.0] * (dimensions - 1), [float("inf")] * dimensions, [None] + [1.0] * (dimensions - 1)]
    rows += [(200_000 + k, v, 1, "own") for k, v in enumerate(odd)]
    return rows + [(300_000 + k, [1.0, 0.1 * k], 1, "own") for k in range(4)]


@pytest.mark.parametrize("block_rows", [1024, 37])
def test_equals_all_products(spark, monkeypatch, block_rows):
    monkeypatch.setattr(nv, "BLOCK_ROWS", block_rows)
    rows = vectors(5, 12, 60)
    found = nv.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    wanted = brute_force(rows)
    assert sorted(row[0] for row in found) == sorted(row[0] for row in wanted)
    links = [sum(row[1] for row in side) for side in (found, wanted)]
    assert 0.99 * links[1] <= links[0] <= links[1] and links[1] > 1000
    few = dict((row[0], row) for row in map(tuple, found))
    assert sum(few[row[0]][2:] != row[2:] for row in wanted) <= 0.01 * len(wanted)


def test_pairs_count_once_and_none_is_missed_in_few_dimensions(spark, monkeypatch):
    """Across few dimensions the cells that a vector visits leave nothing out."""
    monkeypatch.setattr(nv, "ceil", lambda x: 9)
    rows = [(k, [float(np.cos(a)), float(np.sin(a)), float(z)], 0, None) for k, (a, z) in enumerate(np.random.default_rng(2).uniform((0, -1), (6.28, 1), (900, 2)))]
    found = nv.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), 0.995).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 0.995)


def test_repeated_rows_and_no_rows(spark):
    rows = [(4, [1.0, 2.0], 1, None)] * 3 + [(9, [1.0, 2.0], 1, None), (2, [1.0, 2.0], 0, None)]
    found = nv.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(2, 0, 2, True), (4, 3, 4, True), (4, 3, 4, True), (4, 3, 4, True), (9, 3, 4, False)]
    assert nv.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_rows_take_no_place_among_the_nearest(spark):
    rows = [(k, [float(np.cos(k / 9)), float(np.sin(k / 9))]) for k in range(30)]
    vectors = spark.createDataFrame(rows + rows[:12], "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 5 = 0"), 7).collect()
    assert sorted({(row["query_id"], row["rank"]) for row in found}) == [(q, rank) for q in range(0, 30, 5) for rank in range(1, 8)]
    assert len(found) == 42 == len({(row["query_id"], row["vec_id"]) for row in found})
