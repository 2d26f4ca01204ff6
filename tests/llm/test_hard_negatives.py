"""Hard negatives, against scoring every row."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from churnlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def every_row(rows: list[tuple], positives=5, negatives=10) -> list[tuple]:
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score]
            out += [(anchor, positive, n + 1, i, -score, -s) for n, (s, i, _) in enumerate(fits[:negatives])]
    return sorted(out)


def vectors(clustered: bool) -> list[tuple]:
    """Random vectors with ties, copies, and rows that cannot take part."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    near = 0.05 if clustered else 2
    rows = [(i, [round(c + rng.gauss(0, near), 1) for c in centres[i % 12]], rng.randrange(4)) for i in range(400)]
    rows += [(1000 + i, rows[7][1], i % 2) for i in range(80)]
    odd = [[None] * 6, [math.nan] * 6, [math.inf] * 6, None]
    return rows + [(2000 + 10 * i, v, 1) for i, v in enumerate(odd)] + [(2100, rows[3][1], None), (2110, [1.0, 2.0], 1), (2120, [], 2)]


@pytest.mark.parametrize("clustered", [True, False])
def test_same_rows_as_scoring_all(spark, monkeypatch, clustered):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_CELL", 15)
    monkeypatch.setattr(hard_negatives, "QUERIES_PER_LOT", 100)
    rows = vectors(clustered)
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == every_row(rows)


def test_clustered_vectors_leave_most_cells_unvisited(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_CELL", 15)
    rows = spark.createDataFrame(vectors(True)[:400], SCHEMA).select(
        "vec_id", F.col("label").cast("long").alias("label"), "embedding")
    packed = rows.withColumn("vector", F.arrow_udf(pack, "binary")("embedding"))
    _, cells = hard_negatives.build_index(packed.drop("embedding").checkpoint(), 6, 11)
    query = hard_negatives._matrix(packed.limit(1).toPandas()["vector"])[0]
    visited = list(cells.visited_by(query))
    assert [b for b, _ in visited] == sorted((b for b, _ in visited), reverse=True)
    assert {c for _, c in visited} == set((cells.pieces > 0).nonzero()[0].tolist())
    best = query @ query
    assert sum(bound >= 0.9 * best for bound, _ in visited) < len(visited) / 2


def pack(embeddings):
    import numpy as np
    import pyarrow as pa

    return pa.array([np.array(v, float).tobytes() for v in embeddings.to_pylist()], pa.binary())


def test_no_vectors_and_no_anchors(spark):
    rows = spark.createDataFrame(vectors(True)[:30], SCHEMA)
    assert hard_negatives.hard_negatives(rows.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(rows, F.lit(False)).count() == 0
    alone = hard_negatives.hard_negatives(rows.limit(1), F.lit(True))
    assert alone.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert alone.count() == 0
