"""Exact nearest neighbours of vectors with many dimensions.

A grid search splits space into ``3**d`` cells around a point, which ends at a
few dimensions. Here a few rows serve as pivots. Rows near the same pivot, at
similar distances, form blocks, and each block knows the span of its distances
to every pivot. By the triangle inequality no row of a block is nearer to a query than the gap
between the query's own distance and that span. A query finds ``k``
neighbours in its own block first, and then visits the blocks that may hold nearer ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqscore.plans.workspace import stored

PIVOTS = 8


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` rows nearest to each query, ties by id, without the query itself."""
    if not len(queries) or not len(rows):
        return pd.DataFrame({"id": [], "neighbour": [], "distance": [], "vector": []}, dtype=object)
    matrix, ids, found = np.stack(rows["vector"].to_numpy()), rows["id"].to_numpy(), []
    for query, vector in zip(queries["id"], queries["vector"]):
        distances = np.sqrt(np.square(matrix - vector).sum(axis=1))
        distances[ids == query] = np.inf
        near = np.flatnonzero(distances <= np.partition(distances, min(k, len(ids)) - 1)[min(k, len(ids)) - 1])
        near = near[np.lexsort((ids[near], distances[near]))][:k]
        near = near[np.isfinite(distances[near])]
        found.append(pd.DataFrame({"id": query, "neighbour": ids[near], "distance": distances[near], "vector": [matrix[i] for i in near]}))
    return pd.concat(found, ignore_index=True)


def nearest_rows(points: DataFrame, queries: DataFrame, k: int, block_rows: int = 2048) -> DataFrame:
    """``id, slot, vector``: the ``k`` nearest other points of each query, slots from 0.

    ``points`` has a unique ``id`` (long) and a ``vector`` (``array<double>``, no nulls);
    ``queries`` holds ids of points. Equal vectors are neighbours at distance 0.
    Ties go to the smaller id. With fewer than ``k`` other points, all of them are returned.
    """
    points = points.select("id", "vector")
    count = points.count()
    pivots = [np.array(r["vector"]) for r in points.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()]
    if not pivots:
        return points.select("id", F.lit(0).alias("slot"), "vector").limit(0)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                matrix = np.stack(batch["vector"].to_numpy())
                far = np.stack([np.sqrt(np.square(matrix - p).sum(axis=1)) for p in pivots], axis=1)
                yield batch.assign(far=list(far), pivot=far.argmin(axis=1), near=far.min(axis=1))

    measured = points.mapInPandas(measure, "id long, vector array<double>, far array<double>, pivot int, near double")
    blocks = max(1, -(-count // block_rows))
    # Rows of one vector spread over blocks by their ids, so no block grows with their number.
    placed = measured.repartitionByRange(blocks, "pivot", "near", "id").withColumn("block", F.spark_partition_id())
    placed = stored(placed.select("block", "id", "vector", "far"), "neighbour-blocks")
    spans = placed.groupBy("block").agg(*[f(F.col("far")[i]).alias(f"{n}_{i}") for i in range(len(pivots)) for n, f in (("least", F.min), ("most", F.max))])
    spans = spans.orderBy("block").toPandas()  # one row per block
    names, least, most = spans["block"].to_numpy(), *(spans[[f"{n}_{i}" for i in range(len(pivots))]].to_numpy() for n in ("least", "most"))
    asked = stored(placed.join(queries.select("id").distinct(), "id"), "neighbour-queries").select("block", "id", "vector", "far")

    schema = "id long, neighbour long, distance double, vector array<double>"
    match = lambda asking, held: _nearest(asking, held, k)
    rows = placed.select("block", "id", "vector").groupBy("block")
    first = stored(asked.select("block", "id", "vector").groupBy("block").cogroup(rows).applyInPandas(match, schema), "own-neighbours")
    reach = first.groupBy("id").agg(F.when(F.count("*") == k, F.max("distance")).otherwise(float("inf")).alias("reach"))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                gap = np.maximum(least - row.far, row.far - most).max(axis=1)
                # Rounding must not rule out a row at the very edge.
                may = (names != row.block) & (gap <= row.reach * (1 + 1e-9) + 1e-9 * np.max(row.far))
                if may.any():
                    yield pd.DataFrame({"block": names[may], "id": row.id, "vector": [row.vector] * int(may.sum())})

    visits = asked.join(reach, "id", "left").fillna(float("inf"), ["reach"]).select("block", "id", "vector", "far", "reach")
    visits = stored(visits.mapInPandas(visit, "block int, id long, vector array<double>"), "neighbour-visits")
    others = visits.groupBy("block").cogroup(rows).applyInPandas(match, schema)
    order = Window.partitionBy("id").orderBy("distance", "neighbour")  # k rows per visited block
    ranked = first.unionByName(others).withColumn("slot", F.row_number().over(order) - 1)
    return ranked.where(F.col("slot") < k).select("id", "slot", "vector")
