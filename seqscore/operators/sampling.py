"""Minority oversampling by interpolation between near neighbours (SMOTE).

A synthetic row is ``x + u (q - x)``: ``x`` a minority row, ``q`` one of its
``k`` nearest other minority rows by Euclidean distance and ``u`` in [0, 1]
(Chawla et al., 2002). Everything runs as Spark joins and windows:

* identical minority vectors are collapsed into one point with a count, so a
  vector repeated many times costs one point, not a quadratic block of pairs;
* exact nearest neighbours come from a grid search: every point is compared
  only with the points of the 3^d grid cells around its own. A point whose
  ``k``-th neighbour lies within one cell width is settled, because every
  point outside those cells is farther away; the others repeat the search on a
  grid twice as coarse. The last grid spans all points, so every point ends
  settled and the result is exact. Only vectors that a synthetic row starts
  from are searched for;
* synthetic rows are a distributed ``range``; each draws its base row, its
  neighbour slot and ``u`` from seeded hashes of its index, so the same input
  and seed give the same rows.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqscore.operators.neighbours import nearest_rows
from seqscore.operators.selection import bucketed_rank
from seqscore.plans.workspace import cut_lineage


def neighbour_count(positives: int) -> int:
    """``k = max(3, min(5, positives // 2))``."""
    return max(3, min(5, positives // 2))


def synthetic_count(positives: int, negatives: int, ratio: float = 0.15) -> int:
    """Rows to add so that minority / majority reaches ``ratio``: ``floor(ratio N) - P``."""
    return int(math.floor(ratio * negatives)) - positives


def _unit(seed: int, idx, salt: int):
    """A seeded pseudo-random double in [0, 1) from a row index."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), idx)
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def first_width(spans: list[float], cells: float, widest: float) -> float:
    """Cell width at which the bulk of the points, ``spans`` wide, fills about ``cells`` grid cells.

    Going by the bulk keeps far outliers from stretching the cells, and a
    dimension narrower than a cell does not count as split.
    """
    width = max(spans) if max(spans) > 0 else widest
    while max(spans) > 0 and math.prod(max(1.0, s / width) for s in spans) < cells:
        width /= 2
    return width


def nearest_neighbours(points: DataFrame, dims: list[str], k: int, wanted: DataFrame | None = None) -> DataFrame:
    """Exact ``k`` nearest other points of every distinct point, or of the ``wanted`` ones, counting repeats.

    ``points`` has ``vid`` (distinct vector id), the ``dims`` coordinates and
    ``copies`` (rows sharing the vector); ``wanted`` holds some of its rows. Returns ``vid``, ``slot`` in
    ``0..k-1`` and the neighbour coordinates ``q_{dim}``: the ``k`` nearest
    other rows, where the other copies of the same vector come first (distance
    0). Ties in distance are broken by neighbour id.
    """
    inner = [F.percentile_approx(d, [0.1, 0.9]).alias(f"mid_{d}") for d in dims]
    bounds = points.agg(F.count(F.lit(1)).alias("n"), *inner, *[(F.max(d) - F.min(d)).alias(f"span_{d}") for d in dims]).first()
    widest = max([bounds[f"span_{d}"] or 0.0 for d in dims] + [1e-12])
    width = first_width([b - a for a, b in (bounds[f"mid_{d}"] or (0.0, 0.0) for d in dims)], bounds["n"] / (2 * k), widest)
    settled_parts = []
    pending = points if wanted is None else wanted
    offsets = [[]]
    for _ in dims:
        offsets = [o + [s] for o in offsets for s in (-1, 0, 1)]
    while True:
        last = width >= widest
        cell = [F.floor(F.col(d) / F.lit(width)).cast("long") for d in dims]
        targets = F.explode(F.array(*[F.array(*[c + F.lit(o) for c, o in zip(cell, off)]) for off in offsets]))
        probes = pending.select("vid", *dims, targets.alias("__cell"))
        located = points.select(
            F.col("vid").alias("nid"), F.col("copies").alias("mult"), *[F.col(d).alias(f"q_{d}") for d in dims],
            F.array(*cell).alias("__cell"),
        )
        dist = F.sqrt(sum(((F.col(d) - F.col(f"q_{d}")) ** 2 for d in dims), F.lit(0.0)))
        found = ["vid", "dist", "nid", "mult", *[f"q_{d}" for d in dims]]
        near = probes.join(located, "__cell").filter(F.col("vid") != F.col("nid")).withColumn("dist", dist).select(found)
        if not last:  # a farther one settles nothing on this grid
            near = near.filter(F.col("dist") <= width)
        # Self copies: the other rows with the same vector, at distance zero.
        own = pending.select(
            "vid", F.lit(0.0).alias("dist"), F.col("vid").alias("nid"), (F.col("copies") - 1).alias("mult"),
            *[F.col(d).alias(f"q_{d}") for d in dims],
        ).filter(F.col("mult") > 0)
        w = Window.partitionBy("vid").orderBy("dist", "nid").rowsBetween(Window.unboundedPreceding, 0)
        ranked = near.unionByName(own).withColumn("__upto", F.sum("mult").over(w))
        needed = ranked.withColumn("__from", F.col("__upto") - F.col("mult")).filter(F.col("__from") < k)
        # Settled when k neighbours are in reach; counted where they were ranked, without another shuffle.
        got = needed.withColumn("__got", F.max("__upto").over(Window.partitionBy("vid")))
        settled = cut_lineage(got.filter(F.col("__got") >= k).drop("__got"))
        settled_parts.append(settled)
        pending = cut_lineage(pending.join(settled.filter("__from = 0").select("vid"), "vid", "left_anti"))
        if last or pending.isEmpty():
            break
        width *= 2.0
    found = settled_parts[0]
    for p in settled_parts[1:]:
        found = found.unionByName(p)
    slots = F.explode(F.sequence(F.col("__from").cast("int"), (F.least(F.col("__upto"), F.lit(k)) - 1).cast("int")))
    return found.select("vid", slots.alias("slot"), *[f"q_{d}" for d in dims])


def oversample_minority(
    df: DataFrame,
    dims: list[str],
    label: str = "Label",
    key: str = "Test_id",
    ratio: float = 0.15,
    seed: int = 42,
) -> DataFrame:
    """Every input row plus synthetic minority (label 1) rows.

    With ``P`` positives and ``N`` negatives, ``s = floor(ratio N) - P`` rows
    are added when ``s > 0`` and ``P > k`` (``k = max(3, min(5, P // 2))``);
    otherwise none. Output columns: ``key``, ``synthetic``, the ``dims`` and
    ``label``; synthetic rows have a NULL key. Missing coordinates count 0.0.
    """
    base = df.select(key, *[F.coalesce(F.col(d).cast("double"), F.lit(0.0)).alias(d) for d in dims], F.col(label).cast("int").alias(label))
    base = cut_lineage(base)
    counts = base.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) != 1).alias("n")).first()
    positives, negatives = int(counts["p"]), int(counts["n"])
    k = neighbour_count(positives)
    s = synthetic_count(positives, negatives, ratio)
    originals = base.select(key, F.lit(False).alias("synthetic"), *dims, label)
    if s <= 0 or positives <= k:
        return originals
    spark = df.sparkSession
    pos = base.filter(F.col(label) == 1)
    vectors = pos.groupBy(*dims).agg(F.count(F.lit(1)).alias("copies"))
    vectors = cut_lineage(vectors.withColumn("vid", F.xxhash64(*dims)))
    ranked = bucketed_rank(pos.withColumn("__h", F.xxhash64(F.lit(seed), F.col(key), *dims)), [], ["__h", key, *dims])
    rows = ranked.select(F.col("__rank").alias("__base"), F.xxhash64(*dims).alias("vid"), *dims)
    draws = spark.range(s).select(
        F.col("id"),
        F.floor(_unit(seed, F.col("id"), 1) * positives).cast("long").alias("__base"),
        F.floor(_unit(seed, F.col("id"), 2) * k).cast("int").alias("slot"),
        _unit(seed, F.col("id"), 3).alias("__u"),
    )
    drawn = cut_lineage(draws.join(rows, "__base"))
    neighbours = nearest_neighbours(vectors, dims, k, wanted=vectors.join(drawn.select("vid"), "vid", "left_semi"))
    made = drawn.join(neighbours, ["vid", "slot"])
    synth = made.select(
        F.lit(None).cast("string").alias(key),
        F.lit(True).alias("synthetic"),
        *[(F.col(d) + F.col("__u") * (F.col(f"q_{d}") - F.col(d))).alias(d) for d in dims],
        F.lit(1).alias(label),
    )
    return originals.unionByName(synth)


def oversample_vectors(rows: DataFrame, ratio: float = 0.15, seed: int = 42) -> tuple[DataFrame, dict[str, int]]:
    """Training rows plus synthetic positives over all slots of their ``features`` vectors.

    ``rows`` has ``__rid`` (unique), ``Test_id``, ``label`` and ``features``. As many rows are added as by
    ``oversample_minority``, dealt evenly to the positives in a seeded order, each towards
    one of the positive's ``k`` nearest others. Their ``Test_id`` starts with ``synthetic-``. Also returns the
    counts ``positives``, ``negatives`` and ``synthetic``. Works in any number of dimensions.
    """
    rows = rows.select("__rid", "Test_id", "label", "features")
    found = rows.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") != 1)).first()
    positives, negatives = int(found[0]), int(found[1])
    k, wanted = neighbour_count(positives), synthetic_count(positives, negatives, ratio)
    if wanted <= 0 or positives <= k:
        return rows, {"positives": positives, "negatives": negatives, "synthetic": 0}
    points = rows.where("label = 1").select(F.col("__rid").alias("id"), vector_to_array("features").alias("vector"))
    ranked = bucketed_rank(points.withColumn("__h", F.xxhash64(F.lit(seed), F.col("id"))), [], ["__h", "id"])
    share = F.lit(wanted // positives) + (F.col("__rank") < wanted % positives).cast("int")
    ranked = ranked.withColumn("share", share).where("share > 0")
    draws = cut_lineage(ranked.select("id", F.col("vector").alias("base"), F.explode(F.sequence(F.lit(1), "share")).alias("draw")))
    near = nearest_rows(points, draws, k)
    slot = F.floor(_unit(seed, F.struct("id", "draw"), 2) * k).cast("int")
    made = draws.withColumn("slot", slot).withColumn("u", _unit(seed, F.struct("id", "draw"), 3)).join(near, ["id", "slot"])
    features = array_to_vector(F.zip_with("base", "vector", lambda x, q: x + F.col("u") * (q - x)))
    name = F.concat_ws("-", F.lit("synthetic"), "id", "draw")
    synthetic = made.select(F.lit(None).cast("long").alias("__rid"), name.alias("Test_id"), F.lit(1.0).alias("label"), features.alias("features"))
    return rows.unionByName(synthetic), {"positives": positives, "negatives": negatives, "synthetic": wanted}
