"""A Merkle tree over a table: one digest that vouches for every row.

Rows are leaves. Within a group they ascend by key, and every two consecutive
nodes become the digest of both (a last one alone the digest of itself) until
one is left. The groups' last nodes, in the groups' order, form the top of the tree.

The tree is built and stored in blocks of ``2**HEIGHT`` nodes. A stored row
is a node with its siblings on the way to the node that its whole block becomes,
and with the number of that node, its parent. A recursive query climbs these links
from each leaf, collects the siblings and folds a digest with them. So a billion
rows take few joins, each with a table a 1024th the size of the one before.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqscore.plans.workspace import stored

#: Levels of the tree in a stored block.
HEIGHT = 10
#: A node's number is its stage, shifted by so many bits, and its place on it.
STAGE_BITS = 56
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def leaf_hash(*values: Column) -> Column:
    """The digest of a row: each value as its UTF-8 length, ``:`` and text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``first``, the number of rows in earlier groups, ``at``, the place in the group, and ``n``, its size.

    Rows are dealt out by ranges of the whole order, so a large group spans many tasks.
    """
    by = [F.col(c).asc_nulls_first() for c in [group, *order]]
    placed = stored(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("row", F.monotonically_increasing_id()), "ordered-rows")
    task = F.shiftright("row", 33)
    parts = placed.groupBy(task.alias("task"), F.col(group).alias("of")).agg(F.min("row").alias("from"), F.count("*").alias("count"))
    # One row per task and group is all that these windows see.
    before = Window.orderBy("from").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    whole = Window.partitionBy("of")
    parts = stored(parts.select("task", "of", "from", "before", F.min("before").over(whole).alias("first"), F.sum("count").over(whole).alias("n")), "ordered-parts")
    at = F.col("before") + F.col("row") - F.col("from") - F.col("first")
    return placed.join(parts, F.col(group).eqNullSafe(F.col("of")) & (task == F.col("task"))).select(*rows.columns, "first", at.alias("at"), "n")


def _levels(nodes: Column, height: Column) -> Column:
    """A block's nodes and the ``height`` levels above them."""
    above = lambda level: F.transform(F.sequence(F.lit(0), F.size(level) - 1, F.lit(2)), lambda i: F.sha2(F.array_join(F.slice(level, i + 1, 2), ""), 256))
    steps = F.slice(F.array(*map(F.lit, range(HEIGHT))), F.lit(1), height)
    return F.aggregate(steps, F.array(nodes), lambda levels, _: F.concat(levels, F.array(above(F.element_at(levels, -1)))))


def _siblings(levels: Column, place: Column) -> Column:
    """What stands ``before`` and ``after`` a node, and each node that it becomes, below the top of its block."""

    def beside(level: Column, k: Column) -> Column:
        i = F.call_function("shiftright", place, k)
        before = F.when(i % 2 == 1, F.get(level, i - 1)).otherwise("")
        after = F.when(i % 2 == 0, F.coalesce(F.get(level, i + 1), F.lit(""))).otherwise("")
        return F.struct(F.unhex(before).alias("before"), F.unhex(after).alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def _blocks(nodes: DataFrame, group: str, stage: int) -> DataFrame:
    """The nodes with their ``siblings``, their ``parent`` and the parent's hash ``above``.

    ``nodes`` have ``id`` and ``hash`` and are placed as by ``_numbered``.
    """
    keys = [group, "first", "n"]
    others = [F.col(c) for c in nodes.columns if c not in {*keys, "at"}]
    height = F.least(F.lit(HEIGHT), F.when(F.col("n") == 1, 0).otherwise(F.length(F.bin(F.col("n") - 1))))
    found = nodes.groupBy(*keys, F.shiftright("at", HEIGHT).alias("block")).agg(F.array_sort(F.collect_list(F.struct("at", *others))).alias("members"))
    found = found.withColumn("levels", _levels(F.col("members.hash"), height))
    with_siblings = F.transform("members", lambda node, place: F.struct(node.alias("node"), _siblings(F.col("levels"), place).alias("siblings")))
    parent = F.lit(stage + 1 << STAGE_BITS) + F.col("first") + F.col("block")
    above = F.get(F.element_at("levels", -1), F.lit(0))
    found = found.select(*keys, "block", parent.alias("parent"), above.alias("above"), F.explode(with_siblings).alias("one"))
    return found.select(*keys, "block", "one.node.*", "one.siblings", "parent", "above")


def _trees(nodes: DataFrame, group: str, stage: int) -> tuple[list[DataFrame], DataFrame]:
    """Stored blocks of each stage from ``stage`` on, and the last node of each group."""
    made, tops = [], []
    while True:
        made.append(stored(_blocks(nodes, group, stage + len(made)), "manifest-blocks"))
        size = F.ceil(F.col("n") / (1 << HEIGHT))
        nodes = made[-1].where(F.col("at") % (1 << HEIGHT) == 0).select(group, F.col("parent").alias("id"), F.col("above").alias("hash"), "first", F.col("block").alias("at"), size.alias("n"))
        tops.append(nodes.where("n = 1"))
        nodes = nodes.where("n > 1")
        if nodes.isEmpty():
            return made, reduce(DataFrame.unionByName, tops).select(group, "id", "hash")


@dataclass
class Manifest:
    """A stored tree: the rows as ``leaves``, the ``nodes`` above them, and the ``root``'s digest.

    Both tables have ``siblings`` and ``parent``; a node below the root has no parent.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def build_manifest(rows: DataFrame, group: str, key: str, claimed: str = "hash") -> Manifest:
    """The tree over ``rows``, which have their digest as ``hash``.

    Groups ascend by UTF-8 bytes, null first, their rows by ``key`` (null first), then ``hash``.
    Rows with equal keys are leaves of their own. The leaves have ``key``, ``hash``
    and ``claimed``, a digest to check. An empty table has no root.
    """
    named = rows.select(F.col(group).alias("of_group"), F.col(key).alias("key"), "hash", F.col(claimed).alias("claimed"))
    leaves = _numbered(named, "of_group", ["key", "hash"]).withColumn("id", F.col("first") + F.col("at"))
    (bottom, *inner), subroots = _trees(leaves, "of_group", 0)
    ends = _numbered(subroots.withColumn("all", F.lit(0)), "all", ["of_group"]).withColumn("subroot", F.unhex("hash")).drop("of_group")
    top, root = _trees(ends, "all", len(inner) + 1)
    last = root.first()
    linked = [m.select("id", "siblings", "parent", *[c for c in m.columns if c == "subroot"]) for m in [*inner, *top]]
    nodes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), linked)
    if last is not None:  # what leads to the root ends a climb
        nodes = nodes.withColumn("parent", F.when(F.col("parent") != last["id"], F.col("parent")))
    return Manifest(bottom, stored(nodes, "manifest-nodes"), last and last["hash"])


FOLD = "unhex(aggregate(siblings, lower(hex({digest})), (digest, s) -> sha2(concat(lower(hex(s.before)), digest, lower(hex(s.after))), 256)))"
JOINED = "array_join(transform(siblings, s -> concat(hex(s.before), hex(s.after))), '')"
#: Digests are bytes on the way: the rows of each step are shuffled.
CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT key, unhex(hash) AS hash, parent, CAST(NULL AS binary) AS subroot, {FOLD.format(digest="unhex(claimed)")} AS folded, unhex({JOINED}) AS proof
  FROM {{leaves}}
  UNION ALL
  SELECT key, hash, n.parent, coalesce(c.subroot, n.subroot), {FOLD.format(digest="folded")}, concat(proof, unhex({JOINED}))
  FROM climb c JOIN {{nodes}} n ON c.parent = n.id
)
SELECT key, lower(hex(hash)) AS hash, lower(hex(subroot)) AS subroot, lower(hex(folded)) AS folded, sha2(lower(hex(proof)), 256) AS proof
FROM climb WHERE parent IS NULL
"""


def climb(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """Each leaf's way to the root: ``key, hash, subroot, folded, proof``.

    ``proof`` is the digest of the siblings' digests from leaf to root. ``folded``
    is the root that follows from them and the leaf's ``claimed`` digest, which is
    the manifest's own only if that is right.
    """
    limit = spark.conf.get(ROW_LIMIT, None)
    spark.conf.set(ROW_LIMIT, "-1")  # a climb has as many rows as the table, on each step
    try:
        return stored(spark.sql(CLIMB, leaves=manifest.leaves, nodes=manifest.nodes), "climbed-leaves")
    finally:
        if limit is None:
            spark.conf.unset(ROW_LIMIT)
        else:
            spark.conf.set(ROW_LIMIT, limit)


def verify_rows(spark: SparkSession, rows: DataFrame, group: str, key: str, claimed: str = "hash") -> DataFrame:
    """Build the manifest of ``rows`` and check each row's ``claimed`` digest against it.

    One row per row: ``key, hash, subroot, root, proof_sha256, folded_root, verified``.
    Repeated rows and rows with equal keys are checked one by one.
    """
    manifest = build_manifest(rows, group, key, claimed)
    found = climb(spark, manifest).withColumn("root", F.lit(manifest.root).cast("string"))
    return found.select(F.col("key").alias(key), "hash", "subroot", "root", F.col("proof").alias("proof_sha256"), F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
