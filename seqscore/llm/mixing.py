"""Mix the sources of a corpus to target weights by repeating or thinning documents.

Tokens are counted per source, each source gets a share of the corpus's total
by its weight, and its repetition rate is target / size. A document is taken
``floor(rate)`` times plus one more time with the probability of the fraction,
drawn from a hash of its id and a seed, so a rerun takes the same copies.

A few long documents can carry a source far from its target. So the extra copies
are tried with several seeds, and each source keeps the one that comes nearest.

A source can be repeated ``max_rate`` times at most. What its weight would give
it beyond that goes to the other sources by their weights. The final targets
are ``min(max_rate * size, level * weight)`` for one common ``level``, which
follows from running sums over the sources in the order in which they fill up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqscore.plans.workspace import stored

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Seeds that are tried for each source.
TRIED_SEEDS = 64


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], max_rate: float = 3.0) -> DataFrame:
    """Target and repetition rate of each source, from rows of ``source`` and ``size``.

    ``weights`` are dealt to the sources in code-point order, null last, and
    repeat when there are more sources. Sources without words get target 0.
    One row per source is all that the ordered windows see.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    filled = by_source.withColumn("weight", weight.cast("double")).withColumn("fills_at", max_rate * F.col("source_size") / F.col("weight"))
    # With the sources before one full, the level that spends the rest on it and all later ones.
    up_to_here = Window.orderBy("fills_at", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    spent = F.coalesce(F.sum(max_rate * F.col("source_size")).over(up_to_here), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(up_to_here), F.lit(0.0))
    levels = filled.withColumn("level", (F.sum("source_size").over(everything) - spent) / open_weight)
    # Counting a source as full too early only lowers the level, so the highest consistent one is right.
    level = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything)
    target = F.least(max_rate * F.col("source_size"), F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(max_rate)), target / F.col("source_size"))).otherwise(0.0)
    return levels.withColumn("target", target).withColumn("rate", rate).select("source", "source_size", "target", "rate")


def _one_more(doc_id: Column, seed: Column, rate: Column) -> Column:
    """Whether a document is taken once more than ``floor(rate)`` times."""
    draw = F.pmod(F.xxhash64(seed, doc_id.cast("string")), F.lit(1 << 53)) / float(1 << 53)
    return draw < rate - F.floor(rate)


def source_rates(sizes: DataFrame, weights: list[float], max_rate: float = 3.0, seed: int = 0) -> DataFrame:
    """``of_source, source_size, target, rate, seed`` of each source, from rows of ``doc_id, source, size``."""
    targets = stored(source_targets(sizes, weights, max_rate), "source-targets").withColumnRenamed("source", "of_source")
    same = F.col("source").eqNullSafe(F.col("of_source"))
    seeds = range(seed * TRIED_SEEDS, (seed + 1) * TRIED_SEEDS)
    extra = [F.sum(F.when(_one_more(F.col("doc_id"), F.lit(s), F.col("rate")), F.col("size")).otherwise(0)).alias(f"extra_{s}") for s in seeds]
    tried = sizes.join(targets, same).groupBy("of_source", "source_size", "target", "rate").agg(*extra)
    missing = F.col("target") - F.floor("rate") * F.col("source_size")
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"extra_{s}") - missing).alias("off"), F.lit(s).alias("seed")) for s in seeds]))
    return stored(tried.select("of_source", "source_size", "target", "rate", nearest["seed"].alias("seed")), "source-rates")


def copies(docs: DataFrame, weights: list[float], max_rate: float = 3.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies``.

    Every document has a row. Null or empty texts have size 0, a null source is
    a source of its own, repeated ids draw alike, and an empty table gives no
    rows. Columns beside the three named ones are ignored.
    """
    sizes = stored(_sizes(docs, id_col, text_col, source_col), "document-sizes")
    rates = source_rates(sizes, weights, max_rate, seed)
    taken = F.floor("rate").cast("int") + _one_more(F.col("doc_id"), F.col("seed"), F.col("rate")).cast("int")
    return sizes.join(rates, F.col("source").eqNullSafe(F.col("of_source"))).select("doc_id", "source", "size", "source_size", "target", taken.alias("copies"))


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))


def mix(docs: DataFrame, weights: list[float], max_rate: float = 3.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as ``copies`` says.

    Documents without words follow their source's rate; a source without any word adds nothing.
    """
    sizes = stored(_sizes(docs, id_col, text_col, source_col), "document-sizes")
    rates = source_rates(sizes, weights, max_rate, seed).select(*[F.col(c).alias(f"__{c}") for c in ("of_source", "rate", "seed")])
    taken = F.floor("__rate").cast("int") + _one_more(docs[id_col], F.col("__seed"), F.col("__rate")).cast("int")
    joined = docs.join(rates, docs[source_col].eqNullSafe(F.col("__of_source"))).withColumn("__copy", F.explode(F.array_repeat(F.lit(True), taken)))
    return joined.select(*[docs[c] for c in docs.columns])
