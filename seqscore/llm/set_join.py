"""Join documents whose sets of word shingles are similar, exactly and without comparing all pairs.

Two sets at a Jaccard similarity of at least ``t`` share one of the first
``n - ceil(t * n) + 1`` members of the larger one, in any fixed order. So sets meet under each of
these members. In the order used, shingles of many documents come last,
so common lines seldom bring texts together.

What meets is compared in tiles: sets of one size band and the next, dealt out in blocks
where there are many. Each set has a bitmap in which a shingle flips one hashed
bit. Two bitmaps never differ in more bits than the sets in members, so their bit
count bounds the overlap from above and most pairs end there. The groups that remain
go through tiles once more, with their sorted shingles, and are compared exactly.
A tile gives a spanning forest of its links, not all of them.

Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqscore.operators.components import connected_components
from seqscore.plans.workspace import stored

MIXER = np.uint64(0x9E3779B97F4A7C15)
#: Bits of the smallest and the largest bitmap; in between it has one or two for each member.
BITS = 256, 1 << 14
#: A tile with more bytes than this is dealt out as pairs of blocks.
TILE_BYTES = 16 << 20
#: Shingles in a larger share of the documents come last in the order.
COMMON_SHARE = 0.0005
#: Bits of the filter for the texts of candidates, and those that Spark puts into one bitmap.
FILTER_BITS, BITMAP_BITS = 1 << 23, 1 << 15


class _Words(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1 << 20:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def shingle_set(text: str | None, known: dict, width: int = 5) -> np.ndarray:
    """Sorted hashes of a text's different runs of ``width`` words, ASCII letters lower-cased.

    Fewer words are one run; a null or wordless text has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    mixed = np.full(len(codes) - width + 1 if width else 0, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ codes[k : k + len(mixed)]) * MIXER
        mixed ^= mixed >> np.uint64(31)
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])[: len(mixed)]]


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit per hash value: set if an odd number of shingles has it."""
    size = min(max(1 << (len(shingles) - 1).bit_length() if len(shingles) else 0, BITS[0]), BITS[1])
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little")


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def _least_overlap(n: np.ndarray, other: np.ndarray | int, percent: int) -> np.ndarray:
    """The smallest intersection at which sets of these sizes reach the similarity."""
    return -(-percent * (n + other) // (100 + percent))


def forest(sizes: np.ndarray, bitmaps: list[bytes], percent: int, shingles: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(a, b)`` that connect all similar sets of a tile, directly or through others.

    Without ``shingles``, sets link if their bitmaps do not rule it out.
    """
    widths, folded = np.array(list(map(len, bitmaps))) // 8, {}
    for width in np.unique(widths):  # similar sets have bitmaps of one width or the next, and meet in the smaller one
        folded[width] = np.zeros((len(sizes), width), np.uint64)
        for k in np.flatnonzero((widths == width) | (widths == 2 * width)):
            folded[width][k] = np.bitwise_xor.reduce(np.frombuffer(bitmaps[k], np.uint64).reshape(-1, width), axis=0)
    alone, ones, others = np.arange(len(sizes)), [], []
    while len(alone):
        edge, alone = [int(alone[0])], alone[1:]
        while edge and len(alone):
            at = edge.pop()
            least = _least_overlap(sizes[alone], sizes[at], percent)
            near = alone[np.minimum(sizes[alone], sizes[at]) >= least]
            if len(near):
                differ, common = np.zeros(len(near), np.int64), np.minimum(widths[near], widths[at])
                for width in np.unique(common):
                    here = common == width
                    differ[here] = np.bitwise_count(folded[width][near[here]] ^ folded[width][at]).sum(axis=1, dtype=np.int64)
                near = near[sizes[near] + sizes[at] - differ >= 2 * _least_overlap(sizes[near], sizes[at], percent)]
            if len(near) and shingles is not None:
                own, joined = shingles[at], np.concatenate([shingles[k] for k in near])
                found = own[np.minimum(np.searchsorted(own, joined), len(own) - 1)] == joined
                overlap = np.add.reduceat(found, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
                near = near[overlap >= _least_overlap(sizes[near], sizes[at], percent)]
            if len(near):
                alone = np.setdiff1d(alone, near, assume_unique=True)
                edge += near.tolist()
                ones.append(np.full(len(near), at))
                others.append(near)
    none = np.empty(0, np.int64)
    return np.concatenate([none, *ones]), np.concatenate([none, *others])


def _tiles(size: Column, key: Column, load: Column, percent: int) -> Column:
    """The tiles ``(band, one, two)`` in which a set meets others of its group; ``load`` is the group's bytes.

    A large group is split by size bands, so wide that similar sets are in the same or
    neighbouring ones, and then by pairs of blocks.
    """
    blocks = F.ceil(load / TILE_BYTES).cast("int")
    band = F.floor(F.log(size.cast("double")) / (math.log(100 / percent) * 1.000001)).cast("int")
    block = F.pmod(F.xxhash64(key), blocks).cast("int")
    tile = lambda band, other: F.struct(band.alias("band"), F.least(block, other).alias("one"), F.greatest(block, other).alias("two"))
    both = lambda other: F.array(tile(band, other), tile(band + 1, other))
    many = F.flatten(F.transform(F.sequence(F.lit(0), blocks - 1), both))
    zero = F.lit(0)
    return F.when(blocks > 1, many).otherwise(F.array(F.struct(zero.alias("band"), zero.alias("one"), zero.alias("two"))))


def _linked(members: DataFrame, percent: int) -> DataFrame:
    """Edges ``a, b`` between the sets of each tile; ``members`` have ``group, tile, set, size, bitmap`` and may have ``shingles``."""
    key = ["group", "band", "one", "two"]
    exact = "shingles" in members.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def link(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
            sets, first = np.unique(rows["set"].to_numpy(), return_index=True)
            if len(sets) < 2:
                return sets[:0], sets[:0]
            rows = rows.iloc[first]
            a, b = forest(rows["size"].to_numpy(np.int64), rows["bitmap"].tolist(), percent, [s.view(np.uint64) for s in rows["shingles"]] if exact else None)
            return sets[a], sets[b]

        rest: list[pd.DataFrame] = []
        for batch in batches:
            parts = batch[key].to_numpy()
            starts = np.flatnonzero((parts[1:] != parts[:-1]).any(axis=1)) + 1
            if rest and (rest[0][key].iloc[0].to_numpy() != parts[0]).any():
                starts = np.append(0, starts)
            done = []
            for i, j in pairwise([0, *starts.tolist()]):
                done.append(link(pd.concat([*rest, batch.iloc[i:j]]) if rest else batch.iloc[i:j]))
                rest = []
            rest.append(batch.iloc[starts[-1] if len(starts) else 0 :])  # the last tile may go on in the next batch
            if done:
                yield pd.DataFrame({"a": np.concatenate([d[0] for d in done]), "b": np.concatenate([d[1] for d in done])})
        if rest:
            yield pd.DataFrame(dict(zip("ab", link(pd.concat(rest)))))

    dealt = members.select("group", "tile.*", *[c for c in members.columns if c not in {"group", "tile"}])
    return dealt.repartition(*key).sortWithinPartitions(*key).mapInPandas(run, "a long, b long").distinct()


def likely_in(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not among the values of ``wanted_key``; all others stay.

    Each wanted value sets one hashed bit of a filter whose size does not depend on
    their number, so a join with ``wanted`` need not move the rows that it drops.
    """
    slot = lambda name: F.pmod(F.xxhash64(name), F.lit(FILTER_BITS)) + 1  # Spark's bitmaps count from 1
    bitmaps = wanted.select(slot(wanted_key).alias("slot")).groupBy(F.bitmap_bucket_number("slot")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")))
    bits = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for bucket, found in bitmaps.collect():
        bits[bucket - 1] = np.frombuffer(found, np.uint8)
    bits = bits.ravel()

    @F.pandas_udf("boolean")
    def is_set(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy() - 1
        return pd.Series((bits[at >> 3] >> (at & 7) & 1).astype(bool))

    return rows.where(is_set(slot(key)))


def similar_sets(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Documents link when the Jaccard similarity of their sets of ``width``-word shingles
    is at least ``percent`` hundredths. ``n_shingles`` is the set's size;
    ``component_id`` the smallest id that is reachable over links, the document's own if it has none.
    A text of fewer words has one shingle. Null and wordless texts have none and link with nothing.
    Rows with equal ids are documents of their own; null ids are never the smallest. Other
    columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = dict(texts.dtypes)["doc_id"]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Words()
        for batch in batches:
            sets = [shingle_set(t, known, width) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "size": [len(s) for s in sets], "set": [np.uint64(xxhash.xxh64_intdigest(s.tobytes())).astype(np.int64) for s in sets], "bitmap": [bitmap(s).tobytes() for s in sets], "shingle": None})
            every, counts = np.unique(np.concatenate(sets), return_counts=True)
            common = counts >= max(2, COMMON_SHARE * len(sets))
            yield pd.DataFrame({"doc_id": None, "size": counts[common], "set": None, "bitmap": None, "shingle": _signed(every[common])})

    described = stored(texts.mapInPandas(describe, f"doc_id {id_type}, size long, set long, bitmap binary, shingle long"), "shingle-sets")
    rows = described.where("shingle is null").select("doc_id", "size", "set", "bitmap")
    total = rows.count()
    # A document has n shingles on average, so at most n / COMMON_SHARE of them are common.
    common = described.where("shingle is not null").groupBy("shingle").agg(F.sum("size").alias("n")).where(F.col("n") >= max(2, COMMON_SHARE * total))
    last = np.sort(common.select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Words()
        for batch in batches:
            seen, keys, frequent = {}, [], [np.empty(0, bool)]
            for text in batch["text"]:
                shingles = shingle_set(text, known, width)
                name = xxhash.xxh64_intdigest(shingles.tobytes())
                if name in seen or not len(shingles):
                    continue
                first = len(shingles) + percent * len(shingles) // -100 + 1
                late = last[np.minimum(np.searchsorted(last, shingles), len(last) - 1)] == shingles if len(last) else np.zeros(len(shingles), bool)
                seen[name] = min(first, len(shingles))
                keys.append(np.concatenate([shingles[~late][:first], shingles[late]])[:first])
                frequent.append(np.arange(len(keys[-1])) >= len(late) - late.sum())
            yield pd.DataFrame({"key": _signed(np.concatenate([np.empty(0, np.uint64), *keys])), "set": np.repeat(np.array(list(seen), np.uint64).view(np.int64), list(map(len, keys))), "frequent": np.concatenate(frequent)})

    met = stored(texts.mapInPandas(meet, "key long, set long, frequent boolean"), "meeting-sets")
    # Of keys under which the same sets meet, one is enough. Sums of hashes tell which sets they are;
    # where a sum overflows, the key counts as the only one of its kind.
    mark = lambda name: F.shiftrightunsigned(F.xxhash64(name), 16)
    totals = {"n": F.count("*"), "sum": F.try_sum(mark("set")), "least": F.min("set")}
    several = F.expr("n > 1 and (sum is null or alone is null or sum <> alone)")
    with_several = lambda rows: rows.withColumn("alone", F.try_multiply("n", mark("least"))).where(several).drop("alone")
    # Most keys have one set and end here. A rare key's few rows are counted where they meet, so they are
    # shuffled once; a frequent key may have any number of rows, so it is counted before the shuffle.
    frequent, one_key = met.where("frequent"), Window.partitionBy("key")
    counted = with_several(frequent.groupBy("key").agg(*(total.alias(name) for name, total in totals.items())))
    rare = with_several(met.where("not frequent").select("key", "set", *(total.over(one_key).alias(name) for name, total in totals.items())))
    met = stored(rare.unionByName(frequent.select("key", "set").join(counted, "key")), "repeated-keys").withColumn("sum", F.coalesce("sum", F.xxhash64("key")))
    chosen = stored(met.groupBy("n", "sum", "least").agg(F.min("key").alias("key")).select("key"), "meeting-keys")
    sets = stored(rows.where("size > 0").groupBy("set").agg(F.min("doc_id").alias("first_id"), F.first("size").alias("size"), F.first("bitmap").alias("bitmap")), "different-sets")
    members = stored(met.select("key", "set", "n").join(chosen, "key"), "meeting-members").join(sets.select("set", "size", "bitmap"), "set")
    members = members.withColumn("tile", F.explode(_tiles(F.col("size"), F.col("set"), F.col("n") * 256, percent))).select(F.col("key").alias("group"), "tile", "set", "size", "bitmap")
    groups = connected_components(_linked(members, percent))

    groups = stored(groups.select(F.col("node").alias("set"), F.col("component").alias("group")).join(sets, "set"), "candidate-sets")
    loads = groups.groupBy("group").agg(F.sum(F.col("size") * 8).alias("load"))
    groups = stored(groups.join(loads, "group"), "candidate-groups")
    wanted = groups.select(F.col("first_id").alias("of_id"), "group", "load", "set", "size")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Words()
        for batch in batches:
            sets = [shingle_set(t, known, width) for t in batch["text"]]
            found = batch.drop(columns="text").assign(shingles=[_signed(s) for s in sets], bitmap=[bitmap(s).tobytes() for s in sets])
            names = [np.uint64(xxhash.xxh64_intdigest(s.tobytes())).astype(np.int64) for s in sets]
            yield found[found["set"] == np.array(names, np.int64)]  # an id may have several texts

    found = likely_in(texts, "doc_id", wanted, "of_id").join(wanted, F.col("doc_id").eqNullSafe(F.col("of_id"))).select("group", "load", "set", "size", "text")
    found = found.mapInPandas(read, "group long, load long, set long, size long, shingles array<long>, bitmap binary")
    found = found.withColumn("tile", F.explode(_tiles(F.col("size"), F.col("set"), F.col("load"), percent))).drop("load")
    joined = connected_components(_linked(found, percent)).select(F.col("node").alias("set"), "component")
    named = sets.join(joined, "set", "left").select("set", "first_id", F.coalesce("component", "set").alias("component"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(named.join(least, "component").select("set", "component_id"), "set-components")
    own = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(named, "set", "left").select("doc_id", F.col("size").alias("n_shingles"), own.alias("component_id"))
