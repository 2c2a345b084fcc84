"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; documents link when theirs differ in at most
``max_bits``. Candidates come from an embedding of fingerprints: the bit counts
of 32 two-bit segments. One differing bit changes one count by one, so the
Manhattan distance of two embeddings never exceeds the fingerprints' bit
distance. A range join over a grid finds the points within ``max_bits`` of each
other: the segments form ``max_bits + 3`` groups, of which so small a distance
leaves at least three untouched, so two such points share a grid cell (their
counts in three groups) for some choice of groups. The embeddings' distance and
then the fingerprints' own are checked inside the cells.

Points travel to districts, not to each of their cells. A district is given by
the counts in two groups, so it holds whole cells. Of any three groups, two have
even numbers or two have odd ones; such pairs are enough to hold all cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqscore.operators.components import connected_components
from seqscore.plans.workspace import stored

LOW_BITS = 0x5555555555555555
#: Districts with more points than this are dealt out as pairs of blocks of this size.
BLOCK = 4096
#: With more points than this, districts of two groups would be crowded by chance, so each cell is its own district.
MANY = 100_000_000
#: Grid cells of up to this many points are first searched for any link, all at once.
SMALL = 32


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The unsigned 64-bit SimHash of a text.

    ASCII letters are lower-cased, words are runs of non-white-space, and each
    run of ``shingle`` words is hashed with XXH64 (seed 42). A bit is set if it
    is set in more than half of the hashes. Texts of fewer words hash as one
    shingle; null and wordless texts give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) >= shingle:
        starts, ends = starts[: len(words) - shingle + 1], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        parts = map(joined.__getitem__, map(slice, starts[at : at + (1 << 16)].tolist(), ends[at : at + (1 << 16)].tolist()))
        hashes = np.array(list(map(xxhash.xxh64_intdigest, parts, repeat(42))), dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int("".join("1" if 2 * c > len(starts) else "0" for c in counts), 2)


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """``fingerprint`` of a text column, as a signed long with the same bits."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
            yield pd.Series(found.view(np.int64))

    return of(text)


def _embedding(bits: np.ndarray) -> np.ndarray:
    """The counts of 32 two-bit segments in place, as thermometer codes: 00, 01 and 11 for 0, 1 and 2.

    So the Manhattan distance of two embeddings is the number of bits that differ.
    """
    low, one = np.uint64(LOW_BITS), np.uint64(1)
    return ((bits | (bits >> one)) & low) | (bits & (bits << one) & ~low)


def _forest(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For different fingerprints: the linked ones, each with the first one of its component."""
    embedded, alone, members, roots = _embedding(bits), np.arange(len(bits)), [], []
    while len(alone):
        root, edge, alone = alone[0], [alone[0]], alone[1:]
        while edge and len(alone):
            at = edge.pop()
            near = alone[np.bitwise_count(embedded[alone] ^ embedded[at]) <= max_bits]
            near = near[np.bitwise_count(bits[near] ^ bits[at]) <= max_bits]
            if len(near):
                alone = np.setdiff1d(alone, near, assume_unique=True)
                edge += near.tolist()
                members += near.tolist()
                roots += [root] * len(near)
    return bits[members], bits[roots]


def _cell_links(bits: np.ndarray, district: np.ndarray, mask: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside the grid cells that ``mask`` makes of each district."""
    at = _embedding(bits) & np.uint64(mask)
    order = np.lexsort((at, district))
    bits, district, at = bits[order], district[order], at[order]
    starts = np.concatenate([[0], np.flatnonzero((district[1:] != district[:-1]) | (at[1:] != at[:-1])) + 1, [len(bits)]])
    size = np.diff(starts)
    cell, linked = np.repeat(np.arange(len(size)), size), size > SMALL
    for step in range(1, min(size.max(), SMALL)):  # most cells hold points that only met by chance
        near = (cell[step:] == cell[:-step]) & (np.bitwise_count(bits[step:] ^ bits[:-step]) <= max_bits)
        linked[cell[step:][near]] = True
    linked &= size > 2
    found = [_forest(bits[i : i + n], max_bits) for i, n in zip(starts[:-1][linked], size[linked])]
    twos = starts[:-1][size == 2]
    twos = twos[np.bitwise_count(bits[twos] ^ bits[twos + 1]) <= max_bits]
    return np.concatenate([bits[twos], *[f[0] for f in found]]), np.concatenate([bits[twos + 1], *[f[1] for f in found]])


def _grid(max_bits: int, by_cell: bool = False) -> dict[int, list[int]]:
    """Bit masks of every choice of three of the ``max_bits + 3`` groups of segments, listed by their district's mask."""
    masks = [sum(3 << int(2 * s) for s in group) for group in np.array_split(np.arange(32), max_bits + 3)]
    grid: dict[int, list[int]] = {}
    for chosen in combinations(range(len(masks)), 3):
        district = chosen if by_cell else next((i, j) for i, j in combinations(chosen, 2) if i % 2 == j % 2)
        grid.setdefault(sum(masks[i] for i in district), []).append(sum(masks[i] for i in chosen))
    return grid


def links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Edges ``a, b`` that connect all fingerprints within ``max_bits`` of each other, directly or through others.

    ``fingerprints`` has one row per different ``fingerprint``. A cell gives a
    spanning forest of its links instead of all its pairs. Crowded districts are
    split: each pair of blocks is a group of its own, so no task holds more
    than two blocks of a district at once.
    """
    grid = _grid(max_bits, by_cell=fingerprints.count() > MANY)
    cells = list(grid.values())
    signed = lambda x: F.lit(x - (1 << 64) if x >= 1 << 63 else x)
    bits = F.col("fingerprint")
    some = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(signed(LOW_BITS))
    both = bits.bitwiseAND(F.shiftleft(bits, 1)).bitwiseAND(signed(LOW_BITS << 1))
    counts = some.bitwiseOR(both)  # as in _embedding
    districts = F.array(*[F.struct(F.lit(k).alias("choice"), F.col("counts").bitwiseAND(signed(m)).alias("at")) for k, m in enumerate(grid)])
    points = fingerprints.select("fingerprint", counts.alias("counts")).select("fingerprint", F.explode(districts).alias("district")).select("fingerprint", "district.*")
    crowded = stored(points.groupBy("choice", "at").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK), "crowded-districts")
    members = points.join(crowded, ["choice", "at"], "left").withColumn("blocks", F.ceil(F.coalesce("n", F.lit(1)) / BLOCK).cast("int"))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(F.least(x, "block").alias("one"), F.greatest(x, "block").alias("two")))
    members = members.withColumn("block", block).withColumn("tile", F.explode(others)).select("choice", "at", F.col("tile.one"), F.col("tile.two"), "fingerprint")
    key = ["choice", "at", "one", "two"]

    def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in _and_last(batches):
            rows = batch if rest is None else rest if batch is None else pd.concat([rest, batch], ignore_index=True)
            if rows is None or not len(rows):
                continue
            parts = rows[key].to_numpy()
            district = np.concatenate([[0], np.cumsum((parts[1:] != parts[:-1]).any(axis=1))])
            if batch is not None:  # the last district may go on in the next batch
                whole = np.searchsorted(district, district[-1])
                rows, rest, district = rows.iloc[:whole], rows.iloc[whole:], district[:whole]
            bits, choice = rows["fingerprint"].to_numpy().view(np.uint64), rows["choice"].to_numpy()
            for k in np.unique(choice):
                for mask in cells[k]:
                    a, b = _cell_links(bits[choice == k], district[choice == k], mask, max_bits)
                    yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = members.repartition(*key).sortWithinPartitions(*key)
    return dealt.mapInPandas(connect, "a long, b long").distinct()


def _and_last(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest
    id that is reachable over links, the document's own if it has none. Null
    and empty texts share the fingerprint 0 and link like any others. Equal
    fingerprints are compared once, however many documents share them. Only the
    id and text columns are read.
    """
    marked = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprint_column(F.col(text_col), shingle).alias("fingerprint")), "fingerprints")
    codes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "different-fingerprints")
    joined = connected_components(links(codes, max_bits)).select(F.col("node").alias("code"), "component")
    roots = codes.join(joined, F.col("fingerprint") == F.col("code"), "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_code = stored(roots.join(smallest, "root").select(F.col("fingerprint").alias("code"), "component_id"), "fingerprint-components")
    return marked.join(of_code, F.col("fingerprint") == F.col("code")).select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
