"""Exact nearest neighbours among 64-bit binary codes by multi-index hashing.

Codes are indexed by each of their four 16-bit segments. A query looks up its own
segments, then all values at one differing bit, at two and so on, one segment at
a time. What it has not met by then differs from it in more bits than the
searched radii cover together, so the search of a query ends as soon as its k-th
best verified distance is within that bound.

The index is cut into blocks of bounded size, and so are the queries. Each pair
of blocks is searched in one task, and the blocks' best results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqscore.plans.workspace import stored

SEGMENTS, SEGMENT_BITS = 4, 16
#: Codes and queries that one task holds.
BLOCK_CODES, BLOCK_QUERIES = 1 << 15, 1 << 12


def binary_code(vector: Column, seed: int = 5) -> Column:
    """64 bits of a vector: on which side of 64 fixed random planes it lies. Null for null and empty vectors."""

    @F.pandas_udf("long")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        planes: dict[int, np.ndarray] = {}
        for vectors in batches:
            out = []
            for vector in vectors:
                if vector is None or not len(vector):
                    out.append(None)
                    continue
                size = len(vector)
                if size not in planes:
                    planes[size] = np.random.default_rng(seed).normal(size=(size, 64))
                sides = np.nan_to_num(np.asarray(vector, dtype=float)) @ planes[size] > 0
                out.append(int(np.packbits(sides).view(">i8")[0]))
            yield pd.Series(out, dtype="Int64")

    return code(vector)


class CodeIndex:
    """Multi-index hash tables over different codes, each with its smallest id for ties."""

    def __init__(self, codes: np.ndarray, first_ids: np.ndarray):
        self.codes, self.first_ids = codes, first_ids
        self.tables = []
        for s in range(SEGMENTS):
            values = self._segment(codes, s)
            self.tables.append((np.argsort(values, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << SEGMENT_BITS))])))

    @staticmethod
    def _segment(codes: np.ndarray, s: int) -> np.ndarray:
        return (codes >> np.uint64(SEGMENT_BITS * s) & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.int64)

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, code, distance)`` rows, as positions, of the ``k`` nearest codes of each query."""
        best = [np.empty(0, np.int64)] * 3  # sorted by query, distance and id
        active, covered = np.arange(len(queries)), SEGMENTS - 1
        for radius in range(SEGMENT_BITS + 1):
            masks = np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], np.int64)
            for s in range(SEGMENTS):
                for part in np.array_split(active, len(active) * len(masks) // 2_000_000 + 1):
                    best = self._look_up(queries, part, masks, s, k, best)
                # Segments searched to radius r rule out r differing bits each, and one more differs in every other code.
                covered = SEGMENTS * radius + s
                last = np.flatnonzero(np.diff(best[0], append=-1))
                full = np.bincount(best[0], minlength=len(queries))[best[0][last]] >= min(k, len(self.codes))
                done = best[0][last[full & (best[2][last] <= covered)]]
                active = np.setdiff1d(active, done, assume_unique=True)
                if not len(active):
                    return tuple(best)
        return tuple(best)

    def _look_up(self, queries: np.ndarray, part: np.ndarray, masks: np.ndarray, s: int, k: int, best: list[np.ndarray]) -> list[np.ndarray]:
        """Verify the codes in the buckets at ``masks`` from the queries' own, and keep the best ``k`` of each query."""
        order, starts = self.tables[s]
        values = (self._segment(queries[part], s)[:, None] ^ masks).ravel()
        counts = starts[values + 1] - starts[values]
        query = np.repeat(np.repeat(part, len(masks)), counts)
        if not len(query):
            return best
        place = np.arange(len(query)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts[values], counts)
        code = order[place]
        distance = np.bitwise_count(self.codes[code] ^ queries[query]).astype(np.int64)
        query, code, distance = (np.concatenate(pair) for pair in zip(best, (query, code, distance)))
        ranked = np.lexsort((self.first_ids[code], distance, query))
        query, code, distance = query[ranked], code[ranked], distance[ranked]
        new = np.ones(len(query), bool)  # a code met through several segments counts once
        new[1:] = (query[1:] != query[:-1]) | (code[1:] != code[:-1])
        query, code, distance = query[new], code[new], distance[new]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        return [column[rank < k] for column in (query, code, distance)]


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of each query: ``query_id, id, distance, rank``.

    Both inputs have ``id`` and ``code`` (a long); rows and queries with a null
    code are left out. Ties go to the smaller id. Rows of equal codes are
    indexed once, with their ``k`` smallest ids, which is all that an answer can
    hold. Repeated query ids are answered once; with fewer than ``k`` rows, all are returned.
    """
    by_code = Window.partitionBy("code").orderBy("id")
    kept = rows.select("id", "code").where("code is not null").distinct().withColumn("at", F.row_number().over(by_code)).where(F.col("at") <= k)
    index = stored(kept.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), "codes")
    asked = stored(queries.select("id", "code").where("code is not null").dropDuplicates(["id"]), "code-queries")
    blocks, query_blocks = (max(1, -(-frame.count() // size)) for frame, size in ((index, BLOCK_CODES), (asked, BLOCK_QUERIES)))
    spread = lambda of, count: F.pmod(F.xxhash64(of), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = index.withColumn("block", spread("code", blocks)).withColumn("query_block", every(query_blocks))
    right = asked.withColumn("query_block", spread("id", query_blocks)).withColumn("block", every(blocks))

    def search(codes: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(codes) or not len(wanted):
            return pd.DataFrame({"query_id": [], "id": [], "distance": []})
        ids = codes["ids"].to_numpy()
        of_code = CodeIndex(codes["code"].to_numpy(np.int64).view(np.uint64), np.array([x[0] for x in ids]))
        query, code, distance = of_code.nearest(wanted["code"].to_numpy(np.int64).view(np.uint64), k)
        counts = np.array([len(ids[c]) for c in code], np.int64)
        return pd.DataFrame({"query_id": wanted["id"].to_numpy()[np.repeat(query, counts)], "id": np.concatenate([np.empty(0, np.int64), *(ids[c] for c in code)]).astype(np.int64), "distance": np.repeat(distance, counts)})

    found = left.groupBy("block", "query_block").cogroup(right.groupBy("block", "query_block")).applyInPandas(search, "query_id long, id long, distance int")
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
