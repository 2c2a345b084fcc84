"""The Merkle tree against a plain one built level by level."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from seqscore.llm import manifest

ROWS = "doc_id long, lang string, text string, id string, parent int, first int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def ways(leaves):
    """The root of a plain tree and, per leaf, its siblings on each level with their side."""
    level, at, found = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for k, i in enumerate(at):
            beside = i ^ 1
            found[k].append((level[beside] if beside < len(level) else "", beside < i))
        level = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)]
        at = [i // 2 for i in at]
    return level[0], found


def expected(rows, changed):
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for lang in langs]
    trees = [ways(list(map(leaf, g))) for g in groups]
    root, tops = ways([t[0] for t in trees])
    found = []
    for group, (subroot, siblings), top in zip(groups, trees, tops):
        for row, own in zip(group, siblings):
            folded = leaf(changed(row))
            for other, before in own + top:
                folded = digest(other, folded) if before else digest(folded, other)
            found.append((row[0], leaf(row), subroot, root, digest(*[o for o, _ in own + top]), folded, folded == root))
    return found


def check(spark, rows):
    changed = lambda r: (r[0], r[1], r[2] + "!") if r[0] is not None and r[0] % 7 == 0 and r[2] is not None else r
    hashed = lambda text: manifest.leaf_hash(F.col("doc_id"), F.col("lang"), text)
    claimed = F.when(F.col("doc_id") % 7 == 0, hashed(F.concat("text", F.lit("!")))).otherwise(hashed(F.col("text")))
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], ROWS).withColumn("hash", hashed(F.col("text"))).withColumn("claimed", claimed)
    found = [tuple(r) for r in manifest.verify_rows(spark, table, "lang", "doc_id", "claimed").collect()]
    key = lambda r: (r[0] is not None, r[0] or 0, r[1], r[4])
    assert sorted(found, key=key) == (sorted(expected(rows, changed), key=key) if rows else [])
    return found


@pytest.mark.parametrize("height", [2, 10])
def test_tree_matches_a_plain_one(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    rnd = random.Random(1)
    rows = [(rnd.randrange(9000), rnd.choice(["en", "en", "de", None, "Ü"]), rnd.choice([None, "", "one", "é" * 50, str(k)])) for k in range(3000)]
    rows += [(9001, "single", "text"), *[(i, "pair", "t") for i in range(2)], *[(i, "block", "t") for i in range(64)], *[(i, "more", "t") for i in range(65)], (None, "en", "x"), (5, "en", "same"), (5, "en", "same")]
    found = check(spark, rows)
    assert 0 < sum(not r[6] for r in found) < len(rows) / 4


@pytest.mark.parametrize("count", [0, 1, 2])
def test_small_tables(spark, count):
    check(spark, [(i, "en", "t") for i in range(count)])
