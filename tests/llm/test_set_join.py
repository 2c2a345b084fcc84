"""The similarity join of shingle sets against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from seqscore.llm import set_join

DOCS = "doc_id long, text string, size int, key string, set string"


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(ids, texts):
    sets, group = list(map(plain_set, texts)), [i if i is not None else float("inf") for i in ids]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    for _ in texts:
        before = list(group)
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
        if group == before:
            break
    return sorted((i if i is not None else -1, len(s), g if g != float("inf") else -1) for i, s, g in zip(ids, sets, group))


def made_up_texts(rnd):
    words = [a + b for a in "bdfgklmnprst" for b in ("an", "el", "ir", "ost", "u")]
    line = " ".join(rnd.choices(words, k=12))
    texts = []
    for size in (6, 9, 14, 30, 60, 120, 400, 3000):
        for _ in range(4):
            text = rnd.choices(words, k=size)
            for edits in (0, 0, 1, 1, 2, 3, size // 50, size // 40):
                copy = list(text)
                for _ in range(edits):
                    copy[rnd.randrange(len(copy))] = rnd.choice(words)
                texts.append(" ".join(copy[: len(copy) - rnd.choice([0, 0, size // 10])]))
    texts += [line + " " + " ".join(rnd.choices(words, k=rnd.randrange(1, 30))) for _ in range(60)]
    return texts + [None, "", " \n", "one", "One", "a b c d", "a b c d", "A\tb c  D", "À b", "à b", line, line.upper()]


@pytest.mark.parametrize("tile_bytes", [16 << 20, 2000])
def test_join_matches_all_pairs(spark, monkeypatch, tile_bytes):
    monkeypatch.setattr(set_join, "TILE_BYTES", tile_bytes)
    texts = made_up_texts(random.Random(4))
    ids = [3 * i for i in range(len(texts))]
    found = set_join.similar_sets(spark.createDataFrame([(i, t, 1, "x", "y") for i, t in zip(ids, texts)], DOCS)).collect()
    assert sorted(map(tuple, found)) == plain_components(ids, texts)


def test_null_and_repeated_ids(spark):
    texts = made_up_texts(random.Random(5))[60:160]
    ids = [None if i % 9 == 0 else i // 2 for i in range(len(texts))]
    found = set_join.similar_sets(spark.createDataFrame([(i, t, 1, "x", "y") for i, t in zip(ids, texts)], DOCS)).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == plain_components(ids, texts)
    assert set_join.similar_sets(spark.createDataFrame([], DOCS)).collect() == []


def test_texts_without_a_candidate_are_dropped_before_the_join(spark):
    rows = spark.range(20_000).selectExpr("if(id = 7, null, id) as doc_id")
    wanted = rows.where("doc_id is null or doc_id % 50 = 0").withColumnRenamed("doc_id", "of_id")
    left = [r[0] for r in set_join.likely_in(rows, "doc_id", wanted, "of_id").collect()]
    assert {None, *range(0, 20_000, 50)} <= set(left)
    assert len(left) < 420
    assert set_join.likely_in(rows, "doc_id", wanted.limit(0), "of_id").count() == 0
