"""Token alignment against whole texts encoded at once and a plain count of all links."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest

from seqscore.llm import token_alignment

DOCS = "doc_id long, text string, place int, pair string, block string"
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizers")


def plain(texts):
    """The expected row of each text, from one encoding of the whole text by either tokenizer."""
    import sentencepiece
    import tokenizers

    byte_file, model = token_alignment.read_tokenizers()
    first = tokenizers.Tokenizer.from_str(byte_file)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=model)
    # The usual names of bytes: printable ones stand for themselves, the others follow from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    named = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    rows = []
    for text in texts:
        encoded = first.encode(" " + (text or ""), add_special_tokens=False)
        a, b = encoded.ids, second.encode(text or "")
        a_bytes = [bytes(named[c] for c in t) for t in encoded.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b))]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            rows.append(([], [], [], []))
            continue
        spans = []
        for parts in (a_bytes, b_bytes):
            ends = [sum(map(len, parts[: k + 1])) for k in range(len(parts))]
            spans.append([(e - len(p), e) for e, p in zip(ends, parts)])
        links = [(x, y) for x, (s, e) in zip(a, spans[0]) for y, (o, t) in zip(b, spans[1]) if s < t and o < e]
        groups, start = [], 0
        for end in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
            inside = lambda ids, at: ",".join(str(i) for i, (s, e) in zip(ids, at) if start <= s and e <= end)
            groups.append(inside(a, spans[0]) + "|" + inside(b, spans[1]))
            start = end
        rows.append((a, b, links, groups))
    counts = Counter(link for r in rows for link in r[2])
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    digest = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    return [(len(a), len(b), len(g), len(ls), sum(counts[x] == most[x[1]] for x in ls), sum(counts[x] for x in ls), digest(g)) for a, b, ls, g in rows], counts


def made_up_texts():
    rnd = random.Random(5)
    parts = ["the", "nation", "Übergröße", "anedhe", "x", "don't", "42", "3.14", "\n", "\t", "  ", " ", ";\r\n", "日本語", "🙂", "<|endoftext|>", "<s>", "é", "\x00", " ", "def f(x):", "</s>", "​", "ing,"]
    texts = [rnd.choice(["", " ", ""]).join(rnd.choices(parts, k=rnd.randrange(1, 40))) for _ in range(150)]
    texts += [" ".join(rnd.choices(["the", "cat", "sat", "anedhe", "ingtion"], k=60)) for _ in range(80)]
    return texts + [None, "", " ", "  ", "a ", " a", "a  b", "a \n b", "a▁b", "the", "the", "word" * 900, "the cat " * 3000]


def found_rows(spark, rows):
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = token_alignment.align_tokens(spark.createDataFrame(rows, DOCS).repartition(3), *token_alignment.read_tokenizers())
    return sorted((r["doc_id"], *(r[n] for n in names)) for r in found.collect())


def test_alignment_matches_whole_texts(spark):
    texts = made_up_texts()
    expected, _ = plain(texts)
    assert sum(r[0] == 0 for r in expected) < len(texts) / 2
    assert found_rows(spark, [(i, t, 1, "x", "y") for i, t in enumerate(texts)]) == [(i, *r) for i, r in enumerate(expected)]


def test_repeated_ids_count_again_and_small_blocks_agree(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_PARTS", 300)
    monkeypatch.setattr(token_alignment, "MOST_PARTS", 10)
    monkeypatch.setattr(token_alignment, "SLICE", 8)
    texts = made_up_texts()[150:200] * 2
    expected, _ = plain(texts)
    rows = [(i % 7, t, None, None, None) for i, t in enumerate(texts)]
    assert found_rows(spark, rows) == sorted((i % 7, *r) for i, r in enumerate(expected))
    assert found_rows(spark, []) == []


def test_pair_counts_are_exact(spark):
    texts = made_up_texts()
    _, counts = plain(texts)
    docs = spark.createDataFrame([(i, t, 1, "x", "y") for i, t in enumerate(texts)], DOCS)
    _, bitmaps = token_alignment.index_tokens(docs, *token_alignment.read_tokenizers())
    found = token_alignment.pair_counts(bitmaps).collect()
    assert {(r["first_id"], r["second_id"]): r["links"] for r in found} == counts
    assert all(1 <= r["documents"] <= min(r["links"], len(texts)) for r in found)
    assert max(r["documents"] for r in found) > 80


def test_bitmaps_are_shuffled_once(spark, capsys):
    bitmaps = spark.createDataFrame([(0, 7, 0, 1, 1, False, b"\0\0")], "block long, pair long, plane int, ones long, new long, dense boolean, bitmap binary")
    counts = spark.createDataFrame([(7, 1, True)], "pair long, links long, best boolean").hint("merge")
    found = token_alignment.return_counts(bitmaps, counts)
    found.explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert len(moved) == 4 and sum("bitmap" in columns for columns in moved) == 1
    assert [tuple(r) for r in found.collect()] == [(0, 0, 1, 1)]
