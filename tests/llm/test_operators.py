"""Corpus operators against brute-force versions, exact round trips and held-out labels, with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from base64 import b32encode
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from seqscore.llm import code_search, decontamination, language, mixing, passages, privacy, simhash, toxicity, url_filter, warc
from seqscore.operators.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, size int, score string"
WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "st", "l")]


def documents(spark, texts, langs=None, sources=None):
    """Rows with two further columns whose names operators use themselves."""
    rows = [(i, t, (langs or {}).get(i), (sources or {}).get(i), i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(rnd, count):
    return " ".join(rnd.choices(WORDS, k=count))


def test_components_match_a_plain_search(spark):
    rnd = random.Random(1)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1060)]
    roots = {}

    def root(x):
        while roots.setdefault(x, x) != x:
            x = roots[x]
        return x

    for a, b in edges:
        x, y = sorted((root(a), root(b)))
        roots[y] = x
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {x: root(x) for e in edges for x in e if e[0] != e[1]}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = [w.lower() if w.isascii() else "".join(c.lower() if c.isascii() else c for c in w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rnd = random.Random(2)
    texts = [prose(rnd, 400) for _ in range(25)]
    for t in texts[:12]:
        for _ in range(4):
            words = t.split()
            words[rnd.randrange(400)] = rnd.choice(WORDS)
            texts.append(" ".join(words))
    texts += [None, "", " \n", "one", "One", "two words", "a b c", "ÀB a b", texts[0], texts[0]]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [int(found[i]["fingerprint"], 16) for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_rows_of_repeated_and_null_ids_all_stay(spark):
    rows = [(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (7, "e f g h"), (7, None), (3, ""), (None, "i j k l")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    group = {"a b c d": 5, "e f g h": 7, None: 3, "": 3, "i j k l": None}
    want = [(i, f"{plain_fingerprint(text):016x}", group[text]) for i, text in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_points_travel_to_few_districts():
    grid = simhash._grid(3)
    cells = [mask for masks in grid.values() for mask in masks]
    assert (len(grid), len(cells), len(set(cells))) == (6, 20, 20)
    assert all(district & mask == district for district, masks in grid.items() for mask in masks)
    assert simhash._grid(3, by_cell=True) == {mask: [mask] for mask in sorted(cells)} and len(simhash._grid(0)) == 1


def test_only_cells_with_links_are_searched_one_by_one(monkeypatch):
    searched = []
    monkeypatch.setattr(simhash, "_forest", lambda bits, most, of=simhash._forest: searched.append(len(bits)) or of(bits, most))
    mask = 0xFFFF << 48
    by_cell = {1: [0, 0xFF, 0xFF00], 2: [0, 0xFF, 0xFF01, 0xFF00], 3: [0, 1], 4: [0xF], 5: [1 << i | 0xFF << 20 for i in range(15)] + [0xFF << 40]}
    bits = np.array([(4**c - 1) << 48 | low for c, lows in by_cell.items() for low in lows], np.uint64)
    a, b = simhash._cell_links(bits, np.zeros(len(bits), int), mask, 3)
    assert sorted(searched) == [4, 16]
    assert len(a) == 1 + 1 + 14 and (np.bitwise_count((a ^ b) & np.uint64(mask)) == 0).all()


@pytest.mark.parametrize("many", [100, 1000])
def test_crowded_districts_link_like_all_pairs(spark, monkeypatch, many):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    monkeypatch.setattr(simhash, "MANY", many)
    rnd = random.Random(3)
    codes = {sum(1 << b for b in rnd.sample(range(40), 2)) for _ in range(150)} | {rnd.getrandbits(63) for _ in range(100)}
    edges = simhash.links(spark.createDataFrame([(c,) for c in codes], "fingerprint long"))
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    group = {c: c for c in codes}
    for _ in range(8):
        group = {c: min(group[d] for d in codes if (c ^ d).bit_count() <= 3) for c in codes}
    assert {c: found.get(c, c) for c in codes} == group


def test_mix_reaches_targets(spark):
    rnd = random.Random(4)
    sizes = {"a": 3000, "b": 600, "c": 600, None: 200}
    texts, sources = [None, ""], {0: "a", 1: "z"}
    for source, count in sizes.items():
        for _ in range(count):
            sources[len(texts)] = source
            texts.append(prose(rnd, rnd.randrange(1, 20)))
    docs = documents(spark, texts, sources=sources)
    rows = mixing.copies(docs, [1.0, 5.0, 2.0]).collect()
    assert len(rows) == len(texts) and all(0 <= r["copies"] <= 3 for r in rows)
    total = {s: sum(r["size"] for r in rows if r["source"] == s) for s in {*sizes, "z"}}
    target = {r["source"]: r["target"] for r in rows}
    assert all(r["source_size"] == total[r["source"]] for r in rows)
    # Shares by weight, what is over three times a source's size dealt out again until none is.
    weight, want = {"a": 1.0, "b": 5.0, "c": 2.0, "z": 1.0, None: 5.0}, {}
    left = dict(weight)
    while True:
        rest = sum(total.values()) - sum(want.values())
        over = {s for s in left if rest * left[s] / sum(left.values()) > 3 * total[s]}
        if not over:
            break
        want |= {s: 3.0 * total[s] for s in over}
        left = {s: w for s, w in left.items() if s not in over}
    want |= {s: rest * w / sum(left.values()) for s, w in left.items()}
    assert target == pytest.approx(want)
    for source in sizes:
        assert sum(r["copies"] * r["size"] for r in rows if r["source"] == source) == pytest.approx(target[source], rel=0.02)
    mixed = mixing.mix(docs, [1.0, 5.0, 2.0])
    assert mixed.columns == docs.columns
    assert {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {r["doc_id"]: r["copies"] for r in rows if r["copies"]}
    assert mixing.copies(documents(spark, []), [1.0]).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a.org/x?y#z", "<p>é\r\n\r\nWARC/1.1\r\n</p>"), (2, None, None), (3, "http://b.org", ""), (4, "no scheme\r\nX: y", "same"), (5, "http://c.org/ü", "same"), (6, "", "same\n")]
    path = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    records = warc.read_records(spark, path)
    assert records.count() == 18
    found = {r["metadata"]["fields"]["capturekey"]: r for r in warc.assemble_captures(records).collect()}
    for key, url, html in pages:
        capture, payload = found[str(key)], (html or "").encode()
        assert capture["response"]["payload_digest"] == "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode()
        assert capture["response"]["payload_bytes"] == len(payload) and capture["request"]["type"] == "request"
        holder = {2: 3, 4: 5}.get(key)
        assert capture["response"]["type"] == ("revisit" if holder else "response")
        assert capture["response"]["refers_to"] == (f"<urn:capture:response:{holder}>" if holder else None)
        if not holder:
            assert bytes(capture["response"]["payload"]) == payload


def test_personal_data_patterns_match_their_definition():
    # Made-up strings of the signs that matter.
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rnd = random.Random(5)
    for _ in range(20_000):
        text = "".join(rnd.choices("a@.1 -+(2)9é,5\n", k=rnd.randrange(50)))
        want = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text) if k == "email" or privacy.is_valid(k, m[0])]
        assert privacy.pattern_spans(text) == want
    assert privacy.pattern_spans("1" * 200_000 + "a" * 200_000 + "@") == []


def test_tagger_learns_spans_and_masks(spark):
    rnd = random.Random(6)

    def sentence(i):  # made-up contact data
        parts = [f"{rnd.choice(WORDS)}{i}@{rnd.choice(WORDS)}.org", f"+1 (555) {rnd.randrange(100, 999)}-{rnd.randrange(1000, 9999)}", f"{i} {rnd.choice(WORDS)}"]
        return f"{prose(rnd, 6)} {parts[i % 3]} {prose(rnd, 6)}"

    texts = [sentence(i) for i in range(600)] + [None, "", "no data"]
    docs = documents(spark, texts)
    tagger = privacy.train_tagger(docs)
    held_out = [sentence(i) for i in range(90)]
    want = [set(privacy.pattern_spans(t)) for t in held_out]
    meets = lambda x, y: x[0] == y[0] and x[1] < y[2] and y[1] < x[2]
    hits = sum(any(meets(x, y) for y in f) for w, f in zip(want, tagger.find(held_out)) for x in w)
    assert hits >= 0.8 * sum(map(len, want))
    rows = {r["doc_id"]: r for r in privacy.find_personal_data(docs, tagger).collect()}
    assert len(rows) == len(texts) and rows[600]["spans"] == "" and rows[0]["n_email"] == 1
    masked = {r["doc_id"]: r["t"] for r in docs.select("doc_id", privacy.masked(F.col("text"), tagger).alias("t")).collect()}
    assert "[EMAIL]" in masked[0] and "@" not in masked[0] and "[PHONE]" in masked[1] and masked[600] is None and masked[602] == "no data"


def test_url_rules_and_models(spark):
    rules = {"org/": "allow", "x.org/de/": "block", "com/": "block"}
    urls = [f"https://www{i}.org/news/{i}" for i in range(200)] + [f"http://shop{i}.com/buy/{i}?ref=ad" for i in range(200)]
    urls += ["http://A.X.org/de/1", "http://x.org", "http://notx.org/de/", None, "", "mailto:a", "http://www7.net/news/7", "http://shop9.net/buy/9?ref=ad"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert (found[400]["rule"], found[400]["host"], found[400]["path"]) == ("x.org/de/", "a.x.org", "/de/1")
    assert found[401]["rule"] is None and found[402]["rule"] == "org/"
    assert all(found[i]["host"] == found[i]["path"] == "" and found[i]["verdict"] == "allow" for i in (403, 404))
    assert (found[406]["verdict"], found[407]["verdict"]) == ("allow", "block")


def test_url_models_count_every_url(spark):
    """The model is that of a plain count over all rule-decided URLs, however many there are."""
    urls = [(f"http://a.org/{i}", "allow") for i in range(9000)] + [(f"http://b.com/{i}?ad", "block") for i in range(60)]
    judge = url_filter.train_judge(spark.createDataFrame([*urls, *urls, (None, None), ("http://c.net", None)], "address string, rule_verdict string"))
    for model, verdict in ((judge.allowed, "allow"), (judge.blocked, "block")):
        texts = [u for u, v in urls if v == verdict]
        follows = Counter(text[max(0, i - n) : i + 1].rjust(n + 1, "\x02") for text in (f"{u}\x03" for u in texts) for i in range(len(text)) for n in range(6))
        assert model.counts.sum() == sum(follows.values()) == 6 * sum(len(u) + 1 for u in texts)
        contexts = Counter(gram[:-1] for gram in follows)
        seen = Counter()
        for gram, n in follows.items():
            seen[gram[:-1]] += n
        for url in (texts[7], "http://b.org/77"):
            text, bits = "\x02" * 5 + url + "\x03", 0.0
            for at in range(5, len(text)):
                p = 1 / 256
                for n in range(6):
                    if context := seen[text[at - n : at]]:
                        kinds = contexts[text[at - n : at]]
                        p = (follows[text[at - n : at + 1]] + kinds * p) / (context + kinds)
                bits -= math.log2(p)
            assert abs(model.bits(url_filter.transitions([url.encode()], judge.order, judge.cells)).sum() - bits) < 0.05 * bits


def test_languages_on_held_out_texts(spark):
    rnd = random.Random(7)
    make = {"xa": lambda n: " ".join(rnd.choice(["kala", "mapi", "lona", "tiku", "sepa"]) + rnd.choice(["na", "ko"]) for _ in range(n)), "xb": lambda n: " ".join(rnd.choice(["sturm", "krecht", "wald", "brang"]) + rnd.choice(["heit", "ung"]) for _ in range(n))}
    texts, langs = [], {}
    for i in range(300):
        langs[i] = "xa" if i % 2 else "xb"
        texts.append(make[langs[i]](rnd.randrange(3, 60)))
    texts += [None, "", "123 !"]
    docs = documents(spark, texts, langs)
    model = language.train_classifier(docs.where("doc_id < 150"))
    found = {r["doc_id"]: r for r in language.identify_languages(docs, model).collect()}
    assert sum(found[i]["lang_pred"] == langs[i] for i in range(150, 300)) >= 145
    assert [found[i]["lang_pred"] for i in (300, 301, 302)] == ["und"] * 3 and all(0 <= r["score"] <= 1 for r in found.values())
    assert language.train_classifier(docs.where("false")).classify("abc")[0] == "und"


def test_toxicity_tolerates_disguise():
    # Made-up mild insults among random words.
    rnd = random.Random(8)
    toxic = [f"{prose(rnd, 40)} {rnd.choice(['nitwit', 'blockhead', 'dumbo'])} {prose(rnd, 40)}" for _ in range(150)]
    clean = [prose(rnd, 80) for _ in range(300)]
    model = toxicity.fit(toxic[:100], clean[:200])
    scores = model.scores(toxic[100:] + clean[200:] + [None, ""])
    assert min(scores[:50]) >= 0.7 and max(scores[50:]) < 0.7 and scores[-1] == scores[-2]
    assert min(model.scores([f"{prose(rnd, 9)} {w} {prose(rnd, 9)}" for w in ("n1twit", "nit-wit", "block.head", "n i t w i t")])) >= 0.5
    assert 0 <= toxicity.fit([], clean[:3]).scores(["a"])[0] < 0.5


def test_nearest_codes_match_brute_force(spark):
    rnd = np.random.default_rng(9)
    centre = rnd.integers(0, 1 << 62, 20)
    codes = [int(c) ^ int(rnd.integers(0, 1 << 20)) for c in np.repeat(centre, 40)] + [5] * 60
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(codes)] + [(9999, None)], "id long, code long")
    found = {}
    for r in code_search.nearest_codes(rows, rows.where("id % 50 = 0"), 7).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["distance"], r["id"]))
    want = {q: sorted(((codes[q] ^ c).bit_count(), i) for i, c in enumerate(codes))[:7] for q in range(0, len(codes), 50)}
    assert found == want


def test_edited_benchmark_passages_are_found(spark):
    rnd = random.Random(10)
    items = [prose(rnd, rnd.randrange(20, 60)) for _ in range(30)]
    texts = []
    for item in items:
        words = item.split()
        for _ in range(len(words) // 20):
            words[rnd.randrange(len(words))] = "zzz"
        texts.append(f"{prose(rnd, 50)} {' '.join(words).upper()}, {prose(rnd, 50)}")
    texts += [prose(rnd, 300) for _ in range(30)] + [None, "", items[0]]
    benchmark = spark.createDataFrame([*enumerate(items), (30, None), (31, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_passages(documents(spark, texts), benchmark).collect()}
    assert found == {(i, i) for i in range(30)} | {(62, 0)}


def test_repeated_passages_are_found_in_every_document(spark):
    rnd = random.Random(11)
    shared = prose(rnd, 80).split()
    texts = []
    for _ in range(12):
        words = list(shared)
        words[rnd.randrange(20, 60)] = "zzz"
        texts.append(f"{prose(rnd, 60)} {' '.join(words)} {prose(rnd, 60)}")
    texts += [prose(rnd, 200) for _ in range(10)] + [None, "", "short", texts[0]]
    rows = passages.repeated_passages(documents(spark, texts)).collect()
    assert {r["doc_id"] for r in rows} == set(range(12)) | {25}
    assert all(r["start_word"] <= 62 and r["end_word"] >= 138 and r["similarity"] > 0.9 for r in rows if r["doc_id"] < 12)
    assert passages.repeated_passages(documents(spark, [])).count() == 0


def test_a_second_shared_passage_forms_its_own_chain():
    for first, second in (((0, 60), (160, 220)), ((0, 200), (500, 700))):
        places = np.array([*range(*first, 8), *range(*second, 8)])
        found = passages.chains(np.stack([places, places + 7], axis=1), seed_words=5)
        assert sorted((c[0][0], len(c)) for c in found) == [(a, len(range(a, b, 8))) for a, b in (first, second)]


def test_passages_grow_over_added_words_and_part_at_changed_stretches():
    rng = np.random.default_rng(2)
    text, other = rng.integers(0, 1 << 32, (2, 300))
    added = np.concatenate([other[:20], text[30:75], other[20:21], text[75:90], other[21:60]])
    [(start, end, _, other_end, edits)] = passages.align(text, added, np.array([[40, 30], [55, 45]]), 5)
    assert (start, end, other_end, edits) == (30, 90, 81, 1)
    # Two passages with 50 different words between them.
    two = np.concatenate([text[:60], other[:50], text[110:170]])
    places = np.array([*range(0, 50, 8), *range(112, 160, 8)])
    assert sorted(p[:2] for p in passages.align(text, two, np.stack([places, places], axis=1), 5)) == [(0, 60), (110, 170)]


def test_passages_with_a_fifth_of_their_words_changed_are_found(spark):
    rnd = random.Random(12)
    texts = []
    for _ in range(60):
        shared = prose(rnd, 80).split()
        changed = [w if rnd.random() > 0.17 else "zzz" for w in shared]
        texts += [f"{prose(rnd, 60)} {' '.join(words)} {prose(rnd, 60)}" for words in (shared, changed)]
    found = {(r["doc_id"], r["other_id"]) for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert len(found & {(i, i ^ 1) for i in range(120)}) >= 108 and all(a ^ 1 == b for a, b in found)


def test_passages_of_lines_that_also_occur_alone_are_found(spark):
    rnd = random.Random(13)
    one, two = prose(rnd, 30), prose(rnd, 30)
    alone = [f"{prose(rnd, 40)} {line} {prose(rnd, 40)}" for line in (one, two, two, one)]
    both = [f"{prose(rnd, 40)} {one} {two} {prose(rnd, 40)}" for _ in range(2)]
    changed = f"{prose(rnd, 40)} {one} {two} {prose(rnd, 40)}".split()
    for k in (52, 83):
        changed[k] = "zzz"
    rows = passages.repeated_passages(documents(spark, [*alone[:2], *both, " ".join(changed), *alone[2:], prose(rnd, 99)])).collect()
    assert {r["doc_id"] for r in rows if r["start_word"] <= 40 and r["end_word"] >= 100} >= {2, 3, 4}
    assert {r["doc_id"] for r in rows} == {2, 3, 4}


def test_benchmark_passages_with_a_fifth_of_their_words_edited_are_found():
    rnd = random.Random(14)
    items = {i: prose(rnd, 15 + i % 45).encode().split() for i in range(180)}
    texts = []
    for words in items.values():
        copy = list(words)
        for at in rnd.sample(range(len(copy)), len(copy) // 5):
            copy[at] = b"zzz"
        texts.append(f"{prose(rnd, 40)} {b' '.join(copy).decode()} {prose(rnd, 40)}")
    found = decontamination.PassageIndex(items).search(texts)
    assert sum(any(key == i for key, *_ in hits) for i, hits in enumerate(found)) >= 0.97 * len(items)
