"""Find passages that repeat across documents, also with words changed, added or left out.

Each document is reduced to seeds: of every ``window`` neighbouring runs of
``seed_words`` words, the one with the smallest hash. A seed that several texts
share is matched with its first and its last text, so the number of matches
follows the number of seeds however often a passage recurs, and documents with
the same passage meet in the same texts. Parts of a passage may be more common
than the whole, so stretches of seeds almost as long as the shortest passage, and
pairs of seeds at such distances, are matched in the same way. The matches of two texts are chained:
the best-scoring ascending subsequence under a cost for gaps. Chains are aligned word by word between their seeds and extended
at both ends.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqscore.llm.decontamination import words_of
from seqscore.plans.workspace import stored

GAP_COST = 0.05
#: A passage does not grow over more edits than this in a row.
MOST_EDITS = 6
#: Words that a passage may have outside its outermost seeds at both ends together, and
#: those that are read at either end at first; more are read where a passage goes on.
LOOSE_WORDS, REACH = 32, 48
MIXER = np.uint64(0x9E3779B97F4A7C15)


def word_codes(text: str | None) -> np.ndarray:
    """A 32-bit code for each word of a text."""
    words = words_of(text)
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words))


def seeds(codes: np.ndarray, seed_words: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the seeds of a text."""
    count = len(codes) - seed_words + 1
    if count < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    mixed = np.zeros(count, np.uint64)
    for k in range(seed_words):
        mixed = (mixed ^ codes[k : k + count].astype(np.uint64)) * MIXER
        mixed ^= mixed >> np.uint64(31)
    width = min(window, count)
    at = np.unique(sliding_window_view(mixed, width).argmin(axis=1) + np.arange(count - width + 1))
    return mixed[at], at


def stretches(hashes: np.ndarray, places: np.ndarray, common: np.ndarray, min_words: int, seed_words: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of stretches of text that hold a ``common`` seed, with the indices of their first and last seeds.

    ``places`` ascend. From each seed there are up to four stretches: all seeds
    that texts with the same ``min_words`` words are sure to have in common, and
    pairs with one seed of each third of the distance that a passage spans,
    which stay the same when words between them change.
    """
    count, reach = len(places), min_words - seed_words
    sure = reach - 3 * (window - 1)
    index = np.arange(count)
    whole, last, mixed_in = hashes.copy(), index.copy(), common.copy()
    least, partner = np.full((3, count), np.iinfo(np.uint64).max), np.zeros((3, count), np.int64)
    for ahead in range(1, count):
        far = places[ahead:] - places[:-ahead]
        at = np.flatnonzero(far <= reach)
        if not len(at):
            break
        far, to = far[at], at + ahead
        pair = (hashes[at] * MIXER ^ hashes[to]) * MIXER
        pair ^= pair >> np.uint64(31)
        third = np.minimum((far - 1) * 3 // reach, 2)
        less = (pair < least[third, at]) & (common[at] | common[to])
        least[third[less], at[less]], partner[third[less], at[less]] = pair[less], to[less]
        inside = far <= sure
        at, to = at[inside], to[inside]
        whole[at] = (whole[at] ^ hashes[to]) * MIXER
        whole[at] ^= whole[at] >> np.uint64(31)
        last[at] = to
        mixed_in[at] |= common[to]
    runs = np.flatnonzero((last > index) & mixed_in)
    third, first = np.nonzero(partner)
    return np.concatenate([whole[runs], least[third, first]]), np.concatenate([runs, first]), np.concatenate([last[runs], partner[third, first]])


def chains(matches: np.ndarray, seed_words: int, longest_gap: int = 60) -> list[np.ndarray]:
    """Disjoint chains of ``(place, other place)`` matches that ascend in both texts, best first.

    A match adds its words to a chain; the distance to the match before it costs
    a little for every word in either text. Matches at one distance between the
    texts form runs, and a run continues the chain that scores best among those
    that end up to ``longest_gap`` words before it in both texts.
    """
    apart = matches[:, 1] - matches[:, 0]
    order = np.lexsort((matches[:, 0], apart))
    matches, apart = matches[order], apart[order]
    steps = np.where(np.diff(apart) != 0, longest_gap + 1, np.diff(matches[:, 0]))
    matches, steps = matches[np.append(True, steps > 0)], steps[steps > 0]
    runs = sorted(np.split(matches, np.flatnonzero(steps > longest_gap) + 1), key=lambda run: tuple(run[0]))
    score, before, ends, near = [], [], [tuple(run[-1].tolist()) for run in runs], []
    for i, run in enumerate(runs):
        a, b = run[0].tolist()
        near = [k for k in near if ends[k][0] >= a - longest_gap]
        best = (0.0, -1)
        for k in near:
            end, other_end = ends[k]
            if end < a and b - longest_gap <= other_end < b:
                best = max(best, (score[k] - GAP_COST * (a - end + b - other_end), k))
        score.append(best[0] + seed_words * len(run) - 2 * GAP_COST * (ends[i][0] - a))
        before.append(best[1])
        near.append(i)
    used, found = [False] * len(runs), []
    for i in sorted(range(len(runs)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(runs[i])
            i = before[i]
        if chain:
            found.append(np.concatenate(chain[::-1]))
    return found


def _edits(a: np.ndarray, b: np.ndarray) -> int:
    """Edit distance of two short runs of words."""
    if len(a) == len(b) and (a == b).all():
        return 0
    places = np.arange(len(b) + 1)
    row = places
    for word in a:
        below = row + 1
        below[1:] = np.minimum(below[1:], row[:-1] + (b != word))
        row = np.minimum.accumulate(below - places) + places
    return int(row[-1])


def _grow(x: np.ndarray, y: np.ndarray, cost: float) -> tuple[int, int, int]:
    """``(words of x, words of y, edits)`` of an alignment from both starts, as long as its words outweigh ``cost`` an edit."""
    at, other, edits = 0, 0, 0
    while True:
        length = min(len(x) - at, len(y) - other)
        differs = x[at : at + length] != y[other : other + length]
        same = int(differs.argmax()) if differs.any() else length
        at, other = at + same, other + same
        if same == length:
            return at, other, edits
        near = y[other : other + REACH + MOST_EDITS]
        places = np.arange(len(near) + 1)
        row, best, most, changed = places, (0.0, 0, 0, 0), 0, 0
        for k, word in enumerate(x[at : at + REACH].tolist(), 1):
            below = row + 1
            below[1:] = np.minimum(below[1:], row[:-1] + (near != word))
            row = np.minimum.accumulate(below - places) + places
            to = int(row.argmin())
            if row[to] > most:
                most, changed = int(row[to]), k
            if k - cost * row[to] > best[0]:
                best = (k - cost * row[to], k, to, int(row[to]))
            # After some equal words the search for the next change is quicker than the alignment.
            if row[to] > best[3] + MOST_EDITS or (best[1] == k and k - changed >= 8):
                break
        if not best[1]:
            return at, other, edits
        at, other, edits = at + best[1], other + best[2], edits + best[3]


def align(a: np.ndarray, b: np.ndarray, chain: np.ndarray, seed_words: int, similarity: float = 0.8) -> list[tuple[int, int, int, int, int]]:
    """``(start, end, other start, other end, edits)`` of the passages around a chain of two texts' words.

    The words between seeds are aligned. Where they differ too much for one
    passage, the chain is cut at its most edited gap. At the ends a passage grows
    by the alignment that keeps it longest at the wanted similarity.
    """
    blocks: list[list[int]] = []  # start, end, other start, other end, edits before the block
    for place, other_place in chain.tolist():
        if blocks:
            _, end, _, other_end, _ = blocks[-1]
            step = max(end - place, other_end - other_place, 0)
            if step >= seed_words:
                continue
            if place + step == end and other_place + step == other_end:
                blocks[-1][1], blocks[-1][3] = place + seed_words, other_place + seed_words
                continue
            edits = _edits(a[end : place + step], b[other_end : other_place + step])
            blocks.append([place + step, place + seed_words, other_place + step, other_place + seed_words, edits])
        else:
            blocks.append([place, place + seed_words, other_place, other_place + seed_words, 0])
    cost = 1 / max(1 - similarity, 1e-9)
    found, parts = [], [blocks]
    while parts:
        part = parts.pop()
        start, end, other, other_end = part[0][0], part[-1][1], part[0][2], part[-1][3]
        inner = sum(block[4] for block in part[1:])
        # Edits may be denser at the ends than in the whole; where that is too much, the ends grow less.
        for price in (0.6 * cost, cost):
            after, other_after, more = _grow(a[end:], b[other_end:], price)
            ahead, other_ahead, most = _grow(a[:start][::-1], b[:other][::-1], price)
            edits = inner + more + most
            if edits * cost <= end + after - start + ahead + 1e-6:
                found.append((start - ahead, end + after, other - other_ahead, other_end + other_after, edits))
                break
        else:
            cut = max(range(1, len(part)), key=lambda k: part[k][4])
            parts += [part[:cut], part[cut:]]
    return found


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8, seed_words: int = 5, window: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least ``min_words`` words that a document shares with another one.

    Columns: ``doc_id, start_word, end_word, other_id, other_start, other_end,
    similarity``, ends exclusive. A passage in many documents is reported for
    each of them, with the first or last document that has it, or that has a
    stretch of it of about ``min_words`` words. Of documents with
    equal texts the one with the smallest id stands for all; the others have
    one row that refers to it. Null and shorter texts have no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text is not null")
    keys = stored(texts.select("doc_id", F.md5("text").alias("key"), F.length("text").alias("size")), "text-keys")
    firsts = keys.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    firsts = stored(firsts, "copied-texts")  # so that the join can split the copies of one text
    copies = stored(keys.join(firsts, "key").where("doc_id <> first_id").select("doc_id", "first_id"), "text-copies")
    different = texts.join(copies, "doc_id", "left_anti")

    def find_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [seeds(word_codes(t), seed_words, window) for t in batch["text"]]
            counts = [len(at) for _, at in found]
            yield pd.DataFrame({"seed": np.concatenate([h for h, _ in found]).view(np.int64), "doc_id": np.repeat(batch["doc_id"].to_numpy(), counts), "at": np.concatenate([at for _, at in found])})

    id_type = dict(texts.dtypes)["doc_id"]
    sown = stored(different.mapInPandas(find_seeds, f"seed long, doc_id {id_type}, at int"), "seeds")
    shared = sown.groupBy("seed").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n")).where("first <> last")
    shared = stored(shared.select("seed", (F.col("n") > 2).alias("common")), "shared-seeds")  # so that the join shuffles anew and can split a very common seed
    shared = stored(sown.join(shared, "seed"), "shared-places")

    def find_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["at"].map(len).to_numpy()
            text = np.repeat(np.arange(len(batch)), sizes)
            at, seed, common = (np.concatenate(batch[c].tolist()) for c in ("at", "seed", "common"))
            order = np.lexsort((at, text))
            at, seed, common, ids = at[order], seed[order].view(np.uint64), common[order].astype(bool), batch["doc_id"].to_numpy()
            keys, first, last = stretches(seed, at + (text << 32), common, min_words, seed_words, window)
            yield pd.DataFrame({"seed": keys.view(np.int64), "doc_id": ids[text[first]], "at": at[first], "to": at[last]})

    by_text = shared.groupBy("doc_id").agg(*(F.collect_list(c).alias(c) for c in ("at", "seed", "common"))).where(F.exists("common", lambda c: c))
    wider = stored(by_text.mapInPandas(find_stretches, f"seed long, doc_id {id_type}, at int, to int"), "stretches")

    def matched(keys: DataFrame, name: str) -> DataFrame:
        """Each text's places of a key with those in the first and the last text that has it."""
        place = F.struct("doc_id", "at", "to")
        ends = keys.groupBy("seed").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first.doc_id <> last.doc_id")
        others = F.when(F.col("first.doc_id") == F.col("doc_id"), F.array("last")).when(F.col("last.doc_id") == F.col("doc_id"), F.array("first")).otherwise(F.array("first", "last"))
        both = lambda a, b: F.shiftleft(F.col(a).cast("long"), 32) + F.col(b)
        rows = keys.join(stored(ends, name), "seed").select("doc_id", "at", "to", F.explode(others).alias("other"))
        return rows.select("doc_id", F.col("other.doc_id").alias("other_id"), both("at", "other.at").alias("start"), both("to", "other.to").alias("end"))

    matches = matched(shared.select("seed", "doc_id", "at", F.col("at").alias("to")), "seed-ends").unionByName(matched(wider, "stretch-ends"))
    pairs = matches.groupBy("doc_id", "other_id").agg(F.collect_set("start").alias("starts"), F.collect_set("end").alias("ends"))

    def find_chains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, other_id, found in zip(batch["doc_id"], batch["other_id"], zip(batch["starts"], batch["ends"])):
                places = np.unique(np.concatenate(found))
                if len(places) < 2:
                    continue
                for chain in chains(np.stack([places >> 32, places & 0xFFFFFFFF], axis=1), seed_words):
                    if len(chain) > 1 and chain[-1][0] - chain[0][0] + seed_words + LOOSE_WORDS >= min_words:
                        rows.append((doc_id, other_id, chain[:, 0], chain[:, 1]))
            yield pd.DataFrame(rows, columns=["doc_id", "other_id", "places", "other_places"])

    chained = stored(pairs.mapInPandas(find_chains, f"doc_id {id_type}, other_id {id_type}, places array<int>, other_places array<int>"), "chains")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, parts in zip(batch["doc_id"], batch["text"], batch["parts"]):
                codes = word_codes(text).astype(np.uint32).view(np.int32)
                yield pd.DataFrame({"doc_id": doc_id, "from": [p["from"] for p in parts], "to": [p["to"] for p in parts], "codes": [codes[p["from"] : p["to"]] for p in parts]})

    names = ["doc_id", "start_word", "end_word", "other_id", "other_start", "other_end", "similarity"]

    def find_passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples():
                a, b = r.own["from"], r.its["from"]
                aligned = align(r.own_codes, r.its_codes, np.stack([r.places - a, r.other_places - b], axis=1), seed_words, similarity)
                # A passage that reaches the end of what was read, but not of the text, may go on.
                goes_on = lambda start, end, piece, codes: start == 0 < piece["from"] or end == len(codes) == piece["to"] - piece["from"]
                if any(goes_on(s, e, r.own, r.own_codes) or goes_on(o, t, r.its, r.its_codes) for s, e, o, t, _ in aligned):
                    rows.append((r.doc_id, None, None, r.other_id, None, None, None, r.places, r.other_places))
                    continue
                for start, end, other, other_end, edits in aligned:
                    alike = 1 - edits / max(end - start, 1)
                    if end - start >= min_words and alike >= similarity - 1e-9:
                        rows.append((r.doc_id, start + a, end + a, r.other_id, other + b, other_end + b, alike, None, None))
            found = pd.DataFrame(rows, columns=[*names, "places", "other_places"])
            yield found.astype({c: "Int32" for c in names if c.endswith(("_word", "_start", "_end"))})

    schema = f"doc_id {id_type}, start_word int, end_word int, other_id {id_type}, other_start int, other_end int, similarity double, places array<int>, other_places array<int>"
    found, reach = None, REACH
    while found is None or not chained.isEmpty():
        # Only the stretches around the chains are fetched, each once, as word codes.
        stretch = lambda doc, places: F.struct(F.col(doc).alias("doc_id"), F.greatest(F.element_at(places, 1) - reach, F.lit(0)).alias("from"), (F.element_at(places, -1) + reach).alias("to"))
        chained = chained.withColumn("own", stretch("doc_id", "places")).withColumn("its", stretch("other_id", "other_places"))
        wanted = chained.select("own.*").union(chained.select("its.*")).distinct().groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("parts"))
        pieces = stored(texts.join(wanted, "doc_id").mapInPandas(cut, f"doc_id {id_type}, from int, to int, codes array<int>"), "passage-words")
        piece = lambda name: pieces.select(F.struct("doc_id", "from", "to").alias(name), F.col("codes").alias(f"{name}_codes"))
        aligned = stored(chained.join(piece("own"), "own").join(piece("its"), "its").mapInPandas(find_passages, schema), "passages")
        done = aligned.where("places is null").select(names)
        found = done if found is None else found.unionByName(done)
        chained = aligned.where("places is not null").select("doc_id", "other_id", "places", "other_places")
        reach *= 8
    found = found.distinct()  # chains of one passage grow to the same ends
    whole = texts.join(copies, "doc_id").select("doc_id", "first_id", F.size(F.split(F.trim(F.regexp_replace("text", r"[\x00-\x20]+", " ")), " ")).alias("n")).where(F.col("n") >= min_words)
    zero = F.lit(0)
    return found.unionByName(whole.select("doc_id", zero.alias("start_word"), F.col("n").alias("end_word"), F.col("first_id").alias("other_id"), zero.alias("other_start"), F.col("n").alias("other_end"), F.lit(1.0).alias("similarity")))
