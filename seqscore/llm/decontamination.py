"""Find benchmark passages in documents, also with words changed, added or left out.

A passage counts as found where a stretch of the document is within an edit
distance, in words, of a share ``1 - similarity`` of the passage's length. The
search embeds windows as long as the passages into Hamming space: a random walk
reads a window and writes each word a random number of times, as the word and
the step decide, so two windows of small edit distance agree in many places
(the CGK embedding). Samples of a few places are compared by hash. As many
samples are drawn as give the target recall for passages at the limit, measured
on edited copies of the passages. Every hit is checked with the edit distance.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: ASCII signs separate words as white space does.
SIGNS = bytes(32 if c < 128 and not chr(c).isalnum() else c for c in range(256))
RESULT = "doc_id {}, item_id {}, start_word long, end_word long, distance long, similarity double"
#: Passages that are searched for in one pass; larger benchmarks take several.
PASS_ITEMS = 20_000


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words in UTF-8, without ASCII signs."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(SIGNS).split()


def best_stretch(passage: np.ndarray, within: np.ndarray) -> tuple[int, int, int]:
    """``(distance, start, end)`` of the stretch of ``within`` with the least edit distance to ``passage``."""

    def ends(a: np.ndarray, b: np.ndarray, anywhere: bool) -> np.ndarray:
        places = np.arange(len(b) + 1)
        row = np.zeros(len(b) + 1, np.int64) if anywhere else places.copy()
        for word in a:
            below = row + 1
            below[1:] = np.minimum(below[1:], row[:-1] + (b != word))
            row = np.minimum.accumulate(below - places) + places
        return row

    found = ends(passage, within, True)
    end = int(found.argmin())
    back = ends(passage[::-1], within[:end][::-1], False)
    return int(found[end]), end - int(back.argmin()), end


class PassageIndex:
    """Hash tables of sampled embeddings for a set of passages."""

    def __init__(self, passages: dict[object, list[bytes]], similarity: float = 0.8, recall: float = 0.98, places: int = 3, walks: int = 16, seed: int = 11):
        self.similarity, self.places, self.walks = similarity, places, walks
        self.vocabulary: dict[bytes, int] = {}
        self.passages = {key: np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]) for key, words in passages.items()}
        self.distinct = {key: frozenset(words.tolist()) for key, words in self.passages.items()}
        self.pairs = np.unique(np.concatenate([np.zeros(1, np.int64), *(self._pair_codes(p) for p in self.passages.values())]))
        rng = np.random.default_rng(seed)
        longest = max([8, *map(len, self.passages.values())])
        # The bit that a word and a step give, and whether the walk moves on to the next word.
        self.turns = rng.integers(1, 1 << 31, (walks, 3 * longest)) | 1
        groups: dict[int, list] = defaultdict(list)
        for key, words in self.passages.items():
            groups[int(1.1 ** int(math.log(len(words), 1.1) + 1e-9))].append(key)
        self.groups = []
        for length, keys in sorted(groups.items()):
            length = min(length, *(len(self.passages[k]) for k in keys))
            starts = np.stack([self.passages[k][:length] for k in keys])
            draws = self._draws(starts, max(map(self._limit, keys)), recall, rng)
            self.groups.append((length, max(len(self.passages[k]) for k in keys), keys, draws, [self._table(h) for h in self._hashes(starts, draws)]))

    def _pair_codes(self, ids: np.ndarray) -> np.ndarray:
        """A code for each two neighbouring words; 0 where either is in no passage."""
        return np.where((ids[1:] > 0) & (ids[:-1] > 0), ids[:-1] * (len(self.vocabulary) + 1) + ids[1:], 0)

    @staticmethod
    def _table(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(hashes, kind="stable")
        return hashes[order], order

    def _embed(self, windows: np.ndarray, walk: int) -> np.ndarray:
        """What the walk writes, a row per window; twice the window's length on average reaches its end."""
        count, length = windows.shape
        if walk % 2:  # from the end, for passages with early edits
            windows = windows[:, ::-1]
        padded = np.hstack([windows, np.zeros((count, 1), windows.dtype)]).ravel()
        first, at, out = np.arange(count) * (length + 1), np.zeros(count, np.int64), np.empty((2 * length, count), np.int64)
        for step in range(2 * length):
            word = padded[first + at]
            out[step] = word
            at = np.minimum(at + ((word + 1) * self.turns[walk, step] >> 30 & 1), length)
        return out

    def _hashes(self, windows: np.ndarray, draws: np.ndarray) -> Iterator[np.ndarray]:
        """For each draw, the hash of the sampled places of every window."""
        for walk in range(self.walks):
            written = self._embed(windows, walk)
            for sample in draws[walk :: self.walks]:
                mixed = np.zeros(len(windows), np.uint64)
                for place in sample:
                    mixed = (mixed ^ written[place].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                    mixed ^= mixed >> np.uint64(29)
                yield mixed

    def _draws(self, starts: np.ndarray, edits: int, recall: float, rng: np.random.Generator) -> np.ndarray:
        """So many samples of places that edited copies at the limit are found with the target recall."""
        length = starts.shape[1]
        some = starts[rng.integers(0, len(starts), 200)]
        copies = []
        for passage in some:
            copy = passage.tolist()
            for _ in range(edits):
                at, kind = int(rng.integers(0, max(1, len(copy)))), rng.integers(0, 3)
                copy[at : at + (kind != 1)] = [] if kind == 2 else [0]  # as words that no passage has
            copies.append((copy + [-2] * length)[:length])
        # Windows that start a word earlier or later are candidates too.
        shifts = [np.array([([-2] + c)[:length] for c in copies]), np.array(copies), np.array([c[1:] + [-2] for c in copies])]
        agree = np.stack([(self._embed(some, w) == self._embed(c, w)).mean(axis=0) for w in range(self.walks) for c in shifts])
        count = self.walks
        while np.prod((1 - agree**self.places) ** (count / self.walks), axis=0).mean() > 1 - recall and count < 60 * self.walks:
            count += self.walks
        return rng.integers(0, 2 * length, (count, self.places))

    def search(self, texts: list[str | None]) -> list[list[tuple[object, int, int, int]]]:
        """For each text ``(key, start, end, distance)`` of the best occurrence of every passage in it.

        Windows of many texts are embedded together.
        """
        documents = []
        windows: list[list[tuple[int, np.ndarray]]] = [[] for _ in self.groups]
        for k, text in enumerate(texts):
            words = words_of(text)
            ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
            documents.append(ids)
            codes = self._pair_codes(ids)
            at = np.flatnonzero(codes)
            at = at[self.pairs[np.minimum(np.searchsorted(self.pairs, codes[at]), len(self.pairs) - 1)] == codes[at]]
            if not len(at):
                continue
            shared = np.zeros(len(ids), np.int64)
            shared[at + 1] = 1
            shared = np.cumsum(shared)
            for found, (length, longest, *_) in zip(windows, self.groups):
                # An edit breaks two pairs of neighbours at most, so windows with fewer common pairs can't match.
                size = min(length, len(ids))
                edits = int((1 - self.similarity) * longest + 1e-9)
                starts = np.flatnonzero(shared[size - 1 :] - shared[: len(shared) - size + 1] >= max(1, size - 1 - 2 * edits))
                if len(starts) and size >= length - edits:
                    found.append((k, starts))
        best: list[dict[object, tuple[int, int, int]]] = [{} for _ in texts]
        tried: set[tuple] = set()
        for found, (length, _, keys, draws, tables) in zip(windows, self.groups):
            places = [(k, int(start)) for k, starts in found for start in starts]
            for at in range(0, len(places), 20_000):
                part = places[at : at + 20_000]
                rows = np.zeros((len(part), length), np.int64)
                for i, (k, start) in enumerate(part):
                    window = documents[k][start : start + length]
                    rows[i, : len(window)] = window
                # Equal windows, as of often copied passages or repeated words, are embedded once.
                _, first, same = np.unique((rows * self.turns[0, :length]).sum(axis=1), return_index=True, return_inverse=True)
                members = np.split(np.argsort(same, kind="stable"), np.cumsum(np.bincount(same))[:-1])
                for key, row in self._candidates(rows[first], draws, tables, keys):
                    for i in members[row]:
                        self._align(documents, *part[i], key, best, tried)
        return [[(key, start, end, distance) for key, (distance, start, end) in of.items()] for of in best]

    def _candidates(self, rows: np.ndarray, draws: np.ndarray, tables: list, keys: list) -> set[tuple[object, int]]:
        """Passages and windows of which a sample of the embedding is equal, without those that miss too many words."""
        found, contents = set(), [frozenset(row) for row in rows.tolist()]
        for hashes, (sorted_hashes, order) in zip(self._hashes(rows, draws), tables):
            low, high = np.searchsorted(sorted_hashes, hashes), np.searchsorted(sorted_hashes, hashes, side="right")
            for i in np.flatnonzero(high > low).tolist():
                found.update((keys[n], i) for n in order[low[i] : high[i]].tolist())
        # A word may be missing by an edit, pushed out by one, or lie beyond the window.
        spare = lambda key: 2 * self._limit(key) + len(self.passages[key]) - rows.shape[1]
        return {(key, i) for key, i in found if len(self.distinct[key] - contents[i]) <= spare(key)}

    def _limit(self, key: object) -> int:
        return int((1 - self.similarity) * len(self.passages[key]) + 1e-9)

    def _align(self, documents: list[np.ndarray], k: int, start: int, key: object, best: list[dict], tried: set[tuple]) -> None:
        """Check a candidate place with the edit distance; one alignment covers all windows that start in the same block."""
        passage, limit = self.passages[key], self._limit(key)
        block = start // (limit + 1)
        if (k, key, block) in tried or best[k].get(key, (1,))[0] == 0:
            return
        tried.add((k, key, block))
        first = max(0, (block - 1) * (limit + 1))
        distance, a, b = best_stretch(passage, documents[k][first : (block + 2) * (limit + 1) + len(passage)])
        if distance <= limit and (distance, first + a) < best[k].get(key, (math.inf, 0))[:2]:
            best[k][key] = (distance, first + a, first + b)


def find_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, min_words: int = 8, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and passage in it: ``doc_id, item_id, start_word, end_word, distance, similarity``.

    Words are compared without regard to case, white space and ASCII signs.
    Passages of fewer than ``min_words`` words recur by chance and are not
    searched for; null texts hold nothing. Of several occurrences the closest
    is reported, then the first. Repeated documents are reported alike, and
    repeated passages once. Passages are sent to the workers in passes of
    bounded size.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where("item_id is not null and text is not null")
    passes = max(1, math.ceil(items.count() / PASS_ITEMS))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text is not null")
    schema = RESULT.format(*(dict(f.dtypes)[c] for f, c in ((texts, "doc_id"), (items, "item_id"))))
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        passages = {r["item_id"]: words for r in part if len(words := words_of(r["text"])) >= min_words}
        index = PassageIndex(passages, similarity)

        def search(batches: Iterator[pd.DataFrame], index: PassageIndex = index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for doc_id, found in zip(batch["doc_id"], index.search(batch["text"].tolist())):
                    rows += [(doc_id, key, a, b, d, 1 - d / len(index.passages[key])) for key, a, b, d in found]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start_word", "end_word", "distance", "similarity"])

        hits = texts.mapInPandas(search, schema)
        found = hits if found is None else found.unionByName(hits)
    return found
