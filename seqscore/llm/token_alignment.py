"""Align the tokens of two tokenizers and count which of their ids overlap across a corpus.

The first tokenizer is a byte-level BPE (a ``tokenizers`` JSON file), the second
a SentencePiece model. Tokens of the two link where their byte ranges overlap.

Documents are numbered within blocks. Each pair of linked ids has, per block,
bitmaps of the documents that hold it: plane ``k`` marks those in which bit ``k``
of the number of its links is set. Bitmaps of different blocks never overlap, so
popcounts add up: new documents of each plane to the pair's document count, and
planes weighted by ``2**k`` to its link count. The bitmaps then carry
each pair's counts back to the documents.

Both tokenizers split a text wherever a space follows a character that isn't
white space. So the parts between such places are aligned one by one, and each
different part only once per task.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqscore.plans.workspace import stored

PARTS = re.compile(r"(?<=\S) ")
#: A block ends once it holds so many parts of text; it never has more than 65,536 documents.
BLOCK_PARTS, BLOCK_DOCUMENTS = 1 << 20, 1 << 16
#: Documents that are aligned at once.
SLICE = 256
#: Parts that a task remembers between blocks.
MOST_PARTS = 1 << 19


class PartAligner:
    """Numbers parts of text and holds the alignment of each.

    A part stands for itself with a space before it. ``numbers`` has the known
    parts, ``texts`` the groups of each as text, or None if the second
    tokenizer's bytes differ from the part's.
    """

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already fill the cores
        import sentencepiece
        import tokenizers

        self.first = tokenizers.Tokenizer.from_str(byte_tokenizer)
        self.first.encode_special_tokens = True
        names = self.first.get_vocab()
        if not names.keys() >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet()):
            raise ValueError("the first tokenizer has no token for some bytes")
        self.first_sizes = np.zeros(max(names.values()) + 1, np.int64)
        self.first_sizes[list(names.values())] = list(map(len, names))  # a character stands for a byte
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        piece = lambda i: bytes([int(self.second.id_to_piece(i)[3:5], 16)]) if self.second.is_byte(i) else self.second.id_to_piece(i).replace("▁", " ").encode()
        self.pieces = [piece(i) for i in range(self.second.get_piece_size())]
        self.second_sizes = np.array(list(map(len, self.pieces)))
        written = lambda size, mark: np.array([f"{i}{mark}" for i in range(size)], object)
        self.first_texts = written(len(self.first_sizes), ","), written(len(self.first_sizes), "|")
        self.second_texts = written(len(self.pieces), ","), written(len(self.pieces), ";")
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.texts: list[str | None] = []
        self.counts = [np.empty((0, 4), np.int64)]  # tokens of either tokenizer, groups and links of each part
        self.pairs = [np.empty(0, np.int64)]  # ``first id << 32 | second id`` of their links

    def learn(self, parts: list[str]) -> None:
        """Align parts that are not known yet."""
        self.numbers.update(zip(parts, range(len(self.texts), len(self.texts) + len(parts))))
        firsts = [e.ids for e in self.first.encode_batch_fast([" " + p for p in parts], add_special_tokens=False)]
        # A letter before it keeps the part's own space.
        seconds = [ids[1:] for ids in self.second.encode(["a " + p for p in parts], num_threads=1)]
        same = [b"".join(map(self.pieces.__getitem__, ids)) == b" " + p.encode() for ids, p in zip(seconds, parts)]
        firsts, seconds = [a if s else [] for a, s in zip(firsts, same)], [b if s else [] for b, s in zip(seconds, same)]
        n_first, n_second = np.array(list(map(len, firsts)), np.int64), np.array(list(map(len, seconds)), np.int64)
        a, b = np.fromiter(chain.from_iterable(firsts), np.int64), np.fromiter(chain.from_iterable(seconds), np.int64)
        ends, other_ends = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        # Both tokenizers cover the same bytes, so the places run on from part to part.
        lowest, highest = np.searchsorted(other_ends, ends - self.first_sizes[a], "right"), np.searchsorted(other_ends, ends)
        links = highest - lowest + 1
        of = np.repeat(np.arange(len(a)), links)
        self.pairs.append(a[of] << 32 | b[lowest[of] + np.arange(len(of)) - (np.cumsum(links) - links)[of]])
        closes, other_closes = np.isin(ends, other_ends), np.isin(other_ends, ends)
        part = np.repeat(np.arange(len(parts)), n_first)
        total = lambda values: np.bincount(part, values, len(parts)).astype(np.int64)
        self.counts.append(np.stack([n_first, n_second, total(closes), total(links)], axis=1))
        # A group's tokens of the second tokenizer are written after those of the first.
        texts = np.empty(len(a) + len(b), object)
        before = np.append(0, np.flatnonzero(other_closes) + 1)[np.cumsum(closes) - closes]
        other_before = (np.flatnonzero(closes) + 1)[np.cumsum(other_closes) - other_closes]
        texts[np.arange(len(a)) + before] = np.where(closes, self.first_texts[1][a], self.first_texts[0][a])
        texts[np.arange(len(b)) + other_before] = np.where(other_closes, self.second_texts[1][b], self.second_texts[0][b])
        texts, stops = texts.tolist(), np.cumsum(n_first + n_second).tolist()
        self.texts += ["".join(texts[i:j]) if s else None for i, j, s in zip([0, *stops], stops, same)]

    def words(self, texts: list[str | None]) -> list[list[int]]:
        """The numbers of each text's parts; none for null and empty texts."""
        split = [PARTS.split(t) if t else [] for t in texts]
        new = set(chain.from_iterable(split)).difference(self.numbers)
        if new:
            self.learn(list(new))
        return [list(map(self.numbers.__getitem__, parts)) for parts in split]


def postings(aligner: PartAligner, words: np.ndarray, docs: np.ndarray, n_docs: int) -> pd.DataFrame:
    """Bitmaps of a block's documents for each pair of ids and bit of its multiplicity.

    ``words`` are part numbers and ``docs`` the document of each. A bitmap is a
    list of 16-bit places or, where that is shorter, one bit per document.
    """
    sizes = np.concatenate(aligner.counts)[:, 3]
    ids, which = np.unique(np.concatenate(aligner.pairs), return_inverse=True)
    key, times = np.unique(docs * np.int64(len(sizes)) + words, return_counts=True)
    doc, word = np.divmod(key, len(sizes))
    ends = np.cumsum(sizes[word])
    of = np.repeat(np.arange(len(word)), sizes[word])
    link = which[np.arange(len(of)) - (ends - sizes[word])[of] + (np.cumsum(sizes) - sizes)[word][of]]
    entry = link << 16 | doc[of]
    order = np.argsort(entry)
    entry = entry[order]
    starts = np.flatnonzero(np.append(True, entry[1:] != entry[:-1])[: len(entry)])
    links = np.add.reduceat(times[of][order], starts) if len(starts) else np.empty(0, np.int64)
    pair, place = entry[starts] >> 16, (entry[starts] & 0xFFFF).astype("<u2")
    lowest, parts = links & -links, []
    for plane in range(int(links.max(initial=0)).bit_length()):
        marked = links >> plane & 1 == 1
        at = np.flatnonzero(np.append(True, np.diff(pair[marked]) != 0)[: marked.sum()])
        ones = np.diff(np.append(at, marked.sum()))
        listed = place[marked].tobytes()
        maps = [listed[2 * s : 2 * (s + n)] for s, n in zip(at.tolist(), ones.tolist())]
        dense = 16 * ones > n_docs
        for k in np.flatnonzero(dense):
            bits = np.zeros(n_docs, bool)
            bits[np.frombuffer(maps[k], "<u2")] = True
            maps[k] = np.packbits(bits).tobytes()
        new = np.add.reduceat(lowest[marked] == 1 << plane, at, dtype=np.int64) if len(at) else ones
        parts.append(pd.DataFrame({"pair": ids[pair[marked][at]], "plane": plane, "ones": ones, "new": new, "dense": dense, "bitmap": maps}))
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"pair": []})


def places(bitmaps: pd.Series, dense: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The documents that bitmaps mark, and the index of the bitmap of each."""
    found = [np.flatnonzero(np.unpackbits(np.frombuffer(m, np.uint8))) if d else np.frombuffer(m, "<u2") for m, d in zip(bitmaps, dense)]
    return np.concatenate(found).astype(np.int64), np.repeat(np.arange(len(found)), list(map(len, found)))


DOCUMENT = ["place", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
POSTING = ["pair", "plane", "ones", "new", "dense", "bitmap"]


def index_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Aligned documents (``doc_id, block, place`` and their counts) and the bitmaps of all linked ids."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, block, waiting, held = PartAligner(byte_tokenizer, piece_model), TaskContext.get().partitionId() << 32, [], 0

        def close() -> Iterator[pd.DataFrame]:
            lengths = np.array([len(w[1]) for w in waiting])
            doc, words = np.repeat(np.arange(len(waiting)), lengths), np.concatenate([w[1] for w in waiting])
            counts = np.concatenate(aligner.counts)[words]
            found = {"doc_id": [w[0] for w in waiting], "block": block, "place": np.arange(len(waiting))}
            found |= {c: np.bincount(doc, counts[:, k], len(waiting)).astype(np.int64) for k, c in enumerate(["n_a", "n_b", "n_groups", "n_links"])}
            yield pd.DataFrame(found | {"groups_sha256": [w[2] for w in waiting]} | dict.fromkeys(POSTING))
            yield postings(aligner, words, doc, len(waiting)).assign(block=block)
            waiting.clear()
            if len(aligner.texts) > MOST_PARTS:
                aligner.forget()

        for batch in batches:
            for at in range(0, len(batch), SLICE):
                some = batch.iloc[at : at + SLICE]
                for doc_id, words in zip(some["doc_id"], aligner.words(some["text"].tolist())):
                    groups = list(map(aligner.texts.__getitem__, words))
                    if None in groups:
                        words, groups = [], []
                    digest = hashlib.sha256("".join(groups)[:-1].encode()).hexdigest() if words else ""
                    waiting.append((doc_id, np.array(words, np.int64), digest))
                    held += len(words)
                if held >= BLOCK_PARTS or len(waiting) > BLOCK_DOCUMENTS - SLICE:
                    yield from map(whole, close())
                    block, held = block + 1, 0
        if waiting:
            yield from map(whole, close())

    id_type = dict(rows.dtypes)["doc_id"]
    schema = f"doc_id {id_type}, block long, place int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pair long, plane int, ones long, new long, dense boolean, bitmap binary"
    names = [c.split()[0] for c in schema.split(", ")]
    numbers = {c: "Int64" for c in ("block", "place", "n_a", "n_b", "n_groups", "n_links", "pair", "plane", "ones", "new")}

    def whole(part: pd.DataFrame) -> pd.DataFrame:
        return part.reindex(columns=names).astype(numbers).astype({"dense": "boolean", "bitmap": object, "groups_sha256": object}).replace({np.nan: None})

    both = stored(rows.mapInPandas(run, schema), "token-postings")
    return both.where("place is not null").select("doc_id", "block", *DOCUMENT), both.where("pair is not null").select("block", *POSTING)


def pair_counts(bitmaps: DataFrame) -> DataFrame:
    """``pair, first_id, second_id, documents, links, best`` of all linked ids.

    ``best`` marks the pairs with the most links of their second id, ties included.
    """
    counts = bitmaps.groupBy("pair").agg(F.sum("new").alias("documents"), F.sum(F.col("ones") * F.pow(F.lit(2), "plane").cast("long")).alias("links"))
    counts = stored(counts.withColumn("first_id", F.shiftright("pair", 32).cast("int")).withColumn("second_id", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")), "pair-counts")
    most = counts.groupBy("second_id").agg(F.max("links").alias("most"))  # one row per id of a vocabulary
    return counts.join(F.broadcast(most), "second_id").select("pair", "first_id", "second_id", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def return_counts(bitmaps: DataFrame, counts: DataFrame) -> DataFrame:
    """``block, place, n_best, count_sum``: what the counts of its links add up to in each document.

    The counts go to the blocks that have their pair, so the bitmaps, which are much larger, are shuffled only once.
    """

    def add_up(maps: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.drop_duplicates("linked").set_index("linked")  # a pair has a bitmap for each plane
        sums = np.zeros((BLOCK_DOCUMENTS, 2), np.int64)
        for start in range(0, len(maps), 1 << 14):
            rows = maps.iloc[start : start + (1 << 14)]
            at, of = places(rows["bitmap"], rows["dense"].to_numpy())
            links, found = np.int64(1) << rows["plane"].to_numpy(np.int64), known.loc[rows["pair"]]
            np.add.at(sums[:, 0], at, (links * found["best"].to_numpy())[of])
            np.add.at(sums[:, 1], at, (links * found["links"].to_numpy())[of])
        return pd.DataFrame({"block": maps["block"].iloc[0], "place": np.arange(len(sums)), "n_best": sums[:, 0], "count_sum": sums[:, 1]})[sums[:, 1] > 0]

    known = bitmaps.select("pair", "block").join(counts.select("pair", "links", "best"), "pair")
    known = known.select(F.col("block").alias("holder"), F.col("pair").alias("linked"), "links", "best")
    maps = bitmaps.select("block", "pair", "plane", "dense", "bitmap")
    return maps.groupBy("block").cogroup(known.groupBy("holder")).applyInPandas(add_up, "block long, place int, n_best long, count_sum long")


def read_tokenizers(folder: str | None = None, byte_name: str = "byte_bpe_50k.json", piece_name: str = "piece_bpe_32k.model") -> tuple[str, bytes]:
    """The two tokenizer files' contents, from ``folder`` or the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, byte_name), encoding="utf-8") as one, open(os.path.join(folder, piece_name), "rb") as other:
        return one.read(), other.read()


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how its tokens align and how common its links are in all of ``docs``.

    ``n_a, n_b`` count the tokens of either tokenizer, ``n_groups`` the stretches
    between places where tokens of both end, ``n_links`` the overlapping pairs of tokens.
    ``n_best`` counts links whose pair of ids is the most frequent one of its second id,
    and ``count_sum`` adds up the corpus-wide counts of the links. ``groups_sha256``
    is the digest of the groups as ``a1,a2|b1;a3|b2``. Null and empty texts, and
    those that a tokenizer does not reproduce byte by byte, have zeros and an
    empty digest. Repeated ids and texts stay separate rows and all count; other
    columns are ignored; an empty table gives no rows.
    """
    aligned, bitmaps = index_tokens(docs, byte_tokenizer, piece_model, id_col, text_col)
    counts = stored(pair_counts(bitmaps), "token-pairs")
    found = aligned.join(return_counts(bitmaps, counts), ["block", "place"], "left").fillna(0, ["n_best", "count_sum"])
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
