"""Find and mask personal data: e-mail and IP addresses, card and phone numbers.

Patterns with checks find the well-formed cases. A character-level
bidirectional LSTM with a conditional random field on top, trained in numpy on
labelled spans, adds cases written in other ways. It reads overlapping windows
around digits and at-signs, without which none of the four kinds can occur. The
windows' emission scores are blended and each connected stretch is decoded as
one sequence, so no span breaks at a window's edge.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[str, int, int]

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A number can only start where no digit precedes it, and runs are taken whole: the same matches, in linear time.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SUSPECT = re.compile(r"[0-9@]")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def is_valid(kind: str, found: str) -> bool:
    """Whether a piece of text can be data of its kind."""
    digits = re.sub("[^0-9]", "", found)
    if kind == "email":
        return bool(re.fullmatch(r"[^\s@]+ ?@ ?[^\s@]+", found))
    if kind == "ip":
        parts = re.findall("[0-9]+", found)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    if kind == "card":
        return 16 <= len(digits) <= 19 and _luhn(digits)
    return 8 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of well-formed personal data, by kind and start.

    Matches of one kind are leftmost and don't overlap; those that fail their check are dropped.
    """
    if not SUSPECT.search(text):
        return []
    spans, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            spans.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return spans


# Characters are read by class: a few signs by themselves, others by what they are.
SIGNS = "@.-+()_%:,/ \n"
TAGS = 1 + 2 * len(KINDS)  # outside, then begin and inside of each kind


def _classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    table = np.full(128, 4, np.int64)
    table[48:58], table[65:91], table[97:123] = 1, 2, 3
    for k, sign in enumerate(SIGNS):
        table[ord(sign)] = 6 + k
    return np.where(points < 128, table[np.minimum(points, 127)], 5)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class SpanTagger:
    """A bidirectional LSTM over character classes with a linear-chain conditional random field."""

    def __init__(self, units: int = 20, window: int = 96, seed: int = 7):
        rng, classes = np.random.default_rng(seed), 6 + len(SIGNS)
        self.units, self.window = units, window
        self.weights = {"out": rng.normal(0, 0.1, (2 * units, TAGS)), "bias": np.zeros(TAGS), "next": np.zeros((TAGS, TAGS))}
        for way in ("forth", "back"):
            self.weights[f"{way}_in"] = rng.normal(0, 0.3, (classes, 4 * units))
            self.weights[f"{way}_in"][:, units : 2 * units] += 1  # gates start out remembering
            self.weights[f"{way}_self"] = rng.normal(0, 0.2, (units, 4 * units))

    def _run(self, inputs: np.ndarray, way: str, keep: bool = False) -> tuple[np.ndarray, list]:
        """Hidden states of a direction, time first; with ``keep``, what the gradients need."""
        n, table, own = self.units, self.weights[f"{way}_in"], self.weights[f"{way}_self"]
        hidden, cell = np.zeros((inputs.shape[1], n)), np.zeros((inputs.shape[1], n))
        out, steps = np.empty((*inputs.shape, n)), []
        for t in range(len(inputs)) if way == "forth" else range(len(inputs) - 1, -1, -1):
            gates = table[inputs[t]] + hidden @ own
            opened, new = _sigmoid(gates[:, : 3 * n]), np.tanh(gates[:, 3 * n :])
            before, cell = (hidden, cell), opened[:, n : 2 * n] * cell + opened[:, :n] * new
            shown = np.tanh(cell)
            hidden = opened[:, 2 * n :] * shown
            out[t] = hidden
            if keep:
                steps.append((t, *before, opened, new, shown))
        return out, steps

    def emissions(self, inputs: np.ndarray) -> np.ndarray:
        """Tag scores of a batch of windows of classes (time first)."""
        states = np.concatenate([self._run(inputs, "forth")[0], self._run(inputs, "back")[0]], axis=2)
        return states @ self.weights["out"] + self.weights["bias"]

    def _gradients(self, inputs: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of the tags of a batch."""
        w, n, (length, size) = self.weights, self.units, inputs.shape
        runs = {way: self._run(inputs, way, keep=True) for way in ("forth", "back")}
        states = np.concatenate([runs["forth"][0], runs["back"][0]], axis=2)
        scores = states @ w["out"] + w["bias"]
        # Forward and backward sums of the random field, scaled at each step.
        move, local = np.exp(w["next"]), np.exp(scores - scores.max(axis=2, keepdims=True))
        ahead, behind = np.empty_like(local), np.ones_like(local)
        ahead[0] = local[0] / local[0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            ahead[t] = ahead[t - 1] @ move * local[t]
            ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
        for t in range(length - 2, -1, -1):
            behind[t] = (behind[t + 1] * local[t + 1]) @ move.T
            behind[t] /= behind[t].sum(axis=1, keepdims=True)
        share = ahead * behind
        share /= share.sum(axis=2, keepdims=True)
        expected = np.zeros_like(move)
        for t in range(1, length):
            right = behind[t] * local[t]
            total = ((ahead[t - 1] @ move) * right).sum(axis=1, keepdims=True)
            expected += move * ((ahead[t - 1] / total).T @ right)
        delta = share
        np.put_along_axis(delta, tags[:, :, None], np.take_along_axis(delta, tags[:, :, None], 2) - 1, 2)
        delta /= size
        found = np.zeros_like(move)
        np.add.at(found, (tags[:-1].ravel(), tags[1:].ravel()), 1)
        grads = {"next": (expected - found) / size, "bias": delta.sum(axis=(0, 1)), "out": np.tensordot(states, delta, ((0, 1), (0, 1)))}
        into = delta @ w["out"].T
        for way, part in (("forth", into[:, :, :n]), ("back", into[:, :, n:])):
            own = w[f"{way}_self"]
            to_table, to_own = np.zeros_like(w[f"{way}_in"]), np.zeros_like(own)
            d_hidden, d_cell = np.zeros((size, n)), np.zeros((size, n))
            for t, hidden, cell, opened, new, shown in reversed(runs[way][1]):
                d_hidden = d_hidden + part[t]
                enter, forget, leave = opened[:, :n], opened[:, n : 2 * n], opened[:, 2 * n :]
                d_cell = d_cell + d_hidden * leave * (1 - shown**2)
                gates = np.concatenate([d_cell * new * enter * (1 - enter), d_cell * cell * forget * (1 - forget), d_hidden * shown * leave * (1 - leave), d_cell * enter * (1 - new**2)], axis=1)
                np.add.at(to_table, inputs[t], gates)
                to_own += hidden.T @ gates
                d_hidden, d_cell = gates @ own.T, d_cell * forget
            grads[f"{way}_in"], grads[f"{way}_self"] = to_table, to_own
        return grads

    def fit(self, examples: list[tuple[str, list[Span]]], epochs: int = 12, batch: int = 64, rate: float = 0.01) -> SpanTagger:
        """Train on windows of text with their spans (Adam steps, gradients clipped)."""
        inputs = np.stack([self._padded(_classes(text)) for text, _ in examples], axis=1)
        tags = np.zeros_like(inputs)
        for k, (_, spans) in enumerate(examples):
            for kind, start, end in spans:
                if start < self.window:
                    tags[start : min(end, self.window), k] = 2 + 2 * KINDS.index(kind)
                    tags[start, k] -= 1
        mean = {name: np.zeros_like(v) for name, v in self.weights.items()}
        square, step, rng = {name: np.zeros_like(v) for name, v in self.weights.items()}, 0, np.random.default_rng(3)
        epochs = max(epochs, 300 // -(-len(examples) // batch))  # small sets take more rounds
        for epoch in range(epochs):
            order = rng.permutation(len(examples))
            for at in range(0, len(order), batch):
                chosen, step = order[at : at + batch], step + 1
                grads = self._gradients(inputs[:, chosen], tags[:, chosen])
                scale = min(1.0, 5 / (np.sqrt(sum((g**2).sum() for g in grads.values())) + 1e-9))
                for name, g in grads.items():
                    mean[name] = 0.9 * mean[name] + 0.1 * scale * g
                    square[name] = 0.99 * square[name] + 0.01 * (scale * g) ** 2
                    self.weights[name] -= rate * (1 - epoch / epochs) * mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
        return self

    def _padded(self, classes: np.ndarray) -> np.ndarray:
        return np.pad(classes[: self.window], (0, max(0, self.window - len(classes))))

    def decode(self, scores: np.ndarray) -> list[Span]:
        """Spans of the most likely tags of one stretch of emission scores."""
        best, came = scores[0], np.zeros(scores.shape, np.int64)
        for t in range(1, len(scores)):
            paths = best[:, None] + self.weights["next"]
            came[t] = paths.argmax(axis=0)
            best = paths.max(axis=0) + scores[t]
        tags = [int(best.argmax())]
        for t in range(len(scores) - 1, 0, -1):
            tags.append(int(came[t, tags[-1]]))
        spans, start = [], None
        for t, tag in enumerate([*reversed(tags), 0]):
            if start is not None and tag != tags[-1 - start] + tags[-1 - start] % 2:
                spans.append((KINDS[(tags[-1 - start] - 1) // 2], start, t))
                start = None
            if start is None and tag:
                start = t
        return spans

    def find(self, texts: list[str]) -> list[list[Span]]:
        """Spans in whole texts; windows of many texts run through the network together."""
        step, wanted = self.window // 2, []
        for k, text in enumerate(texts):
            # Windows start at multiples of the step; each suspicious character is in the two windows around it.
            starts = {max(0, m.start() // step - near) for m in SUSPECT.finditer(text) for near in (0, 1)}
            wanted += [(k, s * step) for s in sorted(starts)]
        found: list[list[Span]] = [[] for _ in texts]
        # How much a window's scores count at each place: most in its middle.
        weight = np.minimum(np.arange(1, self.window + 1), np.arange(self.window, 0, -1))[:, None].astype(float)
        held: tuple[int, int, np.ndarray, np.ndarray] | None = None

        def finish() -> None:
            if held:
                k, start, total, counted = held
                length = min(len(total), len(texts[k]) - start)
                found[k] += [(kind, a + start, b + start) for kind, a, b in self.decode((total / counted)[:length])]

        for at in range(0, len(wanted), 512):
            part = wanted[at : at + 512]
            scores = self.emissions(np.stack([self._padded(_classes(texts[k][s : s + self.window])) for k, s in part], axis=1))
            for i, (k, s) in enumerate(part):
                if held and held[0] == k and s < held[1] + len(held[2]):
                    _, start, total, counted = held
                    more = s + self.window - start - len(total)
                    total, counted = np.vstack([total, np.zeros((more, TAGS))]), np.vstack([counted, np.zeros((more, 1))])
                    total[s - start :] += scores[:, i] * weight
                    counted[s - start :] += weight
                    held = (k, start, total, counted)
                    if len(total) < 50 * self.window:
                        continue
                    finish()  # a very long stretch is decoded in parts
                    held = None
                else:
                    finish()
                    held = (k, s, scores[:, i] * weight, weight.copy())
        finish()
        return found


def personal_spans(texts: list[str | None], tagger: SpanTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans found by pattern, and those that the tagger adds beside them; no added span overlaps another."""
    texts = [t or "" for t in texts]
    base = [pattern_spans(t) for t in texts]
    more = tagger.find(texts) if tagger else [[] for _ in texts]
    added = []
    for text, known, spans in zip(texts, base, more):
        taken = sorted((start, end) for _, start, end in known)
        starts, ends = [start for start, _ in taken], [0, *accumulate((end for _, end in taken), max)]
        found, past = [], 0
        # Parts of a very long stretch overlap, so a span may come twice, or once cut short.
        for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
            if a >= max(past, ends[bisect_left(starts, b)]) and is_valid(kind, text[a:b]):
                found.append((kind, a, b))
                past = b
        added.append(found)
    return list(zip(base, added))


def train_tagger(docs: DataFrame, text_col: str = "text", examples: int = 3000, window: int = 96) -> SpanTagger | None:
    """Train on windows around suspicious characters, labelled by the patterns.

    ``examples`` windows, those with the smallest hashes, are the whole training
    set. Returns ``None`` where the corpus has none.
    """

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans, past = sorted(pattern_spans(text), key=lambda s: s[1]), -1
                starts, longest = [a for _, a, _ in spans], max((b - a for _, a, b in spans), default=0)
                between = lambda low, high: spans[bisect_left(starts, low) : bisect_left(starts, high)]
                for m in SUSPECT.finditer(text):
                    if m.start() >= past:
                        start = max(0, m.start() - (m.start() * 7919 + len(text) * 31) % (window // 2))
                        start = min([start, *(a for _, a, b in between(start - longest, start) if b > start)])  # a cut span would teach a wrong start
                        past = start + window
                        inside = [f"{kind}:{a - start}:{b - start}" for kind, a, b in sorted(between(start, past), key=lambda s: KINDS.index(s[0]))]
                        rows.append((text[start:past], ",".join(inside)))
            yield pd.DataFrame(rows, columns=["window", "spans"])

    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]"))
    found = texts.mapInPandas(windows, "window string, spans string").orderBy(F.xxhash64("window"), "window").limit(examples).collect()
    if not any(r["spans"] for r in found):
        return None
    read = lambda spans: [(kind, int(a), int(b)) for kind, a, b in (s.split(":") for s in spans.split(",") if s)]
    return SpanTagger(window=window).fit([(r["window"], read(r["spans"])) for r in found])


def written(spans: list[Span]) -> str:
    """``kind:start:end``, comma-joined, by kind and start."""
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def find_personal_data(docs: DataFrame, tagger: SpanTagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, a count of pattern spans for each kind, ``base_sha256``, ``spans``, ``n_added``.

    ``spans`` lists all spans as ``kind:start:end`` in characters, end
    exclusive; ``base_sha256`` is the digest of that list without the tagger's
    additions, which ``n_added`` counts. Null counts as an empty text.
    """
    fields = ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string, n_added long"

    @F.pandas_udf(fields)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for base, added in personal_spans(texts.tolist(), tagger):
                counts = [sum(kind == k for kind, _, _ in base) for k in KINDS]
                rows.append((*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(base + added), len(added)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in fields.split(", ")])

    return docs.select(F.col(id_col).alias("doc_id"), find(F.col(text_col)).alias("found")).select("doc_id", "found.*")


def masked(text: Column, tagger: SpanTagger | None) -> Column:
    """The text with each stretch of personal data replaced by its kind, such as ``[EMAIL]``; null stays null."""

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for text, (base, added) in zip(texts, personal_spans(texts.tolist(), tagger)):
                pieces, past = [], 0
                for kind, start, end in sorted(base + added, key=lambda s: (s[1], -s[2])):
                    if start >= past:
                        pieces += [text[past:start], f"[{kind.upper()}]"]
                    past = max(past, end)
                out.append("".join(pieces) + text[past:] if pieces else text)
            yield pd.Series(out, dtype="object")

    return mask(text)
