"""Score texts for toxicity with a subsequence string kernel and a support vector machine.

Words are compared by the three-letter subsequences that they share, where
letters may have other characters between them at a discount. So an insult is
still recognised with characters inserted, left out or replaced, with letters set
apart by spaces, or with an unseen ending. Landmark words, typical of toxic
training documents, span a Nyström approximation of the kernel's feature space,
in which a linear support vector machine is trained on sentences. A document
scores as its worst sentence, mapped to a probability.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Digits and signs that stand for letters in disguised words.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
APART = re.compile(r"(?<!\S)(?:\S[^\S\n]){2,}\S(?!\S)")
#: Longer tokens are compared in overlapping pieces of this length.
PIECE = 24
#: Words whose kernel values a worker remembers before it starts afresh.
REMEMBERED = 400_000


def _letter_codes() -> np.ndarray:
    """Code of every character up to U+FFFF: 1 to 26 for Latin letters without accents, 27 to 31 for other letters, else 0."""
    codes = np.zeros(1 << 16, np.int32)
    for point in range(1 << 16):
        char = LOOKALIKES.get(chr(point), chr(point))
        if char.isalpha():
            base = unicodedata.normalize("NFD", char)[0].lower()
            codes[point] = ord(base) - 96 if "a" <= base <= "z" else 27 + point % 5
    return codes


CODES = _letter_codes()


def _letters(words: list[str], width: int) -> np.ndarray:
    """Letter codes of words of at most ``width`` characters, a row per word."""
    points = np.frombuffer("".join([w.ljust(width, "\0") for w in words]).encode("utf-32-le", "surrogatepass"), np.uint32)
    return CODES[np.minimum(points, 0xFFFF)].reshape(len(words), width)


def _subsequences(letters: np.ndarray, length: int, span: int, decay: float) -> tuple[np.ndarray, np.ndarray]:
    """Codes and weights of three-letter subsequences, a row per word; ``length + span`` columns of letters."""
    codes, weights = [], []
    for third in range(2, span + 1):
        for second in range(1, third):
            a, b, c = letters[:, :length], letters[:, second : second + length], letters[:, third : third + length]
            codes.append((a << 10) | (b << 5) | c)
            weights.append(np.where((a > 0) & (b > 0) & (c > 0), np.float32(decay ** (third - 2)), np.float32(0)))
    return np.concatenate(codes, axis=1), np.concatenate(weights, axis=1)


def _subsequence_vectors(words: list[str], span: int, decay: float) -> np.ndarray:
    """Each word's weights of all subsequences, a column of length 1 per word."""
    table = np.zeros((1 << 15, len(words)), np.float32)
    for k, word in enumerate(words):
        codes, weights = _subsequences(_letters([word[:PIECE]], PIECE + span), PIECE, span, decay)
        np.add.at(table[:, k], codes[0], weights[0])
    return table / np.maximum(np.sqrt((table**2).sum(axis=0)), 1e-9)


class WordKernel:
    """Kernel values of words against landmark words: the square of the normalised subsequence kernel.

    The square, a kernel too, sets close matches apart from accidental ones.
    Words whose unsquared value is under ``floor`` count as unlike.
    """

    def __init__(self, landmarks: list[str], span: int = 4, decay: float = 0.7, floor: float = 0.6):
        self.landmarks, self.span, self.decay, self.floor = landmarks, span, decay, floor
        self.table = _subsequence_vectors(landmarks, span, decay)
        self.highest = self.table.max(axis=1) if landmarks else np.zeros(1 << 15, np.float32)
        self.families = self._family_tables()
        lengths = np.arange(PIECE + 1)
        squares = sum((third - 1) * decay ** (2 * third - 4) * np.maximum(lengths - third, 0) for third in range(2, span + 1))
        #: Least norm of a word by the number of letters in a row.
        self.norms = np.sqrt(np.maximum(squares, decay ** (2 * span - 4))).astype(np.float32)

    def _family_tables(self) -> np.ndarray:
        """Highest table value within each family of similar landmarks: a tighter bound at a higher cost."""
        leaders, families = [], []
        for k in range(len(self.landmarks)):
            alike = [float(self.table[:, k] @ self.table[:, leader]) for leader in leaders]
            if alike and (max(alike) > 0.3 or len(leaders) == 32):
                families[int(np.argmax(alike))].append(k)
            else:
                leaders.append(k)
                families.append([k])
        return np.stack([self.table[:, f].max(axis=1) for f in families], axis=1) if families else np.zeros((1 << 15, 1), np.float32)

    def _bound(self, letters: np.ndarray, length: int) -> np.ndarray:
        """What no unsquared kernel value of these words exceeds, for ruling out most words at little cost."""
        high = np.zeros(len(letters), np.float32)
        pairs = {k: letters[:, :length] << 10 | letters[:, k : length + k] << 5 for k in range(1, self.span)}
        for third in range(2, self.span + 1):
            last = letters[:, third : length + third]
            for second in range(1, third):
                high += np.float32(self.decay ** (third - 2)) * self.highest[pairs[second] | last].sum(axis=1)
        # A word with other characters between its letters has one subsequence at least.
        written = letters > 0
        count = written.sum(axis=1)
        in_a_row = written[:, 0] & (written.argmin(axis=1) == count)
        return high / self.norms[np.where(in_a_row, count, 0)]

    def values(self, words: Iterable[str]) -> dict[str, np.ndarray]:
        """Kernel values of the words that resemble any landmark."""
        found: dict[str, np.ndarray] = {}
        by_length: dict[int, list[tuple[str, str]]] = {8: [], 14: [], PIECE: []}
        for word in words:
            for at in range(0, max(1, len(word) - PIECE // 2), PIECE // 2):
                piece = word[at : at + PIECE]
                if len(piece) > 2:
                    by_length[8 if len(piece) <= 8 else 14 if len(piece) <= 14 else PIECE].append((word, piece))
        for length, pairs in by_length.items():
            for at in range(0, len(pairs), 20_000):
                part = pairs[at : at + 20_000]
                letters = _letters([p for _, p in part], length + self.span)
                likely = np.flatnonzero(self._bound(letters, length) >= self.floor)
                codes, weights = _subsequences(letters[likely], length, self.span, self.decay)
                part = [part[k] for k in likely]
                near = [np.einsum("wt,wtf->wf", weights[k : k + 500], self.families[codes[k : k + 500]]).max(axis=1) for k in range(0, len(part), 500)]
                norms = np.sqrt((weights**2).sum(axis=1))
                for k in np.flatnonzero(np.concatenate([*near, np.zeros(0)]) >= self.floor * norms):
                    used = weights[k] > 0
                    code, weight = codes[k][used], weights[k][used]
                    norm = math.sqrt(float(weight @ (code[:, None] == code) @ weight))
                    value = weight @ self.table[code] / norm
                    if value.max() >= self.floor:
                        value = np.where(value >= self.floor, value**2, np.float32(0))
                        word = part[k][0]
                        found[word] = np.maximum(found[word], value) if word in found else value
        return found


def tokens(sentence: str) -> list[str]:
    """Lower-case words of a sentence, and the words that runs of single characters spell."""
    sentence = sentence.lower()
    return sentence.split() + ["".join(m[0].split()) for m in APART.finditer(sentence)]


class ToxicityModel:
    """Landmarks, the machine's weights over their kernel values, and the map from margins to probabilities."""

    def __init__(self, kernel: WordKernel | None, weights: np.ndarray | None, offset: float, slope: float, shift: float):
        self.kernel, self.weights, self.offset, self.slope, self.shift = kernel, weights, offset, slope, shift
        self._seen: set[str] = set()
        self._alike: dict[str, np.ndarray] = {}

    def __getstate__(self):
        return self.__dict__ | {"_seen": set(), "_alike": {}}

    def _suspicious(self, texts: list[str]) -> list[bool]:
        """Whether each text has a word like a landmark; learns the kernel values of unseen words."""
        if len(self._seen) > REMEMBERED:
            self._seen, self._alike = set(), {}
        words = [set(tokens(t)) for t in texts]
        new = set().union(*words) - self._seen
        self._alike |= self.kernel.values(new)
        self._seen |= new
        return [not w.isdisjoint(self._alike) for w in words]

    def sentence_values(self, text: str) -> np.ndarray:
        """For each sentence that has a known word like a landmark: the highest value for each landmark."""
        rows = []
        for sentence in SENTENCE_END.split(text):
            alike = [self._alike[w] for w in tokens(sentence) if w in self._alike]
            if alike:
                rows.append(np.max(alike, axis=0))
        return np.array(rows, np.float32).reshape(len(rows), len(self.kernel.landmarks))

    def margin(self, text: str) -> float:
        values = self.sentence_values(text)
        return max(0.0, *(values @ self.weights)) + self.offset if len(values) else self.offset

    def scores(self, texts: list[str | None]) -> list[float]:
        """Probability of being toxic for each text; empty and null texts have no suspicious sentence."""
        texts, out = [t or "" for t in texts], []
        for at in range(0, len(texts), 100):
            part = texts[at : at + 100]
            check = self._suspicious(part) if self.kernel else [False] * len(part)
            out += [self.margin(t) if c else self.offset for t, c in zip(part, check)]
        return [1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * m + self.shift)))) for m in out]


def _machine(rows: np.ndarray, labels: np.ndarray, penalty: float = 0.1) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, classes weighted alike; Newton steps."""
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    share = np.where(labels > 0, 0.5 / max(1, (labels > 0).sum()), 0.5 / max(1, (labels < 0).sum())) * len(labels)
    ridge, solution, inside = penalty * np.eye(rows.shape[1]), np.zeros(rows.shape[1]), None
    ridge[-1, -1] = 1e-3
    for _ in range(30):
        now = labels * (rows @ solution) < 1
        if inside is not None and (now == inside).all():
            break
        inside = now
        weighted = rows[now] * share[now, None]
        solution = np.linalg.solve(ridge + weighted.T @ rows[now], weighted.T @ labels[now])
    return solution[:-1], float(solution[-1])


def _probabilities(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic map from margins to labels, fitted with smoothed targets."""
    positive, negative = (labels > 0).sum(), (labels < 0).sum()
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    rows, solution = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ solution, -30, 30)))
        solution -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2), rows.T @ (p - target) + 1e-3 * solution)
        solution = np.clip(solution, -50, 50)
    return max(float(solution[0]), 1e-3), float(solution[1])


def fit(toxic: list[str], clean: list[str], landmarks: int = 96) -> ToxicityModel:
    """Train on whole documents of either kind.

    Landmarks are the words that set toxic documents apart by more than chance,
    leaving out those that resemble a chosen one. The machine learns from each
    toxic document's worst sentence by its own present view, each clean one's.
    Without toxic or clean documents every text scores the share of toxic ones.
    """
    share = (len(toxic) + 0.5) / (len(toxic) + len(clean) + 1)
    constant = ToxicityModel(None, None, 0.0, 1.0, math.log(share / (1 - share)))
    if not toxic or not clean:
        return constant
    texts, labels = toxic + clean, np.array([1.0] * len(toxic) + [-1.0] * len(clean))
    count = lambda texts: Counter(w.strip(".,;:!?\"'()") for t in texts for w in {*tokens(t)})
    bad, good = count(toxic), count(clean)
    base = len(toxic) / len(texts)

    def surprise(word: str) -> float:
        """How unlikely it is that a word lies in toxic documents so often by chance (negative log, 0 if it is rarer there)."""
        in_bad, in_good = bad[word], good[word]
        if in_bad <= base * (in_bad + in_good):
            return 0.0
        expected = base * (in_bad + in_good)
        rest = in_good * math.log(in_good / (in_good + in_bad - expected)) if in_good else 0.0
        return in_bad * math.log(in_bad / expected) + rest

    found = {w: surprise(w) for w in bad if len(w) > 2}
    chance = math.log(len(bad.keys() | good.keys()))
    typical = sorted((w for w, s in found.items() if s > chance), key=lambda w: (-found[w], w))
    typical = typical[: 4 * landmarks]
    vectors = _subsequence_vectors(typical, 4, 0.7)
    alike, picked = vectors.T @ vectors, []
    for k in range(len(typical)):
        if len(picked) < landmarks and not (alike[k, picked] > 0.8).any():
            picked.append(k)
    chosen = [typical[k] for k in picked]
    if not chosen:
        return constant
    kernel = WordKernel(chosen)
    among = (kernel.table.T @ kernel.table) ** 2
    size, axes = np.linalg.eigh(among.astype(np.float64))
    root = axes @ np.diag(1 / np.sqrt(np.maximum(size, 1e-2))) @ axes.T
    model = ToxicityModel(kernel, np.ones(len(chosen)), 0.0, 1.0, 0.0)
    values = []
    for at in range(0, len(texts), 100):
        part = texts[at : at + 100]
        for text, check in zip(part, model._suspicious(part)):
            found = model.sentence_values(text) if check else []
            values.append(found if len(found) else np.zeros((1, len(chosen)), np.float32))
    for _ in range(4):
        worst = np.stack([v[int((v @ model.weights).argmax())] for v in values])
        weights, offset = _machine(np.vstack([worst, among]) @ root, np.append(labels, np.ones(len(chosen))))
        model.weights, model.offset = root @ weights, offset
    margins = np.array([max(0.0, *(v @ model.weights)) + offset for v in values])
    model.slope, model.shift = _probabilities(margins, labels)
    return model


def train_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows: int = 2000, max_chars: int = 20_000) -> ToxicityModel:
    """Train on labelled documents: the ``rows`` of either label with the smallest id hashes.

    Labels other than 0 and 1 and documents over ``max_chars`` characters are
    not learned from; with these bounds the sample fits the driver's memory.
    """
    marks = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("of"), F.col(label_col).cast("int").alias("mark"))
    texts = docs.where(F.length(text_col).between(1, max_chars)).select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    sample = {}
    for mark in (1, 0):
        ids = marks.where(F.col("mark") == mark).orderBy(F.xxhash64(F.col("of").cast("string")), "of").limit(rows)
        sample[mark] = [r[0] for r in texts.join(F.broadcast(ids), F.col("id") == F.col("of")).select("id", "body").orderBy("id", "body").select("body").collect()]
    return fit(sample[1], sample[0])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts.tolist()), dtype="float64")

    return score(text)


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, score``. Null and empty texts score as texts without any suspicious word."""
    return docs.select(F.col(id_col).alias("doc_id"), toxicity(F.col(text_col), model).alias("score"))
