"""Judge URLs by host and path rules, and by two character language models where no rule fits.

The models are smoothed variable-order Markov models over bytes: the probability of a
byte after the last ``order`` ones blends into that after ever shorter
contexts (Witten-Bell). One learns from all URLs that the rules allow, the other from
all that they block. A URL is blocked when the difference of its two
log-likelihoods, divided by its length, is beyond a threshold.

The threshold is calibrated on a fifth of the rule-decided URLs, with models of the other
four fifths. Then the models take in that fifth too.

Contexts of each length are hashed into ``cells``, so the models stay small however many
URLs they learn from. Contexts that share a cell are counted as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqscore.plans.workspace import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIXER = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of URLs that are counted or scored at once, unless one URL is longer.
SLICE_BYTES = 1 << 18
#: Steps a bit in which scores are counted to find the threshold.
STEPS = 1000


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits, or null.

    A rule fits its host and all subdomains, where the URL's path starts with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def transitions(urls: list[bytes], order: int, cells: int) -> np.ndarray:
    """A row for each context length from 0 to ``order``: the context's cell and the byte after it, for every byte and end of the URLs."""
    sizes = np.fromiter(map(len, urls), np.int64, len(urls)) + 1
    codes = np.frombuffer(b"".join(b"\x02" * order + url + b"\x03" for url in urls), np.uint8).astype(np.uint64)
    at = np.arange(sizes.sum()) + np.repeat(np.arange(1, len(urls) + 1) * order, sizes)
    found, context = np.empty((order + 1, len(at)), np.int64), np.zeros(len(at), np.uint64)
    for n in range(order + 1):
        if n:
            context = (context ^ codes[at - n]) * MIXER
            context ^= context >> np.uint64(31)
        found[n] = (context % np.uint64(cells) + np.uint64(n * cells)) << np.uint64(8) | codes[at]
    return found


def slices(urls: list[bytes]) -> Iterator[list[bytes]]:
    """The URLs in order, in lists of about ``SLICE_BYTES``."""
    part, size = [], 0
    for url in urls:
        part.append(url)
        size += len(url) + 1
        if size >= SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


class MarkovModel:
    """How often each byte follows each context, with Witten-Bell smoothing."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        """``keys`` are values of ``transitions``; a repeated one adds up."""
        self.keys, which = np.unique(keys, return_inverse=True)
        self.counts = np.bincount(which, counts, len(self.keys))
        self.contexts, starts, self.kinds = np.unique(self.keys >> 8, return_index=True, return_counts=True)
        self.seen = np.add.reduceat(self.counts, starts) if len(starts) else self.counts

    def bits(self, found: np.ndarray) -> np.ndarray:
        """Negative log2-likelihood of each column of ``transitions``."""
        p, known = np.full(found.shape[1], 1 / 256), np.ones(found.shape[1], bool)
        for keys in found:
            context = np.minimum(np.searchsorted(self.contexts, keys >> 8), len(self.contexts) - 1)
            known &= self.contexts[context] == keys >> 8
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            count, kinds = np.where(self.keys[at] == keys, self.counts[at], 0), self.kinds[context]
            p = np.where(known, (count + kinds * p) / (self.seen[context] + kinds), p)
        return -np.log2(p)


class UrlJudge:
    """Scores URLs: above 0 looks like the blocked ones, below like the allowed ones."""

    def __init__(self, allowed: MarkovModel, blocked: MarkovModel, order: int, cells: int, threshold: float = 0.0):
        self.allowed, self.blocked, self.order, self.cells, self.threshold = allowed, blocked, order, cells, threshold
        self.able = bool(len(allowed.keys) and len(blocked.keys))

    def scores(self, urls: pd.Series) -> np.ndarray:
        """The calibrated log-likelihood difference per byte; 0 for null and empty URLs."""
        scores, some = np.zeros(len(urls)), np.flatnonzero(urls.fillna("") != "")
        if not self.able or not len(some):
            return scores
        parts = []
        for part in slices([u.encode("utf-8", "surrogatepass") for u in urls.iloc[some]]):
            found, sizes = transitions(part, self.order, self.cells), np.array(list(map(len, part))) + 1
            parts.append(np.add.reduceat(self.allowed.bits(found) - self.blocked.bits(found), np.cumsum(sizes) - sizes) / sizes)
        scores[some] = np.concatenate(parts) - self.threshold
        return scores


def score_urls(url: Column, judge: UrlJudge) -> Column:
    """The judge's score of each URL."""
    model = SparkSession.active().sparkContext.broadcast(judge)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for urls in batches:
            yield pd.Series(model.value.scores(urls))

    return scores(url)


def best_cut(cuts: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The cut with the highest mean share of either class on its own side, halfway to the next score.

    ``good`` and ``bad`` count the scores of either class that are less than a step below each of the ascending ``cuts``.
    """
    if not good.sum() or not bad.sum():
        return 0.0
    quality = np.cumsum(good) / good.sum() - np.cumsum(bad) / bad.sum()
    first = int(quality.argmax())
    after = cuts[first + 1] - 1 / STEPS if first + 1 < len(cuts) else cuts[first]
    return float(cuts[first] + after) / 2


def train_judge(urls: DataFrame, order: int = 5, cells: int = 1 << 16) -> UrlJudge:
    """Learn from all different URLs of a table ``address, rule_verdict``."""
    held_out = F.pmod(F.xxhash64("address"), F.lit(5)) == 0
    decided = urls.where("rule_verdict in ('allow', 'block') and address <> ''").distinct()
    decided = stored(decided.select("address", (F.col("rule_verdict") == "block").alias("blocked"), held_out.alias("held_out")), "decided-urls")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (blocked, held), rows in batch.groupby(["blocked", "held_out"]):
                for part in slices([u.encode("utf-8", "surrogatepass") for u in rows["address"]]):
                    keys, counts = np.unique(transitions(part, order, cells), return_counts=True)
                    yield pd.DataFrame({"key": keys, "blocked": blocked, "held_out": held, "n": counts})

    counted = decided.mapInPandas(count, "key long, blocked boolean, held_out boolean, n long")
    counted = counted.groupBy("key", "blocked", "held_out").agg(F.sum("n").alias("n")).toArrow()
    key, blocked, held, n = (counted[c].to_numpy() for c in ("key", "blocked", "held_out", "n"))
    judge = lambda rows, threshold=0.0: UrlJudge(*(MarkovModel(key[rows & side], n[rows & side]) for side in (~blocked, blocked)), order, cells, threshold)
    partial = judge(~held)
    if not partial.able:
        return judge(held | ~held)
    step = F.ceil(score_urls(F.col("address"), partial) * STEPS)
    tried = decided.where("held_out").groupBy(step.alias("step")).agg(F.count_if(~F.col("blocked")).alias("good"), F.count_if("blocked").alias("bad"))
    tried = tried.orderBy("step").toPandas()  # at most a row for each step of the possible scores
    return judge(held | ~held, best_cut(tried["step"].to_numpy() / STEPS, tried["good"].to_numpy(), tried["bad"].to_numpy()))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", order: int = 5) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, score``.

    ``verdict`` is the rule's ``allow`` or ``block``; without a rule it is the
    models'. ``score`` is the models' calibrated log-likelihood difference per
    byte (0 where a rule decides). The models learn from all different
    rule-decided URLs. Null and empty URLs have an
    empty host and path and are allowed, as is everything when the rules leave
    either model without examples. Only the id and URL columns are read.
    """
    seen = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("address"))
    seen = seen.withColumn("host", url_host(F.col("address"))).withColumn("path", url_path(F.col("address")))
    seen = seen.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None).cast("string"))
    seen = seen.withColumn("rule_verdict", verdict)
    judge = train_judge(seen.select("address", "rule_verdict"), order)
    judged = seen.withColumn("score", score_urls(F.when(F.col("rule").isNull(), F.col("address")), judge))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score")
