"""Sequence profiles: packed trial cells reduced to named statistics.

A profile is an ordered list of output statistics (a *spec*). :func:`profile`
turns a spec into a short stack of projections:

1. each numeric cell is parsed once into a positional array;
2. plain sequences drop their missing elements, masked selections are taken;
3. counts, means and sorted copies;
4. central moment sums;
5. the statistics, in spec order, with non-finite results turned into NULL.

Every step is a narrow projection, so a profile never shuffles and scales with
the number of partitions. Selecting a few outputs of a profile lets Catalyst
prune the rest, down to the columns read from the source.

``PROFILE_A`` and ``PROFILE_B`` are the presets of the two test cohorts: 64 and
66 statistics after ``Age_num``, ``Year`` and ``Month``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqscore.functions import scalars as S
from seqscore.functions import sequences as Q

# ---------------------------------------------------------------------------
# Spec entries
# ---------------------------------------------------------------------------


def _safe_name(text: str) -> str:
    return re.sub(r"[^0-9A-Za-z]+", "_", text)


class Stat:
    """One output statistic of a profile."""

    def cells(self) -> set[str]:
        """Numeric cells this statistic parses."""
        return set()

    def sequences(self) -> dict[str, "Seq"]:
        """Derived sequences (with moments) this statistic reads."""
        return {}

    def masked(self) -> dict[str, Column]:
        """Masked aggregates computed from positional arrays."""
        return {}

    def raw(self) -> set[str]:
        """Raw text cells this statistic reads."""
        return set()

    def expr(self) -> Column:
        raise NotImplementedError


@dataclass(frozen=True)
class Seq:
    """A numeric sequence that gets count, mean and moment columns."""

    name: str
    source: str  # "plain" or "masked"
    cell: str = ""
    cond: str = ""
    codes: tuple[float, ...] = ()
    needs_sorted: bool = False
    max_moment: int = 2

    def array(self) -> Column:
        if self.source == "plain":
            return F.array_compact(F.col(f"{self.cell}__p"))
        return Q.masked_values(_masked_arr(self.cond), _masked_arr(self.cell), list(self.codes))


def _masked_arr(cell: str) -> Column:
    return F.coalesce(F.col(f"{cell}__p"), F.array().cast("array<double>"))


_SORTED = {"median", "q25", "q75", "iqr"}
_MOMENT = {"skew": 3, "kurtosis": 4}


@dataclass(frozen=True)
class Plain(Stat):
    """A plain statistic of one cell's numbers (see ``Moments``)."""

    cell: str
    stat: str
    threshold: float = 2.0

    def cells(self):
        return {self.cell}

    def seq(self) -> Seq:
        return Seq(
            name=f"s_{self.cell}",
            source="plain",
            cell=self.cell,
            needs_sorted=self.stat in _SORTED,
            max_moment=_MOMENT.get(self.stat, 2),
        )

    def sequences(self):
        s = self.seq()
        return {s.name: s}

    def expr(self):
        m = Q.Moments(self.seq().name)
        if self.stat == "outlier_count":
            return m.outlier_count(self.threshold)
        if self.stat == "count":
            return m.n.cast("bigint")
        return getattr(m, {"min": "minimum", "max": "maximum"}.get(self.stat, self.stat))()


@dataclass(frozen=True)
class Rate(Stat):
    """Share of raw tokens equal to one of ``codes``."""

    cell: str
    codes: tuple[str, ...] = ("1",)

    def raw(self):
        return {self.cell}

    def expr(self):
        return Q.token_set_rate(F.col(self.cell), list(self.codes))


@dataclass(frozen=True)
class MaskedMean(Stat):
    """Masked mean of ``val`` at positions whose ``cond`` number is in ``codes``."""

    cond: str
    val: str
    codes: tuple[float, ...]

    @property
    def key(self) -> str:
        return f"mm_{self.cond}_{self.val}_{_safe_name('_'.join(str(c) for c in self.codes))}"

    def cells(self):
        return {self.cond, self.val}

    def masked(self):
        c, v = _masked_arr(self.cond), _masked_arr(self.val)
        return {self.key: Q.masked_mean(c, v, list(self.codes))}

    def expr(self):
        return F.col(f"__{self.key}")


@dataclass(frozen=True)
class MaskedStat(Stat):
    """Population std, min or max of the non-missing values at matching positions."""

    cond: str
    val: str
    codes: tuple[float, ...]
    stat: str  # "std", "min" or "max"

    @property
    def seq_name(self) -> str:
        return f"mv_{self.cond}_{self.val}_{_safe_name('_'.join(str(c) for c in self.codes))}"

    @property
    def hits_key(self) -> str:
        return f"mh_{self.cond}_{self.val}_{_safe_name('_'.join(str(c) for c in self.codes))}"

    def cells(self):
        return {self.cond, self.val}

    def sequences(self):
        s = Seq(name=self.seq_name, source="masked", cell=self.val, cond=self.cond, codes=self.codes)
        return {s.name: s}

    def masked(self):
        return {self.hits_key: Q.masked_hits(_masked_arr(self.cond), list(self.codes))}

    def expr(self):
        m = Q.Moments(self.seq_name)
        if self.stat == "std":
            return F.when((F.col(f"__{self.hits_key}") >= 2) & (m.n >= 1), m.std())
        if self.stat == "min":
            return m.minimum()
        return m.maximum()


@dataclass(frozen=True)
class Diff(Stat):
    """Difference of two other statistics."""

    left: Stat
    right: Stat

    def cells(self):
        return self.left.cells() | self.right.cells()

    def sequences(self):
        return {**self.left.sequences(), **self.right.sequences()}

    def masked(self):
        return {**self.left.masked(), **self.right.masked()}

    def raw(self):
        return self.left.raw() | self.right.raw()

    def expr(self):
        return self.left.expr() - self.right.expr()


@dataclass
class Spec:
    """An ordered profile: output name to statistic, plus the cells it consumes."""

    outputs: list[tuple[str, Stat]]
    sequence_columns: list[str] = field(default_factory=list)
    decode_keys: bool = True


# ---------------------------------------------------------------------------
# The engine
# ---------------------------------------------------------------------------

_CACHES: dict = {}


def expression_cache(spark) -> dict:
    """Built column expressions of this session, keyed by their definition.

    Building an expression costs one JVM round trip per operator, and the
    cohort tables hold tens of thousands of them; an unresolved expression can
    be reused by any later plan of the same session, so each is built once.
    """
    key = spark.sparkContext.applicationId
    return _CACHES.setdefault(key, {})



def profile(df: DataFrame, spec: Spec, keep: list[str] | None = None) -> DataFrame:
    """Apply ``spec`` to ``df`` as a stack of narrow projections.

    The output holds ``keep`` (default: every input column that is not one of
    ``spec.sequence_columns``), then ``Age_num``, ``Year`` and ``Month`` when
    ``spec.decode_keys`` and the input has ``Age`` / ``TestDate``, then the
    spec's outputs in order.
    """
    seq_cols = set(spec.sequence_columns)
    if keep is None:
        keep = [c for c in df.columns if c not in seq_cols]
    stats = [s for _, s in spec.outputs]
    cells = sorted(set().union(*[s.cells() for s in stats]) if stats else set())
    raws = sorted(set().union(*[s.raw() for s in stats]) if stats else set())
    seqs: dict[str, Seq] = {}
    masked: dict[str, Column] = {}
    for s in stats:
        seqs.update(s.sequences())
        masked.update(s.masked())
    # A sequence used by several statistics needs the union of their moments.
    merged: dict[str, Seq] = {}
    for s in stats:
        for name, q in s.sequences().items():
            prev = merged.get(name)
            merged[name] = (
                q
                if prev is None
                else Seq(
                    name=q.name,
                    source=q.source,
                    cell=q.cell,
                    cond=q.cond,
                    codes=q.codes,
                    needs_sorted=prev.needs_sorted or q.needs_sorted,
                    max_moment=max(prev.max_moment, q.max_moment),
                )
            )
    seqs = merged

    decode: list[Column] = []
    decoded_names: list[str] = []
    if spec.decode_keys:
        if "Age" in df.columns:
            decode.append(S.decode_age("Age").alias("Age_num"))
            decoded_names.append("Age_num")
        if "TestDate" in df.columns:
            y, m = S.split_period("TestDate")
            decode += [y.alias("Year"), m.alias("Month")]
            decoded_names += ["Year", "Month"]

    carried = list(dict.fromkeys(keep + [r for r in raws if r not in keep]))
    memo = expression_cache(df.sparkSession)

    def cached(key, build):
        if key not in memo:
            memo[key] = build()
        return memo[key]

    # 1. parse each numeric cell once
    l1 = df.select(
        *[F.col(c) for c in carried],
        *decode,
        *[cached(("parse", c), lambda c=c: Q.positional_numbers(F.col(c)).alias(f"{c}__p")) for c in cells],
    )
    base = carried + decoded_names
    # 2. sequences and masked aggregates
    l2 = l1.select(
        *[F.col(c) for c in base],
        *[F.col(f"{c}__p") for c in cells],
        *[cached(("seq", q), lambda n=n, q=q: q.array().alias(f"{n}__a")) for n, q in seqs.items()],
        *[cached(("masked", k), lambda k=k, e=e: e.alias(f"__{k}")) for k, e in masked.items()],
    )
    mcols = [f"__{k}" for k in masked]
    # 3. count, mean, sorted copy

    def level3(n: str, q: Seq) -> list[Column]:
        a = F.col(f"{n}__a")
        cnt = F.when(a.isNull(), F.lit(0)).otherwise(F.size(a))
        out = [a.alias(f"{n}__a"), cnt.alias(f"{n}__n"), F.when(cnt > 0, F.try_divide(Q.array_sum(a), cnt)).alias(f"{n}__m")]
        if q.needs_sorted:
            out.append(F.array_sort(a).alias(f"{n}__o"))
        return out

    l3_extra = [c for n, q in seqs.items() for c in cached(("level3", q), lambda n=n, q=q: level3(n, q))]
    l3 = l2.select(*[F.col(c) for c in base + mcols], *l3_extra)
    # 4. central moment sums

    def level4(n: str, q: Seq) -> list[Column]:
        m = Q.Moments(n)
        out = [m.a.alias(f"{n}__a"), m.n.alias(f"{n}__n"), m.m.alias(f"{n}__m")]
        if q.needs_sorted:
            out.append(m.o.alias(f"{n}__o"))
        for p in range(2, q.max_moment + 1):
            out.append(Q.central_moment_sum(m.a, m.m, p).alias(f"{n}__c{p}"))
        return out

    l4_extra = [c for n, q in seqs.items() for c in cached(("level4", q), lambda n=n, q=q: level4(n, q))]
    l4 = l3.select(*[F.col(c) for c in base + mcols], *l4_extra)
    # 5. statistics in spec order
    return l4.select(
        *[F.col(c) for c in keep + decoded_names],
        *[cached(("stat", name, st), lambda name=name, st=st: S.finite(st.expr()).alias(name)) for name, st in spec.outputs],
    )


# ---------------------------------------------------------------------------
# Cohort presets
# ---------------------------------------------------------------------------

A_SEQUENCE_COLUMNS = [
    "A1_1", "A1_2", "A1_3", "A1_4",
    "A2_1", "A2_2", "A2_3", "A2_4",
    "A3_1", "A3_2", "A3_3", "A3_4", "A3_5", "A3_6", "A3_7",
    "A4_1", "A4_2", "A4_3", "A4_4", "A4_5",
    "A5_1", "A5_2", "A5_3",
]

B_SEQUENCE_COLUMNS = [
    "B1_1", "B1_2", "B1_3",
    "B2_1", "B2_2", "B2_3",
    "B3_1", "B3_2",
    "B4_1", "B4_2",
    "B5_1", "B5_2",
    "B6", "B7", "B8",
]


def _plain(cell: str, prefix: str, stats: list[str]) -> list[tuple[str, Stat]]:
    return [(f"{prefix}_{s}", Plain(cell, s)) for s in stats]


def _mm(cond: str, val: str, *codes: float) -> MaskedMean:
    return MaskedMean(cond, val, tuple(float(c) for c in codes))


def _a_outputs() -> list[tuple[str, Stat]]:
    out: list[tuple[str, Stat]] = []
    # A1: simple reaction, by side (A1_1) and by speed (A1_2)
    out += [("A1_resp_rate", Rate("A1_3"))]
    out += _plain("A1_4", "A1_rt", ["mean", "std"])
    left, right = _mm("A1_1", "A1_4", 1), _mm("A1_1", "A1_4", 2)
    slow, fast = _mm("A1_2", "A1_4", 1), _mm("A1_2", "A1_4", 3)
    out += [("A1_rt_left", left), ("A1_rt_right", right), ("A1_rt_side_diff", Diff(left, right))]
    out += [("A1_rt_slow", slow), ("A1_rt_fast", fast), ("A1_rt_speed_diff", Diff(slow, fast))]
    out += _plain(
        "A1_4",
        "A1_rt",
        ["trend", "range", "median", "iqr", "consistency", "outlier_count", "first_half", "second_half"],
    )
    out += [
        ("A1_rt_left_std", MaskedStat("A1_1", "A1_4", (1.0,), "std")),
        ("A1_rt_right_std", MaskedStat("A1_1", "A1_4", (2.0,), "std")),
    ]
    # A2: two condition codes
    out += [("A2_resp_rate", Rate("A2_3"))]
    out += _plain("A2_4", "A2_rt", ["mean", "std"])
    out += [
        ("A2_rt_cond1_diff", Diff(_mm("A2_1", "A2_4", 1), _mm("A2_1", "A2_4", 3))),
        ("A2_rt_cond2_diff", Diff(_mm("A2_2", "A2_4", 1), _mm("A2_2", "A2_4", 3))),
    ]
    out += _plain(
        "A2_4",
        "A2_rt",
        ["trend", "range", "median", "iqr", "consistency", "change_rate", "first_half", "second_half"],
    )
    # A3: cued attention; A3_5 outcome codes 1, 2 valid cue and 1, 3 correct
    out += [
        ("A3_valid_ratio", Rate("A3_5", ("1", "2"))),
        ("A3_invalid_ratio", Rate("A3_5", ("3", "4"))),
        ("A3_correct_ratio", Rate("A3_5", ("1", "3"))),
        ("A3_resp2_rate", Rate("A3_6")),
    ]
    out += _plain("A3_7", "A3_rt", ["mean", "std"])
    out += [
        ("A3_rt_size_diff", Diff(_mm("A3_1", "A3_7", 1), _mm("A3_1", "A3_7", 2))),
        ("A3_rt_side_diff", Diff(_mm("A3_3", "A3_7", 1), _mm("A3_3", "A3_7", 2))),
    ]
    out += _plain("A3_7", "A3_rt", ["trend", "range", "median", "consistency", "outlier_count"])
    # A4: Stroop; interference is incongruent (2) minus congruent (1)
    out += [("A4_acc_rate", Rate("A4_3")), ("A4_resp2_rate", Rate("A4_4"))]
    out += _plain("A4_5", "A4_rt", ["mean", "std"])
    out += [
        ("A4_stroop_diff", Diff(_mm("A4_1", "A4_5", 2), _mm("A4_1", "A4_5", 1))),
        ("A4_rt_color_diff", Diff(_mm("A4_2", "A4_5", 1), _mm("A4_2", "A4_5", 2))),
    ]
    out += _plain(
        "A4_5",
        "A4_rt",
        ["trend", "range", "median", "consistency", "change_rate", "first_half", "second_half"],
    )
    # A5: change detection; flags of A5_2 read as numbers for the last four
    out += [
        ("A5_acc_rate", Rate("A5_2")),
        ("A5_resp2_rate", Rate("A5_3")),
        ("A5_acc_nonchange", _mm("A5_1", "A5_2", 1)),
        ("A5_acc_change", _mm("A5_1", "A5_2", 2, 3, 4)),
        ("A5_acc_consistency", Plain("A5_2", "consistency")),
        ("A5_acc_trend", Plain("A5_2", "trend")),
    ]
    return out


def _b_outputs() -> list[tuple[str, Stat]]:
    out: list[tuple[str, Stat]] = []
    full = ["trend", "range", "median", "consistency", "change_rate", "first_half", "second_half"]
    for k, extra in (("B1", ["outlier_count"]), ("B2", [])):
        out += [(f"{k}_acc_task1", Rate(f"{k}_1"))]
        out += _plain(f"{k}_2", f"{k}_rt", ["mean", "std"])
        out += [(f"{k}_acc_task2", Rate(f"{k}_3"))]
        out += _plain(f"{k}_2", f"{k}_rt", full + extra)
        out += [
            (f"{k}_acc_task1_consistency", Plain(f"{k}_1", "consistency")),
            (f"{k}_acc_task2_consistency", Plain(f"{k}_3", "consistency")),
        ]
    for k, rt_stats in (
        ("B3", ["trend", "range", "median", "consistency", "outlier_count"]),
        ("B4", ["trend", "range", "median", "consistency", "change_rate"]),
        ("B5", ["trend", "range", "median", "consistency", "change_rate"]),
    ):
        out += [(f"{k}_acc_rate", Rate(f"{k}_1"))]
        out += _plain(f"{k}_2", f"{k}_rt", ["mean", "std"] + rt_stats)
        out += [
            (f"{k}_acc_consistency", Plain(f"{k}_1", "consistency")),
            (f"{k}_acc_trend", Plain(f"{k}_1", "trend")),
        ]
    out += [(f"{k}_acc_rate", Rate(k)) for k in ("B6", "B7", "B8")]
    out += [(f"{k}_acc_consistency", Plain(k, "consistency")) for k in ("B6", "B7", "B8")]
    out += [(f"{k}_acc_trend", Plain(k, "trend")) for k in ("B6", "B7", "B8")]
    return out


PROFILE_A = Spec(outputs=_a_outputs(), sequence_columns=A_SEQUENCE_COLUMNS)
PROFILE_B = Spec(outputs=_b_outputs(), sequence_columns=B_SEQUENCE_COLUMNS)


def profile_a(df: DataFrame) -> DataFrame:
    """Cohort A profile: keys, ``Age_num``, ``Year``, ``Month`` and 64 statistics."""
    return profile(df, PROFILE_A)


def profile_b(df: DataFrame) -> DataFrame:
    """Cohort B profile: keys, ``Age_num``, ``Year``, ``Month`` and 66 statistics."""
    return profile(df, PROFILE_B)


def sequence_stats(df: DataFrame, cell: str, stats: dict[str, str], keep: list[str]) -> DataFrame:
    """Plain statistics of one packed column, named by ``stats`` (output to statistic)."""
    spec = Spec(outputs=[(name, Plain(cell, st)) for name, st in stats.items()], decode_keys=False)
    return profile(df, spec, keep=keep)
