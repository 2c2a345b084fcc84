"""Column functions over packed trial sequences.

A packed cell holds one test block's trials as comma-separated text, such as
``"512,498,530"``. Every function here returns a native Spark ``Column`` built
from higher-order array functions, so the work stays inside the JVM and runs
row by row on each partition with no shuffle.

Three readings of a cell are used:

* ``tokens``: the raw comma-split text, empty tokens kept. Rates compare these
  tokens as text, so ``"1.0"`` or ``" 1"`` do not count as ``"1"``.
* ``positional_numbers``: one element per token; a token that, trimmed, reads
  as a finite decimal number is that number, anything else is a NULL element.
  Masked statistics use this reading because positions must line up.
* ``numbers``: the positional reading with NULL elements removed. Plain
  statistics use this reading.

The statistics themselves are written against an array that the caller has
already materialised in a previous projection (see :class:`Moments`). That
keeps each cell parsed once and each mean computed once, which matters because
Catalyst does not share subexpressions inside lambda functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal literal: optional sign, digits with an optional fraction
# (or a bare fraction), and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(cell: Column | str) -> Column:
    """Raw comma-split tokens; NULL for a NULL cell, ``[""]`` for an empty one."""
    return F.split(_col(cell), ",", -1)


def _token_number(tok: Column) -> Column:
    t = F.trim(tok)
    v = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & ~F.isnan(v) & (F.abs(v) != float("inf")), v)


# What keeps a cell from being cast as a whole: a character beyond plain decimals, or a number too long for a double.
UNCLEAN_PATTERN = r"[^0-9, .+\-]|[0-9]{300}"


def positional_numbers(cell: Column | str, empty_as_empty: bool = True) -> Column:
    """One double per token, NULL for a token that is not a finite decimal.

    A NULL cell gives a NULL array; an empty cell gives an empty array when
    ``empty_as_empty`` (the default), else a one-NULL array. The decimal
    pattern rejects literals that a plain cast would accept but that are not
    decimal numbers, such as ``1d``, ``NaN`` or ``Infinity``. A cell of digits,
    signs, points and spaces alone (nearly all of them) is cast as a whole array,
    without a per-token function; any other cell is read token by token.
    """
    c = _col(cell)
    parsed = F.when(c.rlike(UNCLEAN_PATTERN), F.transform(tokens(c), _token_number)).otherwise(tokens(c).try_cast("array<double>"))
    if empty_as_empty:
        return F.when(c == "", F.array().cast("array<double>")).otherwise(parsed)
    return parsed


def numbers(cell: Column | str) -> Column:
    """The finite numbers of a cell in order, other tokens dropped."""
    return F.array_compact(positional_numbers(cell))


def masked_input(cell: Column | str) -> Column:
    """Positional numbers with a NULL or empty cell read as an empty sequence."""
    c = _col(cell)
    return F.coalesce(positional_numbers(c), F.array().cast("array<double>"))


# ---------------------------------------------------------------------------
# Token rates (compare raw text)
# ---------------------------------------------------------------------------


def token_rate(cell: Column | str, target: str = "1") -> Column:
    """Share of raw tokens exactly equal to ``target``; NULL for a NULL or empty cell."""
    return token_set_rate(cell, [target])


def token_set_rate(cell: Column | str, codes: list[str]) -> Column:
    """Share of raw tokens found in ``codes``; NULL for a NULL or empty cell.

    Tokens are counted in the text itself: with every comma doubled, each token has commas of
    its own on both sides, and taking out all copies of one shortens the text by their length.
    """
    c = F.nullif(_col(cell), F.lit(""))
    if "" in codes:  # an empty token looks like two commas between others
        t = tokens(c)
        return F.try_divide(F.size(F.filter(t, lambda x: x.isin(*codes))), F.size(t))
    apart = F.concat(F.lit(","), F.replace(c, F.lit(","), F.lit(",,")), F.lit(","))
    length = F.octet_length(apart)
    count = lambda token: (length - F.octet_length(F.replace(apart, F.lit(token)))) / len(token.encode())
    first, *others = [count(f",{code},") for code in dict.fromkeys(codes)]
    return F.try_divide(sum(others, first), length - F.octet_length(c) - 1)


# ---------------------------------------------------------------------------
# Plain statistics over an already materialised numeric array
# ---------------------------------------------------------------------------


def array_sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)


def central_moment_sum(a: Column, mean: Column, power: int) -> Column:
    """Sum of ``(x - mean) ** power``; ``mean`` should be a column reference."""
    if power == 2:
        return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + F.pow(x - mean, power))


def quantile_sorted(sorted_a: Column, n: Column, p: float) -> Column:
    """Linear interpolation at 0-based position ``(n-1)p`` of a sorted array."""
    pos = (n - 1) * F.lit(p)
    lo = F.floor(pos).cast("int")
    hi = F.ceil(pos).cast("int")
    lo_v = F.get(sorted_a, lo)
    hi_v = F.get(sorted_a, hi)
    return F.when(n >= 1, lo_v + (pos - lo) * (hi_v - lo_v))


def slope_on_index(a: Column, n: Column) -> Column:
    """Least-squares slope of ``a`` against positions ``0..n-1``; NULL if ``n < 2``."""
    nd = n.cast("double")
    centre = (nd - 1.0) / 2.0
    sxy = F.aggregate(
        F.transform(a, lambda x, i: (i.cast("double") - centre) * x), F.lit(0.0), lambda acc, v: acc + v
    )
    sxx = nd * (nd * nd - 1.0) / 12.0
    return F.when(n >= 2, F.try_divide(sxy, sxx))


def mean_of_slice(a: Column, start: Column, length: Column) -> Column:
    """Mean of ``length`` elements from 1-based ``start``; NULL when empty."""
    s = F.slice(a, start, length)
    return F.when(length > 0, F.try_divide(array_sum(s), length))


class Moments:
    """Names of the per-sequence intermediates that statistics read.

    A sequence ``x`` is materialised as the array column ``{x}__a`` with its
    count ``{x}__n``, mean ``{x}__m`` and sorted copy ``{x}__o``; the second to
    fourth central sums are ``{x}__c2`` .. ``{x}__c4``. Build them with
    :func:`seqscore.operators.profiles.moment_layers`.
    """

    def __init__(self, name: str):
        self.name = name

    def __getattr__(self, part: str) -> Column:
        if part.startswith("_"):
            raise AttributeError(part)
        return F.col(f"{self.name}__{part}")

    # ---- statistics -----------------------------------------------------

    def mean(self) -> Column:
        return self.m

    def std(self) -> Column:
        return F.when(self.n >= 1, F.sqrt(F.try_divide(self.c2, self.n)))

    def count(self) -> Column:
        return self.n

    def minimum(self) -> Column:
        return F.array_min(self.a)

    def maximum(self) -> Column:
        return F.array_max(self.a)

    def range(self) -> Column:
        return F.array_max(self.a) - F.array_min(self.a)

    def median(self) -> Column:
        return quantile_sorted(self.o, self.n, 0.5)

    def q25(self) -> Column:
        return quantile_sorted(self.o, self.n, 0.25)

    def q75(self) -> Column:
        return quantile_sorted(self.o, self.n, 0.75)

    def iqr(self) -> Column:
        return F.when(self.n >= 2, quantile_sorted(self.o, self.n, 0.75) - quantile_sorted(self.o, self.n, 0.25))

    def trend(self) -> Column:
        return slope_on_index(self.a, self.n)

    def skew(self) -> Column:
        m2 = F.try_divide(self.c2, self.n)
        return F.when((self.n >= 3) & (m2 > 0), F.try_divide(F.try_divide(self.c3, self.n), F.pow(F.sqrt(m2), 3)))

    def kurtosis(self) -> Column:
        m2 = F.try_divide(self.c2, self.n)
        return F.when((self.n >= 4) & (m2 > 0), F.try_divide(F.try_divide(self.c4, self.n), m2 * m2) - 3.0)

    def change_rate(self) -> Column:
        first = F.get(self.a, 0)
        last = F.get(self.a, self.n - 1)
        return F.when(self.n >= 2, F.try_divide(last - first, first))

    def first_half(self) -> Column:
        half = F.floor(self.n / 2).cast("int")
        return F.when(self.n >= 2, mean_of_slice(self.a, F.lit(1), half))

    def second_half(self) -> Column:
        half = F.floor(self.n / 2).cast("int")
        return F.when(self.n >= 2, mean_of_slice(self.a, half + 1, self.n - half))

    def consistency(self) -> Column:
        cv = F.try_divide(self.std(), self.m)
        return F.when(self.n >= 2, F.try_divide(F.lit(1.0), 1.0 + cv))

    def outlier_count(self, threshold: float = 2.0) -> Column:
        sd = self.std()
        m = self.m
        over = F.size(F.filter(self.a, lambda x: F.abs(F.try_divide(x - m, sd)) > threshold))
        return (
            F.when(self.n.isNull() | (self.n == 0), F.lit(None).cast("bigint"))
            .when((self.n < 3) | (sd == 0), F.lit(0).cast("bigint"))
            .otherwise(over.cast("bigint"))
        )


# ---------------------------------------------------------------------------
# Condition-masked statistics over positional arrays
# ---------------------------------------------------------------------------


def _match(c: Column, codes: list[float]) -> Column:
    if len(codes) == 1:
        return c == F.lit(float(codes[0]))
    return c.isin(*[float(v) for v in codes])


def masked_hits(cond: Column, codes: list[float]) -> Column:
    """Number of positions whose condition number is one of ``codes``."""
    return F.size(F.filter(cond, lambda c: _match(c, codes)))


def masked_values(cond: Column, val: Column, codes: list[float]) -> Column:
    """The non-missing values at matching positions, in order.

    A position that only one of the cells has does not match.
    """
    return F.filter(val, lambda v, i: v.isNotNull() & _match(F.get(cond, i), codes))


def masked_sum(cond: Column, val: Column, codes: list[float]) -> Column:
    """Sum of the values at matching positions, a missing value counting 0."""
    return array_sum(masked_values(cond, val, codes))


def masked_mean(cond: Column, val: Column, codes: list[float]) -> Column:
    """Masked sum over matching positions; NULL with no hit."""
    return F.try_divide(masked_sum(cond, val, codes), masked_hits(cond, codes))


def masked_std(cond: Column, val: Column, codes: list[float]) -> Column:
    """Population std of the non-missing hit values; NULL under 2 hits or no value."""
    hits = masked_hits(cond, codes)
    vals = masked_values(cond, val, codes)
    n = F.size(vals)
    m = F.try_divide(array_sum(vals), n)
    c2 = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + (x - m) * (x - m))
    return F.when((hits >= 2) & (n >= 1), F.sqrt(F.try_divide(c2, n)))


def masked_min(cond: Column, val: Column, codes: list[float]) -> Column:
    return F.array_min(masked_values(cond, val, codes))


def masked_max(cond: Column, val: Column, codes: list[float]) -> Column:
    return F.array_max(masked_values(cond, val, codes))
