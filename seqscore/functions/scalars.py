"""Scalar column functions: key decoding, guarded arithmetic and row-wise pools."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The additive guard of every "safe" division: a / (b + EPS).
EPS = 1e-6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_age(age: Column | str) -> Column:
    """Numeric age from a band such as ``30a`` (30) or ``30b`` (35).

    The last character is dropped and the rest read as an integer, outer
    spaces allowed; ``a`` adds 0 and any other last character adds 5. NULL when
    the band is NULL or the rest is not an integer.
    """
    a = _col(age)
    body = F.trim(a.substr(F.lit(1), F.length(a) - 1))
    base = F.when(body.rlike(r"^[+-]?[0-9]+$"), body.try_cast("int"))
    bump = F.when(F.substring(a, -1, 1) == "a", F.lit(0)).otherwise(F.lit(5))
    return F.when(F.length(a) >= 2, (base + bump).cast("double"))


def split_period(yyyymm: Column | str) -> tuple[Column, Column]:
    """``(Year, Month)`` of a YYYYMM integer; the month is not range-checked."""
    v = _col(yyyymm).cast("long")
    return F.floor(v / 100).cast("int"), F.pmod(v, F.lit(100)).cast("int")


def safe_div(a: Column | str, b: Column | str, eps: float = EPS) -> Column:
    """``a / (b + eps)``, NULL when an operand is NULL or the sum is zero."""
    return F.try_divide(_col(a), _col(b) + F.lit(eps))


def finite(c: Column | str) -> Column:
    """The value, or NULL when it is NaN or infinite."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x)


def log_abs(c: Column | str) -> Column:
    """``ln(1 + |x|)``."""
    return F.log1p(F.abs(_col(c)))


def sqrt_nonneg(c: Column | str) -> Column:
    """``sqrt(x)``, NULL for a negative ``x``."""
    x = _col(c)
    return F.when(x >= 0, F.sqrt(x))


def square(c: Column | str) -> Column:
    x = _col(c)
    return x * x


def flag(cond: Column) -> Column:
    """1.0 when ``cond`` holds, else 0.0 (a NULL comparison gives 0.0)."""
    return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))


def seasonal(month: Column | str) -> tuple[Column, Column]:
    """Sine and cosine of ``2 pi month / 12``."""
    angle = F.lit(2 * math.pi) * _col(month).cast("double") / F.lit(12.0)
    return F.sin(angle), F.cos(angle)


# ---------------------------------------------------------------------------
# Row-wise pools: statistics across several columns of one row, NULLs skipped
# ---------------------------------------------------------------------------


def pool(cols: list[str]) -> Column:
    """The non-NULL values of ``cols`` as one array."""
    return F.array_compact(F.array(*[F.col(c).cast("double") for c in cols]))


def pool_mean(arr: Column) -> Column:
    n = F.size(arr)
    return F.when(n > 0, F.try_divide(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x), n))


def pool_sample_std(arr: Column, mean: Column) -> Column:
    """Sample std (divisor ``n - 1``) of a pool; NULL with under 2 values.

    ``mean`` should reference an already computed column.
    """
    n = F.size(arr)
    c2 = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.when(n >= 2, F.sqrt(F.try_divide(c2, n - 1)))


def sample_std_of(cols: list[Column]) -> Column:
    """Sample std of a handful of columns, NULLs skipped (NULL under 2 values).

    Meant for short fixed lists such as three block means, where inlining the
    mean is cheaper than another projection.
    """
    arr = F.array_compact(F.array(*cols))
    n = F.size(arr)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    # Two-pass form: sum of squared deviations from the mean.
    mean = F.try_divide(total, n)
    dev = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.when(n >= 2, F.sqrt(F.try_divide(dev, n - 1)))
