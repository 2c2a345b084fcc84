"""DuckDB expression text for the reference SQL of the reports.

Each report that has a fixed result also carries a DuckDB query that states
that result independently of the Spark code; the tests run both over the same
tables and compare. These helpers spell the shared definitions once, as SQL
text: how a packed cell becomes numbers, what a raw-token rate is, and the
per-sequence statistics. They build strings only.
"""

from __future__ import annotations

# A finite decimal literal after trimming outer spaces: optional sign, digits
# with an optional fraction (or a bare fraction), optional exponent.
DECIMAL = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"


def positional(cell: str) -> str:
    """One DOUBLE per comma-split token (NULL for a non-number); [] for '', NULL for NULL."""
    token = f"TRY_CAST(trim(t) AS DOUBLE)"
    return (
        f"(CASE WHEN {cell} = '' THEN []::DOUBLE[] ELSE list_transform(string_split({cell}, ','), "
        f"lambda t: CASE WHEN regexp_full_match(trim(t), '{DECIMAL}') AND isfinite({token}) THEN {token} END) END)"
    )


def numbers(cell: str) -> str:
    """The numbers of a cell in order, non-numbers dropped."""
    return f"list_filter({positional(cell)}, lambda x: x IS NOT NULL)"


def masked_input(cell: str) -> str:
    """Positional numbers with a NULL cell read as an empty sequence."""
    return f"coalesce({positional(cell)}, []::DOUBLE[])"


def rate(cell: str, codes: tuple[str, ...] = ("1",)) -> str:
    """Share of raw comma-split tokens equal to one of ``codes``; NULL for a NULL or empty cell."""
    inside = ", ".join(f"'{c}'" for c in codes)
    return (
        f"(CASE WHEN {cell} IS NULL OR {cell} = '' THEN NULL ELSE "
        f"len(list_filter(string_split({cell}, ','), lambda t: t IN ({inside}))) / len(string_split({cell}, ',')) END)"
    )


def age(col: str = "Age") -> str:
    """Numeric age of a band: the text before the last character as an integer, +5 unless it ends in 'a'."""
    body = f"trim(left({col}, length({col}) - 1))"
    return (
        f"(CASE WHEN length({col}) >= 2 AND regexp_full_match({body}, '[+-]?[0-9]+') "
        f"THEN CAST(TRY_CAST({body} AS INTEGER) + CASE WHEN right({col}, 1) = 'a' THEN 0 ELSE 5 END AS DOUBLE) END)"
    )


def safe_div(a: str, b: str) -> str:
    """``a / (b + 1e-6)``; NULL when an operand is NULL or the result is not finite."""
    return f"(CASE WHEN isfinite(({a}) / (({b}) + 0.000001)) THEN ({a}) / (({b}) + 0.000001) END)"


def finite(x: str) -> str:
    return f"(CASE WHEN isfinite({x}) THEN {x} END)"


# ---------------------------------------------------------------------------
# Statistics of a numbers list ``a`` whose count is ``n`` (both column names)
# ---------------------------------------------------------------------------


def s_mean(a: str) -> str:
    return f"list_avg({a})"


def s_std(a: str) -> str:
    return f"list_stddev_pop({a})"


def s_quantile(a: str, p: float) -> str:
    return f"list_aggregate({a}, 'quantile_cont', {p})"


def s_iqr(a: str, n: str) -> str:
    return f"(CASE WHEN {n} >= 2 THEN {s_quantile(a, 0.75)} - {s_quantile(a, 0.25)} END)"


def s_range(a: str) -> str:
    return f"(list_max({a}) - list_min({a}))"


def s_trend(a: str, n: str) -> str:
    sxy = f"list_sum(list_transform({a}, lambda x, i: (i - 1 - ({n} - 1) / 2.0) * x))"
    return f"(CASE WHEN {n} >= 2 THEN {sxy} / ({n} * ({n} * {n} - 1) / 12.0) END)"


def s_change_rate(a: str, n: str) -> str:
    return f"(CASE WHEN {n} >= 2 AND {a}[1] <> 0 THEN ({a}[{n}] - {a}[1]) / {a}[1] END)"


def s_first_half(a: str, n: str) -> str:
    return f"(CASE WHEN {n} >= 2 THEN list_avg({a}[1:{n} // 2]) END)"


def s_second_half(a: str, n: str) -> str:
    return f"(CASE WHEN {n} >= 2 THEN list_avg({a}[{n} // 2 + 1:{n}]) END)"


def s_consistency(a: str, n: str) -> str:
    m, sd = s_mean(a), s_std(a)
    return f"(CASE WHEN {n} >= 2 AND {m} <> 0 AND {sd} / {m} <> -1 THEN 1 / (1 + {sd} / {m}) END)"


def s_outliers(a: str, n: str) -> str:
    m, sd = s_mean(a), s_std(a)
    over = f"len(list_filter({a}, lambda x: abs((x - {m}) / {sd}) > 2))"
    return f"(CASE WHEN {n} = 0 THEN NULL WHEN {n} < 3 OR {sd} = 0 THEN 0 ELSE {over} END)::BIGINT"


def s_skew(a: str, n: str) -> str:
    m, sd = s_mean(a), s_std(a)
    m3 = f"list_avg(list_transform({a}, lambda x: (x - {m}) * (x - {m}) * (x - {m})))"
    return f"(CASE WHEN {n} >= 3 AND {sd} > 0 THEN {m3} / ({sd} * {sd} * {sd}) END)"


def s_kurtosis(a: str, n: str) -> str:
    m, sd = s_mean(a), s_std(a)
    m4 = f"list_avg(list_transform({a}, lambda x: (x - {m}) * (x - {m}) * (x - {m}) * (x - {m})))"
    return f"(CASE WHEN {n} >= 4 AND {sd} > 0 THEN {m4} / ({sd} * {sd} * {sd} * {sd}) - 3 END)"


# ---------------------------------------------------------------------------
# Condition-masked statistics over positional lists ``c`` (conditions) and ``v`` (values)
# ---------------------------------------------------------------------------


def _hits(c: str, v: str, codes: tuple[float, ...]) -> str:
    inside = ", ".join(repr(float(x)) for x in codes)
    return f"list_filter(list_zip({c}, {v}), lambda s: s[1] IN ({inside}))"


def m_mean(c: str, v: str, codes: tuple[float, ...]) -> str:
    h = _hits(c, v, codes)
    return f"(CASE WHEN len({h}) > 0 THEN list_sum(list_transform({h}, lambda s: coalesce(s[2], 0.0))) / len({h}) END)"


def m_values(c: str, v: str, codes: tuple[float, ...]) -> str:
    return f"list_filter(list_transform({_hits(c, v, codes)}, lambda s: s[2]), lambda x: x IS NOT NULL)"


def m_std(c: str, v: str, codes: tuple[float, ...]) -> str:
    vals = m_values(c, v, codes)
    return f"(CASE WHEN len({_hits(c, v, codes)}) >= 2 AND len({vals}) >= 1 THEN list_stddev_pop({vals}) END)"


def m_min(c: str, v: str, codes: tuple[float, ...]) -> str:
    return f"list_min({m_values(c, v, codes)})"


def m_max(c: str, v: str, codes: tuple[float, ...]) -> str:
    return f"list_max({m_values(c, v, codes)})"


def sample_std3(xs: list[str]) -> str:
    """Sample std of the non-NULL values among a few expressions; NULL under 2."""
    arr = f"list_filter([{', '.join(xs)}], lambda x: x IS NOT NULL)"
    return f"(CASE WHEN len({arr}) >= 2 THEN list_stddev_samp({arr}) END)"
