"""Every report with reference SQL agrees with it on the sf0.01 tables and on the odd-row copy."""

from __future__ import annotations

import pytest

from seqscore.plans import audit_reports, cohort_reports, feature_reports, screen_reports, sequence_reports
from tests.oracle import compare

MODULES = [sequence_reports, feature_reports, audit_reports, screen_reports, cohort_reports]
CASES = [
    (m, name[: -len("_SQL")].lower(), name)
    for m in MODULES
    for name in sorted(vars(m))
    if name.endswith("_SQL") and not name.startswith("_")
]


@pytest.mark.parametrize("module,query,constant", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, tables, module, query, constant):
    root = request.getfixturevalue(tables)
    df = getattr(module, query)(spark, root)
    bad = compare(df, root, getattr(module, constant))
    assert not bad, "\n".join(bad)
