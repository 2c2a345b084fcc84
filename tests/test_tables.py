"""Roster and score validation, joins and defaults."""

from __future__ import annotations

import pytest

from seqscore.operators import tables
from seqscore.operators.tables import ValidationError
from seqscore.sources import tables as sources


def _roster(spark, rows):
    return spark.createDataFrame(rows, "Test_id string, Test string, line_no long")


@pytest.mark.parametrize(
    "rows",
    [
        [(None, "A", 1)],
        [("x", "C", 1)],
        [("x", None, 1)],
        [("x", " A", 1)],
    ],
)
def test_roster_violations_fail(spark, rows):
    with pytest.raises(ValidationError):
        tables.require_valid_roster(_roster(spark, rows + [("ok", "A", 9)]))


def test_roster_without_cohort_column_fails(spark):
    df = spark.createDataFrame([("x",)], "Test_id string")
    with pytest.raises(ValidationError):
        tables.roster_violations(df)


def test_valid_roster_counts(spark):
    row = tables.roster_violations(_roster(spark, [("a", "A", 1), ("b", "B", 2)])).first()
    assert (row["rows"], row["null_ids"], row["bad_cohort"], row["valid"]) == (2, 0, 0, True)


def test_attach_details_keeps_unmatched_and_empty_details_give_nothing(spark):
    roster = _roster(spark, [("a", "A", 1), ("b", "A", 2), ("c", "B", 3)])
    details = spark.createDataFrame([("a", "k", "30a", 202301), ("z", "k", "30a", 202301)], "Test_id string, PrimaryKey string, Age string, TestDate int")
    got = {r["Test_id"]: r["matched"] for r in tables.attach_details(roster, details, "A", ["PrimaryKey", "Age", "TestDate"]).collect()}
    assert got == {"a": True, "b": False}
    empty = details.limit(0)
    assert tables.attach_details(roster, empty, "A", ["PrimaryKey", "Age", "TestDate"]).count() == 0


def test_csv_tables_are_read_with_their_declared_types(spark, tmp_path):
    roster = tmp_path / "roster.csv"
    roster.write_text("Test_id,Test,Label\n01,A,1\n02,B,\n")
    rows = sources.read_roster(spark, str(roster), training=True).orderBy("Test_id").collect()
    assert [tuple(r) for r in rows] == [("01", "A", 1), ("02", "B", None)]
    names = sources.DETAIL_SCHEMAS["B"].names
    values = ["01", "k", "30a", "202301"] + ['"512,,498"'] + [""] * (len(names) - 5)
    details = tmp_path / "details.csv"
    details.write_text(",".join(names) + "\n" + ",".join(values) + "\n")
    table = sources.read_details(spark, str(details), "B")
    row = table.first()
    assert table.schema == sources.DETAIL_SCHEMAS["B"]
    assert (row["Test_id"], row["TestDate"], row[names[4]], row[names[5]]) == ("01", 202301, "512,,498", None)


def test_an_absent_detail_table_is_empty_or_an_error(spark, tmp_path):
    absent = str(tmp_path / "none.parquet")
    table = sources.read_details(spark, absent, "A", required=False)
    assert table.count() == 0 and table.schema == sources.DETAIL_SCHEMAS["A"]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        sources.read_details(spark, absent, "A").count()


def test_importances_are_written_per_cohort_largest_first(spark, tmp_path):
    path = str(tmp_path / "importances")
    rows = [("A", "x", 0.2), ("A", "y", 0.8), ("B", "z", 1.0)]
    sources.write_importances(spark.createDataFrame(rows, "cohort string, feature string, importance double"), path)
    lines = [f.read_text().splitlines() for f in sorted(tmp_path.glob("importances/cohort=*/*.csv"))]
    assert lines == [["feature,importance", "y,0.8", "x,0.2"], ["feature,importance", "z,1.0"]]


def test_complete_scores_defaults_missing_ids(spark):
    roster = _roster(spark, [("a", "A", 1), ("b", "B", 2)])
    scores = spark.createDataFrame([("a", 0.25)], "Test_id string, Label double")
    got = {r["Test_id"]: (r["Label"], r["defaulted"]) for r in tables.complete_scores(roster, scores).collect()}
    assert got == {"a": (0.25, False), "b": (0.0, True)}


@pytest.mark.parametrize("bad", [[1.2], [float("nan")], [float("inf")], [-0.1]])
def test_score_checks_fail(spark, bad):
    df = spark.createDataFrame([(v,) for v in [0.5] + bad], "Label double")
    with pytest.raises(ValidationError):
        tables.require_valid_scores(df, 2)


def test_score_count_check(spark):
    df = spark.createDataFrame([(0.5,)], "Label double")
    with pytest.raises(ValidationError, match="expected 2"):
        tables.require_valid_scores(df, 2)


def test_repeated_detail_ids_are_named(spark):
    details = spark.createDataFrame([("a",), ("a",), ("b",)], "Test_id string")
    with pytest.raises(ValidationError, match="'a'"):
        tables.require_unique_ids(details, "A")


def test_align_features_fills_and_orders(spark):
    df = spark.createDataFrame([("a", 1.0, None, "x"), ("b", float("nan"), 2.0, "y")], "Test_id string, f1 double, f2 double, Age string")
    got = {r["Test_id"]: r["features"] for r in tables.align_features(df, ["f2", "missing", "f1"]).collect()}
    assert got == {"a": [0.0, 0.0, 1.0], "b": [2.0, 0.0, 0.0]}
    auto = {r["Test_id"]: r["features"] for r in tables.align_features(df, None).collect()}
    assert auto == {"a": [1.0, 0.0], "b": [0.0, 2.0]}


def test_csv_columns_are_found_by_name_in_every_file(spark, tmp_path):
    roster = tmp_path / "roster"
    roster.mkdir()
    (roster / "b.csv").write_text("Test,Test_id\nB, 05\nA,04\n")
    (roster / "a.csv").write_text("Test_id,extra,Test\n03,x,A\n01,y,B\n02,z,A\n")
    (roster / "c d.csv").write_text("Test,Test_id\n" + "".join(f"A,c{i}\n" for i in range(500)))
    read = sources.read_roster(spark, str(roster), fmt="csv")
    rows = [(r["line_no"], r["Test_id"], r["Test"]) for r in read.orderBy("line_no").collect()]
    assert rows[:5] == [(1, "03", "A"), (2, "01", "B"), (3, "02", "A"), (4, " 05", "B"), (5, "04", "A")]
    assert rows[5:] == [(6 + i, f"c{i}", "A") for i in range(500)]


def test_a_large_csv_roster_keeps_its_order_over_blocks(spark, tmp_path):
    path = tmp_path / "roster.csv"
    path.write_text("Test,Test_id\n" + "".join(f"A,{i * 7919 % 30000:06d}\n" for i in range(30000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        rows = sources.read_roster(spark, str(path)).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r["line_no"] for r in rows] == list(range(1, 30001))
    assert [r["Test_id"] for r in rows] == [f"{i * 7919 % 30000:06d}" for i in range(30000)]


def test_a_csv_roster_without_a_required_column_is_refused(spark, tmp_path):
    path = tmp_path / "roster.csv"
    path.write_text("id,Test\n1,A\n")
    with pytest.raises(ValidationError, match="Test_id"):
        sources.read_roster(spark, str(path))


def test_all_repeated_ids_are_named(spark):
    details = spark.createDataFrame([(f"T{i % 30:02d}",) for i in range(60)], "Test_id string")
    with pytest.raises(ValidationError, match="lists them all") as failure:
        tables.require_unique_ids(details, "A")
    path = str(failure.value).split("; ")[1].split(" lists")[0]
    assert {r["Test_id"] for r in spark.read.parquet(path).collect()} == {f"T{i:02d}" for i in range(30)}
