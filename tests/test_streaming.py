"""Streaming reports: same rows as the batch code, and a restart neither loses nor repeats rows."""

from __future__ import annotations

from seqscore.sources.tables import DETAIL_SCHEMAS
from seqscore.streaming import jobs


def _row(i: int) -> dict:
    cols = {f.name: None for f in DETAIL_SCHEMAS["A"].fields}
    cols.update({"Test_id": f"T{i:04d}", "A1_3": "1,0,1", "A1_4": f"{400 + i},{500 + i},x"})
    return cols


def _write_part(spark, folder: str, ids: range) -> None:
    spark.createDataFrame([_row(i) for i in ids], DETAIL_SCHEMAS["A"]).coalesce(1).write.mode("append").parquet(folder)


def test_stream_resumes_without_loss_or_repeats(spark, tmp_path):
    src, sink, ck = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ck")
    _write_part(spark, src, range(0, 10))
    _write_part(spark, src, range(10, 20))
    stream = jobs.read_stream(spark, src, DETAIL_SCHEMAS["A"], max_files_per_trigger=1)
    jobs.run_to_files(jobs.a1_block_stats(stream), sink, ck)
    assert jobs.read_sink(spark, sink, jobs.A1_STATS_SCHEMA).count() == 20
    # More files arrive while the query is stopped; the restart picks up only those.
    _write_part(spark, src, range(20, 35))
    stream = jobs.read_stream(spark, src, DETAIL_SCHEMAS["A"], max_files_per_trigger=1)
    jobs.run_to_files(jobs.a1_block_stats(stream), sink, ck)
    out = jobs.read_sink(spark, sink, jobs.A1_STATS_SCHEMA)
    ids = [r["Test_id"] for r in out.collect()]
    assert sorted(ids) == [f"T{i:04d}" for i in range(35)]
    batch = jobs.a1_block_stats(spark.read.parquet(src))
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, out.collect()))
    r = out.filter("Test_id = 'T0000'").first()
    assert (r["A1_rt_mean"], r["A1_rt_std"], r["A1_resp_rate"]) == (450.0, 50.0, 2 / 3)


def test_single_file_table_reads_as_stream(spark, tmp_path):
    path = str(tmp_path / "exam_a.parquet")
    spark.createDataFrame([_row(i) for i in range(5)], DETAIL_SCHEMAS["A"]).coalesce(1).write.parquet(path)
    import glob
    import os

    part = glob.glob(os.path.join(path, "part-*.parquet"))[0]
    stream = jobs.read_stream(spark, part, DETAIL_SCHEMAS["A"])
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    jobs.run_to_files(jobs.a1_block_stats(stream), sink, ck)
    assert jobs.read_sink(spark, sink, jobs.A1_STATS_SCHEMA).count() == 5
