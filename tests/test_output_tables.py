"""Tables that jobs write: replaced months, and streams' tables that stay quick to read."""

import datetime as dt

from pyspark.sql import types as T

from auditlens.plans import batch
from messages import access, auth, login, write_tables

DAYS = {"2026-03-30": 3, "2026-04-02": 2, "2026-04-30": 1}


def _archive(days):
    return [(f"{day}-{i}", make("ann", f"{day}T03:00:00", log_id=f"{day}-{i}"), dt.date.fromisoformat(day))
            for day, n in days.items() for i in range(n) for make in (access, auth, login)]


def test_a_rerun_replaces_its_month_and_no_other(spark, tmp_path):
    for job, per_log in ((batch.monthly_access_export, 1), (batch.monthly_authorization_export, 1), (batch.archive_rule_replay, None)):
        def run(days, as_of, folder=str(tmp_path / job.__name__)):
            tables_dir = write_tables(spark, str(tmp_path / "tables"), [login("ann", "2026-04-01T00:00:00")], archive=_archive(days), directory=[("ann", "T")])
            rows = job(spark, tables_dir, as_of=as_of, table_dir=folder)
            stored = {r["part"]: r["count"] for r in batch.PartTable(spark, folder).read(rows.schema).groupBy("part").count().collect()}
            return rows.count(), stored

        march, stored = run(DAYS, "2026-04-15")
        assert stored == {"2026-03": march} and march == 3 * (per_log or march / 3) > 0
        april, stored = run(DAYS, "2026-05-15")
        assert stored == {"2026-03": march, "2026-04": april} and april == march
        again, stored = run({"2026-04-02": 1}, "2026-05-15")
        assert stored == {"2026-03": march, "2026-04": again} and 0 < again < april
        assert run({"2026-03-30": 1}, "2026-05-15") == (0, {"2026-03": march})


def test_a_run_that_fails_leaves_the_month_as_it_was(spark, tmp_path):
    table, schema = batch.PartTable(spark, str(tmp_path)), T.StructType([T.StructField("n", T.LongType())])
    assert table.read(schema).count() == 0
    table.replace("2026-04", spark.createDataFrame([(1,)], schema))
    spark.createDataFrame([(2,)], schema).write.parquet(f"{tmp_path}/part=2026-04/run=9")
    (tmp_path / "part=2026-04" / "run=9" / "_SUCCESS").unlink()
    assert [tuple(r) for r in table.read(schema).collect()] == [(1, "2026-04")]
