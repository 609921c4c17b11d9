"""Every query with a DuckDB statement returns the same rows in Spark."""

import pytest

from auditlens.operators import normalize, quality
from auditlens.plans import batch, duckdb_sql
from auditlens.sources import tables
from sql_compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(duckdb_sql.QUERIES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(batch, name)(spark, tables_dir)
    assert_same_rows(df, tables_dir, duckdb_sql.QUERIES[name])


def test_shared_ip_accounts_low_minimum(spark, sf001):
    df = batch.shared_ip_accounts(spark, sf001, min_accounts=1)
    sql = duckdb_sql.SHARED_IP_ACCOUNTS.replace(">= 5", ">= 1")
    assert assert_same_rows(df, sf001, sql) > 0


@pytest.mark.parametrize("block", [1, 997, 4096])
def test_late_event_report_across_offset_blocks(spark, sf001, block):
    messages = tables.log_messages(spark, sf001).select("msg_offset", "arrival_time", "value")
    unified = normalize.unify_log_fields(messages, with_optional=False)
    df = quality.late_event_report(unified, block=block)
    assert assert_same_rows(df, sf001, duckdb_sql.LATE_EVENT_REPORT) > 0
