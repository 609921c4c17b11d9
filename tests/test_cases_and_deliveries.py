"""Cases, threshold reports and delivery reports against direct loops over small made-up rows."""

import datetime as dt
import random
from collections import defaultdict

from auditlens.operators import cases
from auditlens.plans import batch
from messages import access, login, write_tables

MINUTE = 60_000


def test_cases_equal_a_loop_over_each_account(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["r1", "r2", "r3"]), f"text{i}", rng.choice(["ann", "Ann", "bob "]), rng.choice(["", "Ops", "dba", "é"]), rng.randrange(0, 3000) * MINUTE)
            for i in range(300)]
    rows += [("r1", "gap0", "eve", "", 0), ("r1", "gap1", "eve", "x", 30 * MINUTE), ("r2", "gap2", "eve", "", 60 * MINUTE + 1), ("r2", "gap1", "eve", "x", 30 * MINUTE)]
    rows += [rows[0], rows[0], ("r1", "none", "", "x", 5), ("r1", "no time", "ann", "x", None)]
    accounts = defaultdict(list)
    for row in set(rows):
        if row[2] and row[4] is not None:
            accounts[row[2]].append(row)
    want = []
    for user, found in accounts.items():
        found.sort(key=lambda r: r[4])
        groups = [[found[0]]]
        for row in found[1:]:
            if row[4] - groups[-1][-1][4] > 30 * MINUTE:
                groups.append([])
            groups[-1].append(row)
        want += [(user, g[0][4], g[-1][4], len(g), sorted({r[0] for r in g}), sorted({r[3] for r in g} - {""}, key=str.encode)) for g in groups]
    got = cases.incident_cases(spark.createDataFrame(rows, "rule string, text_digest string, user_id string, send_to string, event_ms long"))
    ms = "cast(unix_millis({0}) as bigint) as {0}"
    found = got.selectExpr("user_id", ms.format("start_time"), ms.format("end_time"), "violations", "rules", "recipients").collect()
    assert sorted(tuple(r) for r in found) == sorted(want)
    assert ("eve", 0, 30 * MINUTE, 3, ["r1", "r2"], ["x"]) in want


def test_case_report_counts_every_violation_once(spark, sf001):
    violations = batch.all_findings(spark, sf001).where("is_violation = 1 and user_id <> '' and event_ms is not null")
    texts = batch.tables.log_messages(spark, sf001).select("msg_offset", "value")
    assert batch.incident_cases(spark, sf001).agg({"violations": "sum"}).first()[0] == violations.join(texts, "msg_offset").select("rule", "value").distinct().count() > 0


def test_threshold_impact_equals_each_rule_at_its_threshold(spark, sf001):
    got = {(r["rule"], r["threshold"]): (r["violations"], r["accounts"], r["account_days"]) for r in batch.threshold_impact(spark, sf001).collect()}
    assert len(got) == 28
    for rule, threshold in [("hourly_login_failures", 4), ("consecutive_login_failures", 2), ("daily_query_count", 200), ("insert_burst", 40_000),
                            ("daily_login_failures", 20), ("burst_login_failures", 8), ("large_result_query", 200_000)]:
        rows = getattr(batch, rule)(spark, sf001, threshold=threshold).where("is_violation = 1").collect()
        days = {(r["user_id"], r["event_time"].date()) for r in rows if r["event_time"]}
        assert got[rule, threshold] == (len(rows), len({r["user_id"] for r in rows}), len(days)), rule


def test_silent_hours_last_until_the_next_message_of_the_producer(spark, tmp_path):
    heartbeat = '{"infotype": "heartbeat", "interfaceNo": "b", "base": {"timestamp": "%d"}}' % (1_779_000_000_000 // 3_600_000 * 3_600_000)
    start = dt.datetime.fromtimestamp(1_779_000_000 // 3600 * 3600, dt.timezone.utc).replace(tzinfo=None)
    at = [(start + dt.timedelta(minutes=m)).isoformat() for m in (59, 180, 300)]
    logs = [login("ann", at[0], iface="a"), login("ann", at[1], iface="a"), login("ann", at[1], iface="a"), access("bob", at[2], iface="c"), heartbeat, "[1]", None,
            '{"interfaceNo": "a"}']
    rows = batch.producer_hourly_volume(spark, write_tables(spark, str(tmp_path), logs)).collect()
    hours = {(r["interface_no"], round((r["hour"] - start).total_seconds() / 3600)): (r["messages"], r["quiet_hours"]) for r in rows}
    assert hours == {("a", 0): (1, 2), ("a", 3): (2, 2), ("b", 0): (1, 5), ("c", 5): (1, 0)}


def test_archive_gaps_and_the_table_of_missing_logs(spark, tmp_path):
    logs = [login("ann", f"2026-04-0{d}T0{h}:00:00", iface=i) for d in (1, 2) for h in range(4) for i in ("a", "b")]
    landed, archived = logs[:12] + logs[:3] + ["[1]", None], logs[6:] + logs[6:8] + ["{bad"]
    tables_dir = write_tables(spark, str(tmp_path / "tables"), landed, archive=[(str(i), v, dt.date(2026, 4, 1)) for i, v in enumerate(archived)])
    rows = batch.archive_gap_report(spark, tables_dir, table_dir=str(tmp_path / "missing")).collect()
    assert sum(r["landed"] for r in rows) == 12 and sum(r["archived"] for r in rows) == 10
    assert all(r["landed"] - r["missing"] == r["archived"] - r["extra"] for r in rows) and len(rows) == 4
    missing = spark.read.parquet(str(tmp_path / "missing")).collect()
    assert sorted((r["msg_offset"], r["value"]) for r in missing) == sorted(enumerate(logs[:6]))
