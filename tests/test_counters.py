import pytest
from pyspark.sql import functions as F

from auditlens.operators import counters, normalize
from auditlens.plans import batch, presets
from auditlens.sources import tables
from brute_force import counter_rows
from messages import access, login, write_tables

LOGIN_RULES = {
    "daily_login_failures": ("calendar", counters.DAILY_LOGIN_FAILURES, 0),
    "hourly_login_failures": ("trailing", counters.HOURLY_LOGIN_FAILURES, counters.HOURLY_WINDOW_MS),
    "burst_login_failures": ("trailing", counters.BURST_LOGIN_FAILURES, counters.BURST_WINDOW_MS),
    "consecutive_login_failures": ("run", counters.CONSECUTIVE_LOGIN_FAILURES, counters.CONSECUTIVE_WINDOW_MS),
}


def _login_input(spark, folder):
    logins = normalize.normalize_login_logs(tables.log_messages(spark, folder), with_optional=False)
    df = counters.login_counter_input(logins).select(
        "msg_offset", "user_id", "event_ms", "log_id", "raw_log",
        F.concat("ts_text", F.lit("_"), "interface_no").alias("stamp"), "hit")
    return [r.asDict() for r in df.collect()]


def _access_input(spark, folder, action):
    acc = normalize.normalize_access_logs(tables.log_messages(spark, folder), with_optional=False)
    df = counters.access_counter_input(acc, action).select(
        "msg_offset", "user_id", "event_ms", "log_id", "raw_log",
        F.concat("ts_text", F.lit("_"), "interface_no").alias("stamp"), "hit")
    return [r.asDict() for r in df.collect()]


def _compare(result_df, expected):
    got = {r.msg_offset: (r.running_count, r.is_violation, r.incident_tag) for r in result_df.collect()}
    assert len(got) == result_df.count()
    assert got == expected


@pytest.mark.parametrize("rule", sorted(LOGIN_RULES))
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_login_counters_match_brute_force(spark, request, rule, scale):
    folder = request.getfixturevalue(scale)
    mode, th, window = LOGIN_RULES[rule]
    for threshold in (th, 2):
        expected = counter_rows(_login_input(spark, folder), mode, threshold, window)
        _compare(getattr(batch, rule)(spark, folder, threshold=threshold), expected)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_access_counters_match_brute_force(spark, request, scale):
    folder = request.getfixturevalue(scale)
    selects = _access_input(spark, folder, "select")
    for threshold in (counters.DAILY_QUERY_COUNT, 3):
        expected = counter_rows(selects, "calendar", threshold, day_start_ms=counters.BUSINESS_DAY_START_MS)
        _compare(batch.daily_query_count(spark, folder, threshold=threshold), expected)
    inserts = _access_input(spark, folder, "insert")
    for threshold in (counters.INSERT_BURST, 2, 20):
        expected = counter_rows(inserts, "trailing", threshold, counters.INSERT_WINDOW_MS)
        _compare(batch.insert_burst(spark, folder, threshold=threshold), expected)


def test_hand_traced_tags(spark, tmp_tables):
    # One account, a failure a minute, then a success, then a failure.
    results = ["fail", "fail", "fail", "fail", "success", "fail"]
    values = [login("u1", f"2026-03-02T10:0{i}:00", r, iface="i") for i, r in enumerate(results)]
    write_tables(spark, tmp_tables, values)
    t = [str(1772445600000 + 60000 * i) for i in range(6)]
    hourly = {r.msg_offset: (r.running_count, r.is_violation, r.incident_tag)
              for r in batch.hourly_login_failures(spark, tmp_tables, threshold=2).collect()}
    assert [hourly[i] for i in range(6)] == [
        (1, 0, f"{t[0]}_i"), (2, 0, f"{t[0]}_i"), (3, 1, f"{t[1]}_i"), (4, 1, f"{t[2]}_i"), (0, 0, ""),
        (5, 1, f"{t[3]}_i")]
    run = {r.msg_offset: (r.running_count, r.is_violation, r.incident_tag)
           for r in batch.consecutive_login_failures(spark, tmp_tables, threshold=2).collect()}
    assert [run[i] for i in range(6)] == [
        (1, 0, f"{t[0]}_i"), (2, 0, f"{t[0]}_i"), (3, 1, f"{t[0]}_i"), (4, 1, f"{t[0]}_i"), (0, 0, ""),
        (1, 0, f"{t[4]}_i")]


def test_boundaries_ties_and_copies(spark, tmp_tables):
    values = [
        login("u1", "2026-03-02T23:59:59"), login("u1", "2026-03-03T00:00:00"),          # midnight: 1, 1
        login("u2", "2026-03-02T10:00:00"), login("u2", "2026-03-02T11:00:00"),          # 60 min apart
        login("u3", "2026-03-02T10:00:00", log_id="b"), login("u3", "2026-03-02T10:00:00", log_id="a"),
        login("u4", "2026-03-02T10:00:00"),
    ]
    values.append(values[-1])  # a redelivered copy counts once
    write_tables(spark, tmp_tables, values)
    daily = {r.msg_offset: r.running_count for r in batch.daily_login_failures(spark, tmp_tables).collect()}
    assert (daily[0], daily[1]) == (1, 1)
    hourly = {r.msg_offset: r.running_count for r in batch.hourly_login_failures(spark, tmp_tables).collect()}
    assert (hourly[2], hourly[3]) == (1, 1)
    assert (hourly[5], hourly[4]) == (1, 2)   # ties ordered by log id
    assert 7 not in hourly and hourly[6] == 1


def test_selects_across_business_day_start(spark, tmp_tables):
    values = [access("u1", "2026-03-02T17:59:59"), access("u1", "2026-03-02T18:00:00"),
              access("u1", "2026-03-02T18:00:01")]
    write_tables(spark, tmp_tables, values)
    got = {r.msg_offset: r.running_count for r in batch.daily_query_count(spark, tmp_tables).collect()}
    assert got == {0: 1, 1: 1, 2: 2}


def test_rules_that_run_together_sort_the_texts_once(spark, tmp_tables, monkeypatch):
    """Ties of time and log id, copies and rows without a time count as in the single rules, but no rule gets the texts."""
    values = [login("u1", "2026-03-02T10:00:00", iface=i, log_id=n) for n in "ba" for i in "zyx"] + [login("u1", 7 ** 30), login("u1", "2026-03-02T10:00:01")]
    write_tables(spark, tmp_tables, values + values[:3] + values[6:7])
    rules, cols = list(LOGIN_RULES), ["msg_offset", "running_count", "is_violation", "incident_tag"]
    want = {(rule, *r) for rule in rules for r in getattr(batch, rule)(spark, tmp_tables).select(*cols).collect()}
    seen, running_counts = [], counters.running_counts
    monkeypatch.setattr(counters, "running_counts", lambda events, spec: seen.append(events.columns) or running_counts(events, spec))
    found = presets.preset_findings(tables.log_messages(spark, tmp_tables).select("msg_offset", "value"), rules).select("rule", *cols).collect()
    assert len(found) == len(want) == 7 * len(rules) and {tuple(r) for r in found} == want
    assert len(seen) == len(rules) and not any("raw_log" in columns for columns in seen)
