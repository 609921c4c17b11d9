"""Streaming jobs equal their batch counterparts, whatever the micro-batches and restarts."""

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from auditlens.operators import counters, lookups, normalize, quality
from auditlens.plans import batch, presets, streams
from auditlens.sources import tables
from auditlens.streaming import counters as stream_counters
from auditlens.streaming import source
from messages import access, login, write_tables
from sql_compare import as_multiset

PARTS = 5


@pytest.fixture(scope="module")
def split_topic(spark, tmp_path_factory):
    """The sf0.01 topic as PARTS files of consecutive offsets, one micro-batch each."""
    from conftest import data_root
    tables_dir = os.path.join(data_root(), "sf0.01")
    folder = str(tmp_path_factory.mktemp("topic"))
    messages = tables.log_messages(spark, tables_dir).toPandas().sort_values("msg_offset")
    size = -(-len(messages) // PARTS)
    for i in range(PARTS):
        part = messages.iloc[i * size:(i + 1) * size]
        spark.createDataFrame(part, tables.MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/all/part={i}")
    return tables_dir, folder


def _split(spark, tables_dir, topic, sizes):
    """The topic as one file per micro-batch."""
    messages, start = tables.log_messages(spark, tables_dir), 0
    for i, size in enumerate(sizes):
        messages.where(F.col("msg_offset").between(start, start + size - 1)).coalesce(1).write.parquet(f"{topic}/part={i}")
        start += size


def _rows(df, columns):
    return as_multiset(tuple(r) for r in df.select(*columns).collect())


def _stream(split_topic, tmp_path, job, **params):
    tables_dir, folder = split_topic
    return getattr(streams, job)(tables_dir=tables_dir, run_dir=str(tmp_path / job),
                                 messages_path=f"{folder}/all/part=*", max_files_per_trigger=1, **params)


def _batch_findings(spark, tables_dir, rules):
    found = presets.preset_findings(tables.log_messages(spark, tables_dir).select("msg_offset", "value"), rules,
                                    directory=tables.user_directory_scan(spark, tables_dir),
                                    watch=tables.watch_list_scan(spark, tables_dir))
    return found


def test_log_stream_source_lands_every_message_once(spark, split_topic, tmp_path):
    tables_dir, _ = split_topic
    got = _stream(split_topic, tmp_path, "log_stream_source", spark=spark)
    want = tables.log_messages(spark, tables_dir)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_predicate_rules_equal_batch_rules(spark, split_topic, tmp_path):
    tables_dir, _ = split_topic
    got = _stream(split_topic, tmp_path, "streaming_predicate_rules", spark=spark)
    want = _batch_findings(spark, tables_dir, streams.monitor.PREDICATE_RULES)
    cols = ["rule", "msg_offset", "is_violation", "incident_tag"]
    assert _rows(got, cols) == _rows(want, cols)


def test_a_micro_batch_from_one_file_is_dealt_over_many_tasks(spark, tmp_path):
    spark.range(8_000).selectExpr("id as msg_offset", "0 as topic_partition", "'k' as msg_key", "'text' as value", "timestamp_seconds(id) as arrival_time") \
        .coalesce(1).write.parquet(f"{tmp_path}/topic")
    sizes = []

    def count_parts(messages, batch_id):
        sizes.extend(r["count"] for r in source.even_parts(messages).groupBy(F.spark_partition_id()).count().collect())

    source.run_until_caught_up(source.message_stream(spark, f"{tmp_path}/topic").writeStream.foreachBatch(count_parts), f"{tmp_path}/checkpoint")
    assert sum(sizes) == 8_000 and max(sizes) <= 2_000


def test_a_monitor_reads_its_micro_batch_from_files_and_deletes_them(spark, tmp_path, monkeypatch):
    tables_dir = write_tables(spark, str(tmp_path / "tables"), [login("ann", "2026-05-20T23:00:00"), access("bob", "2026-05-20T10:00:00")])
    files, rule_rows = [], presets.rule_rows

    def note_files(rule, fam, *args):
        files.extend(fam.unified.inputFiles())
        assert set(fam.unified.columns) <= {"msg_offset", "arrival_time", *presets.RULE_INPUTS}
        return rule_rows(rule, fam, *args)

    monkeypatch.setattr(presets, "rule_rows", note_files)
    assert streams.authorization_monitor(spark, tables_dir, run_dir=str(tmp_path / "run")).count() == 0
    assert files and not any(os.path.exists(name.removeprefix("file://")) for name in files)


def test_all_steps_of_a_large_micro_batch_have_more_parts(spark, tmp_path, monkeypatch):
    tables_dir = write_tables(spark, str(tmp_path / "tables"), [login("ann", "2026-05-20T23:00:00"), access("bob", "2026-05-20T10:00:00")])
    parts, recount_rule = [], stream_counters.recount_rule

    def note_parts(state, *args):
        parts.append(int(state.spark.conf.get("spark.sql.shuffle.partitions")))
        return recount_rule(state, *args)

    monkeypatch.setattr(source, "PART_BYTES", 20)
    monkeypatch.setattr(stream_counters, "recount_rule", note_parts)
    text = sum(len(r["value"]) for r in tables.log_messages(spark, tables_dir).collect())
    assert streams.login_monitor(spark, tables_dir, run_dir=str(tmp_path / "run")).count() == 5
    assert set(parts) == {-(-text // 20)} and spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize("job,rules", [
    ("login_monitor", presets.LOGIN_RULES),
    ("access_monitor", presets.ACCESS_RULES),
    ("authorization_monitor", presets.AUTHORIZATION_RULES),
    ("watch_list_monitor", presets.WATCH_LIST_RULES),
])
def test_monitors_equal_batch_rules(spark, split_topic, tmp_path, job, rules):
    tables_dir, _ = split_topic
    got = _stream(split_topic, tmp_path, job, spark=spark)
    want = _batch_findings(spark, tables_dir, rules)
    cols = ["rule", "msg_offset", "is_violation", "running_count", "incident_tag"]
    assert _rows(got, cols) == _rows(want, cols)


def test_login_monitor_recounts_when_rows_arrive_days_late(spark, tmp_path):
    """Login failures delivered 6 and 60 days late, after a restart, change the counts and tags of later rows."""
    burst = [login("ann", f"2026-05-20T10:{m:02d}:00") for m in range(12)]
    batches = [
        [login("ann", "2026-04-01T09:00:00"), login("bob", "2026-05-20T09:00:00", "success"), *burst[:5]],
        [*burst[6:], login("ann", "2026-05-26T08:00:00"), login("bob", "2026-05-26T08:00:00")],
        [burst[5], login("ann", "2026-03-27T09:00:00"), burst[7], login("bob", "2026-03-27T08:00:00")],
    ]
    tables_dir, topic, run_dir = str(tmp_path / "tables"), str(tmp_path / "topic"), str(tmp_path / "run")
    write_tables(spark, tables_dir, [m for b in batches for m in b])
    _split(spark, tables_dir, topic, [len(b) for b in batches])
    want = _batch_findings(spark, tables_dir, presets.LOGIN_RULES)
    cols = ["rule", "msg_offset", "is_violation", "running_count", "incident_tag"]
    for parts in ("[0-1]", "[0-2]"):
        got = streams.login_monitor(spark, tables_dir, run_dir=run_dir, messages_path=f"{topic}/part={parts}",
                                    max_files_per_trigger=1)
    assert _rows(got, cols) == _rows(want, cols)


def test_departed_user_login_stream_equals_batch(spark, split_topic, tmp_path):
    tables_dir, _ = split_topic
    got = _stream(split_topic, tmp_path, "streaming_departed_user_login", spark=spark)
    want = batch.departed_user_login(spark, tables_dir)
    cols = ["msg_offset", "user_id", "hr_status", "is_violation", "incident_tag"]
    assert _rows(got, cols) == _rows(want, cols)


@pytest.mark.parametrize("lateness_ms", [60_000, 3_600_000])
def test_key_update_counts_leave_out_late_rows(spark, split_topic, tmp_path, lateness_ms):
    tables_dir, _ = split_topic
    got = _stream(split_topic, tmp_path, "streaming_key_update_counts", spark=spark, lateness_ms=lateness_ms)
    messages = tables.log_messages(spark, tables_dir).select("msg_offset", "arrival_time", "value")
    unified = normalize.unify_log_fields(messages, with_optional=False)
    late = quality.late_event_report(unified, lateness_ms).select("msg_offset")
    on_time = unified.join(late, "msg_offset", "left_anti").where(F.col("is_access"))
    want = lookups.key_object_update_counts(on_time, tables.watch_list_scan(spark, tables_dir))
    cols = ["raw_user_id", "local_second", "action", "count"]
    assert _rows(got, cols) == _rows(want, cols)


def test_key_update_counts_store_each_closed_group_once(spark, tmp_path):
    """Updates of one second in two batches, a quiet account, and a restart; only seconds an hour back are closed."""
    def update(user, when, n):
        return access(user, f"2026-05-20T{when}", action="update", abnormal="yes", log_id=f"{user}-{when}-{n}")

    batches = [[update("7", "10:00:00", 1), update("7", "10:00:00", 2), update("8", "10:00:01", 1)], [update("7", "10:00:00", 3), update("7", "10:30:00", 1)],
               [login("ann", "2026-05-20T11:15:00")], [update("7", "10:00:00", 4), update("7", "11:20:00", 1), login("ann", "2026-05-20T11:20:00")]]
    tables_dir, topic, run_dir = str(tmp_path / "tables"), str(tmp_path / "topic"), str(tmp_path / "run")
    write_tables(spark, tables_dir, [m for b in batches for m in b], watch=[(7, "seven", 3), (8, "eight", 3), (7, "again", 3)])
    _split(spark, tables_dir, topic, [len(b) for b in batches])
    for parts in ("[0-1]", "*", "*"):
        got = streams.streaming_key_update_counts(spark, tables_dir, run_dir=run_dir, messages_path=f"{topic}/part={parts}", max_files_per_trigger=1)
    want = {("7", "2026-05-20 10:00:00", 3), ("8", "2026-05-20 10:00:01", 1), ("7", "2026-05-20 10:30:00", 1), ("7", "2026-05-20 11:20:00", 1)}
    rows = got.collect()
    assert len(rows) == 4 and {(r["raw_user_id"], r["local_second"], r["count"]) for r in rows} == want
    stored = spark.read.parquet(f"{run_dir}/closed").where("raw_user_id is not null").collect()
    assert sorted((r["raw_user_id"], r["count"]) for r in stored) == [("7", 3), ("8", 1)]


def test_findings_sink_survives_restart_and_replay(spark, split_topic, tmp_path):
    tables_dir, folder = split_topic
    run_dir = str(tmp_path / "sink")
    first = streams.findings_sink(spark, tables_dir, run_dir=run_dir, messages_path=f"{folder}/all/part=[0-2]",
                                  max_files_per_trigger=1)
    assert first.select("batch_id").distinct().count() == 3
    # Replaying batch 1 by hand replaces its rows instead of adding them.
    sink = streams.monitor.findings_table(spark, f"{run_dir}/findings", "off_hours_login")
    again = sink.batch(1).collect()
    sink.write(spark.createDataFrame(again, sink.schema), 1)
    # The restarted query picks up only the new files.
    final = streams.findings_sink(spark, tables_dir, run_dir=run_dir, messages_path=f"{folder}/all/part=*",
                                  max_files_per_trigger=1)
    want = batch.off_hours_login(spark, tables_dir)
    cols = ["msg_offset", "is_violation", "incident_tag"]
    assert _rows(final, cols) == _rows(want, cols)
    assert final.select("batch_id").distinct().count() == PARTS


def test_emit_once_reports_each_text_once_across_batches_and_a_restart(spark, split_topic, tmp_path):
    tables_dir, folder = split_topic
    want, cols = batch.emit_once(spark, tables_dir), ["msg_offset", "value", "arrival_time"]
    for lateness_ms in (60_000, 366 * 86_400_000):
        run_dir = str(tmp_path / str(lateness_ms))
        for parts in ("[0-2]", "*"):
            got = streams.emit_once(spark, tables_dir, run_dir=run_dir, messages_path=f"{folder}/all/part={parts}", max_files_per_trigger=1,
                                    lateness_ms=lateness_ms)
        assert _rows(got, cols) == _rows(want, cols)


def test_landing_files_each_log_once_and_sets_the_rest_aside(spark, split_topic, tmp_path):
    tables_dir, folder = split_topic
    for parts in ("[0-2]", "*"):
        got = streams.log_landing(spark, tables_dir, run_dir=str(tmp_path / "landing"), messages_path=f"{folder}/all/part={parts}", max_files_per_trigger=1)
    unified = normalize.unify_log_fields(tables.log_messages(spark, tables_dir).select("msg_offset", "value")).toPandas()
    want, first = set(), {}
    for r in unified.sort_values("msg_offset").itertuples():
        if not r.json_ok:
            want.add((r.msg_offset, r.raw_log, None, "malformed"))
        elif not (r.is_login or r.is_auth or r.is_access):
            want.add((r.msg_offset, r.raw_log, None, "no_family"))
        elif r.event_ms != r.event_ms:
            want.add((r.msg_offset, r.raw_log, None, "bad_time"))
        elif first.setdefault(r.raw_log, r.msg_offset) == r.msg_offset:
            want.add((r.msg_offset, r.raw_log, dt.datetime.fromtimestamp(r.event_ms / 1000, dt.timezone.utc).date(), ""))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want and len({r[3] for r in rows}) == 4
    assert glob.glob(f"{tmp_path}/landing/landed/*/*/log_date=2026-04-*")


def test_a_running_monitor_goes_on_after_a_stop(spark, split_topic, tmp_path):
    tables_dir, folder = split_topic
    run_dir, topic, seen = str(tmp_path / "run"), tmp_path / "topic", []
    topic.mkdir()
    for parts in ([0, 1, 2], [3, 4]):
        query = streams.start_audit_monitor(spark, tables_dir, run_dir, "authorization", f"{topic}/part=*", max_files_per_trigger=1, interval="1 second") \
            if seen else None
        for part in parts:
            shutil.copytree(f"{folder}/all/part={part}", topic / f"part={part}")
            query = query or streams.start_audit_monitor(spark, tables_dir, run_dir, "authorization", f"{topic}/part=*", max_files_per_trigger=1, interval="1 second")
            query.processAllAvailable()
        seen.append(streams.monitor.findings_table(spark, f"{run_dir}/findings", "off_hours_authorization").batches())
        query.stop()
    assert seen == [3, 5]
    got = streams.monitor.read_findings(spark, f"{run_dir}/findings", presets.AUTHORIZATION_RULES)
    cols = ["rule", "msg_offset", "is_violation", "incident_tag"]
    assert _rows(got, cols) == _rows(_batch_findings(spark, tables_dir, presets.AUTHORIZATION_RULES), cols)


def test_emit_once_forgets_a_text_after_the_lateness(spark, tmp_path):
    """Copies 50 minutes apart are one report, also across batches; a copy two hours later is another one."""
    minutes = [[(0, "a", 0), (1, "b", 5), (2, "a", 50)], [(3, "a", 100), (4, "c", 110), (5, None, 111)], [(6, "a", 220), (7, "b", 230)], [(8, "d", 900)], [(9, "e", 901)]]
    for i, rows in enumerate(minutes):
        spark.createDataFrame([(o, 0, "k", v, m * 60) for o, v, m in rows], "msg_offset long, topic_partition int, msg_key string, value string, arrival_time long") \
            .withColumn("arrival_time", F.timestamp_seconds("arrival_time")).coalesce(1).write.parquet(f"{tmp_path}/topic/part={i}")
    for parts in ("[0-1]", "*"):
        got = streams.emit_once(spark, "", run_dir=f"{tmp_path}/run", messages_path=f"{tmp_path}/topic/part={parts}", max_files_per_trigger=1, lateness_ms=3_600_000)
    stored = spark.read.parquet(f"{tmp_path}/run/messages")
    assert sorted(r["msg_offset"] for r in stored.collect()) == [0, 1, 4, 6, 7]
    assert sorted((r["msg_offset"], r["value"]) for r in got.collect()) == [(0, "a"), (1, "b"), (4, "c"), (8, "d"), (9, "e")]


def test_findings_upsert_keeps_one_row_per_event_key(spark, split_topic, tmp_path):
    tables_dir, folder = split_topic
    run_dir = str(tmp_path / "upsert")
    streams.findings_upsert(spark, tables_dir, run_dir=run_dir, messages_path=f"{folder}/all/part=[0-2]",
                            max_files_per_trigger=1)
    got = streams.findings_upsert(spark, tables_dir, run_dir=run_dir, messages_path=f"{folder}/all/part=*",
                                  max_files_per_trigger=1)
    logins = normalize.normalize_login_logs(tables.log_messages(spark, tables_dir), with_optional=False)
    from auditlens.operators import rules
    found = rules.off_hours_login(logins).select("interface_no", "log_id", "ts_text", "msg_offset",
                                                 "is_violation", "incident_tag").collect()
    # Later deliveries sit in later batches, so the largest offset of a key wins.
    want = {}
    for r in found:
        key = (r.interface_no, r.log_id, r.ts_text)
        if key not in want or r.msg_offset > want[key][0]:
            want[key] = (r.msg_offset, r.is_violation, r.incident_tag)
    rows = got.collect()
    assert len(rows) == len(want)
    assert {(r.interface_no, r.log_id, r.ts_text): (r.msg_offset, r.is_violation, r.incident_tag)
            for r in rows} == want


def test_user_counters_equal_batch_rules_over_on_time_rows(spark, split_topic, tmp_path):
    tables_dir, _ = split_topic
    got = _stream(split_topic, tmp_path, "streaming_user_counters", spark=spark, lateness_ms=3_600_000)
    messages = tables.log_messages(spark, tables_dir).select("msg_offset", "arrival_time", "value")
    unified = normalize.unify_log_fields(messages, with_optional=False)
    late = quality.late_event_report(unified, 3_600_000).select("msg_offset")
    on_time = unified.join(late, "msg_offset", "left_anti").drop("arrival_time")
    want = presets.preset_findings(on_time.select("msg_offset", F.col("raw_log").alias("value")),
                                   sorted(presets.COUNTER_RULES))
    cols = ["rule", "msg_offset", "running_count", "is_violation", "incident_tag"]
    assert _rows(got, cols) == _rows(want, cols)


def test_violation_counts_equal_batch_summary_by_hour(spark, split_topic, tmp_path, monkeypatch):
    tables_dir, _ = split_topic
    counted, running_counts = [], counters.running_counts
    monkeypatch.setattr(counters, "running_counts", lambda events, spec: counted.append(events.columns) or running_counts(events, spec))
    got = _stream(split_topic, tmp_path, "streaming_violation_counts", spark=spark)
    found = _batch_findings(spark, tables_dir, presets.all_preset_rules()).where(F.col("event_ms").isNotNull())
    want = found.groupBy("rule", F.date_trunc("hour", F.timestamp_millis("event_ms")).alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("is_violation").cast("bigint").alias("violations"),
        F.count_distinct(F.when(F.col("is_violation") == 1, F.col("user_id"))).alias("accounts"))
    cols = ["rule", "hour", "events", "violations", "accounts"]
    assert _rows(got, cols) == _rows(want, cols)
    assert counted and not any("raw_log" in columns for columns in counted)  # texts are sorted once, not by each rule


def test_parts_of_a_large_micro_batch_stay_small(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    messages = session.range(0, 3, 1, 3).selectExpr("id AS msg_offset", "repeat('x', 30000000) AS value")
    assert source.even_parts(messages).rdd.getNumPartitions() == 2
    assert source.even_parts(messages.where("msg_offset < 2")).rdd.getNumPartitions() == 1
    assert source.even_parts(messages.where("false")).rdd.getNumPartitions() == 1
