"""Builders of small made-up log messages for tests.

Every account, host and command below is invented for the tests.
"""

import json
from datetime import datetime, timezone

import pandas as pd


def epoch_ms(text: str) -> int:
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp() * 1000)


def login(user, when, result="fail", action="login", iface="portal", log_id=None, **extra):
    ts = str(epoch_ms(when)) if isinstance(when, str) else str(when)
    body = {"infotype": "loadlog", "interfaceNo": iface,
            "base": {"userId": user, "timestamp": ts, "originalLogId": log_id or f"id-{user}-{ts}",
                     "ip": extra.pop("ip", "192.0.2.1")},
            "operation": {"type": "session", "abnormal": extra.pop("abnormal", ""),
                          "act": {"do": action, "result": result}}}
    body.update(extra)
    return json.dumps(body)


def access(user, when, action="select", kind="sensitivelog", affect=1, iface="warehouse", log_id=None, **extra):
    ts = str(epoch_ms(when)) if isinstance(when, str) else str(when)
    body = {"infotype": kind, "interfaceNo": iface,
            "base": {"userId": user, "timestamp": ts, "originalLogId": log_id or f"id-{user}-{ts}",
                     "originalCMD": extra.pop("command", "select 1")},
            "operation": {"type": "sql", "abnormal": extra.pop("abnormal", ""),
                          "act": {"do": action, "affect": affect}}}
    body.update(extra)
    return json.dumps(body)


def auth(user, when, action="add", target="t1", before="", after="", kind="authlog", iface="iam", log_id=None,
         abnormal=""):
    ts = str(epoch_ms(when)) if isinstance(when, str) else str(when)
    body = {"infotype": kind, "interfaceNo": iface,
            "base": {"userId": user, "timestamp": ts, "originalLogId": log_id or f"id-{user}-{ts}"},
            "operation": {"type": "grant", "abnormal": abnormal,
                          "act": {"do": action, "targetUserId": target, "original": before, "now": after}}}
    return json.dumps(body)


def write_tables(spark, folder, values, directory=None, watch=None, archive=None):
    """Write a tables folder holding the given message texts (in arrival order)."""
    base = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [{"msg_offset": i, "topic_partition": 0, "msg_key": "k", "value": v,
             "arrival_time": base + pd.Timedelta(seconds=i)} for i, v in enumerate(values)]
    pdf = pd.DataFrame(rows)
    spark.createDataFrame(pdf, "msg_offset long, topic_partition int, msg_key string, value string, "
                               "arrival_time timestamp").write.mode("overwrite").parquet(f"{folder}/log_messages.parquet")
    directory = directory or [("nobody", "A")]
    spark.createDataFrame([(u, s, None, base) for u, s in directory],
                          "username string, hr_status string, dept_code string, updated_at timestamp") \
        .write.mode("overwrite").parquet(f"{folder}/user_directory.parquet")
    watch = watch or [(1, "nobody", 1)]
    spark.createDataFrame([(i, u, t, base) for i, u, t in watch],
                          "user_id long, username string, user_type int, added_at timestamp") \
        .write.mode("overwrite").parquet(f"{folder}/watch_list.parquet")
    archive = archive or []
    spark.createDataFrame(archive, "row_key string, value string, log_date date") \
        .write.mode("overwrite").parquet(f"{folder}/log_archive.parquet")
    return folder
