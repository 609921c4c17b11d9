"""Flatten raw audit-log JSON into typed tables.

One pipeline serves every log family and both batch and streaming input:

1. ``json_tuple`` the root object once, picking the first filled spelling of
   each root key and taking the ``base``, ``operation`` and ``optional``
   containers whole as JSON text;
2. ``json_tuple`` each chosen container once;
3. route the message to the login, authorization and access families;
4. for access messages, let an ``operation.optional`` object replace the root
   ``optional`` container before its fields are read;
5. split the account, derive event time, restore quotes and make numbers
   numeric, flagging what did not parse.

Everything is a built-in expression, so the whole chain stays inside one
whole-stage-codegen span per container and works unchanged on streams.
Malformed messages never fail a task: they come out with every field ''
and ``parse_error`` set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.accounts import split_account
from auditlens.functions.event_time import event_ms_from_text, event_time_from_ms
from auditlens.functions.json_fields import (
    ACT_KEYS,
    BASE_KEYS,
    OPERATION_KEYS,
    OPTIONAL_KEYS,
    ROOT_KEYS,
    first_filled,
    is_json_object_text,
    json_tuple_columns,
    spellings,
    tuple_alias,
)
from auditlens.functions.values import integer_or_null, restore_quotes, unparsable

# Family membership: by lower-cased log type, or by the exact action text.
LOGIN_TYPES = ["loadlog"]
LOGIN_ACTIONS = ["login", "logout", "authenticate"]
AUTH_TYPES = ["authlog", "hueauthlog"]
AUTH_ACTIONS = ["add", "del", "update"]
ACCESS_TYPES = ["sensitivelog", "apilog"]
ACCESS_ACTIONS = ["insert", "select", "update", "delect", "delete", "other", "export"]

COMMON_COLUMNS = [
    "log_type", "interface_no", "raw_user_id", "user_id", "send_to", "user_type", "hostname",
    "client", "ip", "ts_text", "event_ms", "event_time", "command", "log_id", "op_type",
    "abnormal", "action", "data_class", "table_name", "database_name", "field_name",
    "parse_error", "raw_log",
]
LOGIN_COLUMNS = COMMON_COLUMNS + ["result"]
AUTH_COLUMNS = COMMON_COLUMNS + ["target_user_id", "target_role_ids", "perm_before", "perm_after"]
ACCESS_COLUMNS = COMMON_COLUMNS + ["use_time", "rows_affected"]
UNIFIED_COLUMNS = COMMON_COLUMNS + [
    "result", "target_user_id", "target_role_ids", "perm_before", "perm_after",
    "use_time", "rows_affected",
]
FAMILY_COLUMNS = ["is_login", "is_auth", "is_access"]


def whole_json(text: Column) -> Column:
    """The text if it is one whole JSON value, else null.

    ``json_tuple`` stops at the end of the first object, so it would accept any text behind it.
    """
    return F.when(F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2, text)


def _expand(df: DataFrame, text: Column, container: str, keys: dict[str, list[str]]) -> DataFrame:
    """Add the raw ``json_tuple`` outputs of one container."""
    return df.select("*", json_tuple_columns(text, container, keys))


def _pick(df: DataFrame, container: str, keys: dict[str, list[str]], rename: dict[str, str] | None = None) -> DataFrame:
    """Replace a container's raw outputs with one column per logical field."""
    rename = rename or {}
    picked = {rename.get(field, field): first_filled(container, names) for field, names in keys.items()}
    raw = [tuple_alias(container, n) for n in spellings(keys)]
    return df.withColumns(picked).drop(*raw)


def family_flags(log_type: Column, action: Column) -> dict[str, Column]:
    """Login, authorization and access membership of a message."""
    kind = F.lower(log_type)
    return {
        "is_login": kind.isin(LOGIN_TYPES) | action.isin(LOGIN_ACTIONS),
        "is_auth": kind.isin(AUTH_TYPES) | action.isin(AUTH_ACTIONS),
        "is_access": kind.isin(ACCESS_TYPES) | action.isin(ACCESS_ACTIONS),
    }


CONTAINER_COLUMNS = ["container_base", "container_operation", "container_act", "container_optional"]


def unify_log_fields(messages: DataFrame, with_optional: bool = True, keep_containers: bool = False) -> DataFrame:
    """Flatten every message into the unified flat record.

    ``messages`` needs a ``value`` column holding the message text; all its
    other columns (offsets, keys, arrival times) are carried through.  The
    result adds every column of ``UNIFIED_COLUMNS`` plus the three family
    flags and ``json_ok`` (the message was a JSON object).  With
    ``with_optional=False`` the ``optional`` container is not parsed and its
    fields are left out, which saves one parse for rules that never read them.
    With ``keep_containers`` the chosen container texts are kept as
    ``CONTAINER_COLUMNS``.
    """
    keep = messages.columns
    df = _expand(messages.withColumn("__text", whole_json(F.col("value"))), F.col("__text"), "root", ROOT_KEYS)
    any_root = F.lit(False)
    for name in spellings(ROOT_KEYS):
        any_root = any_root | F.col(tuple_alias("root", name)).isNotNull()
    # json_tuple yields a row only when the root object parsed; when no known
    # key was found, a second (rare) parse tells an object from malformed text.
    json_ok = F.when(F.col("__text").isNull(), F.lit(False)).when(any_root, F.lit(True)) \
        .otherwise(F.json_object_keys(F.col("__text")).isNotNull())
    df = df.withColumn("json_ok", json_ok)
    df = _pick(df, "root", ROOT_KEYS, {"base": "__base", "operation": "__operation", "optional": "__optional"})

    df = _expand(df, F.col("__base"), "base", BASE_KEYS)
    df = _pick(df, "base", BASE_KEYS)
    df = _expand(df, F.col("__operation"), "operation", OPERATION_KEYS)
    df = _pick(df, "operation", OPERATION_KEYS, {"act": "__act", "optional": "__op_optional"})
    df = _expand(df, F.col("__act"), "act", ACT_KEYS)
    df = _pick(df, "act", ACT_KEYS, {"rows_affected": "__affect"})
    df = df.withColumns(family_flags(F.col("log_type"), F.col("action")))

    if with_optional:
        optional_text = F.when(F.col("is_access") & is_json_object_text(F.col("__op_optional")),
                               F.col("__op_optional")).otherwise(F.col("__optional"))
        df = df.withColumn("__optional_chosen", optional_text)
        df = _expand(df, F.col("__optional_chosen"), "optional", OPTIONAL_KEYS)
        df = _pick(df, "optional", OPTIONAL_KEYS, {"data_class": "__class"})
        data_class = integer_or_null(F.col("__class"), "int")
        class_error = unparsable(F.col("__class"), data_class)
    else:
        data_class = None
        class_error = F.lit(False)

    user_id, send_to = split_account(F.col("raw_user_id"))
    event_ms = event_ms_from_text(F.col("ts_text"))
    rows_affected = integer_or_null(F.col("__affect"), "bigint")
    df = df.withColumns({
        "user_id": user_id,
        "send_to": send_to,
        "event_ms": event_ms,
        "rows_affected": rows_affected,
    })
    if with_optional:
        df = df.withColumn("data_class", data_class)
    df = df.withColumns({
        "event_time": event_time_from_ms(F.col("event_ms")),
        "command": restore_quotes(F.col("command")),
        "target_user_id": restore_quotes(F.col("target_user_id")),
        "target_role_ids": restore_quotes(F.col("target_role_ids")),
        "parse_error": (~F.col("json_ok")) | class_error | unparsable(F.col("__affect"), F.col("rows_affected"))
        | ((F.col("ts_text") != "") & F.col("event_ms").isNull()),
        "raw_log": F.col("value"),
    })
    fields = [c for c in UNIFIED_COLUMNS
              if with_optional or c not in ("data_class", "table_name", "database_name", "field_name")]
    extra = [c for c in keep if c not in fields and c != "value"]
    containers = []
    if keep_containers:
        containers = [F.col("__base").alias("container_base"), F.col("__operation").alias("container_operation"),
                      F.col("__act").alias("container_act"),
                      F.col("__optional_chosen" if with_optional else "__optional").alias("container_optional")]
    return df.select(*extra, *fields, *FAMILY_COLUMNS, "json_ok", *containers)


def _family_table(messages: DataFrame, flag: str, columns: list[str], with_optional: bool) -> DataFrame:
    unified = unify_log_fields(messages, with_optional=with_optional).where(F.col(flag))
    cols = [c for c in columns if with_optional or c in unified.columns]
    extra = [c for c in unified.columns if c not in UNIFIED_COLUMNS + FAMILY_COLUMNS + ["json_ok"]]
    return unified.select(*extra, *cols)


def normalize_login_logs(messages: DataFrame, with_optional: bool = True) -> DataFrame:
    """Login-family rows with the common fields and the act ``result``."""
    return _family_table(messages, "is_login", LOGIN_COLUMNS, with_optional)


def normalize_auth_logs(messages: DataFrame, with_optional: bool = True) -> DataFrame:
    """Authorization-family rows with target user, roles and permissions."""
    return _family_table(messages, "is_auth", AUTH_COLUMNS, with_optional)


def normalize_access_logs(messages: DataFrame, with_optional: bool = True) -> DataFrame:
    """Access-family rows with ``use_time`` and ``rows_affected``."""
    return _family_table(messages, "is_access", ACCESS_COLUMNS, with_optional)
