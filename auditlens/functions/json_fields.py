"""Accepted JSON key spellings and column helpers that pick a field from them.

Producers spell the same field in many ways.  Each logical field has an
ordered list of accepted keys; keys are matched case-sensitively and tried
left to right, and the first value that is neither JSON null nor empty text
wins.  Containers (``base``, ``operation``, ``act``, ``optional``) follow the
same rule and are then taken whole, so an empty ``{}`` under ``base`` hides a
filled ``Base``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted key spellings per logical field, in priority order.  These lists are
# the audit log format's published spellings and must be kept exactly as is.
ROOT_KEYS = {
    "log_type": ["infotype", "Infotype", "infoType"],
    "interface_no": ["interfaceNo", "interfaceId", "interfaceid", "interface",
                     "interfaceno", "interfaceNO", "Interface"],
    "base": ["base", "Base"],
    "operation": ["operation", "Operation"],
    "optional": ["optional", "Optional"],
}
BASE_KEYS = {
    "raw_user_id": ["userId", "userid"],
    "user_type": ["userType", "usertype", "UserType", "Usertype"],
    "hostname": ["hostname", "hostName"],
    "client": ["client", "Client"],
    "ip": ["ip", "Ip"],
    "ts_text": ["timestamp", "Timestamp"],
    "command": ["originalcmd", "originalCMD", "OriginalCMD"],
    "log_id": ["originallogid", "originalLogId"],
}
OPERATION_KEYS = {
    "op_type": ["type", "Type"],
    "act": ["act", "Act"],
    "abnormal": ["abnormal", "Abnormal"],
    "optional": ["optional", "Optional"],
}
OPTIONAL_KEYS = {
    "data_class": ["Class", "dataClass", "class", "DataClass", "dataclass", "Dataclass"],
    "table_name": ["tablename", "tbname", "Tablename", "tableName", "tbName", "TBName"],
    "database_name": ["dbname", "databasename", "Databasename", "databaseName", "dbName"],
    "field_name": ["fieldname", "fdname", "fdName", "Fieldname"],
}
ACT_KEYS = {
    "action": ["do", "doType", "action", "Do", "dotype", "DoType", "Dotype", "Action"],
    "target_role_ids": ["targetRoleIds", "targetroleids"],
    "target_user_id": ["targetUserId", "TargetUserId", "targetuserId", "targetuserid", "TargetuserId"],
    "perm_before": ["original", "Original"],
    "perm_after": ["now", "Now"],
    "result": ["result", "Result"],
    "use_time": ["usetime", "useTime"],
    "rows_affected": ["affect", "Affect"],
}

# Containers in nesting order, with the key lists that select their fields.
CONTAINER_KEYS = {
    "root": ROOT_KEYS,
    "base": BASE_KEYS,
    "operation": OPERATION_KEYS,
    "act": ACT_KEYS,
    "optional": OPTIONAL_KEYS,
}


def spellings(keys: dict[str, list[str]]) -> list[str]:
    """Distinct spellings of a container's key lists, in first-seen order."""
    out: list[str] = []
    for names in keys.values():
        for name in names:
            if name not in out:
                out.append(name)
    return out


def tuple_alias(container: str, spelling: str) -> str:
    """Column name used for one raw ``json_tuple`` output.

    Spark resolves column names case-insensitively, so spellings that differ
    only in case get distinct names from their position in the key lists.
    """
    return f"__{container}_{spellings(CONTAINER_KEYS[container]).index(spelling)}"


def json_tuple_columns(text: Column, container: str, keys: dict[str, list[str]]) -> Column:
    """One ``json_tuple`` call returning every accepted spelling of a container.

    The object is parsed once; nested objects and arrays come back as JSON
    text and numbers as their text, which is what the flat schema keeps.
    """
    names = spellings(keys)
    return F.json_tuple(text, *names).alias(*[tuple_alias(container, n) for n in names])


def first_filled(container: str, names: list[str]) -> Column:
    """First spelling whose value is neither null nor empty text, else ''."""
    cols = [F.col(tuple_alias(container, n)) for n in names]
    return F.coalesce(*[F.when(c != "", c) for c in cols], F.lit(""))


def is_json_object_text(text: Column) -> Column:
    """True when a chosen container's text is a JSON object."""
    return F.coalesce(F.ltrim(text).startswith("{"), F.lit(False))
