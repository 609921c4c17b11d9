"""Account attribution: split a raw user id into account and recipient."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_account(raw_user_id: Column) -> tuple[Column, Column]:
    """Return ``(user_id, send_to)`` for a raw id.

    A raw id may carry a notification recipient after the first ``:``, or,
    when there is no ``:``, after the first ``,``.  Nothing is trimmed or
    case-folded: ``123:123`` gives ``(123, 123)``, ``a,b:c`` gives
    ``(a,b, c)`` and ``:x`` gives ``('', x)``.
    """
    colon = F.instr(raw_user_id, ":")
    comma = F.instr(raw_user_id, ",")
    cut = F.when(colon > 0, colon).when(comma > 0, comma).otherwise(F.lit(0))
    user_id = F.when(cut > 0, raw_user_id.substr(F.lit(1), cut - 1)).otherwise(raw_user_id)
    send_to = F.when(cut > 0, raw_user_id.substr(cut + 1, F.length(raw_user_id))).otherwise(F.lit(""))
    return user_id, send_to
