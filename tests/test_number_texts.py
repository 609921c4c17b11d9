"""Only whole digit texts are numbers; a line break behind them makes them malformed."""

from auditlens.functions.event_time import event_ms_from_text
from auditlens.functions.values import integer_or_null


def test_digits_before_a_line_break_are_no_number(spark):
    rows = spark.createDataFrame([("1775000000000",), ("1775000000000\n",), ("12\n",), ("12",), ("",)], "text string")
    found = rows.select(event_ms_from_text(rows["text"]), integer_or_null(rows["text"], "bigint")).collect()
    assert [tuple(r) for r in found] == [(1775000000000, 1775000000000), (None, None), (None, None), (12, 12), (None, 0)]
