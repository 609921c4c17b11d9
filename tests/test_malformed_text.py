"""Only a message that is one whole JSON object has fields."""

import pytest

from auditlens.operators import normalize
from messages import login

GOOD = login("ann", "2026-05-20T10:00:00")


@pytest.mark.parametrize("text,whole", [
    (GOOD, True), (f" {GOOD}\n", True), ("{}", True),
    (f"{GOOD} trailing", False), (f"{GOOD}{GOOD}", False), (f"{GOOD},{GOOD}", False), (f"{GOOD}]", False),
    (f"{GOOD}],[1", False), (GOOD[:-1], False), ("[1]", False), ("", False), (None, False),
])
def test_text_around_the_object_makes_a_message_malformed(spark, text, whole):
    row = normalize.unify_log_fields(spark.createDataFrame([(0, text)], "msg_offset long, value string")).first()
    assert row["json_ok"] == whole
    assert row["user_id"] == ("ann" if text and whole and text != "{}" else "")
    assert row["raw_log"] == text
