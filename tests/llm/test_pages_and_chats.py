"""URL rules and conversation snapshots on small made-up rows."""

from auditlens.llm.conversations import render_conversations
from auditlens.llm.url_rules import apply_url_rules


def test_longest_rule_wins_and_hosts_match_whole_labels(spark):
    rules = spark.createDataFrame([("allow", "org/"), ("block", "example.org/es/"), ("block", "com/de/"), ("allow", "com/de/")], "action string, rule string")
    urls = ["http://a.Example.org/es/1?x", "https://example.org/en", "http://badexample.org/es/", "http://x.com/de/", "http://x.com/DE/", "x.org/", None, "", "http://b.org", "http://x.com?/de/"]
    found = apply_url_rules(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, default="allow").orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en", "org/", "allow"), ("badexample.org", "/es/", "org/", "allow"),
        ("x.com", "/de/", "com/de/", "block"), ("x.com", "/DE/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("b.org", "", None, "allow"), ("x.com", "", None, "allow")]


def test_only_the_longest_snapshot_is_rendered(spark):
    """The chat turns are made up for this test."""
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "bye")]
    rows = [(conv, i, role, text) for conv, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for i, (role, text) in enumerate(turns[:n])]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "hullo"), (5, 1, "assistant", "hullo"), (6, None, None, None), (None, 0, "user", "hi")]
    rows += [(7, i, "user", str(i)) for i in range(600)] + [(8, i, "user", str(i)) for i in range(300)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {(r["conv_id"], r["part"]): r for r in render_conversations(frame).collect()}
    assert found.keys() == {(2, 0), (5, 0), (6, 0), (7, 0), (7, 1), (7, 2)}
    assert found[2, 0]["text"] == "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\n\n<|assistant|>\nbye\n"
    assert "".join(found[7, i]["text"] for i in range(3)) == "".join(f"<|user|>\n{i}\n" for i in range(600)) and found[5, 0]["n_turns"] == 2
    assert render_conversations(frame.where("false")).count() == 0
