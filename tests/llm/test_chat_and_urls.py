"""Chat records round trip; URL rules and held-out accuracy of the model."""

from __future__ import annotations

import json

from hypothesis import given
from hypothesis import strategies as st

from fieldsales.llm import chat, urls


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a>b\n", ""]),
                          st.text(alphabet=list("<\\/turn> \nx")))))
def test_every_text_reads_back(turns):
    text, spans = chat.write_turns(turns)
    assert chat.read_turns(text) == turns
    assert [chat.unescape(text[s["start"]:s["end"]]) for s in spans] == [t for r, t in turns if r == "assistant"]


def test_layouts_give_the_same_turns(spark):
    # Made-up records of one exchange in several layouts, and two that fit none.
    records = [{"messages": [{"role": "user", "content": "Hi"}, {"role": "assistant", "content": "Hello"}]},
               {"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]},
               {"prompt": "Hi", "completion": "Hello"}, {"output": "Hello", "instruction": "Hi"}, {"question": "Hi"}]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(9, None)]
    found = {r.conv_id: r.text for r in chat.format_records(spark.createDataFrame(rows, "conv_id long, record string")).collect()}
    assert {found[i] for i in range(4)} == {"<turn user>\nHi</turn>\n<turn assistant>\nHello</turn>\n"}
    assert found[4] is None and found[9] is None


def test_odd_records_do_not_stop_the_others(spark):
    # Made-up records with broken or missing parts, and with fields that no layout knows.
    records = {1: {"messages": None}, 2: {"messages": [{"role": "user"}, {"role": "assistant", "content": "Hello"}]},
               3: {"prompt": 5, "completion": "x"}, 4: {"messages": [{"role": "user", "content": ["a", "b"]}]},
               5: {"messages": [{"role": None, "content": None}]}, 6: {"messages": "text"}, 7: {"messages": ["text"]}, 8: [], 9: 3,
               10: {"id": "a1", "messages": [{"role": "user", "content": "Hi", "weight": 1}], "meta": {"source": "web"}}, 11: {"messages": []}}
    rows = [(i, json.dumps(r)) for i, r in records.items()] + [(12, "{broken"), (13, "[" * 100_000), (14, "")]
    found = {r.conv_id: r.text for r in chat.format_records(spark.createDataFrame(rows, "conv_id long, record string")).collect()}
    assert len(found) == 14
    assert {i: t for i, t in found.items() if t is not None} == {
        2: "<turn user>\n</turn>\n<turn assistant>\nHello</turn>\n", 5: "<turn >\n</turn>\n", 10: "<turn user>\nHi</turn>\n", 11: ""}


def test_longest_rule_decides(spark):
    rows = [("https://A.Example.com/en/1?x", "block"), ("http://m.www.example.com/en/", "allow"), ("http://b.com/x", "allow"),
            ("http://x.net/es/1", "block"), ("http://badcom/x", None), ("http://b.com", None), ("b.com/x", None), (None, None)]
    parts = urls.with_parts(spark.createDataFrame(rows, "url string, expected string"))
    for r in parts.withColumn("known", urls.matching_rule(urls.RULES)).collect():
        assert (r.known.verdict if r.known else None) == r.expected, r.url


def test_model_agrees_with_held_out_rules(spark):
    """The model sees rules for half of the hosts and is judged on the others."""
    pages = spark.range(3000).selectExpr(
        "id page_id", "concat('http://h', id % 40, if(id % 40 < 20, '.known', '.other'), "
        "if(id % 3 = 0, '.org/cheap/', '.org/news/'), id) url", "'x' host")
    rules = [urls.Rule("block", "known.org", "/cheap/"), urls.Rule("allow", "known.org")]
    judged = urls.judge_urls(pages, rules).where("rule is null").collect()
    right = sum((r.verdict == "block") == ("/cheap/" in r.url) for r in judged)
    assert len(judged) == 1500 and right / len(judged) > 0.9
