"""Feed relay, rejects and op counts against the plain-Python rules."""

import json

import pytest

from tests import oracle
from tests.compare import as_dicts, assert_same_rows
from txscore.operators.feed import classify_feed
from txscore.plans import feed

SETS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=SETS)
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, oracle.rows(folder, "feed_messages")


def test_feed_rejects(spark, case):
    folder, lines = case
    expected = []
    for r in lines:
        status, reason, _ = oracle.classify_line(r["line"])
        if status == "reject":
            expected.append(dict(msg_seq=r["msg_seq"], reason=reason, line=r["line"]))
    assert_same_rows(as_dicts(feed.feed_rejects(spark, folder)), expected, ["msg_seq", "reason", "line"], ["msg_seq"])


def test_feed_relay_payloads(spark, case):
    folder, lines = case
    expected = {}
    for r in lines:
        status, _, payload = oracle.classify_line(r["line"])
        if status == "forward":
            expected[r["msg_seq"]] = payload
    got = {r["msg_seq"]: json.loads(r["payload"]) for r in feed.feed_relay(spark, folder).collect()}
    assert got == expected


def test_feed_relay_keeps_member_order(spark, case):
    folder, lines = case
    for r in feed.feed_relay(spark, folder).collect():
        payload = json.loads(r["payload"])
        if isinstance(payload, dict):
            line = [x for x in lines if x["msg_seq"] == r["msg_seq"]][0]["line"]
            assert list(payload) == list(json.loads(line)["x"])


def test_feed_op_counts(spark, case):
    folder, lines = case
    counts = {}
    objects = 0
    for r in lines:
        ok, op = oracle.feed_op(r["line"])
        if ok:
            objects += 1
            counts[op] = counts.get(op, 0) + 1
    got = {r["op"]: r["messages"] for r in feed.feed_op_counts(spark, folder).collect()}
    assert got == counts
    assert sum(got.values()) == objects


def test_forward_ignore_reject_partition_the_feed(spark, case):
    folder, lines = case
    from txscore.plans.inputs import feed_lines
    statuses = {r["status"]: r["n"] for r in classify_feed(feed_lines(spark, folder)).groupBy("status").count().withColumnRenamed("count", "n").collect()}
    assert sum(statuses.values()) == len(lines)


# Made-up feed lines for the test, one per rule.
ODD_LINES = [
    (1, '{"op":"utx","x":{"hash":"a","b":1}}', "forward"),
    (2, '  {"op":"utx","x":{"hash":"b"}}\t\n', "forward"),
    (3, '{"op":"UTX","x":{"hash":"c"}}', "ignore"),
    (4, '{"op":" utx","x":{"hash":"d"}}', "ignore"),
    (5, '{"x":{"hash":"e"}}', "ignore"),
    (6, '{"op":"utx"}', "reject"),
    (7, '{"op":"utx","x":null}', "reject"),
    (8, '[{"op":"utx"}]', "reject"),
    (9, '"ping"', "reject"),
    (10, "", "reject"),
    (11, '{"op":"utx","x":{"hash":', "reject"),
    (12, '{"op":"utx","x":"text"}', "forward"),
    (13, '{"op":"utx","x":[1,2]}', "forward"),
    (14, '{"op":5,"x":{}}', "ignore"),
    (15, "{'op':'utx','x':{}}", "reject"),
    (16, '{"op":"block","x":{"height":1}}', "ignore"),
    (17, '{"op":"utx","x":{"a":NaN}}', "reject"),
    (18, '{"op":"utx","x":{}, "extra": true}', "forward"),
    (19, '{"op":"utx","x":{"a":1,"a":2}}', "forward"),
    (20, '{"op":"block","op":"utx","x":1,"x":{"a":"b"}}', "forward"),
]


def test_odd_lines(spark):
    df = spark.createDataFrame([(s, None, l) for s, l, _ in ODD_LINES], "msg_seq BIGINT, received_at TIMESTAMP, line STRING")
    got = {r["msg_seq"]: (r["status"], r["reason"], r["payload"]) for r in classify_feed(df).collect()}
    for seq, line, status in ODD_LINES:
        o_status, o_reason, o_payload = oracle.classify_line(line)
        assert o_status == status, (seq, line)
        assert got[seq][0] == status, (seq, line, got[seq])
        assert got[seq][1] == o_reason, (seq, line, got[seq])
        if status == "forward":
            assert json.loads(got[seq][2]) == o_payload
