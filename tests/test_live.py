"""Topic parsing, live features and rejects against the plain-Python rules."""

import pytest

from tests import oracle
from tests.compare import as_dicts, assert_same_rows
from txscore.plans import live

SETS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=SETS)
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, oracle.live_records(folder)


def test_tx_parse(spark, case):
    folder, recs = case
    expected = [r for r in recs if r["error"] is None]
    assert_same_rows(as_dicts(live.tx_parse(spark, folder)), expected, live.TX_PARSE_COLUMNS, ["partition", "offset"])


def test_live_features(spark, case):
    folder, recs = case
    expected = [r for r in recs if r["error"] is None]
    assert_same_rows(as_dicts(live.live_features(spark, folder)), expected, live.FEATURE_COLUMNS, ["partition", "offset"])


def test_valid_features(spark, case):
    folder, recs = case
    expected = [r for r in recs if r["reason"] is None]
    assert_same_rows(as_dicts(live.valid_features(spark, folder)), expected, live.FEATURE_COLUMNS, ["partition", "offset"])


def test_parse_rejects(spark, case):
    folder, recs = case
    expected = [r for r in recs if r["reason"] is not None]
    got = as_dicts(live.parse_rejects(spark, folder))
    assert_same_rows(got, expected, ["partition", "offset", "reason"])


def test_rejects_and_valid_partition_the_records(spark, case):
    folder, recs = case
    valid = live.valid_features(spark, folder).count()
    rejected = live.parse_rejects(spark, folder).count()
    assert valid + rejected == len(recs)


def test_declared_count_mismatch(spark, case):
    folder, recs = case

    def differs(a, b):
        return (a is None) != (b is None) or (a is not None and a != b)

    expected = [r for r in recs if r["error"] is None
                and (differs(r["vin_sz"], r["n_inputs"]) or differs(r["vout_sz"], r["n_outputs"]))]
    cols = ["partition", "offset", "hash", "vin_sz", "n_inputs", "vout_sz", "n_outputs"]
    assert_same_rows(as_dicts(live.declared_count_mismatch(spark, folder)), expected, cols, ["partition", "offset"])


def test_negative_fee(spark, case):
    folder, recs = case
    expected = [r for r in recs if r["reason"] is None and r["fee"] < 0]
    cols = ["partition", "offset", "hash", "input_value", "output_value", "fee"]
    assert_same_rows(as_dicts(live.negative_fee_transactions(spark, folder)), expected, cols, ["partition", "offset"])


def test_live_history_agreement(spark, case):
    folder, recs = case
    expected = []
    for r in recs:
        if r["error"] is not None or r["hash"] is None:
            continue
        ins, outs = oracle.input_amounts(r["_inputs"]), oracle.output_amounts(r["_outs"])
        row = dict(partition=r["partition"], offset=r["offset"], hash=r["hash"],
                   live_input_value=oracle.live_total(ins), history_input_value=oracle.history_total(ins),
                   live_output_value=oracle.live_total(outs), history_output_value=oracle.history_total(outs))
        if row["live_input_value"] != row["history_input_value"] or row["live_output_value"] != row["history_output_value"]:
            expected.append(row)
    cols = list(expected[0]) if expected else ["partition", "offset"]
    assert_same_rows(as_dicts(live.live_history_agreement(spark, folder)), expected, cols, ["partition", "offset"])


def test_topic_duplicate_hashes(spark, case):
    folder, recs = case
    groups = {}
    for r in recs:
        if r["error"] is None and r["hash"] is not None:
            groups.setdefault(r["hash"], []).append(r)
    expected = [
        dict(hash=h, records=len(g), distinct_values=len({x["value"] for x in g}),
             first_timestamp=min(x["timestamp"] for x in g), last_timestamp=max(x["timestamp"] for x in g))
        for h, g in groups.items() if len(g) >= 2
    ]
    got = as_dicts(live.topic_duplicate_hashes(spark, folder))
    for g in got:
        g["first_timestamp"] = g["first_timestamp"].replace(tzinfo=None)
        g["last_timestamp"] = g["last_timestamp"].replace(tzinfo=None)
    for e in expected:
        e["first_timestamp"] = e["first_timestamp"].astimezone(tz=None).replace(tzinfo=None) if e["first_timestamp"].tzinfo else e["first_timestamp"]
        e["last_timestamp"] = e["last_timestamp"].astimezone(tz=None).replace(tzinfo=None) if e["last_timestamp"].tzinfo else e["last_timestamp"]
    assert_same_rows(got, expected, ["hash", "records", "distinct_values"], ["hash"])


def test_approx_distinct_hashes(spark, case):
    folder, recs = case
    hashes = [r["hash"] for r in recs if r["error"] is None and r["hash"] is not None]
    row = live.approx_distinct_hashes(spark, folder).collect()[0]
    assert row["records"] == len(hashes)
    exact = len(set(hashes))
    assert abs(row["distinct_hashes"] - exact) <= 0.05 * exact


# Made-up topic values for the test, one per parsing rule.
ODD_VALUES = [
    None,
    b"",
    b"   ",
    b"[]",
    b'"ping"',
    b"42",
    b"null",
    b"{}",
    b'{"hash":"h1","size":"223","vin_sz":1,"vout_sz":1,"inputs":[{"prev_out":{"value":5}}],"out":[{"value":1}]}',
    b'{"hash":"h2","size":4294967519,"vin_sz":1,"vout_sz":1,"inputs":[],"out":[{"value":1}]}',
    b'{"hash":5,"size":100,"vin_sz":1,"vout_sz":1,"inputs":[{"prev_out":{"value":5}}],"out":[]}',
    b'{"hash":"h3","size":100,"vin_sz":2,"vout_sz":1,"inputs":[{"prev_out":{"value":9223372036854775807}},{"prev_out":{"value":1}}],"out":[{"value":1}]}',
    b'{"hash":"h4","size":100,"vin_sz":1,"vout_sz":1,"inputs":[{"sequence":1}],"out":[{"value":1}]}',
    b'{"hash":"h5","size":100,"vin_sz":1,"vout_sz":1,"inputs":[null],"out":[{"value":1}]}',
    b'{"hash":"h6","size":100,"vin_sz":1,"vout_sz":1,"inputs":null,"out":[{"value":1}]}',
    b'  {"hash":"h7","size":12.0,"ver":true,"relayed_by":"0.0.0.0","vin_sz":1,"vout_sz":1,"inputs":[{"prev_out":{"value":"7"}}],"out":[{"value":1}],"extra":{"a":[1,2]}}\n',
    b'{"hash":"h8","size":100,"vin_sz":1,"vout_sz":1,"inputs":[{"prev_out":{"value":3}}],"out":[{"value":9}]}',
    b'{"hash":"h9","size":100,"vin_sz":1,"vout_sz":1,"inputs":{"prev_out":{"value":3}},"out":[{"value":9}]}',
    b'{"hash":"h10","lock_time":-1,"time":1741449592,"relayed_by":"{x","size":100,"vin_sz":1,"vout_sz":1,"inputs":[{"prev_out":{"value":3}}],"out":[{"value":1}]}',
    b'{"hash":"h11","size":1',
    b"{'hash':'h12'}",
    b'{"hash":"h13","size":NaN}',
]


def test_odd_values(spark):
    import datetime as dt

    from txscore.operators.features import record_status
    from txscore.operators.parse import parse_transactions

    rows = [(0, i, dt.datetime(2025, 1, 1), v) for i, v in enumerate(ODD_VALUES)]
    df = spark.createDataFrame(rows, "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY")
    expected = [oracle.live_record(dict(partition=p, offset=o, timestamp=t, value=v)) for p, o, t, v in rows]
    got = {r["offset"]: r.asDict() for r in parse_transactions(df).collect()}
    status = {r["offset"]: r.asDict() for r in record_status(df).collect()}
    for e in expected:
        assert status[e["offset"]]["reason"] == e["reason"], (e["offset"], status[e["offset"]], e)
        if e["error"] is None:
            for c in live.TX_PARSE_COLUMNS[2:]:
                assert got[e["offset"]][c] == e[c], (e["offset"], c, got[e["offset"]][c], e[c])
            for c in ("input_value", "output_value", "fee"):
                assert status[e["offset"]][c] == e[c], (e["offset"], c)
        else:
            assert e["offset"] not in got


def test_text_after_the_value_is_invalid(spark):
    from txscore.operators.features import record_status

    # Made-up topic values for the test: a valid object, then the same with text after it.
    vals = [b'{"hash":"a","size":1}', b'{"hash":"a","size":1}}', b'{"hash":"a"} x', b'{"hash":"a"}{"b":2}',
            b'{"hash":"a"},{"b":2}', b'[1],[2]', b'1,2', b'{"hash":"a"}  \n']
    df = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(vals)],
                               "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY")
    got = {r["offset"]: r["reason"] for r in record_status(df).collect()}
    want = {i: oracle.live_record(dict(partition=0, offset=i, timestamp=None, value=v))["reason"] for i, v in enumerate(vals)}
    assert got == want
    assert got[1] == got[2] == got[3] == got[4] == got[5] == got[6] == "invalid_json"


def test_repeated_names_and_hashes_like_numbers(spark):
    from txscore.operators.parse import parse_transactions

    # Made-up records: the last member of a name counts, and only a JSON string is a hash.
    values = [b'{"hash":"12","size":1,"size":2}', b'{"hash":12,"size":1,"size":2}', b'{"hash":5,"hash":"6"}', b'{"hash":"a\xff"}']
    records = spark.createDataFrame([(0, i, bytearray(v)) for i, v in enumerate(values)], "partition INT, offset BIGINT, value BINARY")
    parsed = {r["offset"]: (r["hash"], r["size"]) for r in parse_transactions(records).collect()}
    assert parsed == {0: ("12", 2), 1: (None, 2), 2: ("6", None)}
