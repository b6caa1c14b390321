"""History features, sample, extracts and duplicates against the plain-Python rules."""

import pytest

from tests import oracle
from tests.compare import as_dicts, assert_same_rows
from txscore.plans import history
from txscore.schemas import EXTRACT_COLUMNS

SETS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=SETS)
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, oracle.history_records(folder)


def _naive(rows):
    for r in rows:
        if r.get("block_timestamp") is not None and r["block_timestamp"].tzinfo is not None:
            r["block_timestamp"] = r["block_timestamp"].replace(tzinfo=None)
    return rows


def test_history_features(spark, case):
    folder, hs = case
    got = as_dicts(history.history_features(spark, folder))
    assert_same_rows(_naive(got), _naive([dict(h) for h in hs]), EXTRACT_COLUMNS)


def test_history_sample(spark, case):
    folder, hs = case
    got = as_dicts(history.history_sample(spark, folder))
    assert_same_rows(_naive(got), _naive([dict(h) for h in hs if oracle.sampled(h)]), EXTRACT_COLUMNS)


@pytest.mark.parametrize("limit", [None, 7, 1])
def test_training_extract_ranks(spark, case, limit):
    folder, _ = case
    expected = _naive(oracle.extract(folder, limit or 10**9))
    df = history.training_extract(spark, folder, limit) if limit else history.training_extract(spark, folder)
    got = _naive(as_dicts(df))
    assert_same_rows(got, expected, ["rank", *EXTRACT_COLUMNS], ["rank"])


def test_extract_preview(spark, case):
    folder, _ = case
    expected = _naive(oracle.extract(folder, 5))
    assert_same_rows(_naive(as_dicts(history.extract_preview(spark, folder))), expected, ["rank", *EXTRACT_COLUMNS], ["rank"])


def test_csv_round_trip(spark, case):
    folder, _ = case
    expected = _naive(oracle.extract(folder, 10**9))
    df = history.csv_features(spark, folder)
    assert dict(df.dtypes) == {
        "hash": "string", "size": "bigint", "vin_sz": "int", "vout_sz": "int", "input_value": "bigint",
        "output_value": "bigint", "fee": "bigint", "block_timestamp": "timestamp",
    }
    assert_same_rows(_naive(as_dicts(df)), expected, EXTRACT_COLUMNS)


def test_history_duplicate_hashes(spark, case):
    folder, _ = case
    raw = oracle.rows(folder, "history_tx")
    groups = {}
    for r in raw:
        groups.setdefault(r["hash"], []).append(repr(sorted(r.items())))
    expected = [dict(hash=h, rows=len(g), distinct_rows=len(set(g))) for h, g in groups.items() if len(g) >= 2]
    assert_same_rows(as_dicts(history.history_duplicate_hashes(spark, folder)), expected, ["hash", "rows", "distinct_rows"])


def test_feature_stats(spark, case):
    folder, _ = case
    import statistics
    ex = [e for e in oracle.extract(folder, 10**9) if all(e[f] is not None for f in oracle.FEATURES)]
    got = {r["feature"]: r for r in history.feature_stats(spark, folder).collect()}
    for i, f in enumerate(oracle.FEATURES):
        vals = [float(e[f]) for e in ex]
        assert got[f]["position"] == i and got[f]["rows"] == len(vals)
        if not vals:
            assert got[f]["mean"] is None and got[f]["stddev"] is None
            continue
        assert abs(got[f]["mean"] - statistics.fmean(vals)) <= 1e-9 * max(1.0, abs(statistics.fmean(vals)))
        if len(vals) >= 2:
            assert abs(got[f]["stddev"] - statistics.stdev(vals)) <= 1e-6 * max(1.0, statistics.stdev(vals))
        else:
            assert got[f]["stddev"] is None


def test_cut_off_keeps_ties_at_the_boundary(spark):
    """Made-up history where a tenth of the rows share one block time."""
    import datetime as dt
    import hashlib
    import random

    from txscore.operators.extract import training_extract

    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        h = "0" + hashlib.sha256(str(i).encode()).hexdigest()[1:]
        if i % 10 == 0:
            t = dt.datetime(2025, 1, 1, 12)
        else:
            t = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randrange(600000))
        ins = [{"value": rnd.randrange(1, 10**6)} for _ in range(rnd.randrange(0, 3))]
        outs = [{"value": rnd.randrange(1, 10**5)}]
        rows.append((h, rnd.randrange(100, 900), t, ins, outs))
    rows.append(rows[5])  # an exact repeat
    df = spark.createDataFrame(rows, "hash STRING, size BIGINT, block_timestamp TIMESTAMP, "
                                     "inputs ARRAY<STRUCT<value: BIGINT>>, outputs ARRAY<STRUCT<value: BIGINT>>")
    hist = [oracle.history_record({"hash": h, "size": s, "block_timestamp": t, "inputs": i, "outputs": o})
            for h, s, t, i, o in rows]
    for limit in (1, 150, 320, 2999, 5000):
        hs = [x for x in hist if oracle.sampled(x)]
        hs.sort(key=lambda x: tuple(oracle._asc(x[c]) for c in ("size", "vin_sz", "vout_sz", "input_value", "output_value", "fee")))
        hs.sort(key=lambda x: x["hash"])
        hs.sort(key=lambda x: x["block_timestamp"], reverse=True)
        want = [dict(x, rank=i + 1) for i, x in enumerate(hs[:limit])]
        got = as_dicts(training_extract(df, limit))
        assert_same_rows(got, want, ["rank", *EXTRACT_COLUMNS], ["rank"])
