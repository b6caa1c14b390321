"""Plain-Python statements of what each job returns, row by row.

They read the same Parquet tables with pyarrow and apply the rules one record
at a time, with Python's strict JSON parser and exact integers, so the Spark
jobs can be checked against an independent, brute-force computation.
"""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)
FEATURES = ("size", "vin_sz", "vout_sz", "input_value", "output_value", "fee")
JSON_SPACE = " \t\n\r"


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def strict_json(text: str | None):
    """(ok, value): ok is False when ``text`` is not exactly one JSON value."""
    if text is None:
        return False, None
    t = text.strip(JSON_SPACE)
    if not t:
        return False, None
    try:
        return True, json.loads(t, parse_constant=_reject_constant)
    except ValueError:
        return False, None


def _int(v, bounds):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if bounds[0] <= v <= bounds[1] else None


def _str(v):
    return v if isinstance(v, str) else None


# ---- feed --------------------------------------------------------------

def classify_line(line: str | None) -> tuple[str, str | None, object]:
    """(status, reason, payload) of one feed line."""
    ok, v = strict_json(line)
    if not ok:
        return "reject", "invalid_json", None
    if not isinstance(v, dict):
        return "reject", "not_object", None
    if v.get("op") != "utx" or not isinstance(v.get("op"), str):
        return "ignore", None, None
    if "x" not in v or v["x"] is None:
        return "reject", "missing_x", None
    return "forward", None, v["x"]


def feed_op(line):
    ok, v = strict_json(line)
    if not ok or not isinstance(v, dict):
        return False, None
    op = v.get("op")
    return True, op if isinstance(op, str) else None


# ---- topic -------------------------------------------------------------

def parse_value(value: bytes | None):
    """(error, tx): tx is the parsed transaction dict when error is None."""
    if value is None:
        return "no_value", None
    try:
        ok, v = strict_json(value.decode("utf-8"))
    except UnicodeDecodeError:
        return "invalid_json", None
    if not ok:
        return "invalid_json", None
    if not isinstance(v, dict):
        return "not_object", None
    return None, v


def tx_fields(v: dict) -> dict:
    inputs = v.get("inputs") if isinstance(v.get("inputs"), list) else None
    outs = v.get("out") if isinstance(v.get("out"), list) else None
    return {
        "hash": _str(v.get("hash")),
        "lock_time": _int(v.get("lock_time"), INT64),
        "ver": _int(v.get("ver"), INT32),
        "size": _int(v.get("size"), INT32),
        "vin_sz": _int(v.get("vin_sz"), INT32),
        "vout_sz": _int(v.get("vout_sz"), INT32),
        "time": _int(v.get("time"), INT64),
        "relayed_by": _str(v.get("relayed_by")),
        "n_inputs": None if inputs is None else len(inputs),
        "n_outputs": None if outs is None else len(outs),
        "_inputs": inputs,
        "_outs": outs,
    }


def input_amounts(inputs):
    if inputs is None:
        return None
    out = []
    for e in inputs:
        prev = e.get("prev_out") if isinstance(e, dict) else None
        out.append(_int(prev.get("value"), INT64) if isinstance(prev, dict) else None)
    return out


def output_amounts(outs):
    if outs is None:
        return None
    return [_int(e.get("value"), INT64) if isinstance(e, dict) else None for e in outs]


def live_total(amounts):
    if amounts is None or any(a is None for a in amounts):
        return None
    s = sum(amounts)
    return s if INT64[0] <= s <= INT64[1] else None


def history_total(amounts):
    if amounts is None:
        return None
    kept = [a for a in amounts if a is not None]
    if not kept:
        return None
    s = sum(kept)
    return s if INT64[0] <= s <= INT64[1] else None


def fee(a, b):
    if a is None or b is None:
        return None
    d = a - b
    return d if INT64[0] <= d <= INT64[1] else None


def live_record(r: dict) -> dict:
    """Every topic record with its parse error, fields, features and reason."""
    error, v = parse_value(r["value"])
    out = {"partition": r["partition"], "offset": r["offset"], "timestamp": r["timestamp"],
           "value": r["value"], "error": error}
    if error is not None:
        out["reason"] = error
        return out
    f = tx_fields(v)
    out.update(f)
    iv = live_total(input_amounts(f["_inputs"]))
    ov = live_total(output_amounts(f["_outs"]))
    out.update(input_value=iv, output_value=ov, fee=fee(iv, ov))
    if f["hash"] is None:
        out["reason"] = "null_hash"
    elif any(out[k] is None for k in FEATURES):
        out["reason"] = "invalid_features"
    else:
        out["reason"] = None
    return out


def live_records(folder: str) -> list[dict]:
    return [live_record(r) for r in rows(folder, "topic_records")]


# ---- history -----------------------------------------------------------

def history_record(r: dict) -> dict:
    ins = None if r["inputs"] is None else [None if e is None else e["value"] for e in r["inputs"]]
    outs = None if r["outputs"] is None else [None if e is None else e["value"] for e in r["outputs"]]
    iv, ov = history_total(ins), history_total(outs)
    return {
        "hash": r["hash"], "size": r["size"],
        "vin_sz": None if r["inputs"] is None else len(r["inputs"]),
        "vout_sz": None if r["outputs"] is None else len(r["outputs"]),
        "input_value": iv, "output_value": ov, "fee": fee(iv, ov),
        "block_timestamp": r["block_timestamp"],
    }


def history_records(folder: str) -> list[dict]:
    return [history_record(r) for r in rows(folder, "history_tx")]


def sampled(h: dict) -> bool:
    return h["hash"] is not None and h["hash"][:4].lower() < "028f"


def _asc(v):
    return (0, 0) if v is None else (1, v)


def extract(folder: str, limit: int) -> list[dict]:
    hs = [h for h in history_records(folder) if sampled(h) and h["block_timestamp"] is not None]
    hs.sort(key=lambda h: tuple(_asc(h[c]) for c in ("size", "vin_sz", "vout_sz", "input_value", "output_value", "fee")))
    hs.sort(key=lambda h: h["hash"])
    hs.sort(key=lambda h: h["block_timestamp"], reverse=True)
    return [dict(h, rank=i + 1) for i, h in enumerate(hs[:limit])]


# ---- models ------------------------------------------------------------

def model(folder: str, model_id: int) -> dict:
    m = [r for r in rows(folder, "scoring_models") if r["model_id"] == model_id][0]
    centers = {}
    for c in rows(folder, "model_centers"):
        if c["model_id"] == model_id:
            centers[c["cluster"]] = c["center"]
    return dict(m, centers=dict(sorted(centers.items())))


def z(m: dict, x: dict) -> list[float]:
    out = []
    for name, mean, std in zip(m["feature_names"], m["means"], m["stds"]):
        out.append(0.0 if std == 0 else (float(x[name]) - mean) / std)
    return out


def d2(zs, center) -> float:
    s = None
    for a, c in zip(zs, center):
        t = (a - c) * (a - c)
        s = t if s is None else s + t
    return s


def assign(m: dict, x: dict) -> tuple[int, float]:
    zs = z(m, x)
    best = min((d2(zs, c), k) for k, c in m["centers"].items())
    return best[1], math.sqrt(best[0])
