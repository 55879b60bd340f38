"""A plain-Python model of the reports, computed message by message from the raw topic rows.

It follows the stated semantics literally (sorting whole keys, scanning in order) and shares no code with the
Spark operators, so a match is real evidence. It is meant for small tables only.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timezone

import pyarrow.parquet as pq

from brute import KEYED, QUAD, READING, decode, quantile_dropwizard, trunc_long

FIVE_MIN = 300_000
DAY = 86_400_000
STATUS = ("Value is too low", "Value is acceptable", "Value is too high")


def load(tables_dir: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()
    for r in rows:
        ts = r.get("kafka_ts")
        if ts is not None and ts.tzinfo is not None:
            r["kafka_ts"] = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return rows


def distinct(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["kafka_partition"], r["kafka_offset"]), r)
    return list(seen.values())


def arrival(r):
    return (r["kafka_ts"], r["kafka_partition"], r["kafka_offset"])


def good(rows: list[dict], fields=READING) -> list[dict]:
    out = []
    for r in distinct(rows):
        reason, rec = decode(r["msg_value"], fields)
        if reason is None:
            out.append({**{k: r[k] for k in ("topic", "kafka_partition", "kafka_offset", "kafka_ts")}, **rec})
    return sorted(out, key=arrival)


def status(v: float) -> str:
    if v <= 50:
        return STATUS[0]
    if v <= 100:
        return STATUS[1]
    return STATUS[2]


def by_device(rows, key="deviceId"):
    groups = defaultdict(list)
    for r in rows:
        if r[key] is not None:
            groups[r[key]].append(r)
    return groups


def tumbling(rows, size=FIVE_MIN, key="deviceId"):
    out = defaultdict(list)
    for r in rows:
        if r[key] is None:
            continue
        start = r["timestamp"] - (r["timestamp"] % size)
        out[(r[key], start)].append(r)
    return out


def tumbling_collect(rows, size=FIVE_MIN):
    return {(d, s): [x["value"] for x in v] for (d, s), v in tumbling(rows, size).items()}


def window_summary(rows):
    out = {}
    for (d, s), v in tumbling(rows).items():
        vals = [x["value"] for x in v]
        out[(d, s)] = (len(vals), min(vals), max(vals), sum(vals) / len(vals))
    return out


def count_windows(rows, n=2):
    out = {}
    for dev, rs in by_device(rows).items():
        for i in range(n - 1, len(rs), n):
            grp = rs[i - n + 1:i + 1]
            acc = 0.0
            for x in grp:
                acc += x["value"]
            out[(grp[-1]["kafka_partition"], grp[-1]["kafka_offset"])] = (dev, [x["value"] for x in grp], acc / n)
    return out


def running_sum(rows, keys=("deviceId",)):
    out = {}
    totals = defaultdict(float)
    for r in rows:
        if r["deviceId"] is None:
            continue
        k = tuple(r[c] for c in keys)
        totals[k] = totals[k] + r["value"] if k in totals else 0.0 + r["value"]
        out[(r["kafka_partition"], r["kafka_offset"])] = (r["deviceId"], totals[k])
    return out


def java_ne(a, b):
    return a != b or (isinstance(a, float) and math.isnan(a)) or (isinstance(b, float) and math.isnan(b))


def route_changes(rows):
    out = []
    prev = {}
    for r in rows:
        d = r["deviceId"]
        if d is None:
            continue
        p = prev.get(d)
        if p is None or java_ne(r["valueA"], p["valueA"]):
            out.append(("a", d, r["kafka_partition"], r["kafka_offset"], r["valueA"], None, None, r["timestamp"]))
        if p is None or java_ne(r["valueB"], p["valueB"]):
            out.append(("b", d, r["kafka_partition"], r["kafka_offset"], r["valueB"], None, None, r["timestamp"]))
        if p is None or java_ne(r["valueC"], p["valueC"]) or java_ne(r["valueD"], p["valueD"]):
            out.append(("cd", d, r["kafka_partition"], r["kafka_offset"], None, r["valueC"], r["valueD"], r["timestamp"]))
        prev[d] = r
    return out


def status_alerts(rows):
    out = {}
    prev = {}
    for r in rows:
        d = r["deviceId"]
        if d is None:
            continue
        s = status(r["value"])
        if d not in prev or prev[d] != s:
            out[(r["kafka_partition"], r["kafka_offset"])] = (d, r["timestamp"], s, prev.get(d))
        prev[d] = s
    return out


def enrich(events, updates):
    merged = [(e["kafka_ts"], 1, e["kafka_partition"], e["kafka_offset"], e) for e in events]
    merged += [(u["kafka_ts"], 0, u["kafka_partition"], u["kafka_offset"], u) for u in updates]
    merged.sort(key=lambda t: t[:4])
    latest, out, per_dev = {}, {}, defaultdict(lambda: [0, 0])
    for _, side, _, _, r in merged:
        d = r["deviceId"]
        if d is None:
            continue
        if side == 0:
            latest[d] = r["value"]
        else:
            per_dev[d][0] += 1
            if d in latest:
                per_dev[d][1] += 1
                out[(r["kafka_partition"], r["kafka_offset"])] = (d, r["value"], latest[d])
    return out, per_dev


def late_marks(rows, size=FIVE_MIN):
    out = {}
    wm = None
    for r in rows:
        if r["deviceId"] is None:
            continue
        end = r["timestamp"] - (r["timestamp"] % size) + size
        late = wm is not None and end <= wm
        out[(r["kafka_partition"], r["kafka_offset"])] = (r["deviceId"], r["timestamp"], end, wm, late)
        wm = r["timestamp"] if wm is None else max(wm, r["timestamp"])
    return out


def closed_windows(rows, size=FIVE_MIN):
    marks = late_marks(rows, size)
    kept = [r for r in rows if r["deviceId"] is not None and not marks[(r["kafka_partition"], r["kafka_offset"])][4]]
    final = max(r["timestamp"] for r in rows if r["deviceId"] is not None)
    return {k: v for k, v in tumbling_collect(kept, size).items() if k[1] + size <= final}


def recent_stats(values):
    xs = sorted(trunc_long(v) for v in values)
    out = {name: quantile_dropwizard(xs, q) for name, q in
           (("p50", .5), ("p75", .75), ("p95", .95), ("p98", .98), ("p99", .99), ("p999", .999))}
    out.update(min=float(xs[0]), max=float(xs[-1]), mean=sum(xs) / len(xs), count=float(len(xs)))
    return out


def reject_reasons(rows, fields=READING):
    c = Counter()
    for r in distinct(rows):
        reason, _ = decode(r["msg_value"], fields)
        if reason is not None:
            c[(r["kafka_partition"], reason)] += 1
    return c


__all__ = ["load", "good", "decode", "KEYED", "QUAD", "READING", "DAY"]
