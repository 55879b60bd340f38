"""Reports compared with their reference SQL, run by DuckDB over the same tables."""

import math
from collections import Counter

import duckdb
import pytest

from conftest import data_dir
from meterline.plans import reference_sql as ref
from meterline.plans import reports

TABLES = ["reading_topic", "update_topic", "keyed_topic", "quad_topic", "avro_topic", "schema_registry"]

CASES = [
    ("read_json_topic", ref.READ_JSON_TOPIC_SQL),
    ("tag_events", ref.TAGGED_READINGS_SQL),
    ("classify_by_threshold", ref.CLASSIFIED_READINGS_SQL),
    ("masked_log_lines", ref.MASKED_LINES_SQL),
    ("tumbling_collect", ref.FIVE_MINUTE_WINDOWS_SQL),
    ("tumbling_collect_daily", ref.DAILY_WINDOWS_SQL),
    ("device_window_summary", ref.WINDOW_SUMMARY_SQL),
    ("messages_per_device", ref.DAILY_MESSAGES_SQL),
    ("count_window_average", ref.PAIR_AVERAGES_SQL),
    ("status_change_alerts", ref.STATUS_CHANGES_SQL),
    ("drop_late_events", ref.LATE_MARKS_SQL),
    ("enrich_latest", ref.ENRICHED_READINGS_SQL),
    ("emit_on_change", ref.VALUE_A_CHANGES_SQL),
    ("count_messages", ref.MESSAGE_COUNTS_SQL),
    ("replay_from_time", ref.REPLAY_FROM_TIME_SQL),
    ("route_changes", ref.ROUTED_CHANGES_SQL),
    ("change_counts_by_device", ref.CHANGE_COUNTS_SQL),
    ("late_events_by_device", ref.LATE_COUNTS_SQL),
    ("status_counts_by_index", ref.INDEX_STATUS_COUNTS_SQL),
]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9) + 0.0
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    d = data_dir(request.param)
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return d, con


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, tables, name, sql):
    d, con = tables
    df = getattr(reports, name)(spark, d)
    cols = df.columns
    got = Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())
    rel = con.sql(sql)
    want = Counter(tuple(norm(v) for v in row) for row in rel.select(*[f'"{c}"' for c in cols]).fetchall())
    assert got == want
