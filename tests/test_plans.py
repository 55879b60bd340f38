"""Physical-plan checks: batch reports stay in the JVM and never window over all rows in one partition."""

import re

import pytest

from conftest import data_dir
from meterline.plans import reports

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")
JVM_ONLY = ["read_json_topic", "dead_letter_split", "rejected_messages_by_partition", "unknown_field_report",
            "redelivered_records", "tumbling_collect", "device_window_summary", "line_window_collect",
            "messages_per_device", "count_window_average", "running_sum", "route_changes", "status_change_alerts",
            "enrich_latest", "enrichment_match_rate", "drop_late_events", "recent_quantiles",
            "recent_quantiles_by_device", "bucket_histogram", "status_counts_by_index", "replay_topic",
            "replay_from_time", "classify_by_threshold", "masked_log_lines", "with_event_time"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def window_groups(line: str) -> list[str]:
    """The top-level bracket groups of a printed Window node: expressions, [partition keys,] [ordering]."""
    text = line[line.index("Window [") + len("Window "):]
    groups, depth, cur = [], 0, ""
    for ch in text:
        if ch == "[":
            depth += 1
            if depth == 1:
                cur = ""
                continue
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(cur)
                continue
        if depth >= 1:
            cur += ch
    return groups


def unpartitioned(line: str) -> bool:
    groups = window_groups(line)
    ordering_only = len(groups) == 2 and (" ASC" in groups[1] or " DESC" in groups[1])
    return ordering_only or (len(groups) >= 3 and not groups[1].strip())


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_batch_reports(spark, name):
    plan = plan_of(getattr(reports, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", ["running_sum", "count_window_average", "status_change_alerts", "enrich_latest",
                                  "drop_late_events", "recent_quantiles_by_device", "redelivered_records"])
def test_every_window_is_partitioned(spark, name):
    plan = plan_of(getattr(reports, name)(spark, data_dir("sf0.001")))
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows, name
    for line in windows:
        # The only window allowed without partition keys runs over the per-slice carry table (one row per slice,
        # at most rows / hot_rows rows), ordered by the slice number alone; event rows are always partitioned.
        carry_only = re.fullmatch(r"_slice#\d+L ASC NULLS FIRST", window_groups(line)[-1].strip()) is not None
        assert not unpartitioned(line) or carry_only, line


def test_window_check_catches_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    bad = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(5).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    line = lambda df: next(x for x in plan_of(df).splitlines() if "Window [" in x)
    assert unpartitioned(line(bad)) and not unpartitioned(line(good))


def test_filters_reach_the_scan(spark):
    plan = plan_of(reports.replay_from_time(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(kafka_ts", plan)
