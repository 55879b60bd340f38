"""Reference SQL (DuckDB dialect) for reports whose result plain SQL can state, used to test the Spark plans.

Each constant reads the topic tables as views under their own names. The strict decoding is written out in SQL:
``json_valid`` plus the checks DuckDB's reader does not make by itself (``NaN`` tokens, trailing commas), the
exact key set, and the JSON type of every field.
"""

from __future__ import annotations

_NUMBER = "('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')"
_INTEGER = "('UBIGINT', 'BIGINT', 'NULL')"
_STRING = "('VARCHAR', 'NULL')"
_KIND = {"string": _STRING, "double": _NUMBER, "long": _INTEGER}
_CAST = {"double": "coalesce(try(json_extract(s, '$.{n}')::DOUBLE), 0.0)",
         "long": "coalesce(try(json_extract(s, '$.{n}')::BIGINT), 0)",
         "string": "json_extract_string(s, '$.{n}')"}


def good_messages_sql(table: str, fields: list[tuple[str, str]]) -> str:
    """A query of the good distinct messages of a JSON topic: coordinates, kafka_ts and the decoded fields."""
    names = ", ".join(f"'{n}'" for n, _ in fields)
    types = "\n    AND ".join(f"coalesce(json_type(s, '$.{n}'), 'NULL') IN {_KIND[k]}" for n, k in fields)
    ranges = "\n    AND ".join(
        f"(json_type(s, '$.{n}') IS DISTINCT FROM 'UBIGINT' OR json_extract(s, '$.{n}')::HUGEINT <= 9223372036854775807)"
        for n, k in fields if k == "long")
    values = ",\n       ".join(_CAST[k].format(n=n) + f" AS {n}" for n, k in fields)
    return f"""
SELECT topic, kafka_partition, kafka_offset, kafka_ts,
       {values}
FROM (
  SELECT *, try(json_type(s)) AS jt, try(json_keys(s)) AS ks
  FROM (
    SELECT topic, kafka_partition, kafka_offset, kafka_ts, try(decode(mv)) AS s
    FROM (SELECT topic, kafka_partition, kafka_offset, any_value(kafka_ts) AS kafka_ts, any_value(msg_value) AS mv
          FROM {table} GROUP BY topic, kafka_partition, kafka_offset) d
  ) m
  WHERE coalesce(json_valid(s), false)
    AND NOT regexp_matches(s, '(^|[\\[:,])\\s*-?(NaN|Infinity)\\s*($|[,}}\\]])')
    AND NOT regexp_matches(s, ',\\s*[}}\\]]')
) v
WHERE jt = 'OBJECT'
  AND len(list_filter(ks, lambda k: k NOT IN ({names}))) = 0
  AND {types}
  AND {ranges}
"""


_READING = [("deviceId", "string"), ("value", "double"), ("timestamp", "long")]
_QUAD = [("deviceId", "string"), ("valueA", "double"), ("valueB", "double"), ("valueC", "double"),
         ("valueD", "double"), ("timestamp", "long")]

GOOD_READINGS_SQL = good_messages_sql("reading_topic", _READING)
GOOD_UPDATES_SQL = good_messages_sql("update_topic", _READING)
GOOD_QUAD_READINGS_SQL = good_messages_sql("quad_topic", _QUAD)

# Good readings with their coordinates, as decoded.
READ_JSON_TOPIC_SQL = GOOD_READINGS_SQL

# Readings tagged with the constant extra field.
TAGGED_READINGS_SQL = f"""
SELECT kafka_partition, kafka_offset, deviceId, value, timestamp, 'ExtraFieldValue' AS extraField
FROM ({GOOD_READINGS_SQL}) g
"""

# Readings labelled by the two inclusive thresholds; NaN compares above everything in DuckDB too.
CLASSIFIED_READINGS_SQL = f"""
SELECT kafka_partition, kafka_offset, deviceId, value, timestamp,
       CASE WHEN value <= 50 THEN 'Value is too low' WHEN value <= 100 THEN 'Value is acceptable'
            ELSE 'Value is too high' END AS status
FROM ({GOOD_READINGS_SQL}) g
"""

# Audit lines with the value hidden.
MASKED_LINES_SQL = f"""
SELECT kafka_partition, kafka_offset,
       'DeviceId: ' || coalesce(deviceId, 'null') || ', Value: ***, Timestamp: ' || timestamp::VARCHAR AS line
FROM ({GOOD_READINGS_SQL}) g
"""


def _windows_sql(size_ms: int) -> str:
    return f"""
SELECT deviceId, start AS startTime, start + {size_ms} AS endTime,
       list(value ORDER BY kafka_ts, kafka_partition, kafka_offset) AS value
FROM (SELECT *, timestamp - (((timestamp % {size_ms}) + {size_ms}) % {size_ms}) AS start
      FROM ({GOOD_READINGS_SQL}) g WHERE deviceId IS NOT NULL) w
GROUP BY deviceId, start
"""


# Each device's values per five-minute window, in arrival order.
FIVE_MINUTE_WINDOWS_SQL = _windows_sql(300_000)
# Each device's values per UTC day, in arrival order.
DAILY_WINDOWS_SQL = _windows_sql(86_400_000)

# Count, min, max and mean per device and five-minute window.
WINDOW_SUMMARY_SQL = f"""
SELECT deviceId, start AS startTime, count(*) AS readings, min(value) AS min_value, max(value) AS max_value,
       sum(value) / count(*) AS mean_value
FROM (SELECT *, timestamp - (((timestamp % 300000) + 300000) % 300000) AS start
      FROM ({GOOD_READINGS_SQL}) g WHERE deviceId IS NOT NULL) w
GROUP BY deviceId, start
"""

# Readings per device and UTC day of event time.
DAILY_MESSAGES_SQL = f"""
SELECT deviceId, CAST(epoch_ms(timestamp) AS DATE) AS day, count(*) AS readings,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM ({GOOD_READINGS_SQL}) g WHERE deviceId IS NOT NULL
GROUP BY deviceId, CAST(epoch_ms(timestamp) AS DATE)
"""

# Pair averages: every two consecutive readings of a device.
PAIR_AVERAGES_SQL = f"""
SELECT deviceId, kafka_partition, kafka_offset, (prev_value + value) / 2 AS average
FROM (SELECT *, row_number() OVER w AS rn, lag(value) OVER w AS prev_value
      FROM ({GOOD_READINGS_SQL}) g WHERE deviceId IS NOT NULL
      WINDOW w AS (PARTITION BY deviceId ORDER BY kafka_ts, kafka_partition, kafka_offset)) p
WHERE rn % 2 = 0
"""

# First readings and status changes per device.
STATUS_CHANGES_SQL = f"""
SELECT deviceId, kafka_partition, kafka_offset, timestamp, status, previous_status
FROM (SELECT *, lag(status) OVER (PARTITION BY deviceId ORDER BY kafka_ts, kafka_partition, kafka_offset)
                AS previous_status,
             row_number() OVER (PARTITION BY deviceId ORDER BY kafka_ts, kafka_partition, kafka_offset) AS rn
      FROM ({CLASSIFIED_READINGS_SQL}) c JOIN ({GOOD_READINGS_SQL}) g USING (kafka_partition, kafka_offset,
                                                                                deviceId, value, timestamp)
      WHERE deviceId IS NOT NULL) s
WHERE rn = 1 OR status <> previous_status
"""

# The zero-delay watermark before each reading and whether its window had closed.
LATE_MARKS_SQL = f"""
SELECT kafka_partition, kafka_offset, deviceId, timestamp, window_end, watermark_before,
       coalesce(window_end <= watermark_before, false) AS late
FROM (SELECT *, timestamp - (((timestamp % 300000) + 300000) % 300000) + 300000 AS window_end,
             max(timestamp) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_before
      FROM ({GOOD_READINGS_SQL}) g WHERE deviceId IS NOT NULL) m
"""

# Readings with the latest earlier calibration update of their device.
ENRICHED_READINGS_SQL = f"""
SELECT kafka_partition, kafka_offset, deviceId, value, enrichValue
FROM (SELECT *, last_value(upd IGNORE NULLS) OVER (
               PARTITION BY deviceId ORDER BY kafka_ts, side, kafka_partition, kafka_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS enrichValue
      FROM (SELECT deviceId, kafka_ts, kafka_partition, kafka_offset, value, 1 AS side, NULL::DOUBLE AS upd
            FROM ({GOOD_READINGS_SQL}) r
            UNION ALL
            SELECT deviceId, kafka_ts, kafka_partition, kafka_offset, NULL, 0, value
            FROM ({GOOD_UPDATES_SQL}) u) b
      WHERE deviceId IS NOT NULL) e
WHERE side = 1 AND enrichValue IS NOT NULL
"""

# Readings whose valueA is the device's first or differs from the previous reading's.
VALUE_A_CHANGES_SQL = f"""
SELECT deviceId, kafka_partition, kafka_offset, valueA AS value, timestamp
FROM (SELECT *, lag(valueA) OVER (PARTITION BY deviceId ORDER BY kafka_ts, kafka_partition, kafka_offset) AS prev
      FROM ({GOOD_QUAD_READINGS_SQL}) q WHERE deviceId IS NOT NULL) c
WHERE prev IS NULL OR valueA <> prev OR isnan(valueA) OR isnan(prev)
"""

# Message counters.
MESSAGE_COUNTS_SQL = f"""
SELECT 'CountOfMessages' AS metric, count(*) AS value FROM ({GOOD_READINGS_SQL}) g
UNION ALL
SELECT 'MessagesProcessed', count(*) FROM ({GOOD_READINGS_SQL}) g
"""

# Distinct messages from 2026-02-10 on, by broker time.
REPLAY_FROM_TIME_SQL = """
SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *
FROM reading_topic WHERE kafka_ts >= TIMESTAMPTZ '2026-02-10 00:00:00+00'
"""

_QUAD_PREV = f"""
SELECT *, row_number() OVER w = 1 AS first_reading,
       lag(valueA) OVER w AS pa, lag(valueB) OVER w AS pb, lag(valueC) OVER w AS pc, lag(valueD) OVER w AS pd
FROM ({GOOD_QUAD_READINGS_SQL}) q WHERE deviceId IS NOT NULL
WINDOW w AS (PARTITION BY deviceId ORDER BY kafka_ts, kafka_partition, kafka_offset)
"""


def _ne(cur: str, prev: str) -> str:
    return f"({cur} <> {prev} OR isnan({cur}) OR isnan({prev}))"


_QUAD_FLAGS = f"""
SELECT *, first_reading OR {_ne('valueA', 'pa')} AS ea, first_reading OR {_ne('valueB', 'pb')} AS eb,
       first_reading OR {_ne('valueC', 'pc')} OR {_ne('valueD', 'pd')} AS ecd
FROM ({_QUAD_PREV}) p
"""

# Change outputs a, b and cd of the four-value readings.
ROUTED_CHANGES_SQL = f"""
SELECT 'a' AS output, deviceId, kafka_partition, kafka_offset, valueA AS value, NULL::DOUBLE AS valueC,
       NULL::DOUBLE AS valueD, timestamp FROM ({_QUAD_FLAGS}) f WHERE ea
UNION ALL
SELECT 'b', deviceId, kafka_partition, kafka_offset, valueB, NULL, NULL, timestamp FROM ({_QUAD_FLAGS}) f WHERE eb
UNION ALL
SELECT 'cd', deviceId, kafka_partition, kafka_offset, NULL, valueC, valueD, timestamp FROM ({_QUAD_FLAGS}) f WHERE ecd
"""

# Readings and change counts per device.
CHANGE_COUNTS_SQL = f"""
SELECT deviceId, count(*) AS readings, count_if(ea) AS a_changes, count_if(eb) AS b_changes,
       count_if(ecd) AS cd_changes
FROM ({_QUAD_FLAGS}) f GROUP BY deviceId
"""

# Late readings per device and UTC day of arrival.
LATE_COUNTS_SQL = f"""
SELECT deviceId, CAST(kafka_ts AS DATE) AS day, count(*) AS readings, count_if(late) AS late,
       max(CASE WHEN late THEN watermark_before - timestamp END) AS max_lateness_ms
FROM ({LATE_MARKS_SQL}) m JOIN ({GOOD_READINGS_SQL}) g USING (kafka_partition, kafka_offset, deviceId, timestamp)
GROUP BY deviceId, CAST(kafka_ts AS DATE)
"""

# Documents per yearly index and status label.
INDEX_STATUS_COUNTS_SQL = f"""
SELECT 'transformandstore-index_' || lpad(year(epoch_ms(timestamp))::VARCHAR, 4, '0') AS index, status,
       count(*) AS documents, min(value) AS min_value, max(value) AS max_value
FROM ({CLASSIFIED_READINGS_SQL}) c GROUP BY 1, 2
"""
