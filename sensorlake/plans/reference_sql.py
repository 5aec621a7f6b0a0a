"""Reference SQL (DuckDB dialect) for the batch queries, used by the tests.

Each constant states what its query returns, written independently of the
Spark plan, over the tables registered as views under their own names.
``PARSED_READINGS_SQL`` is the permissive parse every message query starts
from: field names match exactly, a field of the wrong type is NULL alone, a
bare NaN is kept (DuckDB's JSON reader rejects it, so it is marked first),
zoneless timestamps are UTC, integers are epoch seconds.
"""

from __future__ import annotations

# Parsed readings with the envelope columns; one row per message.
PARSED_READINGS_SQL = r"""
WITH raw AS (
  SELECT topic, "partition", "offset", broker_time, "key", headers, value,
         regexp_replace(try(decode(value)), ':\s*NaN\s*([,}])', ':"__NaN__"\1', 'g') AS txt
  FROM sensor_messages
), obj AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS j FROM raw
), f AS (
  SELECT *,
    json_type(j, '$."DeviceId"') AS t_id, json_type(j, '$."DeviceModel"') AS t_model,
    json_type(j, '$."DeviceType"') AS t_type, json_type(j, '$."Status"') AS t_status,
    json_type(j, '$."CurrentReading"') AS t_reading, json_type(j, '$."BatteryLevel"') AS t_battery,
    json_type(j, '$."Location"') AS t_loc, json_type(j, '$."Timestamp"') AS t_ts
  FROM obj
)
SELECT topic, "partition", "offset", broker_time, "key", headers, value,
  CASE WHEN t_id = 'VARCHAR' THEN json_extract_string(j, '$."DeviceId"') END AS DeviceId,
  CASE WHEN t_model = 'VARCHAR' THEN json_extract_string(j, '$."DeviceModel"') END AS DeviceModel,
  CASE WHEN t_type = 'VARCHAR' THEN json_extract_string(j, '$."DeviceType"') END AS DeviceType,
  CASE WHEN t_status = 'VARCHAR' THEN json_extract_string(j, '$."Status"') END AS Status,
  CASE WHEN t_reading IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract(j, '$."CurrentReading"')::VARCHAR AS FLOAT)
       WHEN t_reading = 'VARCHAR' AND json_extract_string(j, '$."CurrentReading"') = '__NaN__' THEN 'NaN'::FLOAT END AS CurrentReading,
  CASE WHEN t_battery IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract(j, '$."BatteryLevel"')::VARCHAR AS FLOAT)
       WHEN t_battery = 'VARCHAR' AND json_extract_string(j, '$."BatteryLevel"') = '__NaN__' THEN 'NaN'::FLOAT END AS BatteryLevel,
  CASE WHEN t_loc IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract(j, '$."Location"')::VARCHAR AS FLOAT) END AS Location,
  CASE WHEN t_loc = 'VARCHAR' THEN json_extract_string(j, '$."Location"') END AS location_text,
  CASE WHEN t_ts = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$."Timestamp"'), '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d') THEN try_cast(json_extract_string(j, '$."Timestamp"') AS TIMESTAMPTZ)
       WHEN t_ts IN ('BIGINT', 'UBIGINT') THEN to_timestamp(json_extract(j, '$."Timestamp"')::BIGINT) END AS "Timestamp",
  j IS NULL AS unparseable
FROM f
"""

# Sliding 5-minute windows by 1 minute: each timestamped reading in five windows.
_WINDOWS = r"""
readings AS ({parsed}),
w AS (
  SELECT r.*, date_trunc('minute', r."Timestamp") - g.i * INTERVAL 1 MINUTE AS window_start
  FROM readings r, range(5) g(i) WHERE r."Timestamp" IS NOT NULL
)
"""

WINDOWED_METRICS_SQL = (
    "WITH "
    + _WINDOWS.format(parsed=PARSED_READINGS_SQL)
    + r"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, DeviceType,
  avg(CurrentReading::DOUBLE) AS avg_reading, max(CurrentReading)::DOUBLE AS max_reading,
  min(CurrentReading)::DOUBLE AS min_reading, stddev_samp(CurrentReading::DOUBLE) AS stddev_reading,
  avg(BatteryLevel::DOUBLE) AS avg_battery, count(*)::BIGINT AS number_of_readings
FROM w GROUP BY window_start, DeviceType
"""
)

DEVICE_HEALTH_SQL = (
    "WITH "
    + _WINDOWS.format(parsed=PARSED_READINGS_SQL)
    + r"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, DeviceType,
  avg(BatteryLevel::DOUBLE) AS avg_battery,
  (count(*) FILTER (WHERE Status = 'ERROR'))::BIGINT AS error_count,
  (count(*) FILTER (WHERE BatteryLevel < 20 AND NOT isnan(BatteryLevel)))::BIGINT AS low_battery_count
FROM w GROUP BY window_start, DeviceType
"""
)

ALERT_METRICS_SQL = (
    "WITH "
    + _WINDOWS.format(parsed=PARSED_READINGS_SQL)
    + r"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, DeviceType,
  (count(*) FILTER (WHERE CurrentReading > 30))::BIGINT AS high_temp_alerts,
  (count(*) FILTER (WHERE BatteryLevel < 15 AND NOT isnan(BatteryLevel)))::BIGINT AS critical_battery_alerts,
  (count(*) FILTER (WHERE Status = 'ERROR'))::BIGINT AS error_alerts
FROM w GROUP BY window_start, DeviceType
"""
)

DISTINCT_DEVICES_PER_WINDOW_SQL = (
    "WITH "
    + _WINDOWS.format(parsed=PARSED_READINGS_SQL)
    + r"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, DeviceType,
  count(DISTINCT DeviceId)::BIGINT AS n_devices, count(*)::BIGINT AS n_readings
FROM w GROUP BY window_start, DeviceType
"""
)

TUMBLING_HOURLY_METRICS_SQL = (
    "WITH readings AS ("
    + PARSED_READINGS_SQL
    + r""")
SELECT date_trunc('hour', "Timestamp") AS window_start, date_trunc('hour', "Timestamp") + INTERVAL 1 HOUR AS window_end, DeviceType,
  avg(CurrentReading::DOUBLE) AS avg_reading, max(CurrentReading)::DOUBLE AS max_reading,
  min(CurrentReading)::DOUBLE AS min_reading, stddev_samp(CurrentReading::DOUBLE) AS stddev_reading,
  avg(BatteryLevel::DOUBLE) AS avg_battery, count(*)::BIGINT AS number_of_readings
FROM readings WHERE "Timestamp" IS NOT NULL GROUP BY 1, 2, 3
"""
)

PARSE_MESSAGES_SQL = (
    "SELECT DeviceId, DeviceModel, DeviceType, Status, CurrentReading, BatteryLevel, Location, \"Timestamp\" FROM ("
    + PARSED_READINGS_SQL
    + ")"
)

_STATUS = r"""CASE WHEN upper(regexp_replace(regexp_replace(Status, '^StatusType\.', ''), '^\s+|\s+$', '', 'g')) IN ('ON', 'OFF', 'MAINTENANCE', 'ERROR')
  THEN upper(regexp_replace(regexp_replace(Status, '^StatusType\.', ''), '^\s+|\s+$', '', 'g')) END"""

NORMALIZE_STATUS_SQL = (
    "SELECT DeviceId, \"Timestamp\", Status AS raw_status, " + _STATUS + " AS status FROM (" + PARSED_READINGS_SQL + ")"
)

DAILY_TYPE_SUMMARY_SQL = (
    "WITH readings AS ("
    + PARSED_READINGS_SQL
    + r""")
SELECT "Timestamp"::DATE AS day, DeviceType, count(*)::BIGINT AS n_readings, count(DISTINCT DeviceId)::BIGINT AS n_devices,
  min(CurrentReading)::DOUBLE AS min_reading, max(CurrentReading)::DOUBLE AS max_reading, avg(CurrentReading::DOUBLE) AS avg_reading,
  (count(*) FILTER (WHERE """
    + _STATUS
    + r""" = 'ERROR'))::BIGINT AS n_errors
FROM readings WHERE "Timestamp" IS NOT NULL GROUP BY 1, 2
"""
)

EVENT_LAG_STATS_SQL = (
    "WITH readings AS ("
    + PARSED_READINGS_SQL
    + r"""), l AS (
  SELECT topic, broker_time, (epoch_us(broker_time) - epoch_us("Timestamp")) / 1e6 AS lag FROM readings WHERE "Timestamp" IS NOT NULL)
SELECT topic, date_trunc('hour', broker_time) AS hour, count(*)::BIGINT AS n_messages, min(lag) AS min_lag, max(lag) AS max_lag,
  avg(lag) AS avg_lag, (count(*) FILTER (WHERE lag > 600))::BIGINT AS n_late, (count(*) FILTER (WHERE lag < 0))::BIGINT AS n_ahead
FROM l GROUP BY 1, 2
"""
)

DEDUPE_ARCHIVE_ROWS_SQL = r"""
SELECT DeviceId, DeviceModel, DeviceType, Status, CurrentReading, BatteryLevel, Location, "Timestamp", count(*)::BIGINT AS copies
FROM reading_archive GROUP BY ALL
"""

DEVICE_REGISTRY_HISTORY_SQL = r"""
WITH v AS (
  SELECT device_id, updated_at, s.status AS status, s.group_id AS group_id, s.latitude AS latitude,
         s.longitude AS longitude, s.last_maintenance AS last_maintenance
  FROM (SELECT lower(device_id) AS device_id, updated_at,
               max({'device_model': device_model, 'device_type': device_type, 'latitude': latitude, 'longitude': longitude,
                    'group_id': group_id, 'installed_at': installed_at, 'last_maintenance': last_maintenance, 'status': status}) AS s
        FROM device_registry GROUP BY 1, 2)
)
SELECT device_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY device_id ORDER BY updated_at) AS valid_to,
  lead(updated_at) OVER (PARTITION BY device_id ORDER BY updated_at) IS NULL AS is_current,
  status, group_id, latitude, longitude, last_maintenance
FROM v
"""

PARSE_SENSOR_LOG_SQL = r"""
WITH l AS (SELECT log_file, line_no, split_part(line, chr(10), 1) AS first FROM sensor_log)
SELECT log_file, line_no,
  nullif(regexp_extract(log_file, 'sensor_(.*?)\.log', 1), '') AS device_id,
  try_strptime(nullif(regexp_extract(first, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})', 1), ''), '%Y-%m-%d %H:%M:%S,%g')::TIMESTAMPTZ AS logged_at,
  CASE WHEN regexp_extract(first, '^\S+ \S+\s+(\S+)', 1) IN ('INFO', 'WARN', 'CRIT', 'ERROR') THEN regexp_extract(first, '^\S+ \S+\s+(\S+)', 1) END AS level,
  CASE WHEN regexp_extract(first, '^\S+ \S+\s+(\S+)', 1) = 'WARN' AND regexp_matches(first, '\bspike\b')
       THEN try_cast(nullif(regexp_extract(first, 'delta=([+-]?[0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE) END AS delta,
  CASE WHEN regexp_extract(first, '^\S+ \S+\s+(\S+)', 1) = 'WARN' AND regexp_matches(first, '\bspike\b')
       THEN nullif(regexp_extract(first, 'delta=[+-]?[0-9]+(?:\.[0-9]+)?(\S*)', 1), '') END AS unit
FROM l
"""


def _over_readings(body: str) -> str:
    return "WITH readings AS (" + PARSED_READINGS_SQL + ")" + body


FUSED_WINDOW_METRICS_SQL = (
    "WITH "
    + _WINDOWS.format(parsed=PARSED_READINGS_SQL)
    + r"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, DeviceType,
  avg(CurrentReading::DOUBLE) AS avg_reading, max(CurrentReading)::DOUBLE AS max_reading,
  min(CurrentReading)::DOUBLE AS min_reading, stddev_samp(CurrentReading::DOUBLE) AS stddev_reading,
  avg(BatteryLevel::DOUBLE) AS avg_battery, count(*)::BIGINT AS number_of_readings,
  (count(*) FILTER (WHERE Status = 'ERROR'))::BIGINT AS error_count,
  (count(*) FILTER (WHERE BatteryLevel < 20 AND NOT isnan(BatteryLevel)))::BIGINT AS low_battery_count,
  (count(*) FILTER (WHERE CurrentReading > 30))::BIGINT AS high_temp_alerts,
  (count(*) FILTER (WHERE BatteryLevel < 15 AND NOT isnan(BatteryLevel)))::BIGINT AS critical_battery_alerts,
  (count(*) FILTER (WHERE Status = 'ERROR'))::BIGINT AS error_alerts
FROM w GROUP BY window_start, DeviceType
"""
)

DEVICE_WINDOW_METRICS_SQL = (
    "WITH "
    + _WINDOWS.format(parsed=PARSED_READINGS_SQL)
    + r"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, DeviceId,
  avg(CurrentReading::DOUBLE) AS avg_reading, max(CurrentReading)::DOUBLE AS max_reading,
  min(CurrentReading)::DOUBLE AS min_reading, stddev_samp(CurrentReading::DOUBLE) AS stddev_reading,
  avg(BatteryLevel::DOUBLE) AS avg_battery, count(*)::BIGINT AS number_of_readings
FROM w GROUP BY window_start, DeviceId
"""
)

_LOCATED = r"""
, m AS (
  SELECT *,
    regexp_extract(location_text, '^\s*\(\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\)\s*$', ['lat', 'lon']) AS g
  FROM readings)
, located AS (
  SELECT *,
    CASE WHEN try_cast(g.lat AS DOUBLE) BETWEEN -90 AND 90 AND try_cast(g.lon AS DOUBLE) BETWEEN -180 AND 180 THEN try_cast(g.lat AS DOUBLE) END AS latitude,
    CASE WHEN try_cast(g.lat AS DOUBLE) BETWEEN -90 AND 90 AND try_cast(g.lon AS DOUBLE) BETWEEN -180 AND 180 THEN try_cast(g.lon AS DOUBLE) END AS longitude
  FROM m)
"""

RECOVER_LOCATION_SQL = _over_readings(_LOCATED + r"""
SELECT DeviceId, "Timestamp", location_text, latitude, longitude FROM located
""")

CLAMP_READINGS_SQL = _over_readings(
    r"""
SELECT DeviceId, DeviceType, "Timestamp", CurrentReading,
  CASE WHEN CurrentReading IS NULL OR isnan(CurrentReading) THEN CurrentReading
       WHEN DeviceType = 'Temperature' AND CurrentReading < -50 THEN -50::FLOAT
       WHEN DeviceType = 'Temperature' AND CurrentReading > 60 THEN 60::FLOAT
       WHEN DeviceType = 'Humidity' AND CurrentReading < 0 THEN 0::FLOAT
       WHEN DeviceType = 'Humidity' AND CurrentReading > 100 THEN 100::FLOAT
       ELSE CurrentReading END AS clamped_reading,
  coalesce(NOT isnan(CurrentReading) AND ((DeviceType = 'Temperature' AND (CurrentReading < -50 OR CurrentReading > 60))
                                       OR (DeviceType = 'Humidity' AND (CurrentReading < 0 OR CurrentReading > 100))), false) AS was_clamped
FROM readings
"""
)

MESSAGE_KEY_MISMATCH_SQL = _over_readings(
    r"""
, k AS (SELECT topic, "partition", "offset", decode("key") AS key_text, DeviceId FROM readings)
SELECT topic, "partition", "offset", key_text, DeviceId,
  CASE WHEN key_text IS NULL AND DeviceId IS NULL THEN 'both_missing' WHEN key_text IS NULL THEN 'no_key'
       WHEN DeviceId IS NULL THEN 'no_device' ELSE 'differs' END AS problem
FROM k WHERE key_text IS DISTINCT FROM DeviceId OR (key_text IS NULL AND DeviceId IS NULL)
"""
)

DEDUPE_MESSAGES_SQL = r"""
WITH m AS (
  SELECT *, row_number() OVER (
      PARTITION BY "key", value,
        CASE WHEN value IS NULL OR octet_length(value) = 0 THEN topic END,
        CASE WHEN value IS NULL OR octet_length(value) = 0 THEN "partition" END,
        CASE WHEN value IS NULL OR octet_length(value) = 0 THEN "offset" END
      ORDER BY broker_time, "partition", "offset") AS rn,
    count(*) OVER (
      PARTITION BY "key", value,
        CASE WHEN value IS NULL OR octet_length(value) = 0 THEN topic END,
        CASE WHEN value IS NULL OR octet_length(value) = 0 THEN "partition" END,
        CASE WHEN value IS NULL OR octet_length(value) = 0 THEN "offset" END) AS copies
  FROM sensor_messages)
SELECT topic, "partition", "offset", broker_time, "key", value, copies::BIGINT AS copies FROM m WHERE rn = 1
"""

GATEWAY_TRAFFIC_HOURLY_SQL = r"""
SELECT date_trunc('hour', broker_time) AS hour, topic,
  decode(list_filter(headers, lambda h: h."key" = 'source')[1]."value") AS gateway,
  count(*)::BIGINT AS n_messages, sum(coalesce(octet_length(value), 0))::BIGINT AS payload_bytes,
  (count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0))::BIGINT AS n_empty
FROM sensor_messages GROUP BY ALL
"""

TOP_DEVICES_BY_MESSAGES_SQL = r"""
WITH c AS (SELECT decode("key") AS device_id, count(*) AS n FROM sensor_messages WHERE "key" IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY n DESC, device_id))::INTEGER AS rank, device_id, n::BIGINT AS n_messages,
  n / (SELECT count(*) FROM sensor_messages) AS share
FROM c ORDER BY n DESC, device_id LIMIT 10
"""

HOURLY_READING_PROFILE_SQL = _over_readings(
    r"""
SELECT DeviceType, hour("Timestamp")::INTEGER AS hour_of_day, count(*)::BIGINT AS n_readings,
  avg(CurrentReading::DOUBLE) AS avg_reading, stddev_samp(CurrentReading::DOUBLE) AS stddev_reading
FROM readings WHERE "Timestamp" IS NOT NULL AND DeviceType IN ('Temperature', 'Humidity')
  AND CurrentReading IS NOT NULL AND NOT isnan(CurrentReading)
GROUP BY 1, 2
"""
)

READING_STATS_ROLLUP_SQL = _over_readings(
    r"""
SELECT (2 - grouping(DeviceType) - grouping(DeviceModel))::INTEGER AS level, DeviceType, DeviceModel,
  count(*)::BIGINT AS n_readings, (count(*) FILTER (WHERE CurrentReading IS NULL))::BIGINT AS n_null_reading,
  avg(CurrentReading::DOUBLE) AS avg_reading, min(CurrentReading)::DOUBLE AS min_reading, max(CurrentReading)::DOUBLE AS max_reading
FROM readings GROUP BY ROLLUP (DeviceType, DeviceModel)
"""
)

ENRICH_WITH_CATALOGUE_SQL = _over_readings(
    r"""
SELECT r.DeviceId, r.DeviceType, r.DeviceModel, r."Timestamp", r.CurrentReading, c.unit, c.device_model IS NOT NULL AS in_catalogue
FROM readings r LEFT JOIN sensor_models c ON r.DeviceType = c.device_type AND r.DeviceModel = c.device_model
"""
)

ERROR_RATE_BY_MODEL_SQL = _over_readings(
    r"""
, e AS (
  SELECT DeviceType, model, """
    + _STATUS
    + r""" AS status
  FROM (SELECT r.DeviceType, r.Status, CASE WHEN c.device_model IS NOT NULL THEN r.DeviceModel ELSE 'unknown' END AS model
        FROM readings r LEFT JOIN sensor_models c ON r.DeviceType = c.device_type AND r.DeviceModel = c.device_model))
SELECT DeviceType, model, count(*)::BIGINT AS n_readings, (count(*) FILTER (WHERE status = 'ERROR'))::BIGINT AS n_errors,
  (count(*) FILTER (WHERE status IS NULL))::BIGINT AS n_unknown_status,
  (count(*) FILTER (WHERE status = 'ERROR')) / count(*) AS error_rate
FROM e GROUP BY 1, 2
"""
)

BATTERY_DEPLETION_SQL = _over_readings(
    r"""
, v AS (SELECT DeviceId, "Timestamp", BatteryLevel::DOUBLE AS b FROM readings
        WHERE DeviceId IS NOT NULL AND "Timestamp" IS NOT NULL AND BatteryLevel IS NOT NULL AND NOT isnan(BatteryLevel))
, l AS (SELECT DeviceId, max("Timestamp") AS last_seen FROM v GROUP BY 1)
SELECT l.DeviceId, l.last_seen, min(v.b) AS battery_level, min(v.b) <= 0 AS is_empty,
  (CASE WHEN min(v.b) <= 0 THEN 0 ELSE ceil(min(v.b) / 0.5) END)::BIGINT AS readings_left
FROM l JOIN v ON v.DeviceId = l.DeviceId AND v."Timestamp" = l.last_seen GROUP BY 1, 2
"""
)

DEVICE_LATEST_STATE_SQL = _over_readings(
    r"""
, v AS (SELECT * FROM readings WHERE DeviceId IS NOT NULL AND "Timestamp" IS NOT NULL)
SELECT DeviceId, max("Timestamp") AS last_seen,
  arg_max_null(CurrentReading, ("Timestamp", broker_time, "partition", "offset")) AS last_reading,
  arg_max_null(BatteryLevel, ("Timestamp", broker_time, "partition", "offset")) AS last_battery,
  arg_max_null("""
    + _STATUS
    + r""", ("Timestamp", broker_time, "partition", "offset")) AS last_status,
  count(*)::BIGINT AS n_readings
FROM v GROUP BY 1
"""
)

UNREGISTERED_DEVICES_SQL = _over_readings(
    r"""
SELECT lower(DeviceId) AS DeviceId, count(*)::BIGINT AS n_messages, min("Timestamp") AS first_seen, max("Timestamp") AS last_seen
FROM readings WHERE DeviceId IS NOT NULL AND lower(DeviceId) NOT IN (SELECT lower(device_id) FROM device_registry)
GROUP BY 1
"""
)

_CURRENT_REGISTRY = r"""
current_devices AS (
  SELECT device_id, s.updated_at AS updated_at, s.device_model AS device_model, s.device_type AS device_type, s.latitude AS latitude,
         s.longitude AS longitude, s.group_id AS group_id, s.installed_at AS installed_at, s.last_maintenance AS last_maintenance,
         s.status AS status, n_versions
  FROM (SELECT lower(device_id) AS device_id, count(DISTINCT updated_at)::BIGINT AS n_versions,
               max({'updated_at': updated_at, 'device_model': device_model, 'device_type': device_type, 'latitude': latitude,
                    'longitude': longitude, 'group_id': group_id, 'installed_at': installed_at,
                    'last_maintenance': last_maintenance, 'status': status}) AS s
        FROM device_registry GROUP BY 1))
"""

DEVICE_REGISTRY_UPSERT_SQL = "WITH " + _CURRENT_REGISTRY + r"""
SELECT device_id, device_model, device_type, latitude, longitude, group_id, installed_at, last_maintenance, status, updated_at, n_versions
FROM current_devices
"""

SILENT_DEVICES_SQL = (
    "WITH readings AS ("
    + PARSED_READINGS_SQL
    + "), "
    + _CURRENT_REGISTRY
    + r"""
SELECT c.device_id, c.group_id, c.updated_at,
  (SELECT max(a."Timestamp") FROM reading_archive a WHERE lower(a.DeviceId) = c.device_id) AS last_archive_reading
FROM current_devices c
WHERE c.status = 'ON'
  AND c.device_id NOT IN (SELECT lower(DeviceId) FROM readings WHERE DeviceId IS NOT NULL AND "Timestamp" IS NOT NULL)
"""
)

GROUP_HOURLY_METRICS_SQL = (
    "WITH readings AS ("
    + PARSED_READINGS_SQL
    + "), "
    + _CURRENT_REGISTRY
    + r"""
SELECT date_trunc('hour', r."Timestamp") AS hour, c.group_id, r.DeviceType, count(*)::BIGINT AS n_readings,
  count(DISTINCT lower(r.DeviceId))::BIGINT AS n_devices, avg(r.CurrentReading::DOUBLE) AS avg_reading,
  (count(*) FILTER (WHERE r.CurrentReading > 30))::BIGINT AS n_high
FROM readings r LEFT JOIN current_devices c ON lower(r.DeviceId) = c.device_id
WHERE r.DeviceId IS NOT NULL AND r."Timestamp" IS NOT NULL
GROUP BY 1, 2, 3
"""
)

READINGS_WITH_REGISTRY_AS_OF_SQL = (
    "WITH readings AS ("
    + PARSED_READINGS_SQL
    + "), h AS ("
    + DEVICE_REGISTRY_HISTORY_SQL
    + r""")
SELECT r.DeviceId, r."Timestamp", r.CurrentReading, h.device_id IS NOT NULL AS matched, h.group_id, h.status, h.latitude, h.longitude
FROM readings r LEFT JOIN h ON lower(r.DeviceId) = h.device_id AND h.valid_from <= r."Timestamp"
  AND (h.valid_to IS NULL OR r."Timestamp" < h.valid_to)
WHERE r.DeviceId IS NOT NULL AND r."Timestamp" IS NOT NULL
"""
)

QUARANTINE_BAD_MESSAGES_SQL = _over_readings(
    r"""
, q AS (
  SELECT topic, "partition", "offset", try(decode(value)) AS raw_value,
    CASE WHEN unparseable THEN 'unparseable' WHEN DeviceId IS NULL THEN 'no_device' WHEN "Timestamp" IS NULL THEN 'no_time'
         WHEN DeviceType IS NULL OR DeviceType NOT IN ('Temperature', 'Humidity') THEN 'bad_type'
         WHEN CurrentReading IS NULL OR isnan(CurrentReading) THEN 'bad_reading' END AS reason
  FROM readings)
SELECT topic, "partition", "offset", reason, raw_value FROM q WHERE reason IS NOT NULL
"""
)

SEASONAL_ADJUST_SQL = _over_readings(
    r"""
, t AS (
  SELECT DeviceId, DeviceType, "Timestamp", CurrentReading,
    hour("Timestamp") + minute("Timestamp") / 60.0 AS h, dayofyear("Timestamp") AS d FROM readings)
, c AS (
  SELECT *,
    CASE WHEN DeviceType = 'Temperature' THEN 10 * sin(2 * pi() * (h - 6) / 24) WHEN DeviceType = 'Humidity' THEN 10 * sin(2 * pi() * (h + 4) / 24) END AS daily,
    CASE WHEN DeviceType = 'Temperature' THEN 5 * sin(2 * pi() * (d - 172) / 365) WHEN DeviceType = 'Humidity' THEN 5 * sin(2 * pi() * (d - 355) / 365) END AS annual
  FROM t)
SELECT DeviceId, DeviceType, "Timestamp", CurrentReading, daily, annual, CurrentReading::DOUBLE - daily - annual AS adjusted FROM c
"""
)

READING_ANOMALIES_SQL = (
    "WITH s AS ("
    + SEASONAL_ADJUST_SQL
    + r"""), a AS (SELECT * FROM s WHERE DeviceId IS NOT NULL AND adjusted IS NOT NULL AND NOT isnan(adjusted))
, m AS (SELECT DeviceId, median(adjusted) AS m FROM a GROUP BY 1)
SELECT a.DeviceId, a.DeviceType, a."Timestamp", a.CurrentReading, a.adjusted, m.m AS median_adjusted, a.adjusted - m.m AS deviation
FROM a JOIN m USING (DeviceId)
WHERE abs(a.adjusted - m.m) > 4 * CASE WHEN a.DeviceType = 'Temperature' THEN 0.5 ELSE 1.0 END
"""
)

LOCATION_GRID_METRICS_SQL = _over_readings(_LOCATED + r"""
SELECT "Timestamp"::DATE AS day, (floor(latitude / 10) * 10)::INTEGER AS cell_lat, (floor(longitude / 10) * 10)::INTEGER AS cell_lon,
  DeviceType, count(*)::BIGINT AS n_readings, count(DISTINCT DeviceId)::BIGINT AS n_devices, avg(CurrentReading::DOUBLE) AS avg_reading
FROM located WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND "Timestamp" IS NOT NULL
GROUP BY 1, 2, 3, 4
""")

VALID_READINGS_SQL = _over_readings(
    r"""
SELECT DeviceId, DeviceModel, DeviceType, Status, CurrentReading, BatteryLevel, Location, "Timestamp" FROM readings
WHERE NOT unparseable AND DeviceId IS NOT NULL AND "Timestamp" IS NOT NULL AND DeviceType IN ('Temperature', 'Humidity')
  AND CurrentReading IS NOT NULL AND NOT isnan(CurrentReading)
"""
)

LATE_ARRIVALS_SQL = _over_readings(
    r"""
, s AS (
  SELECT *, max("Timestamp") OVER (ORDER BY broker_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS seen_max
  FROM readings WHERE "Timestamp" IS NOT NULL)
SELECT topic, "partition", "offset", DeviceId, "Timestamp", broker_time, seen_max,
  (epoch_us(seen_max) - epoch_us("Timestamp")) / 1e6 AS lateness_seconds
FROM s WHERE "Timestamp" < seen_max - INTERVAL 10 MINUTE
"""
)

CLEAN_WINDOW_METRICS_SQL = (
    "WITH deduped AS (SELECT *, NULL AS headers FROM ("
    + DEDUPE_MESSAGES_SQL
    + ")), readings AS ("
    + PARSED_READINGS_SQL.replace("FROM sensor_messages", "FROM deduped")
    + r"""), c AS (
  SELECT "Timestamp", DeviceType, BatteryLevel, """
    + _STATUS
    + r""" AS status,
    CASE WHEN CurrentReading IS NULL OR isnan(CurrentReading) THEN CurrentReading
         WHEN DeviceType = 'Temperature' AND CurrentReading < -50 THEN -50::FLOAT
         WHEN DeviceType = 'Temperature' AND CurrentReading > 60 THEN 60::FLOAT
         WHEN DeviceType = 'Humidity' AND CurrentReading < 0 THEN 0::FLOAT
         WHEN DeviceType = 'Humidity' AND CurrentReading > 100 THEN 100::FLOAT
         ELSE CurrentReading END AS r
  FROM readings WHERE "Timestamp" IS NOT NULL AND DeviceType IN ('Temperature', 'Humidity')),
w AS (SELECT c.*, date_trunc('minute', "Timestamp") - g.i * INTERVAL 1 MINUTE AS window_start FROM c, range(5) g(i))
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, DeviceType, count(*)::BIGINT AS number_of_readings,
  avg(r::DOUBLE) AS avg_reading, max(r)::DOUBLE AS max_reading, min(r)::DOUBLE AS min_reading, stddev_samp(r::DOUBLE) AS stddev_reading,
  (count(*) FILTER (WHERE status = 'ERROR'))::BIGINT AS error_count,
  (count(*) FILTER (WHERE BatteryLevel < 20 AND NOT isnan(BatteryLevel)))::BIGINT AS low_battery_count,
  (count(*) FILTER (WHERE DeviceType = 'Temperature' AND r > 30))::BIGINT AS high_reading_count
FROM w GROUP BY window_start, DeviceType
"""
)

BACKFILL_METRICS_FROM_ARCHIVE_SQL = FUSED_WINDOW_METRICS_SQL.replace(
    "readings AS (" + PARSED_READINGS_SQL + ")", "readings AS (SELECT * FROM reading_archive)"
)

_BATTERY_LEVELS = BATTERY_DEPLETION_SQL

LOW_BATTERY_DEVICES_BY_GROUP_SQL = (
    "WITH b AS ("
    + _BATTERY_LEVELS
    + "), "
    + _CURRENT_REGISTRY
    + r"""
SELECT c.group_id, count(b.battery_level)::BIGINT AS n_devices,
  (count(*) FILTER (WHERE b.battery_level < 20))::BIGINT AS n_low,
  (count(*) FILTER (WHERE b.battery_level < 15))::BIGINT AS n_critical,
  (count(*) FILTER (WHERE b.battery_level <= 0))::BIGINT AS n_empty,
  avg(b.battery_level) AS avg_level
FROM b LEFT JOIN current_devices c ON lower(b.DeviceId) = c.device_id
GROUP BY 1
"""
)

SENSOR_DAILY_REPORT_SQL = (
    "WITH readings AS ("
    + PARSED_READINGS_SQL
    + "), "
    + _CURRENT_REGISTRY
    + r""", e AS (
  SELECT r.*, m.unit,
    CASE WHEN r.CurrentReading IS NULL OR isnan(r.CurrentReading) THEN r.CurrentReading
         WHEN r.DeviceType = 'Temperature' AND r.CurrentReading < -50 THEN -50::FLOAT
         WHEN r.DeviceType = 'Temperature' AND r.CurrentReading > 60 THEN 60::FLOAT
         WHEN r.DeviceType = 'Humidity' AND r.CurrentReading < 0 THEN 0::FLOAT
         WHEN r.DeviceType = 'Humidity' AND r.CurrentReading > 100 THEN 100::FLOAT
         ELSE r.CurrentReading END AS clamped
  FROM readings r LEFT JOIN sensor_models m ON r.DeviceType = m.device_type AND r.DeviceModel = m.device_model
  WHERE r.DeviceId IS NOT NULL AND r."Timestamp" IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY DeviceId, "Timestamp"::DATE
      ORDER BY "Timestamp" DESC, BatteryLevel ASC NULLS LAST) AS rn
  FROM e)
SELECT k.DeviceId, k.day, k.n_readings, k.min_reading, k.max_reading, k.avg_reading, k.n_errors,
  l.BatteryLevel AS last_battery, l.unit, c.group_id
FROM (SELECT DeviceId, "Timestamp"::DATE AS day, count(*)::BIGINT AS n_readings, min(clamped)::DOUBLE AS min_reading,
             max(clamped)::DOUBLE AS max_reading, avg(clamped::DOUBLE) AS avg_reading,
             (count(*) FILTER (WHERE """
    + _STATUS
    + r""" = 'ERROR'))::BIGINT AS n_errors
      FROM e GROUP BY 1, 2) k
JOIN ranked l ON l.DeviceId = k.DeviceId AND l."Timestamp"::DATE = k.day AND l.rn = 1
LEFT JOIN current_devices c ON lower(k.DeviceId) = c.device_id
"""
)

_ARCHIVE_ADJUSTED = r"""
a AS (
  SELECT DeviceId, DeviceType, "Timestamp", CurrentReading,
    CurrentReading::DOUBLE
      - CASE WHEN DeviceType = 'Temperature' THEN 10 * sin(2 * pi() * (hour("Timestamp") + minute("Timestamp") / 60.0 - 6) / 24)
             WHEN DeviceType = 'Humidity' THEN 10 * sin(2 * pi() * (hour("Timestamp") + minute("Timestamp") / 60.0 + 4) / 24) END
      - CASE WHEN DeviceType = 'Temperature' THEN 5 * sin(2 * pi() * (dayofyear("Timestamp") - 172) / 365)
             WHEN DeviceType = 'Humidity' THEN 5 * sin(2 * pi() * (dayofyear("Timestamp") - 355) / 365) END AS adjusted
  FROM reading_archive),
v AS (SELECT * FROM a WHERE DeviceId IS NOT NULL AND adjusted IS NOT NULL AND NOT isnan(adjusted)),
m AS (SELECT DeviceId, median(adjusted) AS m FROM v GROUP BY 1)
"""

ANOMALY_RULE_QUALITY_SQL = (
    "WITH log AS ("
    + PARSE_SENSOR_LOG_SQL
    + "), labels AS (SELECT DISTINCT device_id, logged_at FROM log WHERE level = 'WARN' AND delta IS NOT NULL), "
    + _ARCHIVE_ADJUSTED
    + r""", f AS (
  SELECT v.DeviceType,
    abs(v.adjusted - m.m) > 4 * CASE WHEN v.DeviceType = 'Temperature' THEN 0.5 ELSE 1.0 END AS flagged,
    EXISTS (SELECT 1 FROM labels l WHERE l.device_id = v.DeviceId AND l.logged_at = date_trunc('millisecond', v."Timestamp")) AS labelled
  FROM v JOIN m USING (DeviceId))
SELECT DeviceType, count(*)::BIGINT AS n_rows, (count(*) FILTER (WHERE flagged))::BIGINT AS n_flagged,
  (count(*) FILTER (WHERE labelled))::BIGINT AS n_labelled, (count(*) FILTER (WHERE flagged AND labelled))::BIGINT AS n_both,
  (count(*) FILTER (WHERE flagged AND labelled)) / nullif(count(*) FILTER (WHERE flagged), 0) AS precision,
  (count(*) FILTER (WHERE flagged AND labelled)) / nullif(count(*) FILTER (WHERE labelled), 0) AS recall
FROM f GROUP BY 1
"""
)

METRIC_INVARIANTS_CHECK_SQL = (
    "WITH wm AS ("
    + WINDOWED_METRICS_SQL
    + "), dh AS ("
    + DEVICE_HEALTH_SQL
    + "), am AS ("
    + ALERT_METRICS_SQL
    + "), readings AS ("
    + PARSED_READINGS_SQL
    + r"""),
k AS (
  SELECT coalesce(wm.window_start, dh.window_start, am.window_start) AS window_start,
    wm.window_start IS NOT NULL AND dh.window_start IS NOT NULL AND am.window_start IS NOT NULL AS all_present,
    wm.avg_battery AS wb, dh.avg_battery AS hb, dh.error_count, am.error_alerts, am.critical_battery_alerts, dh.low_battery_count
  FROM wm FULL JOIN dh ON wm.window_start = dh.window_start AND wm.DeviceType IS NOT DISTINCT FROM dh.DeviceType
          FULL JOIN am ON coalesce(wm.window_start, dh.window_start) = am.window_start
                      AND coalesce(wm.DeviceType, dh.DeviceType) IS NOT DISTINCT FROM am.DeviceType)
SELECT * FROM (VALUES
  ('same_keys', (SELECT count(*) FILTER (WHERE NOT all_present) FROM k)::BIGINT),
  ('battery_equal', (SELECT count(*) FILTER (WHERE all_present AND wb IS DISTINCT FROM hb AND NOT (isnan(wb) AND isnan(hb))) FROM k)::BIGINT),
  ('errors_equal', (SELECT count(*) FILTER (WHERE all_present AND error_count IS DISTINCT FROM error_alerts) FROM k)::BIGINT),
  ('critical_le_low', (SELECT count(*) FILTER (WHERE all_present AND critical_battery_alerts > low_battery_count) FROM k)::BIGINT),
  ('count_sum', CASE WHEN (SELECT sum(number_of_readings) FROM wm) = 5 * (SELECT count(*) FROM readings WHERE "Timestamp" IS NOT NULL) THEN 0 ELSE 1 END::BIGINT)
) t(check_name, violations), LATERAL (SELECT violations = 0 AS passed)
"""
)

GATEWAY_HEALTH_HOURLY_SQL = _over_readings(
    r"""
, g AS (
  SELECT date_trunc('hour', broker_time) AS hour, decode(list_filter(headers, lambda h: h."key" = 'source')[1]."value") AS gateway,
    unparseable, (epoch_us(broker_time) - epoch_us("Timestamp")) / 1e6 AS lag
  FROM readings)
SELECT hour, gateway, count(*)::BIGINT AS n_messages, (count(*) FILTER (WHERE unparseable))::BIGINT AS n_unparseable,
  (count(*) FILTER (WHERE lag > 600))::BIGINT AS n_late, avg(lag) AS avg_lag,
  (count(*) FILTER (WHERE unparseable)) / count(*) AS unparseable_share, (count(*) FILTER (WHERE lag > 600)) / count(*) AS late_share
FROM g GROUP BY 1, 2
"""
)

BATTERY_DRAIN_RATE_SQL = _over_readings(
    r"""
, v AS (
  SELECT DeviceId, (epoch_us("Timestamp") - epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00')) / 3.6e9 AS t, BatteryLevel::DOUBLE AS b
  FROM readings WHERE DeviceId IS NOT NULL AND "Timestamp" IS NOT NULL AND BatteryLevel IS NOT NULL AND NOT isnan(BatteryLevel))
SELECT DeviceId, count(*)::BIGINT AS n_readings,
  CASE WHEN count(*) >= 2 AND var_pop(t) > 0 THEN regr_slope(b, t) END AS slope_per_hour,
  CASE WHEN count(*) >= 2 AND var_pop(t) > 0 THEN -regr_slope(b, t) * (max(t) - min(t)) / (count(*) - 1)
       WHEN count(*) >= 2 THEN NULL END AS drain_per_reading
FROM v GROUP BY 1
"""
)

ALERT_INCIDENTS_SQL = (
    "WITH readings AS ("
    + PARSED_READINGS_SQL
    + r"""), tested AS (
  SELECT DeviceId, "Timestamp" AS seen_at, 'high_reading' AS alert_type, CurrentReading > 30 AS breach, CurrentReading AS v
  FROM readings WHERE CurrentReading IS NOT NULL
  UNION ALL SELECT DeviceId, "Timestamp", 'critical_battery', BatteryLevel < 15, BatteryLevel FROM readings WHERE BatteryLevel IS NOT NULL
  UNION ALL SELECT DeviceId, "Timestamp", 'error_status', Status = 'ERROR', NULL FROM readings WHERE Status IS NOT NULL
), instants AS (
  SELECT DeviceId, alert_type, seen_at, bool_or(breach) AS breach, count(*) FILTER (WHERE breach) AS n,
    max(v) FILTER (WHERE breach) AS hi, min(v) FILTER (WHERE breach) AS lo
  FROM tested WHERE DeviceId IS NOT NULL AND seen_at IS NOT NULL GROUP BY ALL
), numbered AS (
  SELECT *, lead(seen_at) OVER w AS next_at,
    row_number() OVER w - row_number() OVER (PARTITION BY DeviceId, alert_type, breach ORDER BY seen_at) AS run
  FROM instants WINDOW w AS (PARTITION BY DeviceId, alert_type ORDER BY seen_at)
)
SELECT DeviceId, alert_type, min(seen_at) AS started_at, max(seen_at) AS last_breach_at, arg_max_null(next_at, seen_at) AS cleared_at,
  sum(n)::BIGINT AS n_readings, CASE alert_type WHEN 'high_reading' THEN max(hi) ELSE min(lo) END AS worst_value
FROM numbered WHERE breach GROUP BY DeviceId, alert_type, run
"""
)

LANDED_OFFSET_AUDIT_SQL = r"""
WITH landed AS (
  SELECT topic, "partition", "offset", count(*) AS n FROM sensor_messages GROUP BY ALL
), gaps AS (
  SELECT *, "offset" - lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS gap FROM landed
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, sum(n)::BIGINT AS n_rows,
  count(*) AS n_offsets, max("offset") - min("offset") + 1 - count(*) AS n_missing, (sum(n) - count(*))::BIGINT AS n_repeated,
  count(*) FILTER (WHERE gap > 0) AS n_gaps, coalesce(max(gap), 0) AS longest_gap
FROM gaps GROUP BY topic, "partition"
"""

PAYLOAD_SCHEMA_DRIFT_SQL = (
    "WITH readings AS ("
    + PARSED_READINGS_SQL
    + r"""), objects AS (
  SELECT row_number() OVER () AS id, topic, broker_time, DeviceId,
    regexp_replace(decode(value), ':\s*NaN\s*([,}])', ':0\1', 'g')::JSON AS j
  FROM readings WHERE NOT unparseable
), fields AS (
  SELECT id, topic, broker_time, DeviceId, unnest(json_keys(j)) AS field, j FROM objects
), typed AS (
  SELECT DISTINCT id, topic, broker_time, DeviceId, field,
    CASE json_type(j, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
      WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
  FROM fields
)
SELECT topic, field, json_type, count(*) AS n_messages, count(DISTINCT DeviceId) AS n_devices,
  min(broker_time) AS first_seen, max(broker_time) AS last_seen,
  field IN ('DeviceId', 'DeviceModel', 'DeviceType', 'Status', 'CurrentReading', 'BatteryLevel', 'Location', 'Timestamp') AS declared,
  CASE WHEN field IN ('DeviceId', 'DeviceModel', 'DeviceType', 'Status') THEN json_type IN ('string', 'null')
    WHEN field IN ('CurrentReading', 'BatteryLevel', 'Location') THEN json_type IN ('number', 'null')
    WHEN field = 'Timestamp' THEN json_type IN ('string', 'number', 'null') END AS type_fits
FROM typed GROUP BY topic, field, json_type
"""
)

BUILD_READING_HISTORY_SQL = (
    "WITH readings AS (SELECT DeviceId, DeviceModel, DeviceType, Status, CurrentReading, BatteryLevel, location_text, \"Timestamp\", 1 AS sent FROM ("
    + PARSED_READINGS_SQL
    + ") UNION ALL SELECT DeviceId, DeviceModel, DeviceType, Status, CurrentReading, BatteryLevel, Location, \"Timestamp\", 0 FROM reading_archive)"
    + _LOCATED
    + r"""
SELECT DeviceId, DeviceModel, DeviceType, "Timestamp", CurrentReading, BatteryLevel, """ + _STATUS + r""" AS status, latitude, longitude, unit,
  count(*) FILTER (WHERE sent = 0) AS n_archive, count(*) FILTER (WHERE sent = 1) AS n_messages
FROM located l LEFT JOIN sensor_models c ON l.DeviceType = c.device_type AND l.DeviceModel = c.device_model
WHERE DeviceId IS NOT NULL AND "Timestamp" IS NOT NULL AND DeviceType IN ('Temperature', 'Humidity') AND CurrentReading IS NOT NULL AND NOT isnan(CurrentReading)
GROUP BY ALL
"""
)

SENSOR_DRIFT_REPORT_SQL = (
    "WITH s AS ("
    + SEASONAL_ADJUST_SQL
    + "), "
    + _CURRENT_REGISTRY
    + ", "
    + _ARCHIVE_ADJUSTED
    + r""", levels AS (
  SELECT DeviceId, DeviceType, 'archive' AS source, adjusted FROM a UNION ALL SELECT DeviceId, DeviceType, 'messages', adjusted FROM s)
, l AS (SELECT DeviceId, DeviceType, source, count(*) AS n, median(adjusted) AS level FROM levels WHERE DeviceId IS NOT NULL AND isfinite(adjusted) GROUP BY ALL)
SELECT x.DeviceId, x.DeviceType, x.n AS n_archive, y.n AS n_messages, x.level AS archive_level, y.level AS message_level,
  y.level - x.level AS drift, (y.level - x.level) / CASE WHEN x.DeviceType = 'Temperature' THEN 0.5 ELSE 1.0 END AS drift_sigmas, c.last_maintenance
FROM l x JOIN l y ON x.DeviceId = y.DeviceId AND x.DeviceType = y.DeviceType AND x.source = 'archive' AND y.source = 'messages'
LEFT JOIN current_devices c ON lower(x.DeviceId) = c.device_id
"""
)
