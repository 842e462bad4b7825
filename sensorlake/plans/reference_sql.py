"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant reads the input tables as views named ``sensor_log``,
``sensor_rules`` and so on, and restates a job's result independently of the
Spark code: DuckDB parses the JSON itself.  The tests run both and compare.
Where DuckDB's JSON reader differs from the library's (a key repeated inside
one object: DuckDB keeps the first value, the library the last) the readings
concerned would differ; the log data holds no such payloads.
"""

# Log messages decoded, payloads parsed into the six typed reading fields, the
# first rejection reason, and the rule-based anomaly flag.
CLASSIFIED_CTE = """
WITH messages AS (
  SELECT topic, "partition", "offset",
         CAST(timezone('UTC', "timestamp") AS TIMESTAMP) AS ingestion_time,
         key, value,
         try(decode(key)) AS message_key,
         try(decode(value)) AS raw_json
  FROM sensor_log
),
typed AS (
  SELECT *,
         coalesce(CASE WHEN raw_json IS NOT NULL AND json_valid(raw_json)
                       THEN json_type(raw_json) END = 'OBJECT', false) AS is_object
  FROM messages
),
field_types AS (
  SELECT *,
         CASE WHEN is_object THEN json_type(raw_json, '$.sensor') END AS t_sensor,
         CASE WHEN is_object THEN json_type(raw_json, '$.value') END AS t_value,
         CASE WHEN is_object THEN json_type(raw_json, '$.unit') END AS t_unit,
         CASE WHEN is_object THEN json_type(raw_json, '$.timestamp') END AS t_timestamp,
         CASE WHEN is_object THEN json_type(raw_json, '$.source') END AS t_source,
         CASE WHEN is_object THEN json_type(raw_json, '$.anomaly') END AS t_anomaly
  FROM typed
),
parsed AS (
  SELECT topic, "partition", "offset", ingestion_time, message_key, raw_json,
         NOT is_object AS malformed,
         CASE WHEN t_sensor IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
              THEN json_extract_string(raw_json, '$.sensor') END AS sensor_type,
         CASE WHEN t_value IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(raw_json, '$.value') AS DOUBLE) END AS value,
         CASE WHEN t_unit IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
              THEN json_extract_string(raw_json, '$.unit') END AS unit,
         CASE WHEN t_timestamp IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(raw_json, '$.timestamp') AS BIGINT) END AS event_timestamp_ms,
         CASE WHEN t_source IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
              THEN json_extract_string(raw_json, '$.source') END AS sensor_source,
         CASE WHEN t_anomaly = 'BOOLEAN'
              THEN CAST(json_extract(raw_json, '$.anomaly') AS BOOLEAN) END AS producer_anomaly
  FROM field_types
),
timed AS (
  SELECT *,
         CASE WHEN event_timestamp_ms // 1000 BETWEEN -62135596800 AND 253402300799
              THEN make_timestamp((event_timestamp_ms // 1000) * 1000000) END AS event_time
  FROM parsed
),
classified AS (
  SELECT p.*,
         CASE WHEN p.malformed THEN 'malformed'
              WHEN p.sensor_type IS NULL OR p.value IS NULL OR p.unit IS NULL
                   OR p.event_timestamp_ms IS NULL OR p.sensor_source IS NULL
                   OR p.producer_anomaly IS NULL THEN 'missing_field'
              WHEN r.sensor_type IS NULL THEN 'invalid_sensor'
              WHEN isnan(p.value) OR p.value < r.plausible_min OR p.value > r.plausible_max
                   THEN 'invalid_value'
              WHEN p.unit <> r.unit THEN 'invalid_unit'
              WHEN p.event_time IS NULL THEN 'invalid_time'
         END AS reason,
         coalesce(p.value < r.anomaly_below, false) OR coalesce(p.value > r.anomaly_above, false) AS is_anomaly
  FROM timed p LEFT JOIN sensor_rules r ON p.sensor_type = r.sensor_type
),
curated AS (
  SELECT value, unit, event_timestamp_ms, sensor_source, producer_anomaly, raw_json,
         message_key, topic, "partition", "offset", ingestion_time, event_time, is_anomaly,
         'iot' AS domain, sensor_type,
         CAST(year(event_time) AS INTEGER) AS year,
         CAST(month(event_time) AS INTEGER) AS month,
         CAST(day(event_time) AS INTEGER) AS day
  FROM classified
  WHERE reason IS NULL
)
"""

PARSED_READINGS_SQL = CLASSIFIED_CTE + """
SELECT topic, "partition", "offset", message_key, sensor_type, value, unit,
       event_timestamp_ms, sensor_source, producer_anomaly, event_time
FROM classified
"""

REJECT_REASONS_SQL = CLASSIFIED_CTE + """
SELECT topic, "partition", "offset", reason FROM classified
"""

REJECT_COUNTS_SQL = CLASSIFIED_CTE + """
SELECT coalesce(reason, 'accepted') AS reason, count(*) AS messages
FROM classified GROUP BY 1
"""

ZONE_RECONCILIATION_SQL = CLASSIFIED_CTE + """
SELECT topic, "partition", count(*) AS raw_count,
       count(*) FILTER (WHERE reason IS NULL) AS curated_count,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_count
FROM classified GROUP BY topic, "partition"
"""

CURATED_READINGS_SQL = CLASSIFIED_CTE + """
SELECT * FROM curated
"""

QUARANTINE_ROWS_SQL = CLASSIFIED_CTE + """
SELECT topic, "partition", "offset", message_key, raw_json, ingestion_time, reason,
       CAST(year(ingestion_time) AS INTEGER) AS year,
       CAST(month(ingestion_time) AS INTEGER) AS month,
       CAST(day(ingestion_time) AS INTEGER) AS day
FROM classified WHERE reason IS NOT NULL
"""

SENSOR_STATISTICS_SQL = CLASSIFIED_CTE + """
SELECT sensor_type, avg(value) AS global_mean, min(value) AS min_value, max(value) AS max_value,
       stddev_samp(value) AS stddev_value,
       100.0 * count(*) FILTER (WHERE is_anomaly) / count(*) AS anomaly_rate_percent,
       count(*) AS observation_count
FROM curated GROUP BY sensor_type ORDER BY sensor_type
"""

HOURLY_ANOMALY_COUNTS_SQL = CLASSIFIED_CTE + """
SELECT strftime(date_trunc('hour', event_time), '%Y-%m-%d %H:00:00') AS hour_utc,
       count(*) FILTER (WHERE is_anomaly) AS anomaly_count, count(*) AS observation_count
FROM curated GROUP BY 1
"""

TOP_ANOMALY_HOURS_SQL = CLASSIFIED_CTE + """
SELECT strftime(date_trunc('hour', event_time), '%Y-%m-%d %H:00:00') AS hour_utc,
       count(*) FILTER (WHERE is_anomaly) AS anomaly_count, count(*) AS observation_count
FROM curated GROUP BY 1
ORDER BY anomaly_count DESC, observation_count DESC, hour_utc ASC
LIMIT 5
"""

WINDOW_STATISTICS_SQL = CLASSIFIED_CTE + """
SELECT sensor_type,
       time_bucket(INTERVAL '5 minutes', event_time, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL '5 minutes', event_time, TIMESTAMP '1970-01-01') + INTERVAL '5 minutes' AS window_end,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       count(*) AS observation_count, count(*) FILTER (WHERE is_anomaly) AS anomaly_count
FROM curated GROUP BY 1, 2, 3
"""

TEMPERATURE_DAILY_EVOLUTION_SQL = CLASSIFIED_CTE + """
SELECT CAST(event_time AS DATE) AS day_utc, avg(value) AS mean_temperature,
       count(*) FILTER (WHERE is_anomaly) AS anomaly_count, count(*) AS observation_count
FROM curated WHERE sensor_type = 'temperature' GROUP BY 1 ORDER BY 1
"""

DAILY_STATISTICS_SQL = CLASSIFIED_CTE + """
SELECT sensor_type, CAST(event_time AS DATE) AS day,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       count(*) AS observation_count, count(*) FILTER (WHERE is_anomaly) AS anomaly_count
FROM curated GROUP BY 1, 2 ORDER BY 1, 2
"""

SOURCE_STATISTICS_SQL = CLASSIFIED_CTE + """
SELECT sensor_source, sensor_type, count(*) AS observation_count,
       count(*) FILTER (WHERE is_anomaly) AS anomaly_count,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       100.0 * count(*) FILTER (WHERE is_anomaly) / count(*) AS anomaly_rate_percent
FROM curated GROUP BY 1, 2
"""

FLAG_DISAGREEMENT_SQL = CLASSIFIED_CTE + """
SELECT sensor_type, producer_anomaly, is_anomaly, count(*) AS observation_count
FROM curated GROUP BY 1, 2, 3
"""

CURATED_PARTITION_COUNTS_SQL = CLASSIFIED_CTE + """
SELECT domain, sensor_type, year, month, day, count(*) AS rows
FROM curated GROUP BY 1, 2, 3, 4, 5
"""

ANOMALY_FILTER_SQL = CLASSIFIED_CTE + """
SELECT sensor_type, value, unit, event_time, sensor_source, producer_anomaly, is_anomaly,
       year, month, day
FROM curated WHERE is_anomaly
"""

RECENT_ANOMALIES_SQL = CLASSIFIED_CTE + """
SELECT sensor_type, value, unit, event_time, sensor_source, producer_anomaly, is_anomaly,
       year, month, day
FROM curated WHERE is_anomaly
ORDER BY event_time DESC, event_timestamp_ms DESC, "partition" DESC, "offset" DESC
LIMIT 50
"""

PARTITION_SLICE_COUNTS_SQL = CLASSIFIED_CTE + """,
slice AS (
  SELECT sensor_type, year, month FROM curated
  ORDER BY sensor_type, year, month LIMIT 1
)
SELECT coalesce('sensor_type=' || s.sensor_type || ', year=' || s.year || ', month=' || s.month, 'no-data')
         AS filter_description,
       (SELECT count(*) FROM curated) AS unfiltered_count,
       (SELECT count(*) FROM curated c JOIN slice s2
          ON c.sensor_type = s2.sensor_type AND c.year = s2.year AND c.month = s2.month) AS filtered_count
FROM (SELECT 1) LEFT JOIN slice s ON true
"""

CONSUMPTION_WINDOWS_SQL = CLASSIFIED_CTE + """,
windows AS (
  SELECT avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
         count(*) AS observation_count, count(*) FILTER (WHERE is_anomaly) AS anomaly_count,
         time_bucket(INTERVAL '5 minutes', event_time, TIMESTAMP '1970-01-01') AS window_start,
         sensor_type
  FROM curated GROUP BY window_start, sensor_type
)
SELECT mean_value, min_value, max_value, observation_count, anomaly_count, window_start,
       window_start + INTERVAL '5 minutes' AS window_end, 'sensor_averages' AS use_case, sensor_type,
       CAST(year(window_start) AS INTEGER) AS year, CAST(month(window_start) AS INTEGER) AS month
FROM windows
WHERE window_start + INTERVAL '5 minutes' <= (SELECT max(event_time) FROM curated) - INTERVAL '2 minutes'
"""

RAW_ROWS_SQL = """
SELECT try(decode(key)) AS message_key, try(decode(value)) AS raw_json, "partition", "offset",
       CAST(timezone('UTC', "timestamp") AS TIMESTAMP) AS ingestion_time, 'kafka' AS source, topic,
       CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS year,
       CAST(month(timezone('UTC', "timestamp")) AS INTEGER) AS month,
       CAST(day(timezone('UTC', "timestamp")) AS INTEGER) AS day,
       CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour
FROM sensor_log
"""

RAW_PARTITION_COUNTS_SQL = """
SELECT 'kafka' AS source, topic,
       CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS year,
       CAST(month(timezone('UTC', "timestamp")) AS INTEGER) AS month,
       CAST(day(timezone('UTC', "timestamp")) AS INTEGER) AS day,
       CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour,
       count(*) AS messages
FROM sensor_log GROUP BY 1, 2, 3, 4, 5, 6
"""

THREE_ZONE_ROWS_SQL = CLASSIFIED_CTE + """
SELECT 'raw' AS zone, (SELECT count(*) FROM sensor_log) AS rows
UNION ALL SELECT 'curated', (SELECT count(*) FROM curated)
UNION ALL SELECT 'consumption', (
  SELECT count(*) FROM (
    SELECT time_bucket(INTERVAL '5 minutes', event_time, TIMESTAMP '1970-01-01') AS ws, sensor_type
    FROM curated GROUP BY 1, 2
  ) w
  WHERE ws + INTERVAL '5 minutes' <= (SELECT max(event_time) FROM curated) - INTERVAL '2 minutes')
"""

BACKFILL_ZONE_ROWS_SQL = CLASSIFIED_CTE + """
SELECT 'raw' AS zone, (SELECT count(*) FROM sensor_log) AS rows
UNION ALL SELECT 'curated', (SELECT count(*) FROM curated)
UNION ALL SELECT 'consumption', (
  SELECT count(*) FROM (
    SELECT time_bucket(INTERVAL '5 minutes', event_time, TIMESTAMP '1970-01-01') AS ws, sensor_type
    FROM curated GROUP BY 1, 2) w)
"""

KEY_PAYLOAD_MISMATCH_SQL = CLASSIFIED_CTE + """
SELECT topic, "partition", "offset", message_key, sensor_type
FROM classified
WHERE sensor_type IS NOT NULL
  AND (message_key IS NULL OR message_key = '' OR message_key <> sensor_type)
"""

DUPLICATE_PAYLOADS_SQL = """
SELECT decode(key) AS message_key, decode(value) AS raw_json, count(*) AS copies,
       CAST(timezone('UTC', min("timestamp")) AS TIMESTAMP) AS first_ingestion_time,
       CAST(timezone('UTC', max("timestamp")) AS TIMESTAMP) AS last_ingestion_time
FROM sensor_log
WHERE key IS NOT NULL AND value IS NOT NULL AND octet_length(value) > 0
  AND try(decode(value)) IS NOT NULL
GROUP BY key, value
HAVING count(*) > 1
"""

INGEST_SUMMARY_SQL = CLASSIFIED_CTE + """
SELECT sensor_type AS sensor, false AS is_total, count(*) AS messages,
       count(*) FILTER (WHERE producer_anomaly) AS flagged_anomalies
FROM classified GROUP BY sensor_type
UNION ALL
SELECT NULL, true, count(*), count(*) FILTER (WHERE producer_anomaly) FROM classified
"""

LOG_TAIL_SQL = """
WITH ends AS (SELECT topic, "partition", max("offset") AS end_offset FROM sensor_log GROUP BY 1, 2)
SELECT CASE WHEN try(decode(l.key)) <> '' THEN try(decode(l.key)) END AS key,
       try(decode(l.value)) AS value, l.topic, l."partition", l."offset",
       CAST(timezone('UTC', l."timestamp") AS TIMESTAMP) AS "timestamp"
FROM sensor_log l JOIN ends e ON l.topic = e.topic AND l."partition" = e."partition"
WHERE l."offset" > e.end_offset - 200
"""

SENSOR_CATALOG_SQL = """
SELECT sensor_type, unit, plausible_min, plausible_max, anomaly_below, anomaly_above FROM sensor_rules
"""

DEVICE_DAILY_STATISTICS_SQL = CLASSIFIED_CTE + """
SELECT sensor_source, sensor_type, CAST(event_time AS DATE) AS day,
       count(*) AS observation_count, count(*) FILTER (WHERE is_anomaly) AS anomaly_count,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM curated GROUP BY 1, 2, 3
"""

# Gaps and islands over each device's readings of one sensor type.
ANOMALY_INCIDENTS_SQL = CLASSIFIED_CTE + """,
numbered AS (
  SELECT *, row_number() OVER device - row_number() OVER same AS island,
         lead(event_time) OVER device AS next_time
  FROM curated
  WINDOW device AS (PARTITION BY sensor_source, sensor_type ORDER BY event_timestamp_ms, topic, "partition", "offset"),
         same AS (PARTITION BY sensor_source, sensor_type, is_anomaly ORDER BY event_timestamp_ms, topic, "partition", "offset")
)
SELECT arg_min(topic, (event_timestamp_ms, topic, "partition", "offset")) AS topic,
       arg_min("partition", (event_timestamp_ms, topic, "partition", "offset")) AS "partition",
       arg_min("offset", (event_timestamp_ms, topic, "partition", "offset")) AS "offset",
       sensor_source, sensor_type, min(event_time) AS started_at, max(event_time) AS last_anomaly_at,
       arg_max_null(next_time, (event_timestamp_ms, topic, "partition", "offset")) AS resolved_at,
       count(*) AS readings, min(value) AS min_value, max(value) AS max_value
FROM numbered WHERE is_anomaly GROUP BY sensor_source, sensor_type, island
"""

DEVICE_OUTAGES_SQL = CLASSIFIED_CTE + """,
arrivals AS (
  SELECT sensor_source, ingestion_time AS silent_from,
         lead(ingestion_time) OVER (PARTITION BY sensor_source ORDER BY ingestion_time) AS silent_until
  FROM curated
),
measured AS (
  SELECT *, date_diff('microsecond', silent_from, coalesce(silent_until, (SELECT max(ingestion_time) FROM messages))) / 1e6
           AS silent_seconds
  FROM arrivals
)
SELECT sensor_source, silent_from, silent_until, silent_seconds FROM measured WHERE silent_seconds > 86400
"""

# Of readings with equal payloads, the one that reached the log first.
DEDUPLICATED_READINGS_SQL = CURATED_READINGS_SQL + """
QUALIFY row_number() OVER (PARTITION BY raw_json ORDER BY ingestion_time, topic, "partition", "offset") = 1
"""

# The humidity measured last by the same device, looked up reading by reading.
PAIRED_READINGS_SQL = CLASSIFIED_CTE + """,
paired AS (
  SELECT t.topic, t."partition", t."offset", t.sensor_source, t.event_time, t.value AS temperature,
         h.value AS humidity, (t.event_timestamp_ms - h.event_timestamp_ms) / 1000.0::DOUBLE AS humidity_age_seconds,
         row_number() OVER (PARTITION BY t.topic, t."partition", t."offset"
                            ORDER BY h.event_timestamp_ms DESC, h.topic DESC, h."partition" DESC, h."offset" DESC) AS place
  FROM (SELECT * FROM curated WHERE sensor_type = 'temperature') t
  LEFT JOIN (SELECT * FROM curated WHERE sensor_type = 'humidity') h
    ON h.sensor_source = t.sensor_source
   AND h.event_timestamp_ms BETWEEN t.event_timestamp_ms - 600000 AND t.event_timestamp_ms
)
SELECT * EXCLUDE (place) FROM paired WHERE place = 1
"""

# Each value with the time it holds, cut by every hour it touches.
TIME_WEIGHTED_MEANS_SQL = CLASSIFIED_CTE + """,
log_end AS (SELECT epoch_us(max(ingestion_time)) AS moment FROM messages),
held AS (
  SELECT sensor_source, sensor_type, value, event_timestamp_ms * 1000 AS a,
         least(event_timestamp_ms * 1000 + 86400000000, (SELECT moment FROM log_end),
               coalesce(lead(event_timestamp_ms) OVER (PARTITION BY sensor_source, sensor_type
                 ORDER BY event_timestamp_ms, topic, "partition", "offset") * 1000, 9000000000000000000)) AS b
  FROM curated
),
cut AS (
  SELECT *, unnest(range(CAST(floor(a / 3600000000.0) AS BIGINT), CAST(ceil(b / 3600000000.0) AS BIGINT))) * 3600000000 AS hour
  FROM held WHERE b > a
),
weighed AS (SELECT *, least(b, hour + 3600000000) - greatest(a, hour) AS w FROM cut)
SELECT sensor_type, make_timestamp(hour) AS hour_start, sum(value * w) / sum(w) AS mean_value,
       sum(w) / 1e6 AS device_seconds, count(DISTINCT sensor_source) AS devices
FROM weighed WHERE w > 0 GROUP BY sensor_type, hour
"""

# Deviations from the device's mean, summed up reading by reading.
LEVEL_SHIFTS_SQL = CLASSIFIED_CTE + """,
device AS (
  SELECT sensor_source, sensor_type, count(*) AS n, avg(value) AS m, stddev_pop(value) AS s
  FROM curated GROUP BY ALL HAVING min(value) < max(value)
),
summed AS (
  SELECT c.*, n, m, s, row_number() OVER w AS k, sum(value - m) OVER w AS cusum, lead(event_time) OVER w AS next_time
  FROM curated c JOIN device USING (sensor_source, sensor_type)
  WINDOW w AS (PARTITION BY sensor_source, sensor_type ORDER BY event_timestamp_ms, topic, "partition", "offset")
)
SELECT sensor_source, sensor_type, next_time AS shifted_at, m + cusum / k AS mean_before,
       m - cusum / (n - k) AS mean_after, abs(cusum) / (s * sqrt(n)) AS score, n AS observation_count
FROM summed WHERE k < n
QUALIFY row_number() OVER (PARTITION BY sensor_source, sensor_type ORDER BY round(abs(cusum), 7) DESC, k) = 1
    AND abs(cusum) / (s * sqrt(n)) > 1.36
"""

DEVICE_BASELINES_SQL = CLASSIFIED_CTE + """,
quartiles AS (
  SELECT sensor_source, sensor_type, list_sort(list(value)) AS v, len(v) AS n,
         v[(n + 3) // 4] AS q1, v[(3 * n + 3) // 4] AS q3
  FROM curated GROUP BY sensor_source, sensor_type
),
bounds AS (
  SELECT sensor_source, sensor_type, round(q1 - 1.5 * (q3 - q1), 6) AS usual_min, round(q3 + 1.5 * (q3 - q1), 6) AS usual_max
  FROM quartiles
)
SELECT topic, "partition", "offset", sensor_source, sensor_type, event_time, value, is_anomaly, usual_min, usual_max
FROM curated JOIN bounds USING (sensor_source, sensor_type)
WHERE round(value, 6) < usual_min OR round(value, 6) > usual_max
"""

# The state of each site at every instant at which a count may change, found by looking at all its outages.
SITE_OUTAGE_GROUPS_SQL = DEVICE_OUTAGES_SQL.replace(
    "SELECT sensor_source, silent_from, silent_until, silent_seconds FROM measured WHERE silent_seconds > 86400",
    """, outage AS (
  SELECT *, array_to_string(string_split(sensor_source, '-')[:2], '-') AS site FROM measured WHERE silent_seconds > 86400
),
device AS (
  SELECT array_to_string(string_split(sensor_source, '-')[:2], '-') AS site, sensor_source, min(ingestion_time) AS since
  FROM curated GROUP BY ALL
),
instant AS (
  SELECT site, silent_from AS moment FROM outage UNION SELECT site, silent_until FROM outage WHERE silent_until IS NOT NULL
  UNION SELECT site, since FROM device
),
state AS (
  SELECT i.site, i.moment,
         (SELECT count(*) FROM outage o WHERE o.site = i.site AND o.silent_from <= i.moment
            AND (o.silent_until > i.moment OR o.silent_until IS NULL)) AS silent,
         (SELECT count(*) FROM device d WHERE d.site = i.site AND d.since <= i.moment) AS known
  FROM instant i
),
judged AS (SELECT *, silent >= 2 AND silent >= 0.5 * known AS out FROM state),
turned AS (
  SELECT *, CASE WHEN out AND NOT coalesce(lag(out) OVER w, false) THEN 1 ELSE 0 END AS begins
  FROM judged WINDOW w AS (PARTITION BY site ORDER BY moment)
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY site ORDER BY moment) AS period FROM turned)
SELECT site, min(moment) AS started_at, min(moment) FILTER (WHERE NOT out) AS ended_at, max(silent) FILTER (WHERE out) AS silent_devices
FROM numbered WHERE period > 0 GROUP BY site, period""",
)
