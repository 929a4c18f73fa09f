"""Trip-event jobs over a data folder holding the ``trip_messages`` topic dump.

The topic is read as a stream from its earliest offset. All jobs over one topic share
its landing folder under the shared root, so each lands only the messages that arrived
since the last run; the results they write themselves go to fresh folders.
:func:`event_pipeline` runs publish, read, land and report end to end.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.cleaning import valid_trips
from tidewater.session import work_dir
from tidewater.sources.files import read_table, table_path
from tidewater.sources.schemas import TRIP_EVENT_FIELDS
from tidewater.streaming import deliveries, producers, reports
from tidewater.streaming.landing import (
    LANDED_COLUMNS,
    LandingPaths,
    land_trip_events,
    landed_rows,
    landing_progress,
    read_landed,
    read_rejected,
    replay_incomplete,
    replay_outcomes,
)
from tidewater.streaming.outputs import publish_events, read_published, read_routed, route_by_key
from tidewater.streaming.topic import read_topic


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, table_path(data_dir, "trip_messages"))


def _landing_root(spark: SparkSession, data_dir: str, table: str = "trip_messages", job: str = "landing") -> str:
    """The landing folder of a topic for a job, the same in every run."""
    topic = hashlib.sha256(table_path(data_dir, table).encode()).hexdigest()[:16]
    return work_dir(spark, "events", job, topic)


def _landed_paths(spark: SparkSession, data_dir: str) -> LandingPaths:
    paths = LandingPaths.under(_landing_root(spark, data_dir))
    land_trip_events(_topic(spark, data_dir), paths)
    return paths


def run_events(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Drains the topic into the landing folder under ``root`` and reports trips per zone.

    A second call with the same root lands only messages that arrived since.
    """
    paths = LandingPaths.under(root)
    land_trip_events(_topic(spark, data_dir), paths)
    return reports.zone_trip_report(read_landed(spark, paths))


def event_pipeline(spark: SparkSession, landed: DataFrame, workdir: str) -> DataFrame:
    """Publish, read, land and report: the whole event flow over rows already landed once.

    The rows are published as keyed JSON messages into a topic folder, the folder is
    read as a stream from its earliest offset, landed (with rejects), and the
    per-zone report is computed over everything landed under ``workdir``.
    """
    topic = f"{workdir.rstrip('/')}/topic"
    publish_events(landed, topic)
    paths = LandingPaths.under(f"{workdir.rstrip('/')}/landing")
    land_trip_events(read_topic(spark, topic), paths)
    return reports.zone_trip_report(read_landed(spark, paths))


def trip_event_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the topic's decodable messages; returns the landed rows."""
    paths = _landed_paths(spark, data_dir)
    return read_landed(spark, paths).select(*LANDED_COLUMNS)


def rejected_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the topic; returns the messages that were rejected, with the reason."""
    return read_rejected(spark, _landed_paths(spark, data_dir))


def zone_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare and completed trips per zone over all landed events."""
    return reports.zone_trip_report(read_landed(spark, _landed_paths(spark, data_dir)))


def trip_event_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole event run: land what is new, quarantine, report per zone over everything landed."""
    return run_events(spark, data_dir, _landing_root(spark, data_dir))


def publish_trip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the landed events as keyed JSON messages (offline: a folder); returns them."""
    paths = _landed_paths(spark, data_dir)
    out = work_dir(spark, "events", "published", fresh=True)
    publish_events(read_landed(spark, paths), out)
    return read_published(spark, out)


def route_events_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the landed events in one folder per zone and reads them back."""
    paths = _landed_paths(spark, data_dir)
    out = work_dir(spark, "events", "by_zone", fresh=True)
    route_by_key(read_landed(spark, paths).select(*TRIP_EVENT_FIELDS), out)
    return read_routed(spark, out)


def cancellation_rate_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of landed events cancelled per cleaned zone."""
    return reports.cancellation_rate_by_zone(read_landed(spark, _landed_paths(spark, data_dir)))


def landing_progress_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, offset range, landed and rejected counts."""
    paths = _landed_paths(spark, data_dir)
    messages = read_table(spark, data_dir, "trip_messages")
    return landing_progress(messages, read_landed(spark, paths), read_rejected(spark, paths))


def late_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed messages that reached the topic more than ten minutes after pickup."""
    return reports.late_trip_messages(read_table(spark, data_dir, "trip_messages"))


def _state_partitions(spark: SparkSession) -> int:
    """State-store width for new streams: one partition per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def _stream_job(spark: SparkSession, data_dir: str, job: str, build) -> DataFrame:
    root = work_dir(spark, "events", job, fresh=True)
    reports.run_complete(build(_topic(spark, data_dir)), f"{root}/result", f"{root}/_checkpoint",
                         _state_partitions(spark))
    return spark.read.parquet(f"{root}/result")


def zone_status_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-(zone, status) trips and amounts kept by a stateful stream."""
    return _stream_job(spark, data_dir, "status_counts",
                       lambda topic: reports.zone_status_counts(landed_rows(topic)))


def zone_revenue_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 15-minute pickup window and zone: trips, revenue and completed trips, on the stream."""
    return _stream_job(spark, data_dir, "windows",
                       lambda topic: reports.zone_revenue_windows(landed_rows(topic)))


def distinct_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct (key, value) message with copies and first and last timestamp."""
    return _stream_job(spark, data_dir, "distinct", reports.message_copies)


DELIVERIES = ["trip_arrivals_1", "trip_arrivals_2", "trip_arrivals_3", "trip_arrivals_4"]


def _delivered_paths(spark: SparkSession, data_dir: str) -> LandingPaths:
    """Lands the topic's deliveries one after the other; each run resumes where the last one stopped."""
    paths = LandingPaths.under(_landing_root(spark, data_dir, DELIVERIES[0]))
    for number, name in enumerate(DELIVERIES, 1):
        deliveries.land_delivery(spark, read_topic(spark, table_path(data_dir, name)), number, paths)
    return paths


def trip_messages_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the four deliveries: when it arrived, whether it landed, whether it was late."""
    return deliveries.messages_by_arrival(spark, _delivered_paths(spark, data_dir))


def zone_windows_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per 15-minute pickup window and zone, without events that arrived over ten minutes late."""
    return deliveries.punctual_zone_windows(spark, _delivered_paths(spark, data_dir))


def rejected_message_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the topic into a folder of its own, then tries rejected messages that lack fields again."""
    paths = LandingPaths.under(_landing_root(spark, data_dir, "trip_messages", "replay"))
    land_trip_events(_topic(spark, data_dir), paths)
    replay_incomplete(spark, paths)
    return replay_outcomes(spark, paths)


def trip_event_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the landed events as a new topic, lands that topic by itself and reports per zone."""
    landed = read_landed(spark, _landed_paths(spark, data_dir))
    return event_pipeline(spark, landed, work_dir(spark, "events", "round_trip", fresh=True))


def trip_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per day and borough in the monthly trip file and in the event feed."""
    trips = valid_trips(read_table(spark, data_dir, "taxi_trips_raw"))
    return reports.feed_reconciliation(trips, read_table(spark, data_dir, "taxi_zones"), read_table(spark, data_dir, "trip_messages"))


def producer_run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of the trip event producer and the trip numbers missing in each."""
    return producers.producer_runs(read_table(spark, data_dir, "trip_messages"))


def topic_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types that the topic's messages carry, with first and last appearance.

    The inventory is stored while the session lets objects with repeated names be read.
    """
    path, before = work_dir(spark, "events", "fields", fresh=True), spark.conf.get(producers.REPEATED_NAMES)
    spark.conf.set(producers.REPEATED_NAMES, "true")
    try:
        producers.field_inventory(read_table(spark, data_dir, "trip_messages")).write.parquet(path)
    finally:
        spark.conf.set(producers.REPEATED_NAMES, before)
    return spark.read.parquet(path)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

DECODED_MESSAGES_SQL = r"""
WITH txt AS (
  SELECT topic, "partition", "offset", key, value, "timestamp", TRY(decode(value)) AS s FROM trip_messages),
obj AS (
  SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS o FROM txt),
typed AS (
  SELECT *, json_type(o, '$.trip_id') AS t_trip, json_type(o, '$.status') AS t_status,
         json_type(o, '$.zone') AS t_zone, json_type(o, '$.passenger_count') AS t_pass,
         json_type(o, '$.amount') AS t_amount, json_type(o, '$.pickup_datetime') AS t_pick,
         TRY_CAST(json_extract(o, '$.trip_id') AS INTEGER) AS trip_id,
         json_extract_string(o, '$.status') AS status,
         json_extract_string(o, '$.zone') AS zone,
         TRY_CAST(json_extract(o, '$.passenger_count') AS INTEGER) AS passenger_count,
         CASE WHEN json_type(o, '$.amount') = 'VARCHAR'
              THEN CASE WHEN regexp_matches(json_extract_string(o, '$.amount'),
                                            '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
                        THEN TRY_CAST(trim(json_extract_string(o, '$.amount')) AS DOUBLE) END
              ELSE TRY_CAST(json_extract(o, '$.amount') AS DOUBLE) END AS amount,
         CASE WHEN regexp_matches(json_extract_string(o, '$.pickup_datetime'),
                                  '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?$')
              THEN TRY_CAST(regexp_replace(json_extract_string(o, '$.pickup_datetime'), 'Z$', '') AS TIMESTAMP)
         END AS pickup_datetime
  FROM obj)
SELECT *, CASE
  WHEN o IS NULL THEN 'not_json'
  WHEN t_trip IS NULL OR t_status IS NULL OR t_zone IS NULL OR t_pass IS NULL OR t_amount IS NULL OR t_pick IS NULL
    THEN 'missing_field'
  WHEN (t_trip <> 'NULL' AND (t_trip NOT IN ('BIGINT', 'UBIGINT') OR trip_id IS NULL))
    OR (t_pass <> 'NULL' AND (t_pass NOT IN ('BIGINT', 'UBIGINT') OR passenger_count IS NULL))
    OR (t_status <> 'NULL' AND t_status <> 'VARCHAR')
    OR (t_zone <> 'NULL' AND t_zone <> 'VARCHAR')
    OR (t_amount <> 'NULL' AND (t_amount NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') OR amount IS NULL))
    OR (t_pick <> 'NULL' AND (t_pick <> 'VARCHAR' OR pickup_datetime IS NULL))
    THEN 'bad_type' END AS reason
FROM typed
"""

LANDED_EVENTS_SQL = f"SELECT * FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NULL"

REJECTED_TRIP_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", key, value, reason FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NOT NULL
"""

ZONE_TRIP_REPORT_SQL = f"""
SELECT zone, count(*) AS total_trips, avg(amount) AS avg_fare,
       count(*) FILTER (WHERE status = 'completed') AS completed_trips
FROM ({LANDED_EVENTS_SQL}) GROUP BY zone
"""

TRIP_EVENT_RUN_SQL = ZONE_TRIP_REPORT_SQL

ROUTE_EVENTS_BY_ZONE_SQL = f"""
SELECT trip_id, status, zone, passenger_count, amount, pickup_datetime FROM ({LANDED_EVENTS_SQL})
"""

CANCELLATION_RATE_BY_ZONE_SQL = f"""
SELECT lower(trim(zone)) AS zone, count(*) AS trips,
       count(*) FILTER (WHERE lower(trim(status)) = 'cancelled') AS cancelled,
       round(count(*) FILTER (WHERE lower(trim(status)) = 'cancelled') * 100.0 / count(*) * 100) / 100 AS cancel_pct
FROM ({LANDED_EVENTS_SQL}) WHERE zone IS NOT NULL GROUP BY 1
"""

LATE_TRIP_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", trip_id, zone, pickup_datetime, "timestamp",
       CAST(trunc((epoch_us("timestamp") - epoch_us(pickup_datetime)) / 1000000) AS BIGINT) AS lateness_seconds
FROM ({LANDED_EVENTS_SQL})
WHERE pickup_datetime IS NOT NULL AND epoch_us("timestamp") - epoch_us(pickup_datetime) > 600000000
"""

LANDING_PROGRESS_BY_PARTITION_SQL = f"""
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) FILTER (WHERE reason IS NULL) AS landed, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM ({DECODED_MESSAGES_SQL}) GROUP BY 1, 2
"""

ZONE_STATUS_COUNTS_STREAM_SQL = f"""
SELECT zone, status, count(*) AS trips, sum(amount) AS total_amount FROM ({LANDED_EVENTS_SQL}) GROUP BY 1, 2
"""

ZONE_REVENUE_WINDOWS_STREAM_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, pickup_datetime) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, pickup_datetime) + INTERVAL 15 MINUTE AS window_end,
       zone, count(*) AS trips, sum(amount) AS revenue, count(*) FILTER (WHERE status = 'completed') AS completed
FROM ({LANDED_EVENTS_SQL}) WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
"""

DISTINCT_TRIP_MESSAGES_SQL = """
SELECT key, value, count(*) AS copies, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM trip_messages GROUP BY key, value
"""

DELIVERED_MESSAGES_SQL = " UNION ALL ".join(
    f'SELECT {number} AS delivery, * FROM ({DECODED_MESSAGES_SQL.replace("trip_messages", table)})'
    for number, table in enumerate(DELIVERIES, 1)
)

MESSAGES_WITH_MARKS_SQL = f"""
WITH m AS ({DELIVERED_MESSAGES_SQL}),
marks AS (SELECT a.delivery, max(b.pickup_datetime) AS latest_before
          FROM (SELECT DISTINCT delivery FROM m) a LEFT JOIN m b ON b.delivery < a.delivery AND b.reason IS NULL GROUP BY 1)
SELECT * FROM m JOIN marks USING (delivery)
"""

TRIP_MESSAGES_BY_ARRIVAL_SQL = f"""
SELECT delivery, topic, "partition", "offset", reason IS NULL AS landed,
       CASE WHEN reason IS NULL THEN trip_id END AS trip_id, CASE WHEN reason IS NULL THEN zone END AS zone,
       CASE WHEN reason IS NULL THEN pickup_datetime END AS pickup_datetime, latest_before,
       coalesce(reason IS NULL AND pickup_datetime < latest_before - INTERVAL 10 MINUTE, false) AS late
FROM ({MESSAGES_WITH_MARKS_SQL})
"""

ZONE_WINDOWS_WITH_WATERMARK_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, pickup_datetime) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, pickup_datetime) + INTERVAL 15 MINUTE AS window_end, zone, count(*) AS trips
FROM ({MESSAGES_WITH_MARKS_SQL})
WHERE reason IS NULL AND pickup_datetime IS NOT NULL AND NOT coalesce(
  time_bucket(INTERVAL 15 MINUTE, pickup_datetime) + INTERVAL 15 MINUTE <= latest_before - INTERVAL 10 MINUTE, false)
GROUP BY 1, 2, 3
"""

REJECTED_MESSAGE_REPLAY_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN t_zone IS NULL THEN TRY(decode(key)) ELSE zone END AS any_zone,
         reason = 'missing_field' AND NOT coalesce(
           (t_trip <> 'NULL' AND (t_trip NOT IN ('BIGINT', 'UBIGINT') OR trip_id IS NULL))
           OR (t_pass <> 'NULL' AND (t_pass NOT IN ('BIGINT', 'UBIGINT') OR passenger_count IS NULL))
           OR (t_status <> 'NULL' AND t_status <> 'VARCHAR') OR (t_zone <> 'NULL' AND t_zone <> 'VARCHAR')
           OR (t_amount <> 'NULL' AND (t_amount NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') OR amount IS NULL))
           OR (t_pick <> 'NULL' AND (t_pick <> 'VARCHAR' OR pickup_datetime IS NULL)), false) AS ok
  FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NOT NULL)
SELECT topic, "partition", "offset", CASE WHEN ok THEN 'landed' ELSE 'quarantined' END AS outcome,
       CASE WHEN ok THEN trip_id END AS trip_id, CASE WHEN ok THEN status END AS status, CASE WHEN ok THEN any_zone END AS zone,
       CASE WHEN ok THEN passenger_count END AS passenger_count, CASE WHEN ok THEN amount END AS amount,
       CASE WHEN ok THEN pickup_datetime END AS pickup_datetime
FROM r
"""

TRIP_EVENT_ROUND_TRIP_SQL = ZONE_TRIP_REPORT_SQL

TRIP_FEED_RECONCILIATION_SQL = f"""
WITH f AS (
  SELECT CAST(t.pickup_at AS DATE) AS trip_date, lower(trim(z.borough)) AS borough, count(*) AS trips, sum(t.total_amount) AS revenue
  FROM taxi_trips_raw t LEFT JOIN taxi_zones z ON z.zone_id = t.pickup_zone_id
  WHERE passenger_count > 0 AND total_amount > 0 AND trip_distance > 0 AND total_amount < 1000
    AND CAST(pickup_at AS DATE) > DATE '2000-01-01' AND CAST(pickup_at AS DATE) < DATE '2020-01-01' GROUP BY 1, 2),
e AS (
  SELECT CAST(pickup_datetime AS DATE) AS trip_date, lower(trim(zone)) AS borough, count(*) AS trips, sum(amount) AS revenue
  FROM (SELECT DISTINCT key, value, pickup_datetime, zone, amount, status FROM ({LANDED_EVENTS_SQL}))
  WHERE lower(trim(status)) = 'completed' GROUP BY 1, 2)
SELECT coalesce(f.trip_date, e.trip_date) AS trip_date, coalesce(f.borough, e.borough) AS borough,
       coalesce(f.trips, 0) AS file_trips, coalesce(e.trips, 0) AS feed_trips,
       coalesce(f.trips, 0) - coalesce(e.trips, 0) AS trip_gap, f.revenue AS file_revenue, e.revenue AS feed_revenue
FROM f FULL JOIN e ON f.trip_date IS NOT DISTINCT FROM e.trip_date AND f.borough IS NOT DISTINCT FROM e.borough
"""

PRODUCER_RUN_COMPLETENESS_SQL = f"""
WITH e AS (SELECT DISTINCT key, value, trip_id, pickup_datetime AS t FROM ({LANDED_EVENTS_SQL}) WHERE pickup_datetime IS NOT NULL),
s AS (SELECT *, coalesce(t > lag(t) OVER (ORDER BY t) + INTERVAL 10 SECOND, true) AS new FROM e),
g AS (SELECT *, sum(new::INT) OVER (ORDER BY t) AS session FROM s),
n AS (SELECT session, i, count(*) FILTER (WHERE trip_id = i) AS n FROM g, range(1, 21) r(i) GROUP BY 1, 2),
m AS (SELECT session, max(n) AS runs FROM n GROUP BY 1)
SELECT min(t) AS session_start, max(t) AS session_end, count(*) AS events, any_value(runs) AS runs,
       (SELECT coalesce(list(i::INT ORDER BY i), []) FROM n WHERE n.session = g.session AND n.n < m.runs) AS missing_trip_ids
FROM g JOIN m USING (session) GROUP BY g.session, m.runs
"""

TOPIC_FIELD_INVENTORY_SQL = f"""
WITH o AS (SELECT topic, "partition", "offset", "timestamp", o FROM ({DECODED_MESSAGES_SQL}) WHERE o IS NOT NULL),
f AS (SELECT o.*, e.key AS field, CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type FROM o, json_each(o.o) e
      UNION ALL SELECT o.*, r.field, 'absent' FROM o, (SELECT unnest({TRIP_EVENT_FIELDS}) AS field) r
      WHERE NOT list_contains(json_keys(o.o), r.field)),
d AS (SELECT DISTINCT * FROM f)
SELECT field, json_type, field IN {tuple(TRIP_EVENT_FIELDS)} AS required, count(*) AS messages,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM d GROUP BY 1, 2
"""
