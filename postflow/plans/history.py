"""Pin history and data quality over every valid message (resends included).

Version counts, change data capture between consecutive versions of a pin, daily growth, posting
times, placeholder rates and follower-count parse failures. The change capture compares each
message with the previous one of its pin through ``postflow.operators.sequence.with_previous``,
which splits a pin with very many versions into time buckets instead of one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.followers import EXACT_PATTERN
from postflow.functions.timeparts import utc_date, utc_hour, utc_month_start, utc_weekday
from postflow.operators.cleaning import clean_pins
from postflow.operators.latest import latest_by_key
from postflow.operators.messages import valid_messages
from postflow.operators.sequence import time_bucket, with_previous
from postflow.plans.common import messages, valid
from postflow.plans.common_sql import CLEANED_SQL, VALID_MESSAGES_CTE
from postflow.plans.posters import poster
from postflow.schema import CLEAN_COLUMNS, MESSAGE_ORDER, NO_POSTER, PLACEHOLDERS, WIRE_NAMES

COMPARED_FIELDS = tuple(n for n in WIRE_NAMES if n != "unique_id")
HOUR_MICROS = 3_600_000_000


def pin_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """Per pin: versions sent, distinct payloads, exact resends, first and last seen, partitions."""
    msgs = valid_messages(messages(spark, tables), ("partition", "offset", "timestamp", "value"))
    per_pin = msgs.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct("partition").alias("partitions"),
    )
    return per_pin.select(
        "unique_id",
        "versions",
        "distinct_values",
        (F.col("versions") - F.col("distinct_values")).alias("resends"),
        "first_seen",
        "last_seen",
        "partitions",
    )


def pin_field_changes(spark: SparkSession, tables: str, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """One row per wire field that changed between consecutive valid versions of a pin.

    Versions are ordered by (timestamp, partition, offset); values are compared as text
    (``index`` and ``downloaded`` as decimal text).
    """
    msgs = valid(spark, tables).select(
        "unique_id", *MESSAGE_ORDER, *[F.col(c).cast("string").alias(c) for c in COMPARED_FIELDS]
    )
    paired = with_previous(
        msgs,
        ["unique_id"],
        list(MESSAGE_ORDER),
        [*COMPARED_FIELDS, "offset"],
        time_bucket("timestamp", bucket_micros),
    )
    changes = F.array(
        *[
            F.when(
                F.col("prev_offset").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"prev_{c}")),
                F.struct(F.lit(c).alias("field"), F.col(f"prev_{c}").alias("old_value"), F.col(c).alias("new_value")),
            )
            for c in COMPARED_FIELDS
        ]
    )
    exploded = paired.select(
        "unique_id", "partition", "offset", F.col("timestamp").alias("event_time"), F.explode(F.array_compact(changes)).alias("c")
    )
    return exploded.select("unique_id", "partition", "offset", "event_time", "c.field", "c.old_value", "c.new_value")


def pin_states(valid_rows: DataFrame, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Every state a pin went through: ``valid_from``, ``valid_to`` and the cleaned record.

    Of messages of a pin at the same time only the last counts, and one that repeats the state before
    it prolongs that state. ``valid_to`` is NULL for the state that still holds. Late messages take
    the place that their timestamp gives them.
    """
    cleaned = clean_pins(valid_rows, keep=MESSAGE_ORDER)
    moments = latest_by_key(cleaned, ["unique_id", "timestamp"], ["partition", "offset"], CLEAN_COLUMNS).checkpoint()
    record = [c for c in CLEAN_COLUMNS if c != "unique_id"]
    paired = with_previous(
        moments, ["unique_id"], ["timestamp"], [*record, "timestamp"], time_bucket("timestamp", bucket_micros)
    )
    repeats = F.col("prev_timestamp").isNotNull()
    for c in record:
        repeats = repeats & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    starts = paired.where(~repeats).select(F.col("timestamp").alias("valid_from"), *CLEAN_COLUMNS)
    # Going backwards in time, the previous start is the end of a state.
    backwards = starts.withColumn("_back", -F.unix_micros("valid_from")).checkpoint()
    ended = with_previous(
        backwards, ["unique_id"], ["_back"], ["valid_from"], F.floor(F.col("_back") / F.lit(bucket_micros))
    )
    return ended.select("valid_from", F.col("prev_valid_from").alias("valid_to"), *CLEAN_COLUMNS)


def pin_history_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Every past state of every pin with its period of validity, for queries as of any time."""
    return pin_states(valid(spark, tables))


def new_pins_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day: valid messages, pins seen for the first time, and distinct pins active."""
    day = utc_date(F.col("timestamp")).alias("day")
    active = valid(spark, tables).groupBy("unique_id", day).agg(F.count(F.lit(1)).alias("messages")).checkpoint()
    daily = active.groupBy("day").agg(F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("active_pins"))
    first_days = active.groupBy("unique_id").agg(F.min("day").alias("day"))
    new = first_days.groupBy("day").agg(F.count(F.lit(1)).alias("new_pins"))
    return daily.join(new, "day", "left").select(
        "day", "messages", F.coalesce("new_pins", F.lit(0)).cast("bigint").alias("new_pins"), "active_pins"
    )


def posting_heatmap(spark: SparkSession, tables: str) -> DataFrame:
    """Valid messages, distinct pins and distinct posters per UTC weekday (1 = Monday) and hour."""
    msgs = valid(spark, tables)
    return msgs.groupBy(
        utc_weekday(F.col("timestamp")).alias("weekday"), utc_hour(F.col("timestamp")).alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("unique_id").alias("pins"),
        F.count_distinct(poster()).alias("posters"),
    )


def placeholder_rates_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """How often each placeholder text stands in for missing data, per column and UTC month."""
    msgs = valid(spark, tables)
    counts = msgs.groupBy(utc_month_start(F.col("timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count(F.when(F.col(c).isin(*texts), F.lit(1))).alias(c) for c, texts in PLACEHOLDERS.items()],
    )
    per_column = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("placeholders")) for c in PLACEHOLDERS]
    )
    long = counts.select("month", "messages", F.explode(per_column).alias("p"))
    return long.select(
        "month",
        "p.column_name",
        "messages",
        "p.placeholders",
        (F.col("p.placeholders") / F.col("messages")).cast("double").alias("rate"),
    )


def follower_parse_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Follower-count texts that are neither the placeholder nor a parseable count."""
    msgs = valid(spark, tables)
    failing = msgs.where((F.col("follower_count") != F.lit(NO_POSTER)) & ~F.col("follower_count").rlike(EXACT_PATTERN))
    return failing.groupBy(F.col("follower_count").alias("raw")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("unique_id").alias("pins"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


PIN_VERSION_HISTORY_SQL = (
    VALID_MESSAGES_CTE
    + """
SELECT unique_id, count(*) AS versions, count(DISTINCT value) AS distinct_values,
       count(*) - count(DISTINCT value) AS resends, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen, count(DISTINCT "partition") AS partitions
FROM valid GROUP BY unique_id"""
)

_COMPARED = (
    "category", "index", "title", "description", "poster_name", "follower_count", "tag_list",
    "is_image_or_video", "image_src", "downloaded", "save_location",
)

PIN_FIELD_CHANGES_SQL = (
    VALID_MESSAGES_CTE
    + """, texts AS (
  SELECT unique_id, "partition", "offset", "timestamp", """
    + ", ".join(f'CAST("{c}" AS VARCHAR) AS "{c}"' for c in _COMPARED)
    + """
  FROM valid
), paired AS (
  SELECT *, """
    + ", ".join(
        f'lag("{c}") OVER (PARTITION BY unique_id ORDER BY "timestamp", "partition", "offset") AS "prev_{c}"'
        for c in _COMPARED
    )
    + """,
    row_number() OVER (PARTITION BY unique_id ORDER BY "timestamp", "partition", "offset") AS n
  FROM texts
)
"""
    + "\nUNION ALL\n".join(
        f"""SELECT unique_id, "partition", "offset", "timestamp" AS event_time, '{c}' AS field,
       "prev_{c}" AS old_value, "{c}" AS new_value
FROM paired WHERE n > 1 AND "{c}" IS DISTINCT FROM "prev_{c}\""""
        for c in _COMPARED
    )
)

NEW_PINS_PER_DAY_SQL = (
    VALID_MESSAGES_CTE
    + """, msgs AS (
  SELECT unique_id, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day FROM valid
), firsts AS (
  SELECT min(day) AS day, unique_id FROM msgs GROUP BY unique_id
)
SELECT d.day, d.messages, coalesce(f.new_pins, 0) AS new_pins, d.active_pins
FROM (SELECT day, count(*) AS messages, count(DISTINCT unique_id) AS active_pins FROM msgs GROUP BY day) d
LEFT JOIN (SELECT day, count(*) AS new_pins FROM firsts GROUP BY day) f ON f.day = d.day"""
)

POSTING_HEATMAP_SQL = (
    VALID_MESSAGES_CTE
    + """
SELECT CAST(isodow("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS messages,
       count(DISTINCT unique_id) AS pins,
       count(DISTINCT CASE WHEN poster_name <> 'User Info Error' THEN poster_name END) AS posters
FROM valid GROUP BY 1, 2"""
)

PLACEHOLDER_RATES_BY_MONTH_SQL = (
    VALID_MESSAGES_CTE
    + """, monthly AS (
  SELECT CAST(date_trunc('month', "timestamp" AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS messages,
    count(*) FILTER (WHERE follower_count = 'User Info Error') AS follower_count,
    count(*) FILTER (WHERE poster_name = 'User Info Error') AS poster_name,
    count(*) FILTER (WHERE description IN ('No description available Story format', 'No description available')) AS description,
    count(*) FILTER (WHERE image_src = 'Image src error.') AS image_src,
    count(*) FILTER (WHERE tag_list = 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e') AS tag_list,
    count(*) FILTER (WHERE title = 'No Title Data Available') AS title
  FROM valid GROUP BY 1
)
SELECT month, column_name, messages, placeholders, CAST(placeholders AS DOUBLE) / messages AS rate
FROM monthly UNPIVOT (placeholders FOR column_name IN
  (follower_count, poster_name, description, image_src, tag_list, title))"""
)

FOLLOWER_PARSE_FAILURES_SQL = (
    VALID_MESSAGES_CTE
    + """
SELECT follower_count AS raw, count(*) AS messages, count(DISTINCT unique_id) AS pins,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM valid
WHERE follower_count <> 'User Info Error'
  AND NOT regexp_full_match(follower_count, '[0-9]{1,12}([.][0-9]{1,6})?[kM]?')
GROUP BY follower_count"""
)

_OTHER_COLUMNS = ", ".join(c for c in CLEAN_COLUMNS if c != "unique_id")

PIN_HISTORY_INTERVALS_SQL = (
    VALID_MESSAGES_CTE
    + """, moments AS (
  SELECT "timestamp" AS valid_from, """
    + CLEANED_SQL
    + f"""
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY unique_id, "timestamp" ORDER BY "partition" DESC, "offset" DESC) = 1
), paired AS (
  SELECT *, row({_OTHER_COLUMNS}) AS state, row_number() OVER w AS place,
         lag(row({_OTHER_COLUMNS})) OVER w AS state_before
  FROM moments WINDOW w AS (PARTITION BY unique_id ORDER BY valid_from)
), starts AS (
  SELECT * FROM paired WHERE place = 1 OR state IS DISTINCT FROM state_before
)
SELECT valid_from, lead(valid_from) OVER (PARTITION BY unique_id ORDER BY valid_from) AS valid_to,
       unique_id, {_OTHER_COLUMNS}
FROM starts"""
)
