"""The raw archive and the cleaned batch table built from it.

The archive holds one raw JSON object per pin (``events/event-<unique_id>.json``); its listing
(``archive_objects``: object_key, body, last_modified, size_bytes) is the table these jobs read.
The jobs here:

* read and audit archive objects;
* rebuild the cleaned batch table (one row per pin) from the archive, with a quarantine table;
* drain the topic into the archive, where a message replaces the object stored for its pin;
* keep an append-only Parquet archive of every message, partitioned by arrival date;
* export the latest valid record of every pin as an indented JSON document under a safe key;
* run the daily refresh (archive new messages, then upsert the batch table);
* reconcile the archive-based batch table with the latest topic versions.

Streaming steps run with ``availableNow`` triggers and checkpoints, so a rerun resumes where the
previous run stopped and reprocesses nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.keys import key_unique_id, object_key
from postflow.functions.timeparts import utc_date
from postflow.functions.wire import decode_wire, encode_wire_pretty, json_object, json_string_field, route_rows
from postflow.operators.cleaning import clean_pins
from postflow.operators.latest import latest_by_key
from postflow.operators.messages import latest_valid_pins, valid_messages
from postflow.plans.common import messages
from postflow.plans.common_sql import ARCHIVE_DECODED_BODY, BASE_PINS_BODY, BASE_PINS_CTE, decoded_cte
from postflow.plans.topic import keyed_messages
from postflow.schema import CLEAN_COLUMNS, MESSAGE_ORDER, WIRE_NAMES
from postflow.sinks.files import run_folder
from postflow.sinks.keyed import read_current, write_version
from postflow.sinks.objects import write_objects
from postflow.sources.tables import read_table
from postflow.sources.topic import file_topic, read_topic_stream
from postflow.streaming.runner import run_batches

ARCHIVE_ORDER = ("last_modified", "object_key")


def archive_listing(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "archive_objects")


def decode_archive(listing: DataFrame) -> DataFrame:
    """Decode object bodies: object_key, last_modified, the 12 fields, corrupt and problem."""
    return decode_wire(listing, "body", ["object_key", "last_modified"])


def read_archive_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Every archive object decoded into typed columns, with a corrupt flag."""
    return decode_archive(archive_listing(spark, tables)).drop("problem")


def archive_integrity_check(spark: SparkSession, tables: str) -> DataFrame:
    """Objects that are unreadable, keyed under another id, of wrong size, or incomplete."""
    listing = archive_listing(spark, tables)
    parsed = listing.select(
        "object_key",
        "body",
        "size_bytes",
        json_object(F.col("body")).alias("_rec"),
    ).withColumn("_object", F.col("_rec").isNotNull())
    uid_node = F.try_variant_get("_rec", "$.unique_id", "variant")
    body_uid = F.when(F.schema_of_variant(uid_node) == "STRING", F.try_variant_get(uid_node, "$", "string"))
    absent = [
        F.try_variant_get("_rec", f"$.{n}", "variant").isNull()
        | (F.schema_of_variant(F.try_variant_get("_rec", f"$.{n}", "variant")) == "VOID")
        for n in WIRE_NAMES
    ]
    any_absent = absent[0]
    for a in absent[1:]:
        any_absent = any_absent | a
    flags = parsed.select(
        "object_key",
        (~F.col("_object")).alias("corrupt"),
        F.when(F.col("_object"), body_uid).alias("_uid"),
        (F.col("size_bytes") != F.octet_length("body")).alias("size_mismatch"),
        (F.col("_object") & any_absent).alias("incomplete"),
    )
    checked = flags.withColumn(
        "key_mismatch",
        F.col("_uid").isNotNull()
        & (F.col("object_key") != F.concat(F.lit("events/event-"), F.col("_uid"), F.lit(".json"))),
    )
    # A generator rather than a filter keeps the parse from being repeated inside the predicate.
    return route_rows(
        checked,
        F.col("corrupt") | F.col("key_mismatch") | F.col("size_mismatch") | F.col("incomplete"),
        ["object_key", "corrupt", "key_mismatch", "size_mismatch", "incomplete"],
    )


def snapshot_from_decoded(decoded: DataFrame) -> DataFrame:
    """One cleaned row per unique_id of valid bodies: latest last_modified, then object_key."""
    ok = route_rows(decoded, F.col("problem").isNull(), [*ARCHIVE_ORDER, *WIRE_NAMES])
    latest = latest_by_key(ok, "unique_id", ARCHIVE_ORDER)
    return clean_pins(latest)


def archive_quarantine(decoded: DataFrame) -> DataFrame:
    """Archive objects that fail the ingest rule, with the reason."""
    return route_rows(decoded, F.col("problem").isNotNull(), ["object_key", "last_modified", "problem"]).withColumnRenamed(
        "problem", "reason"
    )


def run_rebuild_snapshot(listing: DataFrame, table: str | Callable[[DataFrame], None], quarantine_path: str) -> None:
    """Replace the batch table with a snapshot of the archive ``listing``.

    ``table`` is a folder, or a function that replaces a table elsewhere with the rows it is given, for
    example through ``overwrite_table``. Rerunning on the same archive writes the same rows. Invalid
    objects go to ``quarantine_path``. The decoded archive is persisted so both outputs come from one
    decoding pass.
    """
    decoded = decode_archive(listing).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        snapshot = snapshot_from_decoded(decoded)
        table(snapshot) if callable(table) else snapshot.write.mode("overwrite").parquet(table)
        archive_quarantine(decoded).write.mode("overwrite").parquet(quarantine_path)
    finally:
        decoded.unpersist()


def rebuild_batch_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the cleaned batch table from the archive and return it as written."""
    folder = run_folder(spark, "snapshot")
    run_rebuild_snapshot(archive_listing(spark, tables), f"{folder}/batch_table", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/batch_table").select(*CLEAN_COLUMNS)


def preview_pins(spark: SparkSession, tables: str, n: int = 500) -> DataFrame:
    """The first ``n`` rows of the cleaned batch table by unique_id (byte order)."""
    snapshot = snapshot_from_decoded(decode_archive(archive_listing(spark, tables)))
    return snapshot.orderBy("unique_id").limit(n)


def pretty_object(text: Column) -> Column:
    """Re-indent the JSON object in ``text`` (one line per top-level field), keeping its value.

    Numbers of over 38 digits would be rounded, so a text with so many digits in a row stays as it is.
    """
    indented = F.to_json(F.from_json(text, "map<string, variant>"), {"pretty": "true"})
    return F.when(text.rlike("[0-9.]{39}"), text).otherwise(indented)


def topic_archive_rows(batch: DataFrame) -> DataFrame:
    """Per unique_id of a batch of messages: the last archivable message, as an archive row."""
    keyed = keyed_messages(batch).select("unique_id", "value_text", *MESSAGE_ORDER)
    latest = latest_by_key(keyed, "unique_id", MESSAGE_ORDER)
    return latest.select(
        "unique_id",
        object_key(F.col("unique_id")).alias("object_key"),
        pretty_object(F.col("value_text")).alias("body"),
        F.lit(True).alias("from_topic"),
        F.col("timestamp").alias("written_at"),
        "partition",
        "offset",
    )


def object_unique_id() -> Column:
    """The id of an archive object: from its body, else from its key."""
    return F.coalesce(json_string_field(F.col("body"), "unique_id"), key_unique_id(F.col("object_key")))


def unkeyed_objects(listing: DataFrame) -> DataFrame:
    """Archive objects with an id in neither body nor key, for the reject table."""
    identified = listing.select("object_key", "body", "last_modified", object_unique_id().alias("_uid"))
    unkeyed = route_rows(identified, F.col("_uid").isNull(), ["object_key", "body", "last_modified"])
    return unkeyed.withColumn("reason", F.lit("no readable unique_id"))


def listing_archive_rows(listing: DataFrame) -> DataFrame:
    """Archive rows for existing objects that have an id."""
    identified = listing.select(
        object_unique_id().alias("unique_id"),
        "body",
        F.lit(False).alias("from_topic"),
        F.col("last_modified").alias("written_at"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.col("object_key").alias("_old_key"),
    )
    rows = route_rows(identified, F.col("unique_id").isNotNull(), identified.columns)
    latest = latest_by_key(rows, "unique_id", ["written_at", "_old_key"])
    return latest.select(
        "unique_id",
        object_key(F.col("unique_id")).alias("object_key"),
        "body",
        "from_topic",
        "written_at",
        "partition",
        "offset",
    )


ARCHIVE_VERSION_ORDER = ("from_topic", "written_at", "partition", "offset")


def unkeyed_messages(batch: DataFrame) -> DataFrame:
    """Messages without a readable unique_id, for the reject table."""
    text = batch.select("partition", "offset", "timestamp", F.col("value").cast("string").alias("raw"))
    return text.where(json_string_field(F.col("raw"), "unique_id").isNull()).withColumn(
        "reason", F.lit("no readable unique_id")
    )


def drain_topic_to_archive(spark: SparkSession, source: dict, archive_path: str, checkpoint: str, rejects_path: str) -> None:
    """Archive every new topic message: per unique_id the last one replaces the stored object.

    The topic is read from the earliest unrecorded offset to the current end and the offsets are
    recorded in ``checkpoint``. Each micro-batch adds one version folder of the keyed archive, and
    messages without a readable unique_id go to ``rejects_path`` instead of stopping the job.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_version(topic_archive_rows(batch), archive_path, f"{batch_id:012d}")
        unkeyed_messages(batch).write.mode("overwrite").parquet(f"{rejects_path}/batch={batch_id:012d}")

    run_batches(read_topic_stream(spark, source), checkpoint, handle)


def current_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive as it stands: the latest version of every unique_id."""
    return read_current(
        spark, archive_path, "unique_id", ARCHIVE_VERSION_ORDER, ["object_key", "body", "from_topic"]
    )


def archive_topic_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Drain the whole topic into a copy of the archive and return the resulting archive."""
    folder = run_folder(spark, "archive")
    archive_path = f"{folder}/archive"
    listing = archive_listing(spark, tables)
    write_version(listing_archive_rows(listing), archive_path, "initial")
    unkeyed_objects(listing).write.parquet(f"{folder}/rejected-objects")
    drain_topic_to_archive(spark, file_topic(tables), archive_path, f"{folder}/checkpoint", f"{folder}/rejects")
    return current_archive(spark, archive_path).select("unique_id", "object_key", "body", "from_topic")


APPEND_SCHEMA = "partition int, offset bigint, event_time timestamp, unique_id string, value string, arrival_date date"


def archivable_rows(stream: DataFrame) -> DataFrame:
    """Rows of the append-only archive: every message with a readable unique_id, unchanged."""
    text = stream.withColumn("value_text", F.col("value").cast("string"))
    return text.select(
        "partition",
        "offset",
        utc_date(F.col("timestamp")).alias("arrival_date"),
        F.col("timestamp").alias("event_time"),
        json_string_field(F.col("value_text"), "unique_id").alias("unique_id"),
        F.col("value_text").alias("value"),
    )


def run_append_archive(spark: SparkSession, source: dict, table_path: str, checkpoint: str, rejects_path: str) -> None:
    """Append every new archivable message to a Parquet table, filed under its arrival date.

    Each micro-batch has a folder of its own, so one delivered again after a failure replaces its rows
    instead of adding copies. Messages without a readable unique_id go to ``rejects_path``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = archivable_rows(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # About one file per date and micro-batch, more for a very large date.
            filed = rows.where(F.col("unique_id").isNotNull()).hint("rebalance", "arrival_date")
            filed.write.mode("overwrite").partitionBy("arrival_date").parquet(f"{table_path}/batch={batch_id:012d}")
            write_version(rows.where(F.col("unique_id").isNull()).drop("unique_id"), rejects_path, f"{batch_id:012d}")
        finally:
            rows.unpersist()

    run_batches(read_topic_stream(spark, source), checkpoint, handle)


def read_append_archive(spark: SparkSession, *table_paths: str) -> DataFrame:
    """All records of the archive folders ``table_paths``."""
    columns = ["partition", "offset", "arrival_date", "event_time", "unique_id", "value"]
    return reduce(DataFrame.unionByName, [spark.read.schema(APPEND_SCHEMA).parquet(p).select(columns) for p in table_paths])


def append_parquet_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the whole topic as an append-only table and return the table."""
    folder = run_folder(spark, "append-archive")
    run_append_archive(spark, file_topic(tables), f"{folder}/table", f"{folder}/checkpoint", f"{folder}/rejects")
    return read_append_archive(spark, f"{folder}/table")


def compact_append_archive(archive: DataFrame, target_path: str) -> None:
    """Write the latest record of every pin of an append-only archive to the new folder ``target_path``.

    The old folders stay as they are, so a run broken off half-way loses nothing. To go on, append new
    messages to another folder with the same checkpoint, and read it together with ``target_path``.
    """
    columns = archive.columns
    latest = latest_by_key(archive, "unique_id", ["event_time", "partition", "offset"]).select(columns)
    latest.hint("rebalance", "arrival_date").write.partitionBy("arrival_date").parquet(target_path)


def compact_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Compact the archive of the whole topic; per arrival date, its records and bytes before and after."""
    folder = run_folder(spark, "compact-archive")
    run_append_archive(spark, file_topic(tables), f"{folder}/table", f"{folder}/checkpoint", f"{folder}/rejects")
    archive = read_append_archive(spark, f"{folder}/table")
    compact_append_archive(archive, f"{folder}/compacted")

    def volume(part: DataFrame, when: str) -> DataFrame:
        return part.groupBy("arrival_date").agg(
            F.count(F.lit(1)).alias(f"records_{when}"), F.sum(F.octet_length("value")).alias(f"bytes_{when}")
        )

    after = volume(read_append_archive(spark, f"{folder}/compacted"), "after")
    joined = volume(archive, "before").join(after, "arrival_date", "left").na.fill(0)
    return joined.select("arrival_date", "records_before", "records_after", "bytes_before", "bytes_after")


def export_documents(msgs: DataFrame) -> DataFrame:
    """The latest valid record of every pin as an indented ASCII JSON document under a safe key."""
    latest = latest_valid_pins(msgs, WIRE_NAMES)
    return latest.select(
        "unique_id",
        object_key(F.col("unique_id")).alias("object_key"),
        encode_wire_pretty().alias("document"),
    )


def export_archive_json(spark: SparkSession, tables: str) -> DataFrame:
    """Write one JSON document per unique_id under its object key and return what was written."""
    folder = run_folder(spark, "export")
    documents = export_documents(messages(spark, tables))
    out = f"{folder}/objects"
    documents.write.mode("overwrite").parquet(f"{folder}/documents")
    written = spark.read.parquet(f"{folder}/documents")
    write_objects(written, out, body="document")
    return written


BATCH_ORDER = ("from_topic", "event_ts", "partition", "offset", "object_key")


def valid_topic_rows(batch: DataFrame, decoded_already: bool = False) -> DataFrame:
    """Batch-table candidates from messages: per unique_id the latest valid one, cleaned.

    ``batch`` holds raw messages, or (``decoded_already``) valid decoded rows.
    """
    valid = batch if decoded_already else valid_messages(batch)
    latest = latest_by_key(valid, "unique_id", MESSAGE_ORDER)
    cleaned = clean_pins(latest, keep=["timestamp", "partition", "offset"])
    return cleaned.select(
        *CLEAN_COLUMNS,
        F.lit(True).alias("from_topic"),
        F.col("timestamp").alias("event_ts"),
        "partition",
        "offset",
        F.lit(None).cast("string").alias("object_key"),
    )


def valid_archive_rows(listing: DataFrame) -> DataFrame:
    """Batch-table candidates from the archive: per unique_id the latest valid object, cleaned."""
    decoded = decode_archive(listing)
    ok = route_rows(decoded, F.col("problem").isNull(), [*ARCHIVE_ORDER, *WIRE_NAMES])
    latest = latest_by_key(ok, "unique_id", ARCHIVE_ORDER)
    cleaned = clean_pins(latest, keep=list(ARCHIVE_ORDER))
    return cleaned.select(
        *CLEAN_COLUMNS,
        F.lit(False).alias("from_topic"),
        F.col("last_modified").alias("event_ts"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        "object_key",
    )


def run_daily_refresh(spark: SparkSession, source: dict, folder: str) -> None:
    """One scheduled run: archive the new topic messages, then upsert the batch table.

    Layout under ``folder``: ``archive`` (keyed raw archive), ``batch_table`` (keyed cleaned
    table), ``rejects`` (undecodable messages), ``checkpoint`` (consumed offsets). Each
    micro-batch first adds its archive version and then its batch-table version, both keyed by
    batch id, so a replayed micro-batch rewrites the same folders and a second run with no new
    messages changes nothing. A valid message always outranks an archive object, and an invalid
    latest message never hides an earlier valid one, because only valid messages become
    batch-table candidates.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"{batch_id:012d}"
        # Decode the micro-batch once; the archive, batch-table and reject writes all read it.
        text = batch.select("partition", "offset", "timestamp", F.col("value").cast("string").alias("raw"))
        decoded = decode_wire(text, "raw", ["partition", "offset", "timestamp", "raw"]).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            archivable = decoded.select(
                "partition",
                "offset",
                "timestamp",
                F.col("raw").cast("binary").alias("value"),
            )
            write_version(topic_archive_rows(archivable), f"{folder}/archive", tag)
            ok = route_rows(decoded, F.col("problem").isNull(), ["partition", "offset", "timestamp", *WIRE_NAMES])
            write_version(valid_topic_rows(ok, decoded_already=True), f"{folder}/batch_table", tag)
            route_rows(
                decoded, F.col("problem").isNotNull(), ["partition", "offset", "timestamp", "raw", "problem"]
            ).write.mode("overwrite").parquet(f"{folder}/rejects/batch={tag}")
        finally:
            decoded.unpersist()

    run_batches(read_topic_stream(spark, source), f"{folder}/checkpoint", handle)


def current_batch_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_current(spark, f"{folder}/batch_table", "unique_id", BATCH_ORDER, list(CLEAN_COLUMNS[1:])).select(
        *CLEAN_COLUMNS
    )


def start_daily_refresh(spark: SparkSession, listing: DataFrame, folder: str) -> None:
    """Initialise the archive and the batch table from an existing archive listing."""
    write_version(listing_archive_rows(listing), f"{folder}/archive", "initial")
    write_version(valid_archive_rows(listing), f"{folder}/batch_table", "initial")
    archive_quarantine(decode_archive(listing)).write.mode("overwrite").parquet(f"{folder}/quarantine")


def daily_batch_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Initialise from the archive, run the daily refresh over the topic, return the batch table."""
    folder = run_folder(spark, "daily")
    start_daily_refresh(spark, archive_listing(spark, tables), folder)
    run_daily_refresh(spark, file_topic(tables), folder)
    return current_batch_table(spark, folder)


def snapshot_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the archive-based batch table with the latest valid topic version of each pin."""
    a = snapshot_from_decoded(decode_archive(archive_listing(spark, tables)))
    latest = latest_by_key(valid_messages(messages(spark, tables)), "unique_id", MESSAGE_ORDER)
    b = clean_pins(latest)
    compared = [c for c in CLEAN_COLUMNS if c != "unique_id"]
    left = a.select("unique_id", F.struct(*compared).alias("a"), F.lit(True).alias("_in_a"))
    right = b.select("unique_id", F.struct(*compared).alias("b"), F.lit(True).alias("_in_b"))
    joined = left.join(right, "unique_id", "full_outer")
    differing = sum(
        (F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(1)).otherwise(F.lit(0)) for c in compared),
        F.lit(0),
    )
    status = (
        F.when(F.col("_in_b").isNull(), F.lit("only_archive"))
        .when(F.col("_in_a").isNull(), F.lit("only_topic"))
        .when(differing == 0, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.select(
        "unique_id",
        status.alias("status"),
        F.when(F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull(), differing).otherwise(F.lit(0)).cast("int").alias(
            "changed_columns"
        ),
    )


_DECODED_ARCHIVE_CTE = "WITH " + ARCHIVE_DECODED_BODY
_ARCHIVE_AND_BASE_CTE = "WITH " + ARCHIVE_DECODED_BODY + ", " + BASE_PINS_BODY

_CLEAN_SELECT = """unique_id, try_cast("index" AS INTEGER) AS index_id,
  CASE WHEN title = 'No Title Data Available' THEN NULL ELSE title END AS title, category,
  CASE WHEN description IN ('No description available', 'No description available Story format') THEN NULL ELSE description END AS description,
  {followers} AS follower_count,
  CASE WHEN tag_list = 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e' THEN NULL ELSE tag_list END AS tag_list,
  is_image_or_video, CASE WHEN image_src = 'Image src error.' THEN NULL ELSE image_src END AS image_src,
  downloaded, save_location"""

_FOLLOWERS = """CASE WHEN regexp_full_match(follower_count, '[0-9]{1,12}([.][0-9]{1,6})?[kM]?')
  THEN CAST(floor(CAST(regexp_extract(follower_count, '^([0-9]{1,12}([.][0-9]{1,6})?)', 1) AS DECIMAL(18,6))
       * CASE right(follower_count, 1) WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) AS BIGINT) END"""

READ_ARCHIVE_OBJECTS_SQL = (
    _DECODED_ARCHIVE_CTE
    + """
SELECT object_key, last_modified, category, "index", unique_id, title, description, poster_name,
       follower_count, tag_list, is_image_or_video, image_src, downloaded, save_location, corrupt
FROM archive_decoded"""
)

REBUILD_BATCH_SNAPSHOT_SQL = (
    _DECODED_ARCHIVE_CTE
    + """, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY last_modified DESC, object_key DESC) AS rn
    FROM archive_decoded_ok WHERE ok
  ) WHERE rn = 1
)
SELECT """
    + _CLEAN_SELECT.format(followers=_FOLLOWERS)
    + "\nFROM latest"
)

PREVIEW_PINS_SQL = (
    "SELECT * FROM ("
    + REBUILD_BATCH_SNAPSHOT_SQL
    + ") ORDER BY encode(unique_id) LIMIT 500"
)

ARCHIVE_INTEGRITY_CHECK_SQL = (
    _DECODED_ARCHIVE_CTE
    + """, flags AS (
  SELECT d.object_key, d.corrupt,
    NOT d.corrupt AND json_type(d.j, '$.unique_id') = 'VARCHAR'
      AND d.object_key <> 'events/event-' || (d.j ->> '$.unique_id') || '.json' AS key_mismatch,
    d.size_bytes <> octet_length(encode(d.body)) AS size_mismatch,
    NOT d.corrupt AND ("""
    + " OR ".join(
        f"json_type(d.j, '$.{n}') IS NULL OR json_type(d.j, '$.{n}') = 'NULL'"
        for n in (
            "category", "index", "unique_id", "title", "description", "poster_name", "follower_count",
            "tag_list", "is_image_or_video", "image_src", "downloaded", "save_location",
        )
    )
    + """) AS incomplete
  FROM archive_decoded d
)
SELECT object_key, corrupt, coalesce(key_mismatch, false) AS key_mismatch, size_mismatch, coalesce(incomplete, false) AS incomplete
FROM flags WHERE corrupt OR key_mismatch OR size_mismatch OR incomplete"""
)

SNAPSHOT_DRIFT_SQL = (
    _ARCHIVE_AND_BASE_CTE
    + """, a AS (
  SELECT """
    + _CLEAN_SELECT.format(followers=_FOLLOWERS)
    + """ FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY last_modified DESC, object_key DESC) AS rn
    FROM archive_decoded_ok WHERE ok
  ) WHERE rn = 1
), b AS (
  SELECT """
    + _CLEAN_SELECT.format(followers=_FOLLOWERS)
    + """ FROM base
), joined AS (
  SELECT coalesce(a.unique_id, b.unique_id) AS unique_id, a.unique_id IS NOT NULL AS in_a, b.unique_id IS NOT NULL AS in_b,
    CAST("""
    + " + ".join(
        f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN 1 ELSE 0 END"
        for c in (
            "index_id", "title", "category", "description", "follower_count", "tag_list",
            "is_image_or_video", "image_src", "downloaded", "save_location",
        )
    )
    + """ AS INTEGER) AS differing
  FROM a FULL OUTER JOIN b ON a.unique_id = b.unique_id
)
SELECT unique_id,
  CASE WHEN NOT in_b THEN 'only_archive' WHEN NOT in_a THEN 'only_topic' WHEN differing = 0 THEN 'same' ELSE 'changed' END AS status,
  CASE WHEN in_a AND in_b THEN differing ELSE 0 END AS changed_columns
FROM joined"""
)

EXPORT_ARCHIVE_KEYS_SQL = (
    BASE_PINS_CTE
    + """
SELECT unique_id, category, "index", title, description, poster_name, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location
FROM base"""
)

DAILY_BATCH_REFRESH_SQL = (
    _ARCHIVE_AND_BASE_CTE
    + """, a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY last_modified DESC, object_key DESC) AS rn
    FROM archive_decoded_ok WHERE ok
  ) WHERE rn = 1
), chosen AS (
  SELECT unique_id, "index", title, category, description, follower_count, tag_list, is_image_or_video, image_src, downloaded, save_location FROM base
  UNION ALL
  SELECT unique_id, "index", title, category, description, follower_count, tag_list, is_image_or_video, image_src, downloaded, save_location
  FROM a WHERE unique_id NOT IN (SELECT unique_id FROM base)
)
SELECT """
    + _CLEAN_SELECT.format(followers=_FOLLOWERS)
    + "\nFROM chosen"
)

COMPACT_ARCHIVE_SQL = (
    "WITH "
    + decoded_cte("pin_messages", "try(decode(value))", '"partition", "offset", "timestamp", value')
    + """, records AS (
  SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS arrival_date, octet_length(value) AS bytes,
         row_number() OVER (PARTITION BY j ->> '$.unique_id'
                            ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1 AS stays
  FROM decoded WHERE json_type(j, '$.unique_id') = 'VARCHAR'
)
SELECT arrival_date, count(*) AS records_before, count(*) FILTER (WHERE stays) AS records_after,
       sum(bytes) AS bytes_before, coalesce(sum(bytes) FILTER (WHERE stays), 0) AS bytes_after
FROM records GROUP BY arrival_date"""
)
