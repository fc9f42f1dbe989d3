"""Reference SQL (DuckDB dialect) shared by the per-query reference statements.

Each named query that can be stated in plain SQL carries a reference statement next to its
Spark code; the tests run both over the same Parquet tables, registered as views under their table
names, and compare the results. The pieces here are the common table expressions those statements
start from: decoding messages under the ingest rule, and reducing them to the latest valid version
of every pin.
"""

from __future__ import annotations

_STRING_FIELDS = (
    "category",
    "unique_id",
    "title",
    "description",
    "poster_name",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "save_location",
)
_WIRE_ORDER = (
    "category",
    "index",
    "unique_id",
    "title",
    "description",
    "poster_name",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
)


def _string_field(name: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN j ->> '$.{name}' "
        f"WHEN json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN CAST(j -> '$.{name}' AS VARCHAR) END AS \"{name}\""
    )


def _int_field(name: str, sql_type: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(j ->> '$.{name}' AS {sql_type}) "
        f"WHEN json_type(j, '$.{name}') = 'VARCHAR' AND regexp_full_match(j ->> '$.{name}', '[+-]?[0-9]+') "
        f"THEN try_cast(j ->> '$.{name}' AS {sql_type}) END AS \"{name}\""
    )


def _decoded_fields() -> str:
    parts = []
    for name in _WIRE_ORDER:
        if name == "index":
            parts.append(_int_field(name, "BIGINT"))
        elif name == "downloaded":
            parts.append(_int_field(name, "INTEGER"))
        else:
            parts.append(_string_field(name))
    return ",\n    ".join(parts)


_ALL_PRESENT = " AND ".join(f'"{n}" IS NOT NULL' for n in _WIRE_ORDER)


def decoded_cte(source: str, text_expr: str, keep: str, prefix: str = "") -> str:
    """CTEs ``<prefix>decoded`` (``keep`` columns, ``txt``, ``j``, ``corrupt``, the 12 fields)
    and ``<prefix>decoded_ok`` (adds ``ok``: the record passes the ingest rule)."""
    return f"""{prefix}raw_text AS (
  SELECT {keep}, {text_expr} AS txt,
    CASE WHEN json_valid({text_expr}) AND json_type({text_expr}) = 'OBJECT'
         THEN CAST({text_expr} AS JSON) END AS j
  FROM {source}
), {prefix}decoded AS (
  SELECT {keep}, txt, j, j IS NULL AS corrupt,
    {_decoded_fields()}
  FROM {prefix}raw_text
), {prefix}decoded_ok AS (
  SELECT *, (NOT corrupt AND {_ALL_PRESENT}) AS ok FROM {prefix}decoded
)"""


# Messages decoded under the ingest rule; ``valid`` keeps those that pass it.
VALID_MESSAGES_BODY = (
    decoded_cte(
        "pin_messages",
        "try(decode(value))",
        '"partition", "offset", "timestamp", "timestampType", "topic", "key", value',
    )
    + """, valid AS (
  SELECT * EXCLUDE (ok) FROM decoded_ok WHERE ok
)"""
)

# Exact follower-count parse: 1-12 digits, optional point and 1-6 digits, optional k or M.
FOLLOWERS_EXACT_SQL = """CASE WHEN regexp_full_match({c}, '[0-9]{{1,12}}([.][0-9]{{1,6}})?[kM]?')
  THEN CAST(floor(CAST(regexp_extract({c}, '^([0-9]{{1,12}}([.][0-9]{{1,6}})?)', 1) AS DECIMAL(18,6))
       * CASE right({c}, 1) WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) AS BIGINT) END"""

VALID_MESSAGES_CTE = "WITH " + VALID_MESSAGES_BODY

# The cleaned record, from the fields of a wire record.
CLEANED_SQL = """unique_id, try_cast("index" AS INTEGER) AS index_id,
  CASE WHEN title = 'No Title Data Available' THEN NULL ELSE title END AS title, category,
  CASE WHEN description IN ('No description available', 'No description available Story format') THEN NULL ELSE description END AS description,
  """ + FOLLOWERS_EXACT_SQL.format(c="follower_count") + """ AS follower_count,
  CASE WHEN tag_list = 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e' THEN NULL ELSE tag_list END AS tag_list,
  is_image_or_video, CASE WHEN image_src = 'Image src error.' THEN NULL ELSE image_src END AS image_src,
  downloaded, save_location"""

# Base pins: per unique_id the valid message with greatest (timestamp, partition, offset).
BASE_PINS_BODY = (
    VALID_MESSAGES_BODY
    + """, base AS (
  SELECT * EXCLUDE (rn), "timestamp" AS event_time,
    (("timestamp" AT TIME ZONE 'UTC')) AS utc_time,
    """
    + FOLLOWERS_EXACT_SQL.format(c="follower_count")
    + """ AS followers
  FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id
                                 ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM valid
  ) WHERE rn = 1
)"""
)

BASE_PINS_CTE = "WITH " + BASE_PINS_BODY

# Archive objects decoded under the ingest rule, as ``archive_decoded`` and ``archive_decoded_ok``.
ARCHIVE_DECODED_BODY = decoded_cte(
    "archive_objects", "body", "object_key, body, last_modified, size_bytes", prefix="archive_"
)
