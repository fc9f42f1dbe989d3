"""Decoding, validating and encoding wire records as Spark column expressions.

A wire record is one JSON object holding the 12 fields of ``postflow.schema.WIRE_FIELDS``. The
validity rule (the ingest rule) is:

* the text parses as exactly one JSON object;
* all 12 fields are present and non-null (extra fields are allowed and dropped);
* a string field holds a JSON string, or a JSON number which is taken as its text;
* ``index`` and ``downloaded`` hold a JSON integer, or a string of an optional sign and digits,
  within BIGINT (``index``) or INT (``downloaded``).

Parsing uses Spark's VARIANT type: ``json_object`` makes sure that the text is one object and nothing
else, and each field is read from the variant with ``try_variant_get``; ``schema_of_variant`` gives the JSON type
that decides whether a field is acceptable. Everything stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.schema import WIRE_FIELDS, WIRE_NAMES

_NUMBER_KINDS = ("BIGINT", "DOUBLE")
_DIGITS = r"^[+-]?[0-9]+\z"
_OBJECT_START = r"^[ \t\r\n]*\{"


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")


def json_object(text: Column) -> Column:
    """The object that ``text`` holds as a VARIANT; NULL unless it is exactly one JSON object.

    The parser ignores what follows a complete value. As the only element of an array and as the
    only field of an object, a text parses both times only if nothing follows it.
    """
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    return F.when(text.rlike(_OBJECT_START) & alone, F.try_variant_get(inside, "$.v", "variant"))


def field_value(text: Column, name: str, node: Column, kind: Column, spark_type: str) -> Column:
    """Coerce one variant field to its wire type; NULL when the JSON type is not acceptable.

    A fraction in a string field is taken from ``text`` as it was written; integers need no such care.
    An extra object may hold a field of the same name, so the number written there must have the field's value.
    """
    as_text = F.try_variant_get(node, "$", "string")
    if spark_type == "string":
        written = F.regexp_extract_all(text, F.lit(rf'"{name}"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
        value = F.try_variant_get(node, "$", "double")
        same = F.get(F.filter(written, lambda w: w.try_cast("double") == value), F.lit(0))
        return F.when((kind == "STRING") | (kind == "BIGINT"), as_text).when(_is_number(kind), F.coalesce(same, as_text))
    return F.when(kind == "BIGINT", F.try_variant_get(node, "$", spark_type)).when(
        (kind == "STRING") & as_text.rlike(_DIGITS), as_text.try_cast(spark_type)
    )


def field_problem(name: str, node: Column, kind: Column, value: Column) -> Column:
    """Reason one field fails the ingest rule, or NULL when it passes."""
    return (
        F.when(node.isNull(), F.lit(f"missing field {name}"))
        .when(kind == "VOID", F.lit(f"null field {name}"))
        .when(value.isNull(), F.concat(F.lit(f"field {name} has unusable "), kind))
    )


def decode_wire(df: DataFrame, text: str, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Decode the JSON text column ``text`` into the 12 typed wire fields.

    Returns ``keep`` columns, then the 12 fields (NULL where missing or mistyped), then
    ``corrupt`` (the text is NULL or not one JSON object) and ``problem`` (the first reason the
    record fails the ingest rule, NULL for a valid record). Each stage is a separate projection so
    the JSON text is parsed once per row.
    """
    keep = list(keep)
    parsed = df.select(
        *keep,
        F.col(text).alias("_text"),
        json_object(F.col(text)).alias("_rec"),
    ).withColumn("_object", F.col("_rec").isNotNull())
    nodes = parsed.select(
        *keep,
        "_text",
        "_object",
        *[
            F.when(F.col("_object"), F.try_variant_get("_rec", f"$.{name}", "variant")).alias(f"_n_{name}")
            for name in WIRE_NAMES
        ],
    )
    kinds = nodes.select(
        *keep,
        "_text",
        "_object",
        *[F.col(f"_n_{n}") for n in WIRE_NAMES],
        *[F.schema_of_variant(F.col(f"_n_{n}")).alias(f"_k_{n}") for n in WIRE_NAMES],
    )
    values = kinds.select(
        *keep,
        "_text",
        "_object",
        *[F.col(f"_n_{n}") for n in WIRE_NAMES],
        *[F.col(f"_k_{n}") for n in WIRE_NAMES],
        *[field_value(F.col("_text"), n, F.col(f"_n_{n}"), F.col(f"_k_{n}"), t).alias(n) for n, t in WIRE_FIELDS],
    )
    problem = F.coalesce(
        F.when(F.col("_text").isNull(), F.lit("null value")),
        F.when(~F.col("_object"), F.lit("not one JSON object")),
        *[field_problem(n, F.col(f"_n_{n}"), F.col(f"_k_{n}"), F.col(n)) for n in WIRE_NAMES],
    )
    return values.select(
        *keep,
        *WIRE_NAMES,
        (~F.col("_object")).alias("corrupt"),
        problem.alias("problem"),
    )


def route_rows(decoded: DataFrame, condition: Column, columns: Sequence[str]) -> DataFrame:
    """Keep the rows of ``decoded`` where ``condition`` holds, as a generator rather than a filter.

    A plain ``where`` on a decoded column is pushed below the decoding projections and inlines the
    JSON parse into the predicate once per field it touches. Emitting zero or one row per input
    through ``inline`` keeps the parse evaluated once per row; the result is the same as a filter.
    """
    row = F.when(condition, F.struct(*[F.col(c) for c in columns]))
    return decoded.select(F.inline(F.array_compact(F.array(row))))


def json_string_field(text: Column, name: str) -> Column:
    """The string value of top-level field ``name`` when ``text`` is one JSON object, else NULL.

    Other fields are not checked; a non-string value gives NULL.
    """
    node = F.try_variant_get(json_object(text), f"$.{name}", "variant")
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(node, "$", "string"))


def encode_wire(*fields: str) -> Column:
    """Serialise the given columns (default: the 12 wire fields) as one line of ASCII JSON.

    Non-ASCII characters are written as ``\\uXXXX`` escapes and NULL fields are kept as ``null``,
    so the text decodes back to the same values.
    """
    names = fields or WIRE_NAMES
    return F.to_json(
        F.struct(*[F.col(n) for n in names]),
        {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"},
    )


def encode_wire_pretty(*fields: str) -> Column:
    """Like :func:`encode_wire`, indented over several lines for the object-store archive."""
    names = fields or WIRE_NAMES
    return F.to_json(
        F.struct(*[F.col(n) for n in names]),
        {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true", "pretty": "true"},
    )
