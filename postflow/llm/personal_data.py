"""Personal data in texts: fixed shapes first, then identifiers learned from their contexts.

Emails, IP addresses, payment cards and phone numbers have a shape that can be stated. Others, such
as access tokens or customer numbers, are recognised by the words before them. Candidates are all
tokens that hold a digit. What has a known shape is a seed, however it is written. Every candidate or
seed and the wording before it (its *pattern*) is an edge of a graph. Patterns are scored by the share of their distinct
candidates that are trusted, candidates by their best pattern, and again for a few rounds; what
stands behind a well-supported pattern is an identifier, whatever its own shape.

All steps are Spark expressions. Each text is scanned once per shape; the graph and the results
travel without texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each expression matches from the leftmost possible start and never backtracks over a long run.
_LOCAL = r"[A-Za-z0-9._%+-]"
EMAIL = (
    rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++\.[A-Za-z0-9-]"
    r"[A-Za-z0-9.-]*?(?=\.\.|\.?(?![A-Za-z0-9.-]))"
)
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9][0-9 -]*?(?<=[0-9])(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IP_RANGE = rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"

KINDS = ("email", "ip", "card", "phone")
SECRET, IDENTIFIER = "secret", "identifier"

# A candidate: a token with a digit, of at least eight characters.
_CANDIDATE = r"(?<![A-Za-z0-9_.@+-])(?=[A-Za-z_.@+-]*+[0-9])[A-Za-z0-9_.@+-]{8,}+"
_SECRET_SHAPE = r"^(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{32,}$"
_SEED_SHAPES = rf"^{_LOCAL}+@[A-Za-z0-9.-]+$|^[0-9]+(?:\.[0-9]+){{3}}$|^[0-9]{{13,19}}$|^\+[0-9]{{9,15}}$"
_CONTEXT_CHARS = 32
_BLOCK = 64
_PARTS = 16
_CONTEXT = r"([\p{L}_]+[^\p{L}0-9_]{1,6})$"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once; inside array functions it would be computed for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(values: Column) -> Column:
    """``values`` in arrays of at most ``_BLOCK``, so that growing an array inside one copies little."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.ceil(F.size(values) / _BLOCK).cast("int") - 1, F.lit(0))), lambda b: F.slice(values, b * _BLOCK + 1, _BLOCK))


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each of an array of whole numbers, zero merged with all before it, as running sums or maxima."""

    def scan(items: Column, own: Callable[[Column], Column]) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(items, start, lambda acc, x: F.struct(merge(acc["at"], own(x)).alias("at"), F.array_append(acc["before"], acc["at"]).alias("before")))

    def joined_up(within: Column) -> Column:
        starts = scan(within, lambda block: block["at"])["before"]
        return F.flatten(F.zip_with(within, starts, lambda block, start: F.transform(block["before"], lambda x: merge(start, x))))

    return _let(_let(values, lambda v: F.transform(_blocks(v), lambda block: scan(block, lambda x: x))), joined_up)


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as (value, start, end, before): places in characters, end exclusive, and the text ahead."""

    def placed(m: Column) -> Column:
        start = m["at"] + F.length(m["gap"])
        return F.struct(m["value"].alias("value"), start.alias("start"), (start + F.length(m["value"])).alias("end"), m["before"].alias("before"))

    def spans(parts: Column) -> Column:
        found, gaps = parts["found"], F.slice(parts["gaps"], F.lit(1), F.size(parts["found"]))
        sizes = F.zip_with(found, gaps, lambda value, gap: F.length(value) + F.length(gap))
        # What is ahead of a match lies in the gap and, if that is short, in the match before.
        last = F.concat(F.array(F.lit("")), F.slice(found, F.lit(1), F.size(found) - 1))
        ahead = F.zip_with(last, gaps, lambda value, gap: F.substring(F.concat(value, gap), -_CONTEXT_CHARS, _CONTEXT_CHARS))
        zipped = F.arrays_zip(found.alias("value"), gaps.alias("gap"), running(sizes, lambda a, b: a + b).alias("at"), ahead.alias("before"))
        return F.transform(zipped, placed)

    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))
    empty = F.array().cast("array<struct<value:string,start:int,end:int,before:string>>")
    return F.when(F.regexp_like(text, F.lit(pattern)), _let(parts, spans)).otherwise(empty)


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn checksum."""
    size = F.length(digits)

    def weighed(i: Column) -> Column:
        """The i-th digit from the right; every second one counts twice, less nine if over nine."""
        digit = F.substring(digits, size + 1 - i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(i % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), size), F.lit(0), lambda total, i: total + weighed(i)) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def base_spans(text: Column) -> dict[str, Column]:
    """Per kind, the spans of a fixed shape; matches that fail their check are dropped."""
    count = lambda s: F.length(_digits(s["value"]))
    return {
        "email": matches(text, EMAIL),
        "ip": F.filter(matches(text, IP), lambda s: F.regexp_like(s["value"], F.lit(_IP_RANGE))),
        "card": F.filter(
            F.filter(matches(text, CARD), lambda s: count(s).between(13, 19)), lambda s: _luhn(_digits(s["value"]))
        ),
        "phone": F.filter(matches(text, PHONE), lambda s: count(s).between(9, 15)),
    }


def _with_pattern(spans: Column) -> Column:
    """Value and place of spans, with the wording before each as ``pattern``."""
    wording = lambda s: F.lower(F.regexp_extract(s["before"], _CONTEXT, 1))
    return F.transform(spans, lambda s: F.struct(s["value"].alias("value"), s["start"].alias("start"), s["end"].alias("end"), wording(s).alias("pattern")))


def _join_patterns(rows: DataFrame, patterns: DataFrame) -> DataFrame:
    """``rows`` with the columns of their pattern, if it is among ``patterns``; rows behind a frequent one are spread by value."""
    spread = patterns.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))))
    return rows.withColumn("_part", F.pmod(F.hash("value"), F.lit(_PARTS))).join(spread, ["pattern", "_part"]).drop("_part")


def trusted_patterns(found: DataFrame, rounds: int = 3, confidence: float = 0.8, support: int = 5) -> DataFrame:
    """Patterns whose candidates are mostly identifiers: ``pattern``, ``trust``.

    ``found`` holds (value, pattern, seed) rows. The trust of a pattern is the summed trust of its
    distinct values over their number plus one, so that a pattern needs several values to count.
    Patterns with fewer than ``support`` distinct values never qualify.
    """
    edges = found.where(F.col("pattern") != "").groupBy("pattern", "value").agg(F.max("seed").alias("seed")).checkpoint()
    values = edges.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("trust"))
    for _ in range(rounds):
        patterns = (
            edges.join(values, "value").groupBy("pattern").agg((F.sum("trust") / (F.count("*") + 1)).alias("trust"), F.count("*").alias("n"))
        )
        values = (
            _join_patterns(edges, patterns.withColumnRenamed("trust", "by_pattern"))
            .groupBy("value")
            .agg(F.greatest(F.max(F.col("seed").cast("double")), F.max(F.when(F.col("n") >= support, F.col("by_pattern")).otherwise(0.0))).alias("trust"))
        )
    return patterns.where((F.col("trust") >= confidence) & (F.col("n") >= support)).select("pattern", "trust")


def _tagged(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def find_personal_data(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Spans of personal data per row: the ``keep`` columns, ``base`` and ``spans``.

    Both are arrays of (kind, start, end) in characters, end exclusive. ``base`` holds the fixed
    shapes by kind as in ``KINDS``, then start; ``spans`` adds secrets and other identifiers found
    by context, where no base span lies. NULL and empty texts have none; rows that repeat are kept.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    spans = base_spans(body)
    scanned = (
        docs.select(*keep, F.monotonically_increasing_id().alias("_row"), *[spans[kind].alias(f"_{kind}") for kind in KINDS], matches(body, _CANDIDATE).alias("_tokens"))
        .select(
            *keep,
            "_row",
            F.concat(*[_tagged(F.col(f"_{kind}"), kind) for kind in KINDS]).alias("base"),
            _with_pattern(F.col("_tokens")).alias("_found"),
            _with_pattern(F.concat(*[F.col(f"_{kind}") for kind in KINDS])).alias("_seeds"),
        )
        .checkpoint()
    )
    found = (
        scanned.where(F.size("_found") > 0)
        .select("_row", F.explode("_found").alias("c"))
        .select("_row", "c.*")
        .withColumn("secret", F.regexp_like("value", F.lit(_SECRET_SHAPE)))
        .withColumn("seed", F.col("secret") | F.regexp_like("value", F.lit(_SEED_SHAPES)))
    )
    seeds = scanned.select(F.explode("_seeds").alias("c")).select("c.value", "c.pattern", F.lit(True).alias("seed"))
    trusted = trusted_patterns(found.select("value", "pattern", "seed").unionAll(seeds))
    # Secrets stand for themselves; the others need trusted wording before them.
    behind = _join_patterns(found.where(~F.col("secret") & (F.col("pattern") != "")), trusted).select(found.columns)
    more = (
        behind.unionAll(found.where("secret"))
        .select("_row", F.struct(F.when(F.col("secret"), SECRET).otherwise(IDENTIFIER).alias("kind"), "start", "end").alias("span"))
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list("span")).alias("more"))
    )
    free = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    return scanned.join(more, "_row", "left").select(*keep, "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", free)).alias("spans"))


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans merge."""

    def cuts(ordered: Column) -> Column:
        reached = running(F.transform(ordered, lambda s: s["end"]), F.greatest)
        pieces = F.zip_with(ordered, reached, lambda s, at: F.struct(at.alias("from"), s["start"].alias("to"), s["kind"].alias("kind")))
        return F.filter(pieces, lambda c: c["from"] <= c["to"])

    def replaced(block: Column) -> Column:
        """One part of the text is cut out per block, and the pieces from that: finding a place takes time with its distance."""
        first = F.get(block, F.lit(0))["from"]
        part = F.substring(text, first + 1, F.element_at(block, -1)["to"] - first)
        piece = lambda part, c: F.concat(F.substring(part, c["from"] - first + 1, c["to"] - c["from"]), F.lit("<"), c["kind"], F.lit(">"))
        return _let(part, lambda p: F.array_join(F.transform(block, lambda c: piece(p, c)), ""))

    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    hidden = _let(_let(ordered, cuts), lambda c: F.array_join(F.transform(_blocks(c), replaced), ""))
    rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(hidden, rest)).otherwise(text)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind.

    Rows are stored with their place first, so that spans meet their own text whatever the splits.
    """
    placed = docs.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    spans = find_personal_data(placed, text, ("_place",)).where(F.size("spans") > 0).select("_place", F.col("spans").alias("_spans"))
    return (
        placed.join(spans, "_place", "left")
        .withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(masked(F.col(text), F.col("_spans"))))
        .drop("_place", "_spans")
    )
