"""As-of joins: every event meets the state of its key that was valid at its time.

Both sides are put into one sequence per key, in which the latest state so far is a running maximum.
A key that holds a large share of all rows is cut into stretches of time. Each stretch is scanned by a
task of its own, and what was valid at its start comes from a small table with one row per stretch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.timeparts import MICROS_PER_HOUR
from postflow.operators.sequence import time_bucket


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    at: str,
    order: Sequence[str],
    alias: str = "state",
    stretch_micros: int = 6 * MICROS_PER_HOUR,
) -> DataFrame:
    """``events`` with ``alias``: the row of ``states`` with the same ``key`` and greatest ``order`` not later than ``at``.

    ``order`` starts with the time of a state and must tell the states of a key apart. A state of the very
    time of the event counts. ``alias`` is a struct of all columns of ``states`` but the key, and NULL where no state
    fits; a NULL key or time fits none. Events are kept one to one.
    """
    carried = [*order, *[c for c in states.columns if c != key and c not in order]]
    known = states.where(F.col(key).isNotNull() & F.col(order[0]).isNotNull())
    versions = known.select(F.col(key).alias("_key"), F.col(order[0]).alias("_at"), F.struct(*carried).alias("_state"))
    asked = events.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct("*").alias("_event"))
    # Stored once: the scan and the table of stretches both need it.
    line = asked.unionByName(versions, allowMissingColumns=True).withColumn("_stretch", time_bucket("_at", stretch_micros)).checkpoint()
    within = Window.partitionBy("_key", "_stretch").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = line.withColumn("_latest", F.max("_state").over(within)).where("_event is not null")

    spans = line.groupBy("_key", "_stretch").agg(F.max("_state").alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = spans.select("_key", "_stretch", F.max("_last").over(earlier).alias("_before"))
    joined = scanned.join(before, ["_key", "_stretch"], "left")
    return joined.select("_event.*", F.coalesce("_latest", "_before").alias(alias))
