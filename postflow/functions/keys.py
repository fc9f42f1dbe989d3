"""Object keys of the raw archive: ``events/event-<unique_id>.json``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAFE_ID = r"^[A-Za-z0-9-]+\z"


def object_key(unique_id: Column) -> Column:
    """Archive object key for a unique_id.

    Ids made only of letters, digits and hyphens map to ``events/event-<id>.json``. Any other id is
    percent-encoded (so ``/`` and ``.`` become escapes) and prefixed with ``x-``: such keys stay
    directly inside ``events/``, never contain ``..`` or a further ``/``, and cannot collide with
    the keys of safe ids, because a safe id never produces ``%``.
    """
    encoded = F.replace(F.replace(F.url_encode(unique_id), F.lit("."), F.lit("%2E")), F.lit("*"), F.lit("%2A"))
    safe = F.concat(F.lit("events/event-"), unique_id, F.lit(".json"))
    escaped = F.concat(F.lit("events/event-x-"), encoded, F.lit(".json"))
    return F.when(unique_id.rlike(SAFE_ID), safe).otherwise(escaped)


def key_unique_id(key: Column) -> Column:
    """The unique_id named by a key ``events/event-<id>.json``, read as written; else NULL."""
    pattern = r"^events/event-((?s:.+))\.json\z"
    return F.when(key.rlike(pattern), F.regexp_extract(key, pattern, 1))
