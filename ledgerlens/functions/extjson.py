"""Unwrapping of extended-JSON values such as {"$oid": ...} and {"$date": ...}."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unwrap(text: Column | str, key: str) -> Column:
    """The ``key`` member of a wrapped JSON object, else the text itself.

    ``text`` holds the raw field as text: a wrapper object such as
    ``{"$oid": "64a..."}`` gives its member, a plain string gives itself and
    NULL stays NULL.  Equal values sent in either form come out equal.
    """
    t = F.col(text) if isinstance(text, str) else text
    is_object = F.ltrim(t).startswith("{")
    return F.when(is_object, F.get_json_object(t, f"$['{key}']")).otherwise(t)
