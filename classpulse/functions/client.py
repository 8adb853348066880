"""Reading client strings: comma lists of ``key:value`` pairs.

Clients repeat keys and send free text, and ``str_to_map`` raises on a repeated
key, so a key is read by filtering the split list: the last occurrence wins and
a missing key gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kv(text: Column | str, key: str) -> Column:
    """Value of ``key`` in a ``k:v,k:v`` string; last occurrence wins; NULL if absent."""
    prefix = key + ":"
    matches = F.filter(F.split(_col(text), ","), lambda item: item.startswith(prefix))
    last = F.try_element_at(matches, F.lit(-1))
    return F.substring(last, len(prefix) + 1, 1 << 30)


def field(text: Column | str, n: int, sep: str = ",") -> Column:
    """The ``n``-th (1-based) ``sep``-separated field, NULL if there are fewer."""
    return F.try_element_at(F.split(_col(text), sep), F.lit(n))


def null_if_blank(c: Column) -> Column:
    """NULL for NULL, ``''`` and the text ``'null'``."""
    return F.when(c.isNull() | (c == "") | (c == "null"), None).otherwise(c)
