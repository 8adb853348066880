"""Client addresses: the first IPv4 of a proxy chain as an integer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dotted quad right after '[' (the proxy chain is written as "[a.b.c.d, e.f.g.h]").
FIRST_IPV4 = r"\[(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})(?!\d)"


def first_ipv4(remote_addr: Column) -> Column:
    """Integer a·2^24 + b·2^16 + c·2^8 + d of the first address after ``[``.

    NULL when there is no such address or a part exceeds 255.
    """
    parts = [
        F.regexp_extract(remote_addr, FIRST_IPV4, i).try_cast("bigint") for i in range(1, 5)
    ]
    valid = remote_addr.rlike(FIRST_IPV4)
    for p in parts:
        valid = valid & (p <= 255)
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(valid, value)
