"""Rows of change logs that refer to something missing or deleted."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.functions.frames import version_of


@dataclass(frozen=True)
class Relation:
    """``column`` of ``table`` (unique by ``key``) names a row of ``parent``.

    ``parent_key`` is the parent's key. All but its last column have the same name in both
    tables. ``roots`` are values that stand for no parent.
    """

    table: str
    key: Sequence[str]
    column: str
    parent: str
    parent_key: Sequence[str]
    roots: Sequence[str] = ()

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


RELATIONS = (
    Relation("order_line_changes", ("app_id", "app_order_id", "id"), "app_order_id", "order_changes", ("app_id", "app_order_id")),
    Relation("order_line_changes", ("app_id", "app_order_id", "id"), "product_id", "item_changes", ("id",)),
    Relation("resource_changes", ("id",), "tb_id", "item_changes", ("id",)),
    Relation("library_resources", ("rid",), "file_md5", "library_files", ("file_md5",)),
    Relation("org_changes", ("id",), "region_code", "region_changes", ("region_code",)),
    Relation("region_changes", ("region_code",), "parent_code", "region_changes", ("region_code",), ("0",)),
    Relation("user_changes", ("user_id", "product_id", "company"), "org_id", "org_changes", ("id",)),
)


def check_relation(relation: Relation, rows: DataFrame, parents: DataFrame, live: Sequence[str] = ("1", "2")) -> DataFrame:
    """Every live row whose ``column`` has a value: (relation, row_key, value, problem).

    ``problem`` is ``missing`` if no row of the parent's change log has that key,
    ``deleted`` if its newest one isn't live, else NULL. Of versions with the same
    time the last loaded counts, then the greatest status and value. ``row_key`` joins the key's columns with ``/``.
    """
    newest = F.max(F.struct(version_of().alias("v"), "put_date", "row_status", F.col(relation.column).alias("value"))).alias("_new")
    shared = list(relation.parent_key[:-1])
    current = rows.groupBy(*relation.key).agg(newest).where(F.col("_new.row_status").isin(*live))
    current = current.select(
        *[F.col(c).alias(f"_{c}") for c in shared], F.col("_new.value").alias("value"),
        F.concat_ws("/", *[F.coalesce(c, F.lit("")) for c in relation.key]).alias("row_key"),
    ).where(F.col("value").isNotNull() & ~F.col("value").isin("", *relation.roots))
    last = F.max(F.struct(version_of().alias("v"), "put_date", "row_status"))["row_status"]
    known = parents.groupBy(*relation.parent_key).agg(F.coalesce(last.isin(*live), F.lit(False)).alias("_live"))
    same = F.col("value") == F.col(relation.parent_key[-1])
    for c in shared:
        same &= F.col(f"_{c}") == F.col(c)
    problem = F.when(F.col("_live").isNull(), "missing").when(~F.col("_live"), "deleted")
    return current.join(known, same, "left").select(F.lit(relation.name).alias("relation"), "row_key", "value", problem.alias("problem"))
