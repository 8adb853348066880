"""Content resources: platform and library catalogs, resource use, inventories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.functions.frames import alias_map, current_state
from classpulse.functions.timeutil import text_day


def _bytes(col: str = "file_size") -> Column:
    """File size text as a number; non-numeric or empty counts as 0."""
    c = F.trim(F.col(col))
    return F.coalesce(F.when(c.rlike(r"^\d+$"), c.try_cast("long")), F.lit(0).cast("long"))


def platform_catalog(resources: DataFrame, items: DataFrame) -> DataFrame:
    """Current platform resources inner-joined to current items (by ``tb_id``),
    with the item's state, subject and grade."""
    r = current_state(resources, ["id"])
    i = current_state(items, ["id"]).select(
        F.col("id").alias("_iid"), F.col("s_state").alias("item_state"), "subject", "grade"
    )
    return r.join(i, F.col("tb_id") == F.col("_iid")).select(
        "id", "title", "tb_id", "file_type", "content_type", "scene", "file_size", "file_md5", "s_state",
        "item_state", "subject", "grade",
    )


def chapter_leaves(paths: Column) -> Column:
    """Distinct last chapters of ``|``-separated paths of ``,``-separated chapter ids."""
    filled = F.filter(F.split(paths, r"\|"), lambda path: path != "")
    return F.array_distinct(F.transform(filled, lambda path: F.element_at(F.split(path, ","), -1)))


def library_catalog(resources: DataFrame, files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Current library resources with their current files, one row per (resource,
    chapter leaf). Chapter paths are ``|``-separated, chapter ids ``,``-separated
    with the leaf last; a leaf maps to its item (alias kind ``chapter``) or ``''``."""
    r = current_state(resources, ["rid"]).select(
        "rid", "file_md5", "r_ext", "cid3", "tid1_path", "create_time", "publish_time", "r_status"
    )
    f = current_state(files, ["file_md5"]).select(F.col("file_md5").alias("_md5"), "file_size", "file_extension")
    j = r.join(f, F.col("file_md5") == F.col("_md5")).drop("_md5")
    leaves = j.withColumn("leaf", F.explode(chapter_leaves(F.col("tid1_path")))).drop("tid1_path")
    chapters = alias_map(aliases, "chapter").select(F.col("raw").alias("_leaf"), F.col("canonical").alias("_item"))
    out = leaves.join(chapters, F.col("leaf") == F.col("_leaf"), "left")
    return out.select(
        "rid", "leaf", F.coalesce(F.col("_item"), F.lit("")).alias("item_id"), "file_md5", "file_size",
        "file_extension", "r_ext", "cid3", "create_time", "publish_time", "r_status",
    )


def library_asset_catalog(resources: DataFrame, files: DataFrame, links: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every current library file, a resource's own or attached, with its pushes and chapter items.

    ``links`` holds attachments, pushes to the platform and chapter nodes. One
    row per (resource, attachment, push, chapter leaf); the attachment is NULL
    for a resource's own file, the push NULL where there is none. Empty ids
    match nothing, and a resource without a chapter has no row.
    """
    current = current_state(links, ["kind", "id"])

    def linked(kind: str) -> DataFrame:
        return current.where(F.col("kind") == kind)

    r = current_state(resources, ["rid"]).select("rid", "file_md5", "tid1_path", "create_time")
    own = r.withColumn("attach_id", F.lit(None).cast("string"))
    attached = linked("attachment").where(_filled("rid")).select("rid", F.col("id").alias("attach_id"), "file_md5")
    attached = r.drop("file_md5").join(attached, "rid")
    push = linked("push").where(_filled("rid")).select("rid", "attach_id", F.col("id").alias("pid"))
    own = own.join(push.drop("attach_id"), "rid", "left")
    attached = attached.join(push.where(_filled("attach_id")), ["rid", "attach_id"], "left")
    f = current_state(files, ["file_md5"]).where(_filled("file_md5")).select("file_md5", "file_size", "file_extension")
    rows = own.unionByName(attached).join(f, "file_md5").withColumn("leaf", F.explode(chapter_leaves(F.col("tid1_path"))))
    chapters = alias_map(aliases, "chapter").where(_filled("raw"))
    nodes = linked("node").where(_filled("id")).join(chapters, F.col("chapter_id") == F.col("raw"))
    nodes = nodes.select(F.col("id").alias("leaf"), F.col("canonical").alias("item_id"))
    return rows.join(nodes, "leaf", "left").select(
        "rid", "attach_id", "pid", "leaf", F.coalesce("item_id", F.lit("")).alias("item_id"), "file_md5", "file_size",
        "file_extension", "create_time",
    )


USAGE_KEYS = ["product_id", "company", "province", "city", "active_user", "id", "event_date"]


def resource_usage_daily(resource_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (product, channel, area, account, resource, day): events and max device,
    with the resource's title, item, subject and grade. Events must name a
    catalogued resource (inner join)."""
    c = catalog.select(F.col("id").alias("_rid"), "title", "tb_id", "subject", "grade")
    j = resource_events.join(c, F.col("passive_obj") == F.col("_rid")).withColumn("id", F.col("_rid"))
    return j.groupBy(*USAGE_KEYS).agg(
        F.count(F.lit(1)).alias("events"), F.max("device_id").alias("device_id"),
        F.max("title").alias("title"), F.max("tb_id").alias("tb_id"),
        F.max("subject").alias("subject"), F.max("grade").alias("grade"),
    )


LIFETIME_KEYS = ["product_id", "company", "active_user", "id", "title"]


def resource_usage_lifetime(daily: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Lifetime use per (product, channel, account, resource, title): events
    summed; area and device from the latest day (ties: greatest). A renamed
    resource starts a new row. ``previous`` is yesterday's snapshot (``None``:
    bootstrap); merging it with one day equals a full recompute."""
    keys = LIFETIME_KEYS
    rows = daily.select(*keys, "events", F.col("event_date").alias("last_day"), "province", "city", "device_id")
    if previous is not None:
        rows = previous.select(*keys, "events", "last_day", "province", "city", "device_id").unionByName(rows)
    pick = F.max(F.struct("last_day", "province", "city", "device_id")).alias("_l")
    out = rows.groupBy(*keys).agg(F.sum("events").cast("long").alias("events"), pick)
    return out.select(
        *keys, "events", F.col("_l.province").alias("province"), F.col("_l.city").alias("city"),
        F.col("_l.device_id").alias("device_id"), F.col("_l.last_day").alias("last_day"),
    )


def platform_inventory(platform: DataFrame, library: DataFrame, cutover: str) -> DataFrame:
    """Files and bytes per (item, item state, grade, subject, file type, content
    type, scene, state, origin, library day). A file is ``library`` when its hash
    matches a library resource created on or after ``cutover`` (one library row
    per hash: the smallest resource id), else ``native``."""
    lib = library.groupBy("file_md5").agg(F.min(F.struct("rid", "create_time")).alias("_l")).select(
        F.col("file_md5").alias("_md5"), F.col("_l.create_time").alias("_ct")
    )
    j = platform.join(lib, F.col("file_md5") == F.col("_md5"), "left")
    lib_day = text_day(F.col("_ct"))
    from_library = F.col("_md5").isNotNull() & (lib_day >= F.lit(dt.date.fromisoformat(cutover)))
    rows = j.withColumn("origin", F.when(from_library, F.lit("library")).otherwise(F.lit("native"))).withColumn(
        "lib_day", F.when(from_library, lib_day)
    )
    keys = ["tb_id", "item_state", "grade", "subject", "file_type", "content_type", "scene", "s_state", "origin", "lib_day"]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("files"), F.sum(_bytes()).cast("long").alias("bytes"))


def library_inventory(library: DataFrame) -> DataFrame:
    """Files and bytes of library rows with an item per (item, status, category,
    extension, created day, published day)."""
    rows = library.where(F.col("item_id") != "").withColumn("created", text_day(F.col("create_time"))).withColumn(
        "published", text_day(F.col("publish_time"))
    )
    keys = ["item_id", "r_status", "cid3", "r_ext", "created", "published"]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("files"), F.sum(_bytes()).cast("long").alias("bytes"))


def _filled(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def inventory_summary(platform: DataFrame, items: DataFrame) -> DataFrame:
    """Files and bytes per non-empty (subject, grade, item name)."""
    names = current_state(items, ["id"]).select(F.col("id").alias("_iid"), F.trim(F.col("name")).alias("item_name"))
    j = platform.join(names, F.col("tb_id") == F.col("_iid"))
    rows = j.where(_filled("subject") & _filled("grade") & _filled("item_name"))
    return rows.groupBy("subject", "grade", "item_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum(_bytes()).cast("long").alias("bytes")
    )
