"""Declared schemas of the raw warehouse tables and a typed reader for them.

Raw tables are read with their declared schema, never inferred, so a new load
with a drifting column type fails loudly instead of silently changing types.
Change logs keep every column as text, as the copy tool writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()

# Raw client event: the 27 log fields in log order, then the load day.
EVENT_FIELDS = [
    ("id", S), ("remote_addr", S), ("request_time", S), ("log_version", S),
    ("start_time", L), ("end_time", L), ("region", S), ("product_id", S),
    ("hardware", S), ("os", S), ("soft", S), ("active_user", S), ("active_org", S),
    ("active_type", I), ("passive_obj", S), ("passive_type", S), ("from_prod", S),
    ("from_pos", S), ("company", S), ("action_title", S), ("action_type", I),
    ("request", S), ("request_param", S), ("group_type", I), ("group_id", S),
    ("result_flag", I), ("result", S),
]
EVENT_LOG_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in EVENT_FIELDS] + [T.StructField("put_date", S, True)]
)

CDC_COLUMNS = ["row_timestamp", "row_status", "put_date"]


def _text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, S, True) for c in columns + CDC_COLUMNS])


CHANGE_LOG_COLUMNS = {
    "user_changes": [
        "user_id", "product_id", "company", "reg_name", "nick_name", "real_name", "phone",
        "email", "sex", "birthday", "address", "org_id", "user_type", "first_access_time",
        "last_access_time", "last_access_ip", "country", "province", "city", "location",
    ],
    "order_changes": [
        "id", "app_id", "app_order_id", "user_id", "user_name", "sale_channel_id",
        "sale_channel_name", "s_state", "s_create_time", "s_delete_time", "order_price",
        "discount", "pay_channel", "pay_time", "pay_price", "pay_tradeno", "remark", "beans",
        "bean_type", "coupons",
    ],
    "order_line_changes": [
        "id", "app_id", "app_order_id", "product_id", "product_name", "price", "quantity",
        "type", "code", "start_time", "end_time", "beans", "materiel_code", "materiel_name",
    ],
    "item_changes": [
        "id", "name", "stage", "grade", "subject", "volume", "year", "isbn", "publisher",
        "s_state",
    ],
    "org_changes": ["product_id", "company", "id", "reg_name", "region_code", "name"],
    "region_changes": [
        "product_id", "company", "region_code", "region_name", "level", "parent_code",
        "parent_codes", "link_name", "is_leaf",
    ],
    "resource_changes": [
        "id", "title", "tb_id", "file_type", "file_type_name", "content_type",
        "content_type_name", "scene", "source_pid", "ori_tree_code", "ori_tree_name",
        "file_size", "file_md5", "s_state", "s_create_time",
    ],
    "library_resources": [
        "rid", "file_md5", "r_name", "r_ext", "cid3", "tid1_path", "create_time",
        "publish_time", "r_status",
    ],
    "library_links": [
        "id", "kind", "rid", "attach_id", "file_md5", "createtime", "tname", "parent_id", "chapter_id",
    ],
    "library_files": ["file_md5", "file_size", "file_extension", "file_name"],
}

SCHEMAS: dict[str, T.StructType] = {
    "action_log": EVENT_LOG_SCHEMA,
    "ip_ranges": T.StructType([
        T.StructField("start_ip", L, True), T.StructField("end_ip", L, True),
        T.StructField("country", S, True), T.StructField("province", S, True),
        T.StructField("city", S, True), T.StructField("district", S, True),
    ]),
    "code_aliases": T.StructType([
        T.StructField("kind", S, True), T.StructField("raw", S, True),
        T.StructField("canonical", S, True),
    ]),
    **{name: _text_schema(cols) for name, cols in CHANGE_LOG_COLUMNS.items()},
}


class Tables:
    """Lazy, typed access to a folder holding one Parquet file (or folder) per table.

    ``Tables(spark, root).action_log`` reads ``root/action_log.parquet`` with
    its declared schema. Reads are lazy: Catalyst prunes columns and pushes
    filters into each scan of the returned DataFrame.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = SCHEMAS.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
