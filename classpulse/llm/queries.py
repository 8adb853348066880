"""Ready-made corpus jobs: (spark, tables_dir) -> DataFrame, each over the whole of its table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.llm import (
    byte_dedup,
    decontaminate,
    license_scan,
    line_dedup,
    near_dedup,
    packing,
    passage_dedup,
    quality_model,
    quality_rules,
    sharding,
    warc,
)
from classpulse.session import shared_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the words covered by 35-word windows that also stand elsewhere."""
    return passage_dedup.deduplicate_passages(_table(spark, tables_dir, "documents"), window=35)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles have a similarity of at least 0.8."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"), shingle=4, percent=80)


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the bytes covered by 400-byte strings that also stand elsewhere."""
    return byte_dedup.deduplicate_bytes(_table(spark, tables_dir, "documents"), length=400)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labelled ones that are not held out."""
    return quality_model.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, and where."""
    return decontaminate.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per document, and how many are later copies of runs that stand elsewhere."""
    return line_dedup.line_report(_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules, and which documents they keep."""
    return quality_rules.judge_quality(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens; the tokenizer lies in ``tokenizer_dir`` or TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, tables_dir, "documents"), path)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices that documents hold or consist of."""
    return license_scan.scan_licenses(_table(spark, tables_dir, "documents"), license_scan.known_notices(spark))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives in the shared folder, then list what reading them back gives."""
    folder = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder).where("record_type <> 'gap'").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, split by language, source and length."""
    docs = _table(spark, tables_dir, "documents").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return sharding.shard_documents(docs, shards=40, keep=("doc_id", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
