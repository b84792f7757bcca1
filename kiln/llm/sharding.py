"""Contiguous shards of nearly equal byte size.

Documents are ordered by id over range partitions. Each partition reports its
byte total; their running sums give every partition its global offset, and a
document's shard follows from where its middle lies on the total length. Only
ids, sizes and checksums move, and no task sees more than one partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.common import documents, stored

N_SHARDS = 40
#: Bytes counted for each document beside its text.
ROW_BYTES = 16


def _running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the bytes and rows of the partition before each row."""
    total = rows = 0
    for batch in batches:
        if batch.num_rows:
            sizes = batch.column("size").to_numpy()
            ends = total + np.cumsum(sizes)
            before = [pa.array(ends - sizes), pa.array(np.arange(rows, rows + len(sizes)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *before], names=[*batch.schema.names, "bytes_before", "rows_before"])
            total, rows = int(ends[-1]), rows + len(sizes)


def equal_byte_shards(
    docs: DataFrame, n_shards: int = N_SHARDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Assign every row to one of ``n_shards`` shards, contiguous in id order.

    Columns: ``id_col``, ``size`` (UTF-8 bytes of the text plus ``ROW_BYTES``),
    ``text_crc32``, ``shard`` and ``slot`` (position in the shard, from 0). A
    null text has no bytes and the checksum of an empty one. Null ids come
    first; repeated ids are ordered by checksum and size. A shard's
    size is off its equal share by less than the largest document, so shards may
    stay empty when there are few documents.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    order = ["id", "text_crc32", "size"]
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sorted_rows.schema)
    ordered = stored(
        sorted_rows.mapInArrow(_running_totals, f"{fields}, bytes_before bigint, rows_before bigint"), "shard-order"
    )

    # one row per range partition, so this window and the broadcasts stay small
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
    offsets = parts.select(
        "part",
        F.coalesce(F.sum("part_bytes").over(earlier), F.lit(0)).alias("first_byte"),
        F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("first_row"),
        F.sum("part_bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    placed = ordered.join(F.broadcast(offsets), "part").select(
        "id",
        "size",
        "text_crc32",
        F.expr(f"cast((2 * (first_byte + bytes_before) + size) * {n_shards}BD div (2 * all_bytes) as int)").alias("shard"),
        (F.col("first_row") + F.col("rows_before")).alias("row"),
    )
    starts = placed.groupBy("shard").agg(F.min("row").alias("shard_row"))  # one row per shard
    return placed.join(F.broadcast(starts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("row") - F.col("shard_row")).alias("slot")
    )


def shard_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Deal the documents of a folder to 40 shards of nearly equal size."""
    return equal_byte_shards(documents(spark, folder)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
