"""Shards of bounded size by extendible hashing.

A directory of hash prefixes leads each document to its shard.  It starts with
one bucket; only buckets over the byte limit split, on one more bit of the hash,
until every shard fits.  As documents are added, most shards stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.storage import read_table, stored

#: Bytes of text that a shard holds at most.
SHARD_BYTES = 32 << 20


def _prefix(depth: int) -> Column:
    """The first ``depth`` bits of the hash as digits."""
    return F.substring(F.lpad(F.conv(F.hex("hash"), 16, 2), 64, "0"), 1, depth)


def sharded(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``doc_id, bytes, shard, shard_bytes`` for every row of ``docs(doc_id, text)``.

    ``shard`` is the bucket's hash prefix in binary digits, empty if all rows fit in
    one shard.  Half of the hash comes from the id, so that rows of one id stay
    together, and half from the row, so that they still split if they are over the
    limit together.  Rows without an id count as rows of one id.  A null text has no
    bytes.  Only a document over the limit makes a larger shard, alone.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes")
    by_id = F.shiftleft(F.xxhash64("doc_id"), 32)
    by_row = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 32)
    rows = stored(docs.select("doc_id", size, by_id.bitwiseOR(by_row).alias("hash")), "document-sizes")
    placed, depth = [], 0
    while True:
        marked = rows.withColumn("shard", _prefix(depth))
        buckets = stored(marked.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")), "buckets")
        fits = (F.col("shard_bytes") <= limit) | (F.col("low") == F.col("high"))
        placed.append(marked.join(buckets.filter(fits), "shard").select("doc_id", "bytes", "shard", "shard_bytes"))
        large = buckets.filter(~fits)
        # The first bit on which any of these buckets splits; the ones before are alike.
        equal = large.agg(F.min(F.length(F.regexp_extract(F.lpad(F.conv(F.hex(F.col("low").bitwiseXOR(F.col("high"))), 16, 2), 64, "0"), "^0*", 0)))).first()[0]
        if equal is None:
            return reduce(DataFrame.unionByName, placed)
        rows = stored(marked.join(large.select("shard"), "shard", "left_semi").drop("shard"), "documents-to-split")
        depth = equal + 1


def write_shards(docs: DataFrame, shards: DataFrame, path: str) -> None:
    """Write ``docs`` as one folder per shard, for ids that occur once."""
    marked = docs.join(shards.select("doc_id", F.concat(F.lit("b"), "shard").alias("shard")), "doc_id")
    marked.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document, of at most 32 MiB of text."""
    return sharded(read_table(spark, data_dir, "documents"))
