"""Pairs to compare in joins of similar items, and a filter of fixed size for ids."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_BITS = 1 << 23


@dataclass(frozen=True)
class Members:
    """One megabyte of bits for a set of hashes of any size.  It may hold strangers,
    the more the larger the set, so that an exact join must follow."""

    bits: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & (_BITS - 1)
        return (self.bits[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1


def members(hashes: DataFrame) -> Members:
    """The filter for a DataFrame of one column of 64-bit hashes."""
    place = hashes.toDF("hash").select((F.col("hash").bitwiseAND(_BITS - 1)).alias("place"))
    words = place.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(_BITS >> 6, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return Members(bits.view(np.uint64))


def ordered(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def pairs_between_groups(entries: DataFrame, links: DataFrame, possible: str = "true") -> DataFrame:
    """Pairs ``a, b`` of ``entries(key, set_id, asks)`` that share a key which one of
    them asks for, and that ``links(a, b)`` doesn't already tie together.

    Within a key, the items outside its main group are paired with the others, so
    a group of n linked copies makes no pairs.  ``possible`` is a condition on the
    columns of both entries, those of one with the prefix ``other_``.
    """
    # The smallest item within two links is the same for all items around a centre.
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.groupBy(F.col("a").alias("b")).agg(F.min(F.least("a", "b")).alias("label"))
    centres = both.join(near, "b").groupBy(F.col("a").alias("set_id")).agg(F.min("label").alias("label"))
    key = Window.partitionBy("key")
    mixed = (entries.join(centres, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
             .select("*", F.min("label").over(key).alias("main"), F.max("label").over(key).alias("last"))
             .filter("main <> last").drop("last"))
    # Each pair is made at the smallest key that finds it, not at all that do.
    own = mixed.groupBy("set_id").agg(F.collect_set("key").alias("keys"), F.collect_set(F.when(F.col("asks"), F.col("key"))).alias("asked"))
    mixed = mixed.join(own, "set_id")
    once = "key = least(array_min(array_intersect(asked, other_keys)), array_min(array_intersect(keys, other_asked))) and (label = main or other_set_id < set_id)"
    others = mixed.filter("label <> main").select("key", *(F.col(c).alias(f"other_{c}") for c in mixed.columns if c != "key"))
    return (others.join(mixed, "key").filter(f"label <> other_label and (asks or other_asks) and {possible} and {once}")
            .select(*ordered("other_set_id", "set_id")).distinct())
