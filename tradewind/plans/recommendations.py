"""Products to recommend to buyers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.session import stored


def recommend_products(db, n: int = 5) -> DataFrame:
    """``customer_unique_id, position, product_id, score``: the ``n`` products that
    buyers of a person's products also bought most.

    Two products are linked by each person who has both; a product's score is the sum of
    its links to the person's products.  Persons who have the same products get the
    same answer, so links and scores are worked out once for each different set of
    products.  Most persons have one product, and even a best seller bought alone by
    millions is a single set.
    """
    orders = db["order_headers"].select("order_id", "customer_id").join(
        db["customers"].filter("customer_unique_id is not null").select("customer_id", F.col("customer_unique_id").alias("person")), "customer_id")
    has = stored(db["order_items"].select("order_id", "product_id").distinct().join(orders, "order_id").select("person", "product_id").distinct(), "purchases")
    # Two 64-bit hashes of the products, combined whatever their order, tell sets apart.
    sets = has.groupBy("person").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("product_id")).alias("h1"),
                                     F.bit_xor(F.xxhash64(F.lit("second"), "product_id")).alias("h2"))
    sets = stored(sets, "product-sets")
    same = ["size", "h1", "h2"]
    models = stored(sets.groupBy(*same).agg(F.min("person").alias("person"), F.count(F.lit(1)).alias("persons")), "models")
    owned = stored(has.join(models.select("person", "persons"), "person"), "model-products")

    popular = has.groupBy(F.col("product_id").alias("other")).agg(F.count(F.lit(1)).alias("buyers"))
    links = (owned.join(owned.select("person", F.col("product_id").alias("other")), "person").filter("product_id != other")
             .groupBy("product_id", "other").agg(F.sum("persons").alias("links")))
    links = stored(links.join(popular, "other"), "links")
    degrees = stored(links.groupBy("product_id").agg(F.count(F.lit(1)).alias("degree")), "degrees")
    # Adding up all links of a set's products costs their number, which for best sellers grows
    # with the catalogue.  Sets with far more links than pairs of products are ranked instead.
    reach = owned.join(degrees, "product_id").groupBy("person").agg(F.count(F.lit(1)).alias("linked"), F.sum("degree").alias("reach"))
    far = F.col("reach") > F.col("linked") * (4 * F.col("linked") + 50)
    sized = stored(owned.join(reach.select("person", "linked", far.alias("far")), "person"), "reach")
    near, wide = sized.filter("not far"), sized.filter("far")
    each_once = F.aggregate(F.collect_set(F.struct("product_id", "links")), F.lit(0).cast("long"), lambda total, link: total + link.links)
    scores = (_without_owned(near, near.join(links, "product_id").select("person", "other", "product_id", "links", "buyers"), F.sum("links"))
              .unionByName(_without_owned(wide, _leading_links(wide, links, degrees, n), each_once)))
    best = Window.partitionBy("person").orderBy(F.desc("score"), F.desc("buyers"), "other")
    chosen = scores.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= n)
    answers = stored(chosen.join(models, "person").select(*same, "position", F.col("other").alias("product_id"), "score"), "answers")
    return sets.join(answers, same).select(F.col("person").alias("customer_unique_id"), "position", "product_id", "score")



def _without_owned(owned: DataFrame, found: DataFrame, score: Column) -> DataFrame:
    """``person, other, score, buyers`` of the products in ``found`` that a person doesn't have."""
    nothing = F.lit(None).cast("long")
    own = owned.select("person", F.col("product_id").alias("other"), "product_id", F.lit(0).cast("long").alias("links"), nothing.alias("buyers"))
    return (found.withColumn("has", F.lit(False)).unionByName(own.withColumn("has", F.lit(True)))
            .groupBy("person", "other").agg(score.alias("score"), F.max("buyers").alias("buyers"), F.max("has").alias("has")).filter("not has").drop("has"))


def _leading_links(owned: DataFrame, links: DataFrame, degrees: DataFrame, n: int) -> DataFrame:
    """``person, other, product_id, links, buyers``: all links to every product that can be
    among a person's first ``n``, some of them repeated.

    A product linked to only one of a person's k products has that link as its score, so it
    must be among the first n + k - 1 links of that product, of which k - 1 can lead to
    products the person has.  A product linked to several of them is a common neighbour
    of two; these are looked up once for each pair of products.
    """
    order = Window.partitionBy("product_id").orderBy(F.desc("links"), F.desc("buyers"), "other")
    most = owned.groupBy("product_id").agg(F.max("linked").alias("most"))
    first = (links.withColumn("rank", F.row_number().over(order)).join(most, "product_id").filter(F.col("rank") < F.col("most") + n)
             .groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("rank", "other", "links", "buyers"))).alias("first")))
    single = (owned.join(stored(first, "first-links"), "product_id")
              .select("person", "product_id", F.inline(F.slice("first", F.lit(1), (F.col("linked") + n - 1).cast("int"))))
              .select("person", "other", "product_id", "links", "buyers"))

    # The product with fewer links comes first in a pair, as its links are the ones gone through.
    ranked = owned.join(degrees, "product_id").select("person", F.struct("degree", "product_id").alias("p"))
    pairs = stored(ranked.join(ranked.select("person", F.col("p").alias("q")), "person").filter("p < q")
                   .select("person", F.col("p.product_id").alias("a"), F.col("q.product_id").alias("b")), "owned-pairs")
    of = lambda side, *more: links.select(F.col("product_id").alias(side), "other", F.col("links").alias(f"links_{side}"), *more)
    common = stored(pairs.select("a", "b").distinct().join(of("a"), "a").join(of("b", "buyers"), ["b", "other"]), "common-links")
    both = F.array(*(F.struct(F.col(side).alias("product_id"), F.col(f"links_{side}").alias("links")) for side in ("a", "b")))
    several = pairs.join(common, ["a", "b"]).select("person", "other", "buyers", F.inline(both))
    return single.unionByName(several)
