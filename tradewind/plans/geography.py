"""Geolocation cleanup, zip-prefix centroids, distances and city names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.exprs import exact_mean, rounded_ratio, seconds_between
from tradewind.functions.geo import haversine_km
from tradewind.operators.ranking import with_position

def N():
    """Row count aggregate."""
    return F.count(F.lit(1))


def geolocation_dedup(db) -> DataFrame:
    """Each distinct geolocation row once (NULLs compare equal)."""
    return db["geolocation"].distinct()


def zip_prefix_centroids(db) -> DataFrame:
    """One point per zip prefix: the mean of its distinct coordinates, with
    the prefix's most frequent state."""
    g = (db["geolocation"]
         .filter(F.col("geolocation_zip_code_prefix").isNotNull()
                 & F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull())
         .select(F.col("geolocation_zip_code_prefix").alias("zip_prefix"),
                 F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"),
                 F.col("geolocation_state").alias("state")))
    points = (g.groupBy("zip_prefix", "lat", "lng").agg(N().alias("n"))
              .groupBy("zip_prefix")
              .agg(N().alias("n_points"), F.sum("n").alias("n_rows"),
                   F.avg("lat").cast("double").alias("lat"), F.avg("lng").cast("double").alias("lng")))
    states = (g.filter(F.col("state").isNotNull()).groupBy("zip_prefix", "state").agg(N().alias("n"))
              .groupBy("zip_prefix")
              .agg(F.min_by("state", F.struct(-F.col("n"), F.col("state"))).alias("state")))
    return (points.join(states, "zip_prefix", "left")
            .select("zip_prefix", "n_points", F.col("n_rows").cast("bigint").alias("n_rows"),
                    "lat", "lng", "state"))


def seller_customer_distance(db) -> DataFrame:
    """Mean and maximum seller-to-customer distance per item, by state pair."""
    centroids = zip_prefix_centroids(db).select("zip_prefix", "lat", "lng")
    per_order_seller = db["order_items"].groupBy("order_id", "seller_id").agg(N().alias("k"))
    customers = db["customers"].select("customer_id", "customer_zip_code_prefix", "customer_state")
    orders = db["order_headers"].select("order_id", "customer_id").join(customers, "customer_id")
    per_place = (per_order_seller.join(orders, "order_id")
                 .groupBy("seller_id", "customer_zip_code_prefix", "customer_state")
                 .agg(F.sum("k").alias("k")))
    sellers = db["sellers"].select("seller_id", "seller_zip_code_prefix", "seller_state")
    pairs = (per_place.join(sellers, "seller_id")
             .groupBy("seller_zip_code_prefix", "seller_state", "customer_zip_code_prefix", "customer_state")
             .agg(F.sum("k").alias("k")))
    s = centroids.select(F.col("zip_prefix").alias("seller_zip_code_prefix"),
                         F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    c = centroids.select(F.col("zip_prefix").alias("customer_zip_code_prefix"),
                         F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    located = pairs.join(s, "seller_zip_code_prefix").join(c, "customer_zip_code_prefix")
    km = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    return (located.select("seller_state", "customer_state", "k", km.alias("km"))
            .groupBy("seller_state", "customer_state")
            .agg(F.sum("k").cast("bigint").alias("n_items"),
                 (F.sum(F.col("km") * F.col("k")) / F.sum("k")).alias("avg_km"),
                 F.max("km").alias("max_km")))


# Accented letters and their plain forms, for city-name keys.
ACCENTED = "áàâãäåéèêëíìîïóòôõöúùûüçñýÿ"
PLAIN = "aaaaaaeeeeiiiiooooouuuucnyy"


def city_key(c) -> F.Column:
    """Spelling-insensitive key: lower case, no accents, no ' / xx' suffix,
    punctuation as spaces, single spaces, trimmed."""
    k = F.translate(F.lower(c), ACCENTED, PLAIN)
    k = F.regexp_replace(k, r"\s*/.*$", "")
    k = F.regexp_replace(k, r"[^a-z0-9]+", " ")
    return F.trim(k)


def city_name_normalisation(db) -> DataFrame:
    """Canonical city name per place, for every spelling seen.

    A place is (state, spelling key); states are compared upper-cased and
    trimmed.  The canonical name is the place's most frequent stored
    spelling once trimmed, ties by the smaller text.  One row per source
    table and stored spelling, with its row count.
    """
    sources = [
        ("customers", "customer_city", "customer_state"),
        ("sellers", "seller_city", "seller_state"),
        ("geolocation", "geolocation_city", "geolocation_state"),
    ]
    parts = None
    for table, city, state in sources:
        p = (db[table].filter(F.col(city).isNotNull())
             .groupBy(F.col(city).alias("city"), F.col(state).alias("raw_state")).agg(N().alias("n_rows"))
             .select(F.lit(table).alias("source"), "city", "raw_state", "n_rows"))
        parts = p if parts is None else parts.unionByName(p)
    keyed = parts.select("*", F.upper(F.trim("raw_state")).alias("state"), city_key(F.col("city")).alias("city_key"))
    votes = (keyed.groupBy("state", "city_key", F.trim("city").alias("spelling"))
             .agg(F.sum("n_rows").alias("n")))
    canonical = (votes.groupBy(F.col("state").alias("c_state"), F.col("city_key").alias("c_key"))
                 .agg(F.min_by("spelling", F.struct(-F.col("n"), F.col("spelling"))).alias("canonical_city")))
    same_place = F.col("state").eqNullSafe(F.col("c_state")) & (F.col("city_key") == F.col("c_key"))
    return (keyed.join(canonical, same_place)
            .select("source", "city", F.col("raw_state").alias("state"), "city_key",
                    "canonical_city", F.col("n_rows").cast("bigint").alias("n_rows")))


# Distance bands in km: (upper bound exclusive, label).
DISTANCE_BANDS = ((100, "<100"), (500, "100-499"), (1000, "500-999"), (2000, "1000-1999"))
DISTANCE_TOP = ">=2000"


def delivery_time_by_distance_band(db) -> DataFrame:
    """Delivered orders, mean days to deliver and late share by the longest
    seller-to-customer distance of the order.

    Orders need purchase, delivery and estimated dates; the band is
    'unknown' when the customer or a seller has no zip centroid.
    """
    centroids = zip_prefix_centroids(db).select("zip_prefix", "lat", "lng")
    o = db["order_headers"]
    delivered = (o.filter(F.col("order_purchase_timestamp").isNotNull()
                          & F.col("order_delivered_customer_date").isNotNull()
                          & F.col("order_estimated_delivery_date").isNotNull())
                 .select("order_id", "customer_id",
                         seconds_between("order_delivered_customer_date", "order_purchase_timestamp").alias("span"),
                         (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
                         .cast("int").alias("late")))
    customers = db["customers"].select("customer_id", F.col("customer_zip_code_prefix").alias("c_zip"))
    sellers = db["sellers"].select("seller_id", F.col("seller_zip_code_prefix").alias("s_zip"))
    c = centroids.select(F.col("zip_prefix").alias("c_zip"), F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    s = centroids.select(F.col("zip_prefix").alias("s_zip"), F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    legs = (db["order_items"].select("order_id", "seller_id").distinct()
            .join(sellers.join(s, "s_zip", "left"), "seller_id", "left")
            .join(db["order_headers"].select("order_id", "customer_id")
                  .join(customers.join(c, "c_zip", "left"), "customer_id"), "order_id")
            .select("order_id", haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
                    .alias("km")))
    per_order = legs.groupBy("order_id").agg(
        F.max("km").alias("km"), F.sum(F.col("km").isNull().cast("int")).alias("unknown"))
    km = F.col("km")
    band = F.when((F.col("unknown") > 0) | km.isNull(), "unknown")
    for edge, label in DISTANCE_BANDS:
        band = band.when(km < edge, label)
    band = band.otherwise(DISTANCE_TOP)
    return (delivered.join(per_order, "order_id").groupBy(band.alias("distance_band"))
            .agg(N().alias("n_orders"),
                 exact_mean("span", 6, 86400, "decimal(20,2)").alias("avg_days"),
                 F.sum("late").cast("bigint").alias("n_late"))
            .withColumn("late_pct", rounded_ratio(F.col("n_late") * 100, "n_orders", out_type="decimal(10,2)")))


def misplaced_coordinates(db, limit_km: float = 1000.0) -> DataFrame:
    """Points further than ``limit_km`` from the middle of their stated state.

    A state's middle is the exact median latitude and longitude of its distinct
    points.  Points are counted by value, and the values at the middle places are
    found by running counts over all states in order, so a state of any size is
    spread over many tasks.
    """
    rows = db["geolocation"].select(
        F.col("geolocation_zip_code_prefix").alias("zip_prefix"), F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"), F.upper(F.trim("geolocation_state")).alias("state")).dropna(subset=["lat", "lng", "state"])
    points = rows.groupBy("zip_prefix", "lat", "lng", "state").agg(N().alias("n_rows"))
    values = (points.select("state", F.explode(F.create_map(F.lit("lat"), F.col("lat"), F.lit("lng"), F.col("lng"))).alias("axis", "value"))
              .groupBy("state", "axis", "value").agg(N().alias("n")))
    placed = with_position(values, [F.col("state"), F.col("axis"), F.col("value")], running={"upto": "n"})
    sizes = placed.groupBy("state", "axis").agg(F.sum("n").alias("size"), F.min(F.col("upto") - F.col("n")).alias("before"))
    last = F.col("upto") - F.col("before")
    lower, upper = F.expr("(size + 1) div 2"), F.expr("size div 2 + 1")
    holds = lambda place: (place > last - F.col("n")) & (place <= last)
    middles = (placed.join(sizes, ["state", "axis"]).filter(holds(lower) | holds(upper))
               .groupBy("state").agg(*(((F.min(F.when(F.col("axis") == a, F.col("value"))) + F.max(F.when(F.col("axis") == a, F.col("value")))) / 2).alias(f"middle_{a}") for a in ("lat", "lng"))))
    km = haversine_km(F.col("lat"), F.col("lng"), F.col("middle_lat"), F.col("middle_lng"))
    return (points.join(middles, "state").withColumn("km", km).filter(F.col("km") > limit_km)
            .select("zip_prefix", "lat", "lng", "state", "n_rows", "km"))
