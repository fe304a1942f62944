"""A cleaned copy of all tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.model import LOAD_ORDER
from tradewind.session import work_path
from tradewind.sources.catalog import open_dataset
from tradewind.sources.store import TableStore

REPEATED = "repeated_rows"
#: Columns that hold codes, and the letter case these are kept in.
CODES = {"customer_state": F.upper, "seller_state": F.upper, "geolocation_state": F.upper, "order_status": F.lower}
_CATEGORY = "product_category_name"


def _plain(c: Column | str) -> Column:
    return F.lower(F.trim(c))


def _with_known_categories(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Products whose category is no key of the lookup take the key that is alike but for case and outer spaces."""
    keys = lookup.select(_CATEGORY).filter(F.col(_CATEGORY).isNotNull())
    alike = keys.groupBy(_plain(_CATEGORY).alias("plain")).agg(F.min(_CATEGORY).alias("key"))
    known = keys.distinct().select(F.col(_CATEGORY).alias("known"))
    new = F.coalesce("known", "key", _CATEGORY)
    return (products.join(known, F.col(_CATEGORY) == F.col("known"), "left").join(alike, _plain(_CATEGORY) == F.col("plain"), "left")
            .withColumn("new", new).select(*products.columns, "new"))


def clean_tables(db, store: TableStore) -> DataFrame:
    """Write a cleaned copy of each table of ``db`` to ``store`` and tell what was mended.

    States and order statuses lose outer spaces and take one letter case, product
    categories are matched with the lookup's spelling, and rows equal in every column
    are kept once.  All else stays as it is.  Returns ``table, fix, n_rows`` with a row
    for each mended column and for the repeated rows of each table.
    """
    results = []
    for spec in LOAD_ORDER:
        rows, columns = db[spec.name], spec.column_names
        fixed = next((c for c in columns if c in CODES), None)
        if fixed:
            rows = rows.withColumn("new", CODES[fixed](F.trim(fixed)))
        elif spec.name == "products":
            fixed, rows = _CATEGORY, _with_known_categories(rows, db["product_category_name_translation"])
        cleaned = rows.select(*((F.col("new") if c == fixed else F.col(c)).alias(c) for c in columns))
        store.write(spec.name, cleaned.distinct())
        kept = store.count(spec.name)
        fixes = [F.struct(F.lit(REPEATED).alias("fix"), (F.count(F.lit(1)) - kept).alias("n_rows"))]
        if fixed:
            fixes.append(F.struct(F.lit(fixed).alias("fix"), F.count_if(~F.col("new").eqNullSafe(F.col(fixed))).alias("n_rows")))
        results.append(rows.agg(F.array(*fixes).alias("fixes")).select(F.lit(spec.name).alias("table"), F.inline("fixes")))
    return reduce(DataFrame.unionByName, results)


def clean_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned copy of the tables in a folder to a new store and tell what was mended."""
    return clean_tables(open_dataset(spark, data_dir), TableStore(spark, work_path(spark, "cleaned")))
