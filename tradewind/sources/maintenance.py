"""Table maintenance on a ``TableStore``: lookup backfill, cascading
truncation and deletes that follow the model's foreign-key rules.

Every change writes whole new segments and publishes them atomically; the
inputs are read from the previous segments, which stay in place, so a
table is never overwritten while it is being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.model import FOREIGN_KEYS, LOAD_ORDER, referencing
from tradewind.operators.integrity import (
    LOOKUP, delete_cascade, delete_set_null, missing_categories, missing_parents,
)
from tradewind.sources.store import TableStore


def row_counts(store: TableStore, names: list[str] | None = None) -> DataFrame:
    """``table, n_rows`` for the stored tables, in load order."""
    rows = [(s.name, store.count(s.name)) for s in LOAD_ORDER if names is None or s.name in names]
    return store.spark.createDataFrame(rows, "table string, n_rows bigint")


def backfill_category_translation(store: TableStore) -> DataFrame:
    """Append each missing product category to the stored lookup, then
    validate the category key against all stored rows.  Idempotent."""
    db = store.dataset(register_views=False)
    added = missing_categories(db["products"], db[LOOKUP])
    if added.limit(1).count():
        store.write(LOOKUP, added, append=True)
    db = store.dataset(register_views=False)
    category_fk = next(fk for fk in FOREIGN_KEYS if fk.deferred)
    if missing_parents(db["products"], db[LOOKUP], category_fk).limit(1).count():
        raise ValueError("category key still violated after backfill")
    return db[LOOKUP]


def cascade_closure(names: list[str]) -> list[str]:
    """The named tables plus every table referring to them, transitively."""
    out = list(dict.fromkeys(names))
    i = 0
    while i < len(out):
        for fk in referencing(out[i]):
            if fk.child not in out:
                out.append(fk.child)
        i += 1
    return out


def truncate_cascade(store: TableStore, names: list[str]) -> DataFrame:
    """Empty the named tables and every table referring to them; counts after."""
    for name in cascade_closure(names):
        store.truncate(name)
    return row_counts(store)


def _store_all(store: TableStore, tables: dict[str, DataFrame]) -> None:
    # Children first, so a reader never sees a child row without its parent.
    for spec in reversed(LOAD_ORDER):
        if spec.name in tables:
            store.write(spec.name, tables[spec.name])


def delete_orders(store: TableStore, doomed_order_ids: DataFrame) -> DataFrame:
    """Delete orders with their items, payments and reviews; counts after."""
    db = store.dataset(register_views=False)
    _store_all(store, delete_cascade(db, "order_headers", doomed_order_ids))
    return row_counts(store, ["order_headers", "order_items", "order_payments", "order_reviews"])


def delete_orders_with_status(store: TableStore, status: str = "canceled") -> DataFrame:
    """Delete the orders whose status is exactly ``status``, cascading."""
    orders = store.read("order_headers")
    return delete_orders(store, orders.filter(F.col("order_status") == status).select("order_id"))


def delete_categories(store: TableStore, doomed_names: DataFrame) -> DataFrame:
    """Delete lookup categories; their products stay with a NULL category.
    Returns the stored products afterwards."""
    db = store.dataset(register_views=False)
    _store_all(store, delete_set_null(db, LOOKUP, doomed_names))
    return store.read("products")


def delete_categories_with_prefix(store: TableStore, prefix: str = "brinquedo") -> DataFrame:
    lookup = store.read(LOOKUP)
    doomed = lookup.filter(F.col("product_category_name").startswith(prefix)).select("product_category_name")
    return delete_categories(store, doomed).select("product_id", "product_category_name")
