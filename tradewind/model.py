"""Declared marketplace tables: columns, keys and the rules between them.

The specs drive the readers (explicit schemas, never inference), the
integrity jobs (primary keys, required columns, foreign keys) and the
loader (load order, surrogate ids).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
COORD = T.DecimalType(18, 14)
NTZ = T.TimestampNTZType()
S = T.StringType()
I = T.IntegerType()


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    primary_key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    state_columns: tuple[str, ...] = ()
    surrogate_key: str | None = None
    multiline_text: bool = False

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def required(self) -> tuple[str, ...]:
        """Primary key columns first, then the other NOT NULL columns."""
        out = list(self.primary_key)
        out += [c for c in self.not_null if c not in out]
        return tuple(out)


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str
    on_delete: str  # 'restrict', 'cascade' or 'set_null'
    deferred: bool = False

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column}"


CUSTOMERS = TableSpec(
    "customers",
    (("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
     ("customer_city", S), ("customer_state", S)),
    primary_key=("customer_id",),
    state_columns=("customer_state",),
)
SELLERS = TableSpec(
    "sellers",
    (("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S)),
    primary_key=("seller_id",),
    state_columns=("seller_state",),
)
GEOLOCATION = TableSpec(
    "geolocation",
    (("geolocation_zip_code_prefix", S), ("geolocation_lat", COORD), ("geolocation_lng", COORD),
     ("geolocation_city", S), ("geolocation_state", S)),
    state_columns=("geolocation_state",),
)
PRODUCTS = TableSpec(
    "products",
    (("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
     ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", I),
     ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I)),
    primary_key=("product_id",),
)
CATEGORY_LOOKUP = TableSpec(
    "product_category_name_translation",
    (("product_category_name", S), ("product_category_name_english", S)),
    primary_key=("product_category_name",),
)
ORDERS = TableSpec(
    "order_headers",
    (("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", NTZ),
     ("order_approved_at", NTZ), ("order_delivered_carrier_date", NTZ),
     ("order_delivered_customer_date", NTZ), ("order_estimated_delivery_date", NTZ)),
    primary_key=("order_id",),
    not_null=("customer_id",),
)
ORDER_ITEMS = TableSpec(
    "order_items",
    (("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
     ("shipping_limit_date", NTZ), ("price", MONEY), ("freight_value", MONEY)),
    primary_key=("order_id", "order_item_id"),
    not_null=("product_id", "seller_id"),
)
ORDER_PAYMENTS = TableSpec(
    "order_payments",
    (("order_id", S), ("payment_sequential", I), ("payment_type", S),
     ("payment_installments", I), ("payment_value", MONEY)),
    primary_key=("order_id", "payment_sequential"),
)
ORDER_REVIEWS = TableSpec(
    "order_reviews",
    (("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
     ("review_comment_message", S), ("review_creation_date", NTZ), ("review_answer_timestamp", NTZ)),
    surrogate_key="id",
    multiline_text=True,
)

# Parents before children: the order in which a load tries the tables.
LOAD_ORDER: tuple[TableSpec, ...] = (
    CUSTOMERS, SELLERS, GEOLOCATION, CATEGORY_LOOKUP, PRODUCTS,
    ORDERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS,
)
TABLES: dict[str, TableSpec] = {t.name: t for t in LOAD_ORDER}
KEYED_TABLES: tuple[TableSpec, ...] = tuple(t for t in LOAD_ORDER if t.primary_key)

FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("order_headers", "customer_id", "customers", "customer_id", "restrict"),
    ForeignKey("order_items", "order_id", "order_headers", "order_id", "cascade"),
    ForeignKey("order_items", "product_id", "products", "product_id", "restrict"),
    ForeignKey("order_items", "seller_id", "sellers", "seller_id", "restrict"),
    ForeignKey("order_payments", "order_id", "order_headers", "order_id", "cascade"),
    ForeignKey("order_reviews", "order_id", "order_headers", "order_id", "cascade"),
    ForeignKey("products", "product_category_name", "product_category_name_translation",
               "product_category_name", "set_null", deferred=True),
)


def foreign_keys_of(child: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.child == child]


def referencing(parent: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.parent == parent]


def spark_type_name(t: T.DataType) -> str:
    return t.simpleString()

