"""Runnable jobs: each takes a Spark session and the folder holding the
marketplace tables (one ``<table>.parquet`` per table) and returns the
job's result as a DataFrame.

These are the entry points a scheduler or notebook calls; the functions
they wrap take already-opened tables and can be composed freely.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.model import TABLES
from tradewind.operators import integrity
from tradewind.operators.ranking import with_input_position
from tradewind.operators.sampling import bernoulli_rows, read_with_row_identity
from tradewind.plans import (backlog, cash_flow, customers, estimates, geography, growth, models, network, operations, promises, quality,
                             recommendations, reports, sales)
from tradewind.session import work_path
from tradewind.sources import catalog, csvio, loader
from tradewind.sources.catalog import open_dataset, table_path
from tradewind.sources.store import TableStore


def _over_tables(plan: Callable[[Mapping[str, DataFrame]], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The job that opens the tables of a folder and runs ``plan`` on them."""
    @wraps(plan)
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return plan(open_dataset(spark, data_dir))
    return job


# Standard reports.
top_categories_revenue = _over_tables(reports.top_categories_revenue)
top_sellers_revenue = _over_tables(reports.top_sellers_revenue)
avg_order_value_by_state = _over_tables(reports.avg_order_value_by_state)
payment_types_share = _over_tables(reports.payment_types_share)
delivery_speed_by_state = _over_tables(reports.delivery_speed_by_state)
review_score_by_category = _over_tables(reports.review_score_by_category)
monthly_order_trend = _over_tables(reports.monthly_order_trend)
price_buckets = _over_tables(reports.price_buckets)
top_products_by_items = _over_tables(reports.top_products_by_items)
order_status_funnel = _over_tables(reports.order_status_funnel)
recent_orders = _over_tables(reports.recent_orders)
payment_type_stats = _over_tables(reports.payment_type_stats)
top_orders_by_value = _over_tables(reports.top_orders_by_value)

# Sales, categories, sellers and payments.
monthly_revenue = _over_tables(sales.monthly_revenue)
category_monthly_revenue = _over_tables(sales.category_monthly_revenue)
seller_monthly_revenue = _over_tables(sales.seller_monthly_revenue)
top_products_per_category = _over_tables(sales.top_products_per_category)
seller_revenue_pareto = _over_tables(sales.seller_revenue_pareto)
revenue_rollup_state_category = _over_tables(sales.revenue_rollup_state_category)
freight_share_by_category = _over_tables(sales.freight_share_by_category)
seller_customer_state_flow = _over_tables(sales.seller_customer_state_flow)
customer_state_summary = _over_tables(sales.customer_state_summary)
product_co_purchase_pairs = _over_tables(sales.product_co_purchase_pairs)
order_payment_reconciliation = _over_tables(sales.order_payment_reconciliation)
installments_by_payment_type = _over_tables(sales.installments_by_payment_type)
freight_by_weight_band = _over_tables(sales.freight_by_weight_band)
product_size_by_category = _over_tables(sales.product_size_by_category)
category_coverage = _over_tables(sales.category_coverage)
payment_installment_value_bands = _over_tables(sales.payment_installment_value_bands)
category_review_text_rate = _over_tables(sales.category_review_text_rate)
installment_cash_flow = _over_tables(cash_flow.installment_cash_flow)
revenue_growth_drivers = _over_tables(growth.revenue_growth_drivers)

# Order flow, delivery and reviews.
status_by_month = _over_tables(operations.status_by_month)
late_delivery_rate_by_state = _over_tables(operations.late_delivery_rate_by_state)
delivery_milestone_durations = _over_tables(operations.delivery_milestone_durations)
orders_by_weekday_hour = _over_tables(operations.orders_by_weekday_hour)
seller_dispatch_performance = _over_tables(operations.seller_dispatch_performance)
orders_without_items = _over_tables(operations.orders_without_items)
customers_without_orders = _over_tables(operations.customers_without_orders)
sellers_without_sales = _over_tables(operations.sellers_without_sales)
review_score_by_delivery_delay = _over_tables(operations.review_score_by_delivery_delay)
review_answer_time_by_score = _over_tables(operations.review_answer_time_by_score)
review_comment_stats_by_score = _over_tables(operations.review_comment_stats_by_score)
seller_rating_trend = _over_tables(operations.seller_rating_trend)
seller_state_dispatch_lateness = _over_tables(operations.seller_state_dispatch_lateness)
review_words_by_score = _over_tables(operations.review_words_by_score)
open_orders_by_day = _over_tables(backlog.open_orders_by_day)
delivery_promise_by_route = _over_tables(promises.delivery_promise_by_route)

# Buyers.
repeat_buyers = _over_tables(customers.repeat_buyers)
purchase_gaps = _over_tables(customers.purchase_gaps)
customer_cohort_retention = _over_tables(customers.customer_cohort_retention)
customer_rfm_scores = _over_tables(customers.customer_rfm_scores)
recommend_products = _over_tables(recommendations.recommend_products)

# Places and distances.
geolocation_dedup = _over_tables(geography.geolocation_dedup)
zip_prefix_centroids = _over_tables(geography.zip_prefix_centroids)
seller_customer_distance = _over_tables(geography.seller_customer_distance)
city_name_normalisation = _over_tables(geography.city_name_normalisation)
delivery_time_by_distance_band = _over_tables(geography.delivery_time_by_distance_band)
misplaced_coordinates = _over_tables(geography.misplaced_coordinates)

# Data quality and integrity.
repeated_rows_report = _over_tables(quality.repeated_rows_report)
shared_review_ids = _over_tables(quality.shared_review_ids)
check_not_null = _over_tables(integrity.check_not_null)
check_primary_keys = _over_tables(integrity.check_primary_keys)
check_foreign_keys = _over_tables(integrity.check_foreign_keys)
validate_constraints = _over_tables(integrity.validate_constraints)
table_row_counts = _over_tables(catalog.table_row_counts)

# Estimates, networks and models.
approx_distinct_buyers_by_month = _over_tables(estimates.approx_distinct_buyers_by_month)
approx_price_quantiles_by_category = _over_tables(estimates.approx_price_quantiles_by_category)
approx_heavy_hitter_sellers = _over_tables(estimates.approx_heavy_hitter_sellers)
sampled_revenue_by_state = _over_tables(estimates.sampled_revenue_by_state)
buyer_seller_components = _over_tables(network.buyer_seller_components)
customer_segments_kmeans = _over_tables(models.customer_segments_kmeans)
predict_review_score = _over_tables(models.predict_review_score)
predict_late_delivery = _over_tables(models.predict_late_delivery)
forecast_monthly_orders = _over_tables(models.forecast_monthly_orders)


def preview_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten orders with every column."""
    return reports.preview_table(open_dataset(spark, data_dir), "order_headers", 10)


def dataset_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every table by name for SQL and list their stored columns."""
    return catalog.dataset_schema(open_dataset(spark, data_dir, register_views=True))


# Parents whose deletion is checked: exact state or category values.
RESTRICTED_DELETES = (
    ("customers", "customer_state", "RR"),
    ("sellers", "seller_state", "AC"),
    ("products", "product_category_name", "consoles"),
)


def delete_restrict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    db = open_dataset(spark, data_dir)
    parts = []
    for table, column, value in RESTRICTED_DELETES:
        key = TABLES[table].primary_key[0]
        doomed = db[table].filter(F.col(column) == value).select(key)
        parts.append(integrity.delete_restrict_check(db, table, doomed))
    return reduce(DataFrame.unionByName, parts)


def export_default_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the default report batch as CSV exports; rows written per report."""
    out = work_path(spark, "exports")
    results = reports.run_reports(open_dataset(spark, data_dir))
    counts = []
    for name, df in results.items():
        # Each default report has one row per category, payment type or state.
        csvio.export_csv(df, f"{out}/{name}", single_file=True)
        written = csvio.read_export(spark, f"{out}/{name}", df.columns).count()
        counts.append((name, written))
    return spark.createDataFrame(counts, "report string, n_rows bigint")


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reviews table twice to one place and read the export back."""
    reviews = with_input_position(open_dataset(spark, data_dir)["order_reviews"]).orderBy("position").drop("position")
    out = work_path(spark, "export")
    csvio.export_csv(reviews, out)
    csvio.export_csv(reviews, out)
    return csvio.read_export(spark, out, reviews.columns)


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables into a fresh store, quarantining rows that break a rule."""
    store = TableStore(spark, work_path(spark, "quarantine-load"))
    return loader.load_with_quarantine(spark, open_dataset(spark, data_dir), store)


def sample_order_items(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible 1% Bernoulli sample of item rows."""
    rows = read_with_row_identity(spark, table_path(data_dir, "order_items"), TABLES["order_items"].schema)
    return bernoulli_rows(rows, fraction, seed)
