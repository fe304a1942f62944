"""What a CSV delivery would change, and from there to finished reports in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tradewind.model import LOAD_ORDER
from tradewind.operators.integrity import validate_constraints
from tradewind.operators.ranking import with_input_position
from tradewind.plans.reports import run_reports
from tradewind.sources.csvio import TIMESTAMP_FORMAT, export_csv, read_csv_rows
from tradewind.sources.loader import load_files_with_quarantine
from tradewind.sources.maintenance import backfill_category_translation
from tradewind.sources.store import TableStore

#: The standard reports and the measure that sums each up.
MEASURES = {
    "top_categories_revenue": "revenue", "top_sellers_revenue": "revenue", "avg_order_value_by_state": "avg_order_value",
    "payment_types_share": "cnt", "delivery_speed_by_state": "avg_days", "review_score_by_category": "avg_score",
    "monthly_order_trend": "n_orders", "price_buckets": "cnt", "top_products_by_items": "n_items", "order_status_funnel": "cnt",
}


def _summary(name: str, report: DataFrame) -> DataFrame:
    label, kind = report.columns[0], report.schema[0].dataType
    text = F.date_format(label, TIMESTAMP_FORMAT) if isinstance(kind, TimestampNTZType) else F.col(label).cast("string")
    return with_input_position(report).select(F.lit(name).alias("report"), F.col("position").cast("int").alias("position"),
                                              text.alias("label"), F.col(MEASURES[name]).cast("decimal(28,2)").alias("value"))


def refresh_store_and_report(spark: SparkSession, csv_dir: str, store: TableStore, export_dir: str) -> DataFrame:
    """Replace all stored tables by the files in ``csv_dir`` and report on them.

    Bad rows go to the store's quarantine, which starts anew too, and missing
    categories are added to the lookup.  If a constraint is violated after that, the job
    fails and writes no report.  Each standard report is exported to
    ``export_dir/<report>``.  Returns ``report, position, label, value`` for all of them.
    """
    for name in (*(spec.name for spec in LOAD_ORDER), "quarantine"):
        store.truncate(name)
    load_files_with_quarantine(spark, csv_dir, store)
    backfill_category_translation(store)
    db = store.dataset(register_views=False)
    broken = validate_constraints(db).filter("n_violations > 0").collect()
    if broken:
        raise ValueError("no reports, as constraints are violated: " + ", ".join(f"{r.constraint} ({r.n_violations})" for r in broken))
    results = run_reports(db, MEASURES)
    for name, report in results.items():
        # At most one row for each state, month, status or payment type, or a top list.
        export_csv(report, f"{export_dir}/{name}", single_file=True)
    return reduce(DataFrame.unionByName, (_summary(name, report) for name, report in results.items()))


def table_changes(stored: DataFrame, delivered: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """How a delivery differs from the stored rows, in one row.

    Rows equal in every column pair off one to one.  ``n_changed`` counts keys with an
    unpaired row on both sides; it is NULL for a table without a key.
    """
    side = lambda rows, n: rows.select(*delivered.columns, F.lit(n).alias("__stored"), F.lit(1 - n).alias("__delivered"))
    equal = (side(stored, 1).unionByName(side(delivered, 0)).groupBy(*delivered.columns)
             .agg(F.sum("__stored").alias("__stored"), F.sum("__delivered").alias("__delivered")))
    same = F.least("__stored", "__delivered")
    counts = {"n_stored": F.col("__stored"), "n_delivered": F.col("__delivered"), "n_same": same,
              "n_gone": F.col("__stored") - same, "n_new": F.col("__delivered") - same}
    # Keys are unique but for faulty rows, so this is one row for each stored or delivered one at most.
    by_key = equal.groupBy(*key).agg(*(F.sum(c).alias(n) for n, c in counts.items())) if key else equal.select(*(c.alias(n) for n, c in counts.items()))
    changed = F.count_if((F.col("n_gone") > 0) & (F.col("n_new") > 0)) if key else F.lit(None).cast("long")
    return by_key.agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in counts), changed.alias("n_changed"))


def preview_refresh(spark: SparkSession, csv_dir: str, store: TableStore) -> DataFrame:
    """What a full refresh from ``csv_dir`` would remove, add and change in each stored table.

    Nothing is written to the store.  A file with a value that doesn't fit its column
    fails the preview.
    """
    return reduce(DataFrame.unionByName, (
        table_changes(store.read(spec), read_csv_rows(spark, spec, f"{csv_dir}/{spec.name}.csv"), spec.primary_key)
        .select(F.lit(spec.name).alias("table"), "*") for spec in LOAD_ORDER))
