"""Questions to the marketplace tables, written as SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind.sources.catalog import open_dataset

#: The product category that each customer state buys most.
FAVOURITE_CATEGORY = """
WITH bought AS (
    SELECT customer_state, coalesce(product_category_name_english, '(unknown)') AS category, count(*) AS n_items
    FROM order_items
    JOIN order_headers USING (order_id)
    JOIN customers USING (customer_id)
    JOIN products USING (product_id)
    LEFT JOIN product_category_name_translation USING (product_category_name)
    GROUP BY ALL)
SELECT customer_state, min_by(category, struct(-n_items, category)) AS category, max(n_items) AS n_items, sum(n_items) AS state_items
FROM bought GROUP BY customer_state
"""


def answer_sql_question(spark: SparkSession, data_dir: str, question: str = FAVOURITE_CATEGORY) -> DataFrame:
    """The result of any SQL query over the tables in ``data_dir``, which it names directly,
    in any letter case.  The names stay usable in this session until another folder is asked."""
    open_dataset(spark, data_dir, register_views=True)
    return spark.sql(question)
