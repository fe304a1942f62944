"""Money falling due when payments are made in installments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.exprs import month_start, rounded_ratio


def installment_cash_flow(db) -> DataFrame:
    """``month, sold_value, due_value, open_value`` for each month with money due, without gaps.

    The first installment is due in the month of purchase and each further one a
    month later.  What is due up to an installment is rounded as a whole, so the
    installments add up to the payment.  Payments that are alike in month, value and
    number of installments are counted first and then spread over the months once.
    """
    payments = (db["order_payments"].distinct().filter("payment_value is not null")
                .select("order_id", F.col("payment_value").alias("value"), F.greatest(F.coalesce("payment_installments", F.lit(1)), F.lit(1)).alias("k")))
    orders = (db["order_headers"].filter("order_purchase_timestamp is not null")
              .select("order_id", month_start("order_purchase_timestamp").cast("date").alias("sold")))
    alike = payments.join(orders, "order_id").groupBy("sold", "value", "k").agg(F.count(F.lit(1)).alias("n"))
    paid = lambda i: rounded_ratio(F.col("value") * i, "k", 2)
    first = F.col("i") == 0
    by_month = (alike.select("*", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("i"))
                .groupBy(F.add_months("sold", F.col("i")).alias("month"))
                .agg(F.sum(F.when(first, F.col("value") * F.col("n"))).alias("sold_value"),
                     F.sum((paid(F.col("i") + 1) - paid(F.col("i"))) * F.col("n")).alias("due_value")))
    calendar = (by_month.agg(F.min("month").alias("a"), F.max("month").alias("b")).filter("a is not null")
                .select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month")))
    value = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,2)")
    # One row for each month, whatever the number of payments.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (calendar.join(by_month, "month", "left")
            .select(F.col("month").cast("timestamp_ntz").alias("month"), value("sold_value").alias("sold_value"), value("due_value").alias("due_value"))
            .withColumn("open_value", F.sum(F.col("sold_value") - F.col("due_value")).over(so_far).cast("decimal(28,2)")))
