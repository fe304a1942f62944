"""Orders waiting at each delivery stage, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MILESTONES = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
STAGES = ("n_purchased", "n_approved", "n_shipped")


def open_orders_by_day(db) -> DataFrame:
    """Open orders standing at purchase, approval and handover at the end of each day.

    An order enters a stage on the date of its milestone and leaves it on the
    earliest date of any later one, so it adds one and takes one away: two
    changes for each stage, however long it waits.  Changes are summed by day
    before the running total.  Canceled and unavailable orders are left out, and
    delivered ones without a delivery date.
    """
    status = F.lower(F.trim("order_status"))
    gone = status.isin("canceled", "unavailable") | ((status == "delivered") & F.col(MILESTONES[-1]).isNull())
    dates = db["order_headers"].filter(~F.coalesce(gone, F.lit(False))).select(*(F.col(m).cast("date").alias(f"d{i}") for i, m in enumerate(MILESTONES)))

    def change(day, stage: int | None, n: int):
        return F.struct(day.alias("day"), *(F.lit(n if i == stage else 0).alias(name) for i, name in enumerate(STAGES)))

    changes = [change(F.col(f"d{i}"), None, 0) for i in range(len(MILESTONES))]
    for i in range(len(STAGES)):
        later = [F.col(f"d{j}") for j in range(i + 1, len(MILESTONES))]
        end = F.least(*later) if len(later) > 1 else later[0]
        stays = F.col(f"d{i}").isNotNull() & (end.isNull() | (F.col(f"d{i}") < end))
        changes += [F.when(stays, change(F.col(f"d{i}"), i, 1)), F.when(stays, change(end, i, -1))]
    by_day = (dates.select(F.explode(F.array(*changes)).alias("c")).filter("c.day is not null")
              .groupBy("c.day").agg(*(F.sum(f"c.{s}").alias(s) for s in STAGES)))
    calendar = (by_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first is not null")
                .select(F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias("day")))
    # One row for each day, whatever the number of orders.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(by_day, "day", "left").select("day", *(F.coalesce(F.sum(s).over(so_far), F.lit(0)).alias(s) for s in STAGES))
