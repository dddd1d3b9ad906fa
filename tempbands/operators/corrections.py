"""How monthly sales changed after a month was closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(28,2)"


def month_close_changes(clean_sales: DataFrame, closing_day: int) -> DataFrame:
    """Sales of every store and month at its close and in the end, with what made the difference.

    ``clean_sales`` are valid deliveries.  A month closes at 00:00 UTC on ``closing_day`` of the next one.  The
    latest delivery per store, department and day counts, once among all and once among those
    loaded before the close; both are found in the same pass.
    """
    month = F.trunc("date", "month")
    close = F.unix_date(F.date_add(F.add_months(month, 1), closing_day - 1)).cast("long") * 86_400
    delivery = F.struct("loaded_at", "sales")
    latest = clean_sales.groupBy("store_id", "dept", "date").agg(
        F.max(delivery)["sales"].alias("final"),
        F.max(F.when(F.unix_seconds("loaded_at") < close, delivery)).alias("at_close"),
    )
    rows = latest.select("store_id", month.alias("month"), "final", F.col("at_close.sales").alias("closed"), F.col("at_close").isNull().alias("late"))
    corrected = ~F.col("late") & (F.col("final") != F.col("closed"))
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)
    count = lambda which: F.count(F.when(which, 1))
    difference: Column = F.col("final") - F.col("closed")
    return rows.groupBy("store_id", "month").agg(
        total("closed").alias("closed_sales"),
        count(F.col("late")).alias("late_rows"),
        total(F.when(F.col("late"), F.col("final"))).alias("late_sales"),
        count(corrected).alias("corrected_rows"),
        total(F.when(corrected, difference)).alias("corrected_sales"),
        total("final").alias("final_sales"),
    )
