"""How sales respond to weather beyond the plain band report.

Year-on-year growth with the weather taken out, days unusual for their month,
heat waves and cold spells, and dry against wet days.  Sales are reduced to
additive statistics before anything else happens to them, so a hot location or
department never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempbands.functions import ALL, dept_text, kelvin_to_fahrenheit, location_key, text_to_date
from tempbands.operators.aggregate import TOTAL_TYPE, add_subtotals, detail_stats, mean_of
from tempbands.operators.enrich import join_sales_stores

TEMPERATURE_DIGITS = 6  # of a degree, so that thresholds don't depend on rounding noise


def _sum_where(condition: Column, value) -> Column:
    return F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value))


def growth_by_cause(banded: DataFrame, base_year: int, compare_year: int) -> DataFrame:
    """Split each group's change in mean sales into what the weather explains and the rest.

    ``banded`` has ``location, dept, date`` (yyyyMMdd), ``band_index`` and ``sales``.  The
    expected mean gives every row of the compare year its band's mean of the
    base year, or the group's base mean where the band is new.  A group needs
    rows in both years; a factor whose divisor is 0 is NULL.
    """
    sold = banded.where(F.col("sales").isNotNull()).withColumn("year", F.substring("date", 1, 4).cast("int"))
    sold = sold.where(F.col("year").isin(base_year, compare_year))
    stats = add_subtotals(detail_stats(sold, ["location", "year", "dept", "band_index"]), ["location", "year"])
    base, compare = F.col("year") == base_year, F.col("year") == compare_year
    bands = stats.groupBy("location", "dept", "band_index").agg(
        _sum_where(base, "sales_rows").alias("base_rows"),
        _sum_where(base, "total_sales").alias("base_total"),
        _sum_where(compare, "sales_rows").alias("rows"),
        _sum_where(compare, "total_sales").alias("total"),
    )
    known = F.col("base_rows").isNotNull()
    groups = bands.groupBy("location", "dept").agg(
        mean_of(F.sum("base_total"), F.sum("base_rows")).alias("base_mean"),
        mean_of(F.sum("total"), F.sum("rows")).alias("actual_mean"),
        F.sum("rows").alias("rows"),
        F.coalesce(_sum_where(known, F.col("rows") * mean_of(F.col("base_total"), F.col("base_rows"))), F.lit(0.0)).alias("expected"),
        F.coalesce(_sum_where(~known, "rows"), F.lit(0)).alias("rows_of_new_bands"),
    )
    expected = (F.col("expected") + F.col("rows_of_new_bands") * F.col("base_mean")) / F.col("rows")
    return (
        groups.where("base_mean is not null and actual_mean is not null")
        .withColumn("expected_mean", expected)
        .select(
            "location", "dept", "base_mean", "actual_mean", "expected_mean",
            F.try_divide("expected_mean", "base_mean").alias("weather_factor"),
            F.try_divide("actual_mean", "expected_mean").alias("other_factor"),
        )
    )


def label_unseasonable_days(location_days: DataFrame, least_difference: float) -> DataFrame:
    """Add ``month`` and ``day_type`` (``warm``, ``cold`` or ``usual``) to location-days with ``mean_k``.

    A day is compared with the mean of all its location's days in the same
    calendar month, all years together, each day once.
    """
    days = location_days.withColumn("temp_f", kelvin_to_fahrenheit("mean_k")).withColumn("month", F.month(text_to_date("date")))
    normal = F.avg("temp_f").over(Window.partitionBy("location", "month"))  # as many rows as the calendar has days
    difference = F.round(F.col("temp_f") - normal, TEMPERATURE_DIGITS)
    day_type = F.when(difference >= least_difference, "warm").when(difference <= -least_difference, "cold").otherwise("usual")
    return days.select("location", "date", "month", day_type.alias("day_type"))


def unseasonable_sales(sales_on_days: DataFrame) -> DataFrame:
    """Mean sales of warm and cold days against the usual days of the same place, department and month.

    ``sales_on_days`` has ``location, dept, month, day_type`` and ``sales``.  Rows
    without a usual day to compare with are left out.
    """
    kind = F.col("day_type")
    stats = sales_on_days.groupBy("location", dept_text("dept").alias("dept"), "month").agg(*[
        column
        for k in ("usual", "warm", "cold")
        for column in (F.count(F.when(kind == k, F.col("sales"))).alias(f"{k}_rows"), _sum_where(kind == k, "sales").alias(f"{k}_total"))
    ])
    sides = F.array(*[
        F.struct(F.lit(k).alias("day_type"), F.col(f"{k}_rows").alias("rows"), F.col(f"{k}_total").alias("total"))
        for k in ("warm", "cold")
    ])
    usual_mean = mean_of(F.col("usual_total"), F.col("usual_rows"))
    sides = stats.where("usual_rows > 0").select("dept", "month", usual_mean.alias("usual_mean"), F.inline(sides)).where("rows > 0")
    return (
        sides.groupBy("dept", "month", "day_type")
        .agg(
            F.sum("rows").alias("sales_rows"),
            mean_of(F.sum("total"), F.sum("rows")).alias("mean_sales"),
            (F.sum(F.col("rows") * F.col("usual_mean")) / F.sum("rows")).alias("expected_sales"),
        )
        .withColumn("lift", F.try_divide("mean_sales", "expected_sales"))
    )


def weather_spells(location_days: DataFrame, heat_above: float, cold_upto: float, least_days: int) -> DataFrame:
    """Maximal runs of hot or cold days: ``location, kind, start_date, end_date, days``.

    A day without temperature ends a run.
    """
    temp_f = F.round(kelvin_to_fahrenheit("mean_k"), TEMPERATURE_DIGITS)
    kind = F.when(temp_f > heat_above, "heat").when(temp_f <= cold_upto, "cold")
    days = location_days.select("location", kind.alias("kind"), text_to_date("date").alias("day")).where("kind is not null and day is not null")
    # Consecutive days keep the same distance from their rank.
    rank = F.row_number().over(Window.partitionBy("location", "kind").orderBy("day"))
    runs = days.withColumn("run", F.date_sub("day", rank)).groupBy("location", "kind", "run")
    spells = runs.agg(F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.count(F.lit(1)).cast("int").alias("days"))
    return spells.where(F.col("days") >= least_days).drop("run")


def sales_around_spells(spells: DataFrame, daily_sales: DataFrame, stores: DataFrame, around_days: int) -> DataFrame:
    """Mean daily sales before, during and after each spell, per department and for all (``ALL``).

    Only days with sales rows count.  Spells are spread into their days, so that
    they meet the daily totals by location and day, not by a range of days.  Sales are
    shuffled once, by these two, for all totals and for the spells.
    """
    located = join_sales_stores(daily_sales.select("store_id", "dept", "date", "sales"), stores).where("location is not null")
    on_days = located.select("location", F.col("date").alias("day"), "dept", "sales").repartition("location", "day")
    by_dept = on_days.groupBy("location", "day", dept_text("dept").alias("dept")).agg(F.sum("sales").cast(TOTAL_TYPE).alias("total"))
    levels = by_dept.select("location", "day", F.explode(F.array("dept", F.lit(ALL))).alias("dept"), "total")
    totals = levels.groupBy("location", "day", "dept").agg(F.sum("total").cast(TOTAL_TYPE).alias("total"))
    every_day = F.sequence(F.date_sub("start_date", around_days), F.date_add("end_date", around_days))
    period = F.when(F.col("day") < F.col("start_date"), "before").when(F.col("day") > F.col("end_date"), "after").otherwise("during")
    spell_days = spells.withColumn("day", F.explode(every_day)).withColumn("period", period)
    mean_total = lambda name: mean_of(
        _sum_where(F.col("period") == name, "total"), F.count(F.when(F.col("period") == name, F.col("total")))
    ).alias(f"{name}_mean")
    return (
        spell_days.join(totals, ["location", "day"])
        .groupBy("location", "kind", "start_date", "end_date", "days", "dept")
        .agg(mean_total("before"), mean_total("during"), mean_total("after"))
    )


def wet_location_days(
    precipitation: DataFrame, stations: DataFrame, least_mm: float, location_fn: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Whether each location-day with a usable amount was wet: ``location, date, wet``.

    ``location_fn`` rewrites the location text, for example to fold it.
    """
    location = location_key("state", "name")
    location = location_fn(location) if location_fn else location
    mm = F.col("precip_mm")
    usable = precipitation.where(mm.isNotNull() & ~F.isnan(mm) & (mm >= 0)).select("station_id", "date", "precip_mm")
    places = stations.select("station_id", location.alias("location")).where("location is not null")
    return usable.join(places, "station_id").groupBy("location", "date").agg((F.max("precip_mm") >= least_mm).alias("wet"))


def wet_dry_stats(banded: DataFrame) -> DataFrame:
    """Rows and mean sales on dry, wet and unknown days per location, department (and ``ALL``) and band.

    ``banded`` has ``location, dept, band_index, sales`` and ``wet``, NULL where unknown.
    """
    stats = add_subtotals(detail_stats(banded, ["location", "wet", "dept", "band_index"]), ["location", "wet"])
    wet, dry, unknown = F.col("wet"), ~F.col("wet"), F.col("wet").isNull()
    rows = lambda which, name: F.coalesce(_sum_where(which, "joined_rows"), F.lit(0)).alias(name)
    mean = lambda which, name: mean_of(_sum_where(which, "total_sales"), _sum_where(which, "sales_rows")).alias(name)
    return stats.groupBy("location", "dept", "band_index").agg(
        rows(dry, "dry_rows"), rows(wet, "wet_rows"), rows(unknown, "unknown_rows"), mean(dry, "dry_mean"), mean(wet, "wet_mean")
    )
