"""Daily revenue forecasts per category: a least-squares fit with one intercept per weekday and a shared trend."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    get,
    lit,
    pmod,
    sequence,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tillworks.functions.money import sum_or_zero
from tillworks.operators.frames import materialize
from tillworks.plans import gold

_DAYS_PER_WEEK = 7


def forecast_revenue(item_facts: DataFrame, days_ahead: int = 28) -> DataFrame:
    """Forecast daily revenue per category after the last sale. Returns no rows with under two weeks of history.

    All categories share one date range, in which days without sales count as 0. The fit then has a closed
    form: the slope regresses revenue on the date centered on its weekday's mean date, and each weekday's
    line passes through its mean revenue at that mean date. Zero-revenue days add nothing to these sums,
    so missing dates do not need to be filled in.
    """
    daily_revenue = materialize(
        gold.filter_dated_sales(item_facts)
        .groupBy("category", unix_date("order_date").alias("day"))
        .agg(sum_or_zero("line_total").alias("revenue"))
    )
    first_day, last_day = daily_revenue.agg(
        zeroifnull(F.min("day")), zeroifnull(F.max("day"))
    ).first()
    days_by_weekday = [
        range(start, last_day + 1, _DAYS_PER_WEEK)
        for start in range(first_day, first_day + _DAYS_PER_WEEK)
    ]
    midpoints = [
        days.start + (len(days) - 1) * _DAYS_PER_WEEK / 2 for days in days_by_weekday
    ]
    sum_of_squares = sum(
        (day - midpoint) ** 2
        for days, midpoint in zip(days_by_weekday, midpoints, strict=True)
        for day in days
    )

    day, revenue = col("day"), col("revenue")
    weekday = pmod(day - first_day, lit(_DAYS_PER_WEEK))
    centered_day = day - get(lit(midpoints), weekday)
    weekday_means = (
        _safe_divide(sum_or_zero(when(weekday == n, revenue)), len(days))
        for n, days in enumerate(days_by_weekday)
    )
    coefficients = (
        daily_revenue.filter(lit(last_day - first_day + 1 >= 2 * _DAYS_PER_WEEK))
        .groupBy("category")
        .agg(
            _safe_divide(
                F.sum(revenue * centered_day.cast("decimal(9, 1)")), sum_of_squares
            ).alias("daily_trend"),
            array(*weekday_means).alias("levels"),
        )
    )
    return coefficients.withColumn(
        "day", explode(sequence(lit(last_day + 1), lit(last_day + days_ahead)))
    ).select(
        "category",
        date_from_unix_date(day).alias("forecast_date"),
        (get("levels", weekday) + col("daily_trend") * centered_day).alias("forecast"),
        "daily_trend",
    )


def _safe_divide(numerator: Column, denominator: float) -> Column:
    return try_divide(numerator.cast("double"), lit(denominator))
