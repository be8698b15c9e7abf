"""Forecast weekly point-of-sale (POS) demand."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    exp,
    explode,
    least,
    lit,
    ln,
    min_by,
    try_divide,
    weekofyear,
    when,
)

from chainmart.functions.measures import DAYS_PER_WEEK, zero_if_null
from chainmart.learning.seasonality import (
    RETAILER_SKU_KEY,
    estimate_seasonal_index,
    with_seasonal_index,
)
from chainmart.models.catalog import Models
from chainmart.operators.lookup import lookup_join
from chainmart.session import materialize

# A retailer-SKU pair that hasn't reported for longer than this is treated as delisted.
ACTIVE_DAYS = 56

# Cap weekly units at this multiple of the pair's typical sales, to limit errors such as a barcode entered as units.
OUTLIER_CAP_MULTIPLIER = 10


def cap_outliers(weeks: DataFrame) -> DataFrame:
    """Cap ``units`` at `OUTLIER_CAP_MULTIPLIER` times the geometric mean of the retailer-SKU pair's other weeks.

    Weeks without sales are excluded from the mean, so the level of intermittent demand is preserved.
    """
    log_units = when(col("units") > 0, ln("units"))
    log_stats = weeks.groupBy(*RETAILER_SKU_KEY).agg(
        F.sum(log_units).alias("_logs"), count(log_units).alias("_weeks")
    )
    upper_bound = OUTLIER_CAP_MULTIPLIER * exp(
        try_divide(col("_logs") - log_units, col("_weeks") - 1)
    )
    return (
        lookup_join(weeks, log_stats, RETAILER_SKU_KEY)
        .withColumn("units", least("units", upper_bound))
        .select(*weeks.columns)
    )


def forecast_demand(
    pos: DataFrame, cutoff: date, horizon_weeks: int = 4, half_life_weeks: float = 6.0
) -> DataFrame:
    """Forecast each active retailer-SKU pair for `horizon_weeks` starting at `cutoff`, using only earlier weeks.

    A forecast is the pair's recent level times the seasonal index for the week of the year. The level is an
    exponentially weighted average of seasonally adjusted sales, with a half-life of `half_life_weeks`. The index is
    pooled across all pairs, so new listings get seasonality too. Weeks with net returns are skipped. Everything is
    computed with aggregations, so no pair's time series is ever collected.

    For evaluation, ``naive_units`` holds the pair's last reported value and ``actual_units`` the observed sales.
    """
    columns = [*RETAILER_SKU_KEY, "week_start_date", "pos_units"]
    weekly_sales = materialize(pos.select(*columns).dropna())
    history = weekly_sales.filter(col("week_start_date") < cutoff).withColumns(
        {
            "units": when(col("pos_units") >= 0, col("pos_units").cast("double")),
            "week_of_year": weekofyear("week_start_date"),
            "age_days": datediff(lit(cutoff), "week_start_date"),
        }
    )
    history = materialize(cap_outliers(history))
    seasonal_index = materialize(
        estimate_seasonal_index(history.dropna(subset="units"), "week_of_year")
    )

    units, index = col("units"), col("index")
    weight = when(
        units.isNotNull(),
        F.pow(0.5, col("age_days") / (DAYS_PER_WEEK * half_life_weeks)),
    )
    weighted_level = try_divide(F.sum(weight * units), F.sum(weight * index))
    active_pairs = (
        with_seasonal_index(history, seasonal_index, "week_of_year")
        .groupBy(*RETAILER_SKU_KEY)
        .agg(
            zero_if_null(weighted_level).alias("level"),
            min_by("pos_units", "age_days").alias("naive_units"),
            F.min("age_days").alias("silent_days"),
        )
        .filter(col("silent_days") <= ACTIVE_DAYS)
    )

    forecast_weeks = array(
        *[date_add(lit(cutoff), DAYS_PER_WEEK * week) for week in range(horizon_weeks)]
    )
    forecast_grid = active_pairs.withColumn("week_start_date", explode(forecast_weeks))
    forecast_grid = with_seasonal_index(
        forecast_grid.withColumn("week_of_year", weekofyear("week_start_date")),
        seasonal_index,
        "week_of_year",
    )
    actuals = weekly_sales.filter(col("week_start_date") >= cutoff)
    return forecast_grid.join(
        actuals, [*RETAILER_SKU_KEY, "week_start_date"], "left"
    ).selectExpr(
        *RETAILER_SKU_KEY,
        "week_start_date",
        "level * index AS forecast_units",
        "naive_units",
        "pos_units AS actual_units"
    )


def pos_demand_forecast(
    spark: SparkSession, location: str, cutoff: date = date(2025, 11, 3)
) -> DataFrame:
    """Forecast four weeks of POS sales starting at `cutoff`, a Monday; see `forecast_demand`."""
    return forecast_demand(
        Models(spark, location).upto("stg_retail_pos", "pos_units"), cutoff
    )
