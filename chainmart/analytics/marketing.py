"""Marketing spend and performance reports. Each staged performance row is counted once, with no currency conversion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    greatest,
    grouping_id,
    least,
    lit,
    ln,
    regr_intercept,
    regr_slope,
)

from chainmart.functions.measures import safe_divide, reported, total, sum_columns
from chainmart.models.catalog import Models
from chainmart.models.staging_commercial import deduplicate_campaigns
from chainmart.operators.lookup import lookup_join
from chainmart.operators.ranking import with_ranks
from chainmart.operators.timeline import as_of_join
from chainmart.settings import Settings

# Length of the pre-campaign baseline period used to measure sales lift.
BASELINE_DAYS = 56

# Minimum number of daily observations needed for a meaningful estimate of spend elasticity.
MIN_DAYS_FOR_ELASTICITY = 10


def with_campaign_columns(
    df: DataFrame, campaigns: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Add `columns` from the deduplicated campaign records, joining on ``campaign_id``."""
    return lookup_join(
        df,
        deduplicate_campaigns(campaigns).select("campaign_id", *columns),
        ["campaign_id"],
        how,
    )


def rank_campaigns(performance: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Rank campaigns that have performance data by conversions, and include their spend and ROI."""
    per_campaign = performance.dropna(subset="campaign_id").groupBy("campaign_id")
    totals = per_campaign.agg(*sum_columns("conversions", "spend", "revenue"))
    return with_campaign_columns(
        with_ranks(totals, {"conversions_rank": "conversions"}),
        campaigns,
        "campaign_name",
    ).select(
        "campaign_id",
        "campaign_name",
        *map(reported, ("conversions", "spend", "revenue")),
        safe_divide("spend", "conversions").alias("cost_per_conversion"),
        safe_divide("revenue", "spend").alias("roi"),
        "conversions_rank",
    )


def campaign_ranking(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Report campaigns ranked by conversions; see `rank_campaigns`."""
    models = Models(spark, location, settings)
    return rank_campaigns(
        models["stg_marketing_performance"], models["stg_marketing_campaigns"]
    )


def compute_roi_by_platform_and_region(
    performance: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute ROI per currency by platform and region, with subtotals. ``level`` disambiguates subtotal nulls."""
    measures = ("clicks", "conversions", "spend", "revenue")
    per_campaign = performance.groupBy("campaign_id", "currency", "platform").agg(
        *sum_columns(*measures)
    )
    grouping_sets = [
        ["currency", "platform", "region"],
        ["currency", "platform"],
        ["currency", "region"],
        ["currency"],
    ]
    level_names = array(*map(lit, ("platform_region", "platform", "region", "total")))
    return (
        with_campaign_columns(per_campaign, campaigns, "region")
        .groupingSets(grouping_sets, "currency", "platform", "region")
        .agg(level_names[grouping_id()].alias("level"), *sum_columns(*measures))
        .select(
            "currency",
            "level",
            "platform",
            "region",
            *map(reported, measures),
            safe_divide("revenue", "spend").alias("roi"),
            safe_divide("spend", "clicks").alias("cost_per_click"),
        )
    )


def marketing_roi_by_platform_region(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Report marketing ROI by platform and region; see `compute_roi_by_platform_and_region`."""
    models = Models(spark, location, settings)
    return compute_roi_by_platform_and_region(
        models["stg_marketing_performance"], models["stg_marketing_campaigns"]
    )


def compute_budget_pacing(performance: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compare each known campaign's daily and cumulative spend with its budget prorated evenly over its schedule."""
    dated_performance = performance.dropna(subset="performance_date")
    daily_spend = dated_performance.groupBy("campaign_id", "performance_date").agg(
        total("spend").alias("daily_spend")
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy("performance_date")
    running_spend = daily_spend.withColumn(
        "running_spend", F.sum("daily_spend").over(campaign_window)
    )

    scheduled_days = datediff("campaign_end_date", "campaign_start_date") + 1
    days_since_start = datediff("performance_date", "campaign_start_date") + 1
    elapsed_days = least(greatest(days_since_start, lit(0)), scheduled_days)
    budget = col("budget")
    return with_campaign_columns(
        running_spend,
        campaigns,
        "budget",
        "campaign_start_date",
        "campaign_end_date",
        how="inner",
    ).select(
        "campaign_id",
        "performance_date",
        reported("daily_spend"),
        reported("running_spend"),
        "budget",
        safe_divide(budget * elapsed_days, scheduled_days).alias("planned_spend"),
        ((budget > 0) & (col("running_spend") > budget)).alias("over_budget"),
    )


def campaign_budget_pacing(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Report actual versus planned campaign spend; see `compute_budget_pacing`."""
    models = Models(spark, location, settings)
    return compute_budget_pacing(
        models["stg_marketing_performance"], models["stg_marketing_campaigns"]
    )


def compute_sales_lift(pos_sales: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute the ratio of a SKU's weekly POS sales during each campaign to the prior `BASELINE_DAYS`; 1 is no change.

    Sales for a period are the difference between two running totals, so each campaign needs only three lookups instead
    of a range join to every week it covers.
    """
    weekly_sales = (
        pos_sales.dropna(subset="week_start_date")
        .groupBy("product_sku", "week_start_date")
        .agg(*sum_columns("pos_units"))
    )
    sku_window = Window.partitionBy("product_sku").orderBy("week_start_date")
    running_totals = weekly_sales.select(
        "product_sku",
        col("week_start_date").alias("day"),
        F.sum("pos_units").over(sku_window).alias("units"),
        count("*").over(sku_window).alias("weeks"),
    )

    # Each boundary date has coefficients (-1, 0 or 1) that apply its running total to the baseline and campaign periods.
    valid_campaigns = (
        deduplicate_campaigns(campaigns)
        .dropna(subset="product_sku")
        .filter("campaign_start_date <= campaign_end_date")
    )
    boundaries = valid_campaigns.selectExpr(
        "campaign_id",
        "product_sku",
        f"""stack(3, date_sub(campaign_start_date, {BASELINE_DAYS + 1}), -1, 0,
                     date_sub(campaign_start_date, 1), 1, -1,
                     campaign_end_date, 0, 1) AS (day, before, during)""",
    )
    boundary_totals = as_of_join(
        boundaries.select("product_sku", "day").distinct(),
        running_totals,
        ["product_sku"],
        "day",
    )
    period_totals = (
        lookup_join(boundaries, boundary_totals, ["product_sku", "day"])
        .groupBy("campaign_id", "product_sku")
        .agg(
            *[
                total(col(period) * col(measure)).alias(f"{period}_{measure}")
                for period in ("during", "before")
                for measure in ("units", "weeks")
            ]
        )
    )
    lift = safe_divide(
        safe_divide("during_units", "during_weeks"),
        safe_divide("before_units", "before_weeks"),
    )
    return period_totals.withColumns(
        {
            "during_units": reported("during_units"),
            "before_units": reported("before_units"),
            "lift": lift,
        }
    )


def campaign_sales_lift(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Report POS sales lift per campaign; see `compute_sales_lift`."""
    models = Models(spark, location, settings)
    return compute_sales_lift(
        models.upto("stg_retail_pos", "pos_units"), models["stg_marketing_campaigns"]
    )


def estimate_spend_elasticity(
    performance: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of log daily conversions on log daily spend for each SKU.

    The slope is the elasticity. A value below 1 indicates diminishing returns on additional spend.
    """
    daily_totals = (
        with_campaign_columns(performance, campaigns, "product_sku", how="inner")
        .dropna(subset=["product_sku", "performance_date"])
        .groupBy("product_sku", "performance_date")
        .agg(*sum_columns("spend", "conversions"))
        .filter("spend > 0 AND conversions > 0")
    )
    regression_inputs = (ln("conversions"), ln("spend"))
    regressions = daily_totals.groupBy("product_sku").agg(
        count("*").alias("days"),
        regr_slope(*regression_inputs).alias("elasticity"),
        regr_intercept(*regression_inputs).alias("intercept"),
        (F.min("spend") < F.max("spend")).alias("spend_varies"),
    )
    return regressions.filter(
        (col("days") >= MIN_DAYS_FOR_ELASTICITY) & col("spend_varies")
    ).drop("spend_varies")


def marketing_diminishing_returns(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Report spend elasticity per SKU to identify diminishing returns; see `estimate_spend_elasticity`."""
    models = Models(spark, location, settings)
    return estimate_spend_elasticity(
        models["stg_marketing_performance"], models["stg_marketing_campaigns"]
    )
