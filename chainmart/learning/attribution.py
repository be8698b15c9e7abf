"""Estimate how much of each brand's point-of-sale (POS) sales each advertising platform caused.

Campaigns promote single SKUs, so in any week most SKUs are not advertised. Those unadvertised weeks give a base level
per retailer and SKU and a seasonal index per calendar week, which form the counterfactual baseline for advertised
weeks. The lift over that baseline is then modelled per brand as::

    units / baseline - 1 = sum over platforms of max_lift * pressure / (pressure + half_saturation)

``pressure`` is adstock: the week's spend plus earlier spend, decayed by a factor of ``carry_over`` per week. The
estimate is causal only to the extent that campaign timing isn't confounded with other drivers of the same SKU's sales.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from chainmart.analytics.marketing import with_campaign_columns
from chainmart.functions.calendar import week_start
from chainmart.functions.measures import (
    DAYS_PER_WEEK,
    zero_if_null,
    safe_divide,
    sum_columns,
)
from chainmart.functions.text import folded, is_non_empty
from chainmart.learning import response_fit
from chainmart.learning.seasonality import (
    RETAILER_SKU_KEY,
    estimate_base_levels,
    estimate_seasonal_index,
    with_seasonal_index,
)
from chainmart.models.catalog import Models
from chainmart.operators.lookup import lookup_join
from chainmart.operators.stacking import union_by_name
from chainmart.session import materialize
from chainmart.settings import Settings

# Pickle the solver by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(response_fit)

# Search grid for the response curve. A half-saturation of 1 is a platform's average weekly spend on one SKU.
ADSTOCK_DECAY_RATES = (0.0, 0.3, 0.6)
HALF_SATURATIONS = (0.0625, 0.25, 1.0, 4.0)

# After this many weeks even the slowest-decaying adstock is under 5%, and a SKU counts as unadvertised again.
ADSTOCK_WINDOW_WEEKS = 6

# Weekly baseline at which a SKU gets half the maximum regression weight, since small counts are mostly noise.
HALF_WEIGHT_UNITS = 25

_SKU_WEEK_KEY = ["product_sku", "week"]
_CURVE_PARAM_COLUMNS = ["carry_over", "half_saturation"]


def aggregate_weekly_spend(performance: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Sum spend per SKU, week, platform and currency. ``effort`` is spend divided by its platform-currency mean."""
    valid_performance = performance.where(
        is_non_empty("platform")
        & col("performance_date").isNotNull()
        & (col("spend") > 0)
    )
    weekly_spend = (
        with_campaign_columns(valid_performance, campaigns, "product_sku", how="inner")
        .withColumns(
            {"week": week_start("performance_date"), "platform": folded("platform")}
        )
        .groupBy(*_SKU_WEEK_KEY, "platform", "currency")
        .agg(F.sum("spend").alias("spend"))
    )
    avg_spend = weekly_spend.groupBy("platform", "currency").agg(
        avg("spend").alias("usual")
    )
    spend_with_avg = lookup_join(
        weekly_spend, avg_spend, ["platform", "currency"], match_nulls=True
    )
    return spend_with_avg.selectExpr(
        *_SKU_WEEK_KEY, "platform", "spend", "double(spend) / usual AS effort"
    )


def compute_adstock(spend: DataFrame) -> DataFrame:
    """Compute adstock (``pressure``) per SKU, week and platform for each of the `ADSTOCK_DECAY_RATES`."""
    return (
        spend.withColumn("age", explode(sequence(lit(0), lit(ADSTOCK_WINDOW_WEEKS))))
        .withColumn("carry_over", explode(lit(list(ADSTOCK_DECAY_RATES))))
        .withColumn("week", date_add("week", col("age") * DAYS_PER_WEEK))
        .groupBy(*_SKU_WEEK_KEY, "platform", "carry_over")
        .agg(F.sum(col("effort") * F.pow("carry_over", "age")).alias("pressure"))
    )


def compute_baselines(sales: DataFrame) -> DataFrame:
    """Compute ``advertised_units`` and baseline sales for each advertised SKU and week.

    ``fitted_units`` and ``baseline`` cover only retailers with a positive base level in their unadvertised weeks.
    """
    unadvertised_sales = sales.where("NOT advertised")
    seasonal_index = materialize(estimate_seasonal_index(unadvertised_sales, "week"))
    base_levels = estimate_base_levels(
        with_seasonal_index(unadvertised_sales, seasonal_index, "week")
    )
    advertised_sales = lookup_join(
        with_seasonal_index(sales.where("advertised"), seasonal_index, "week"),
        base_levels,
        RETAILER_SKU_KEY,
    ).withColumns(
        {
            "advertised_units": col("units"),
            "fitted_units": when(col("level") > 0, col("units")),
            "baseline": col("level") * col("index"),
        }
    )
    return advertised_sales.groupBy("brand_family", *_SKU_WEEK_KEY).agg(
        *sum_columns("advertised_units", "fitted_units", "baseline")
    )


def fit_response_curves(advertised_sales: DataFrame, adstock: DataFrame) -> DataFrame:
    """Fit each brand's response curve and per-platform ``max_lift``. A null brand marks the pooled fit of all brands.

    Spark aggregates the weekly rows into the sufficient statistics of a weighted regression, so the size of a brand's
    solver input depends on its number of platforms, not on its sales volume.
    """
    media_mix = adstock.groupBy(*_SKU_WEEK_KEY, "carry_over").agg(
        expr("collect_list(struct(platform, pressure)) AS mix")
    )
    platform_pairs = (
        advertised_sales.where("baseline > 0")
        .join(media_mix, _SKU_WEEK_KEY)
        .withColumn("half_saturation", explode(lit(list(HALF_SATURATIONS))))
        .withColumn("own", explode("mix"))
        .withColumn("rival", explode("mix"))
    )
    saturation, other_saturation = (
        expr(f"{side}.pressure / ({side}.pressure + half_saturation)")
        for side in ("own", "rival")
    )
    baseline = col("baseline")
    weight = baseline / (baseline + HALF_WEIGHT_UNITS)
    brand_stats = materialize(
        platform_pairs.groupBy(
            "brand_family",
            *_CURVE_PARAM_COLUMNS,
            "own.platform",
            col("rival.platform").alias("other"),
        ).agg(
            F.sum(weight * saturation * other_saturation).alias("overlap"),
            F.sum(weight * saturation * (col("fitted_units") / baseline - 1)).alias(
                "moment"
            ),
        )
    )
    pooled_stats = brand_stats.groupBy(*_CURVE_PARAM_COLUMNS, "platform", "other").agg(
        *sum_columns("overlap", "moment")
    )
    return (
        union_by_name([brand_stats, pooled_stats])
        .groupBy("brand_family")
        .applyInPandas(response_fit.fit_brand, response_fit.FIT_SCHEMA)
    )


def assign_response_curves(brand_spend: DataFrame, fits: DataFrame) -> DataFrame:
    """Join each brand and platform to its fit, falling back to the pooled fit. ``fitted_on`` records which was used."""
    curve = struct(
        *_CURVE_PARAM_COLUMNS,
        "max_lift",
        expr("if(brand_family IS NULL, 'all brands', 'brand') AS fitted_on"),
    )
    brand_fits = fits.select("brand_family", "platform", curve.alias("own"))
    pooled_fits = fits.where("brand_family IS NULL").select(
        "platform", curve.alias("pooled")
    )
    spend_with_fits = lookup_join(
        lookup_join(brand_spend, brand_fits, ["brand_family", "platform"]),
        pooled_fits,
        ["platform"],
    )
    return spend_with_fits.withColumn("own", coalesce("own", "pooled")).select(
        *brand_spend.columns, "own.*"
    )


def attribute_units_to_platforms(
    advertised_sales: DataFrame, adstock: DataFrame, response_curves: DataFrame
) -> DataFrame:
    """Sum the units sold in advertised weeks, and the ``attributed_units`` among them, per brand and platform.

    A retailer with no unadvertised week has no base level. Its baseline is inferred by dividing the fitted lifts out
    of its sales, so a product that is always advertised still gets attribution.
    """
    sales_with_adstock = adstock.withColumnRenamed("carry_over", "fading").join(
        advertised_sales, _SKU_WEEK_KEY
    )
    curve_params = response_curves.select(
        "brand_family", "platform", *_CURVE_PARAM_COLUMNS, "max_lift"
    )
    sales_with_curves = lookup_join(
        sales_with_adstock, curve_params, ["brand_family", "platform"]
    ).where("fading = coalesce(carry_over, 0)")
    lift = expr("max_lift * pressure / (pressure + half_saturation)")
    implied_baseline = expr("advertised_units - fitted_units") / (
        1 + F.sum(lift).over(Window.partitionBy(*_SKU_WEEK_KEY))
    )
    grouped_attribution = sales_with_curves.withColumn(
        "credit", lift * (col("baseline") + implied_baseline)
    ).groupBy("brand_family", "platform")
    return grouped_attribution.agg(
        F.sum("credit").alias("attributed_units"),
        *sum_columns("advertised_units", "fitted_units"),
    )


def attribute_sales(
    pos: DataFrame, products: DataFrame, performance: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Attribute POS units to advertising platforms, returning one row per brand and platform with spend.

    Platform names are lowercased to merge spelling variants. ``spend`` is summed without currency conversion.
    Attribution covers all ``advertised_units``; ``fitted_units`` is the subset used to fit the curve. Attribution is
    null where it can't be estimated: no advertised SKU had POS sales, or no brand has a fit for the platform.
    """
    brands = materialize(
        products.where(is_non_empty("brand_family")).select(
            "product_sku", "brand_family"
        )
    )
    spend = materialize(aggregate_weekly_spend(performance, campaigns))
    adstock = compute_adstock(spend)

    weekly_sales = pos.dropna(
        subset=[*RETAILER_SKU_KEY, "week_start_date", "pos_units"]
    ).select(
        *RETAILER_SKU_KEY,
        week_start("week_start_date").alias("week"),
        expr("double(greatest(pos_units, 0)) AS units"),
    )
    advertised_weeks = (
        adstock.select(*_SKU_WEEK_KEY).distinct().withColumn("advertised", lit(True))
    )
    sales_with_brand = lookup_join(weekly_sales, brands, ["product_sku"], "inner")
    sales = materialize(
        lookup_join(sales_with_brand, advertised_weeks, _SKU_WEEK_KEY).fillna(
            False, "advertised"
        )
    )

    grouped_spend = lookup_join(spend, brands, ["product_sku"], "inner").groupBy(
        "brand_family", "platform"
    )
    brand_units = sales.groupBy("brand_family").agg(F.sum("units").alias("brand_units"))
    advertised_sales = materialize(compute_baselines(sales))
    fits = materialize(fit_response_curves(advertised_sales, adstock))
    response_curves = assign_response_curves(
        grouped_spend.agg(F.sum("spend").cast("double").alias("spend")), fits
    )
    return (
        response_curves.join(
            attribute_units_to_platforms(advertised_sales, adstock, response_curves),
            ["brand_family", "platform"],
            "left",
        )
        .join(brand_units, "brand_family", "left")
        .withColumns(
            {
                column: zero_if_null(column)
                for column in ("advertised_units", "fitted_units", "brand_units")
            }
        )
        .withColumn("attributed_share", safe_divide("attributed_units", "brand_units"))
    )


def marketing_sales_attribution(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return the POS sales attributed to each advertising platform, per brand; see `attribute_sales`."""
    models = Models(spark, location, settings)
    return attribute_sales(
        models.upto("stg_retail_pos", "pos_units"),
        models.upto("stg_products", "brand_family"),
        models["stg_marketing_performance"],
        models["stg_marketing_campaigns"],
    )
