"""Example-based tests for the staging rules and their options. All test data is synthetic."""

from datetime import date, timedelta

import pytest

from chainmart.models import views
from chainmart.models.catalog import MODELS, Models
from chainmart.models.pruning import (
    ALWAYS_READ_COLUMNS,
    COLUMN_PREFIX_SOURCES,
    REQUIRED_INPUT_COLUMNS,
)
from chainmart.models.taxonomy import SKU, apply_taxonomy, stage_taxonomy
from chainmart.plain_sql import expand_query
from chainmart.settings import TODAY_ENV_VAR, Settings, utc_today
from chainmart.sources.schemas import SOURCES
from tests.comparing import assert_matches_sql, assert_same_rows, create_raw_df
from tests.hostile import write_extracts


def make_sku_rule(
    raw_value: str, standard_value: str | None, active: str = "Y"
) -> dict:
    return {
        "mapping_type": SKU,
        "raw_value": raw_value,
        "standard_value": standard_value,
        "active_flag": active,
    }


def collect_model_column(
    spark, source_dir: str, model: str, column: str, **options
) -> list:
    rows = (
        Models(spark, source_dir, Settings(**options))[model].select(column).collect()
    )
    return [value for (value,) in rows]


def test_catalog_is_topologically_sorted():
    names = list(MODELS)
    assert len(names) == 27
    assert all(
        names.index(parent) < names.index(name)
        for name in names
        for parent in MODELS[name].parents
    )
    assert {source for model in MODELS.values() for source in model.sources} == set(
        SOURCES
    )


@pytest.mark.parametrize(
    ("several_rules", "copies"),
    [("greatest", ["C"]), ("distinct", ["B", "C"]), ("all", ["B", "B", "C"])],
)
def test_taxonomy_mapping_is_exact_and_not_transitive(spark, several_rules, copies):
    rules = [
        make_sku_rule(" a ", "B"),
        make_sku_rule("a", " B"),
        make_sku_rule("a", "C"),
        make_sku_rule("a", "Z", active="y"),
        make_sku_rule("C", "D"),
        make_sku_rule("kept", None),
    ]
    taxonomy_df = stage_taxonomy(create_raw_df(spark, "taxonomy_lookup_raw", *rules))
    unmapped_skus = ["A", " a", "kept", None]
    orders_df = create_raw_df(
        spark,
        "sales_orders_raw",
        *[{"product_sku": sku} for sku in ["a", *unmapped_skus]],
    )
    mapped_df = apply_taxonomy(orders_df, taxonomy_df, several_rules, product_sku=SKU)
    assert mapped_df.columns == orders_df.columns
    assert_same_rows(
        mapped_df.select("product_sku").collect(),
        [[sku] for sku in copies + unmapped_skus],
    )


def test_versions_can_be_compared_as_dates(spark, tmp_path):
    versions = [
        {"order_id": "1", "order_date": "2024-12-31", "order_status": "open"},
        {"order_id": "1", "order_date": "01/15/2025", "order_status": "shipped"},
    ]
    source_dir = write_extracts(tmp_path, {"sales_orders_raw": versions})
    assert collect_model_column(
        spark, source_dir, "stg_sales_orders", "order_status"
    ) == ["OPEN"]
    assert collect_model_column(
        spark,
        source_dir,
        "stg_sales_orders",
        "order_status",
        compare_versions_as_dates=True,
    ) == ["SHIPPED"]


def test_excluded_name_drops_customer_unless_fallback_is_enabled(spark, tmp_path):
    names = ["Toy Barn", "Toybarn"]
    partners = [
        {"partner_type": "customer", "partner_id": "CUST-1", "partner_name": name}
        for name in names
    ]
    args = (
        spark,
        write_extracts(tmp_path, {"partners_raw": partners}),
        "dim_customers",
        "customer_name",
    )
    assert collect_model_column(*args) == ["Toy Barn"]
    assert collect_model_column(*args, excluded_customer_name="Toy Barn") == []
    assert collect_model_column(
        *args, excluded_customer_name="Toy Barn", rescue_excluded_customers=True
    ) == ["Toybarn"]


def test_mart_options_prevent_double_counting(spark, tmp_path):
    campaign = {
        "campaign_id": "CMP-1",
        "campaign_start_date": "2025-01-01",
        "product_sku": "SKU-1",
    }
    snapshot = {"warehouse_id": "WH-1", "product_sku": "SKU-1"}
    source_dir = write_extracts(
        tmp_path,
        {
            "products_raw": [{"product_sku": "SKU-1"}],
            "marketing_campaigns_raw": [
                campaign | {"platform": "one"},
                campaign | {"platform": "two"},
            ],
            "marketing_performance_raw": [
                {
                    "campaign_id": "CMP-1",
                    "performance_date": "2025-01-02",
                    "spend": "10",
                }
            ],
            "inventory_snapshots_raw": [
                snapshot | {"snapshot_date": "2025-01-01", "available_qty": "70"},
                snapshot | {"snapshot_date": "01/08/2025", "available_qty": "5"},
            ],
        },
    )
    total_columns = ("total_marketing_spend", "total_inventory_available")
    assert views.mart_product_performance(spark, source_dir).select(
        *total_columns
    ).collect() == [(40, 75)]
    settings = Settings(one_row_per_campaign=True, latest_stock_only=True)
    assert views.mart_product_performance(spark, source_dir, settings).select(
        *total_columns
    ).collect() == [(10, 5)]


def test_weeks_of_supply_lookback_is_relative_to_today_by_default(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delenv(TODAY_ENV_VAR)
    assert abs(utc_today() - date.today()).days <= 1
    orders = [
        {
            "order_id": str(days_ago),
            "product_sku": "SKU-1",
            "order_date": str(utc_today() - timedelta(days=days_ago)),
            "ordered_units": units,
        }
        for days_ago, units in [(-3, "10"), (25, "20"), (35, "999")]
    ]
    snapshots = [{"product_sku": "SKU-1", "available_qty": "70"}]
    source_dir = write_extracts(
        tmp_path, {"sales_orders_raw": orders, "inventory_snapshots_raw": snapshots}
    )
    inventory_df = views.fact_inventory_position(spark, source_dir)
    assert inventory_df.select("avg_daily_sales", "weeks_of_supply").collect() == [
        (1, 10)
    ]


def test_dim_dates_returns_one_null_row_for_empty_input(spark, empty_dir):
    assert views.dim_dates(spark, empty_dir).collect() == [(None,) * 6]


def test_dim_dates_zero_pads_years_to_four_digits(spark, tmp_path):
    source_dir = write_extracts(
        tmp_path, {"retail_pos_raw": [{"week_start_date": "0025-01-05"}]}
    )
    assert views.dim_dates(spark, source_dir).collect() == [
        (date(25, 1, 5), "0025-01-05", "0025", "01", "00", "0")
    ]


def test_models_are_registered_as_views(spark, tiny_dir):
    carriers_df = views.dim_carriers(spark, tiny_dir)
    assert_same_rows(spark.table("dim_carriers").collect(), carriers_df.collect())
    assert spark.table("stg_carrier_performance").count() > carriers_df.count()


@pytest.mark.parametrize(
    ("model", "last_column"),
    [
        *[
            (model, SOURCES[source][index])
            for model, source in COLUMN_PREFIX_SOURCES.items()
            for index in (0, 8)
        ],
        *REQUIRED_INPUT_COLUMNS,
    ],
)
def test_column_pruning_preserves_leading_columns(
    spark, hostile_dir, model, last_column
):
    pruned_df = Models(spark, hostile_dir).upto(model, last_column)
    assert pruned_df.columns[-1] == last_column
    assert_matches_sql(
        pruned_df,
        expand_query(f"SELECT {', '.join(pruned_df.columns)} FROM {model}"),
        hostile_dir,
    )


def test_pruning_metadata_matches_model_schemas(spark, empty_dir):
    models = Models(spark, empty_dir)
    for model, source in COLUMN_PREFIX_SOURCES.items():
        assert tuple(models[model].columns[: len(SOURCES[source])]) == SOURCES[source]
        assert set(ALWAYS_READ_COLUMNS[source]) <= set(SOURCES[source])


def test_settings_serialization_round_trip():
    settings = Settings(excluded_supplier=("SUP-9", "Mill"), latest_stock_only=True)
    assert Settings.from_dict(settings.to_dict()) == settings
