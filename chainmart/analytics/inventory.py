"""Inventory reports: weeks of supply, stockouts, replenishment, backlog, promise dates and stock reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from chainmart.functions.measures import (
    zero_if_null,
    reported,
    total,
    sum_columns,
    weeks_of_supply,
)
from chainmart.functions.text import folded
from chainmart.models.catalog import Models
from chainmart.models.facts import DEMAND_WINDOW_DAYS
from chainmart.models.mart import get_latest_inventory
from chainmart.operators.lookup import lookup_join
from chainmart.operators.ranking import with_preceding_sum
from chainmart.operators.stacking import union_by_name
from chainmart.settings import Settings

STOCK_KEY = ["warehouse_id", "product_sku"]

# Statuses of order lines that may still have unshipped units.
OPEN_STATUSES = ("OPEN", "PART SHIPPED")


def compute_rolling_supply(snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each snapshot with its SKU's sales over the `DEMAND_WINDOW_DAYS` ending that day and its weeks of supply.

    Sales and snapshots are pre-aggregated to one row per SKU and day, so each window partition is bounded by the
    number of days, even for high-volume SKUs.
    """
    join_keys = ["product_sku", "snapshot_date"]
    daily_sales = (
        union_by_name(
            [
                sales.selectExpr(
                    "product_sku", "transaction_date AS snapshot_date", "units"
                ),
                snapshots.selectExpr(*join_keys, "true AS counted"),
            ]
        )
        .groupBy(*join_keys)
        .agg(*sum_columns("units"), bool_or("counted").alias("counted"))
    )
    # Subtract two running totals: each costs one addition per day, whereas a sliding frame re-sums every window.
    sku_window = Window.partitionBy("product_sku").orderBy("day_number")
    cumulative_units = F.sum("units").over(
        sku_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    units_before_window = F.sum("units").over(
        sku_window.rangeBetween(Window.unboundedPreceding, -DEMAND_WINDOW_DAYS)
    )
    demand = (
        daily_sales.dropna(subset=join_keys)
        .withColumn("day_number", unix_date("snapshot_date"))
        .withColumn(
            "units_30_days", cumulative_units - zero_if_null(units_before_window)
        )
        .filter("counted")
        .select(*join_keys, "units_30_days")
    )
    return (
        lookup_join(snapshots, demand, join_keys)
        .select("snapshot_date", *STOCK_KEY, "available_qty", reported("units_30_days"))
        .withColumn("avg_daily_sales", col("units_30_days") / DEMAND_WINDOW_DAYS)
        .withColumn(
            "weeks_of_supply", weeks_of_supply("available_qty", "avg_daily_sales")
        )
    )


def inventory_rolling_supply(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Report weeks of supply as of each snapshot date; see `compute_rolling_supply`."""
    models = Models(spark, location, settings)
    snapshots = models.upto("stg_inventory_snapshots", "available_qty")
    return compute_rolling_supply(
        snapshots, models.upto("fact_commercial_sales", "units")
    )


def find_stockouts(snapshots: DataFrame) -> DataFrame:
    """Find each run of consecutive out-of-stock snapshots per warehouse and SKU, along with its restock date.

    If a day has multiple snapshots, the highest quantity is used.
    """
    daily_status = (
        snapshots.dropna(subset=[*STOCK_KEY, "snapshot_date"])
        .groupBy(*STOCK_KEY, "snapshot_date")
        .agg((F.max("available_qty") > 0).alias("in_stock"))
    )
    # Gaps and islands: the running count of in-stock days is constant during a stockout, so it serves as a group ID.
    stock_window = Window.partitionBy(*STOCK_KEY).orderBy("snapshot_date")
    runs = daily_status.withColumns(
        {
            "spell": count_if("in_stock").over(stock_window),
            "next_date": lead("snapshot_date").over(stock_window),
        }
    )
    return (
        runs.filter("NOT in_stock")
        .groupBy(*STOCK_KEY, "spell")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            count("*").alias("snapshots"),
            max_by("next_date", "snapshot_date").alias("restocked_date"),
        )
        .withColumn("days_out", datediff("restocked_date", "first_date"))
        .drop("spell")
    )


def stockout_spells(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """When and for how long warehouses ran out; see `find_stockouts`."""
    return find_stockouts(
        Models(spark, location, settings).upto(
            "stg_inventory_snapshots", "available_qty"
        )
    )


def _filter_open_purchase_orders(purchase_orders: DataFrame) -> DataFrame:
    return purchase_orders.filter(folded("po_status") == "open")


def find_stock_shortfalls(
    snapshots: DataFrame, purchase_orders: DataFrame
) -> DataFrame:
    """Find inventory whose latest snapshot is below safety stock, with the shortfall net of open purchase orders."""
    low_stock = get_latest_inventory(snapshots, "safety_stock_qty").filter(
        "available_qty < safety_stock_qty"
    )
    on_order = (
        _filter_open_purchase_orders(purchase_orders)
        .groupBy(*STOCK_KEY)
        .agg(
            total("ordered_qty").alias("open_qty"),
            F.min("requested_delivery_date").alias("next_due_date"),
        )
    )
    net_shortfall = (
        col("safety_stock_qty") - col("available_qty") - zero_if_null("open_qty")
    )
    return low_stock.join(on_order, STOCK_KEY, "left").withColumns(
        {
            "open_qty": reported("open_qty"),
            "shortfall": greatest(net_shortfall, lit(0)).cast("double"),
        }
    )


def replenishment_shortfall(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Report the reorder quantities needed to restore safety stock; see `find_stock_shortfalls`."""
    models = Models(spark, location, settings)
    snapshots = models.upto("stg_inventory_snapshots", "safety_stock_qty")
    return find_stock_shortfalls(
        snapshots, models.upto("stg_purchase_orders", "ordered_qty")
    )


def open_lines(orders: DataFrame, as_of: date) -> DataFrame:
    """Return order lines placed by `as_of` and still open that day, with the unshipped quantity as ``open_units``.

    For lines in `OPEN_STATUSES`, this is ordered units minus shipped units. Lines that shipped after `as_of` count as
    fully open unless they were cancelled.
    """
    shipped_later = (col("ship_date") > as_of) & ~col("order_status").eqNullSafe(
        "CANCELLED"
    )
    remaining_units = col("ordered_units") - zero_if_null("shipped_units")
    open_units = when(shipped_later, col("ordered_units")).when(
        col("order_status").isin(*OPEN_STATUSES), remaining_units
    )
    return (
        orders.filter(col("order_date") <= as_of)
        .withColumn("open_units", open_units)
        .filter("open_units > 0")
    )


def current_available(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Sum each warehouse's latest quantity up to `as_of` into ``current_available`` per SKU, including negatives."""
    latest_inventory = get_latest_inventory(
        snapshots.filter(col("snapshot_date") <= as_of)
    )
    return latest_inventory.groupBy("product_sku").agg(
        F.sum("available_qty").alias("current_available")
    )


def compute_order_backlog(
    orders: DataFrame, snapshots: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate `open_lines` per SKU, including units past their requested ship date and units not covered by stock."""
    backlog = (
        open_lines(orders.dropna(subset="product_sku"), as_of)
        .groupBy("product_sku")
        .agg(
            count("*").alias("open_lines"),
            *sum_columns("open_units"),
            total(when(col("requested_ship_date") < as_of, col("open_units"))).alias(
                "overdue_units"
            ),
            F.min("order_date").alias("oldest_order_date"),
        )
    )
    measures = ("open_units", "overdue_units", "current_available", "uncovered_units")
    return (
        backlog.join(current_available(snapshots, as_of), "product_sku", "left")
        .withColumn(
            "uncovered_units",
            expr("greatest(open_units - greatest(current_available, 0), 0)"),
        )
        .withColumns({column: reported(column) for column in measures})
    )


def open_order_backlog(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Report the open order backlog and its stock coverage per SKU; see `compute_order_backlog`."""
    models = Models(spark, location, settings)
    orders = models.upto("stg_sales_orders", "shipped_units")
    return compute_order_backlog(
        orders,
        models.upto("stg_inventory_snapshots", "available_qty"),
        models.settings.as_of,
    )


def compute_promise_dates(
    orders: DataFrame, snapshots: DataFrame, purchase_orders: DataFrame, as_of: date
) -> DataFrame:
    """Allocate stock and open purchase orders to `open_lines` and compute each line's promise date.

    Within a SKU, lines are prioritized by requested ship date, then by ID. Each is allocated the earliest remaining
    supply: stock first, available on `as_of`, then purchase orders, available on the later of their requested delivery
    date and `as_of`. The promise date is null if the line cannot be completely filled.
    """
    stock = current_available(snapshots, as_of).select(
        "product_sku",
        lit(as_of).alias("ready"),
        col("current_available").alias("units"),
        "current_available",
    )
    inbound = (
        _filter_open_purchase_orders(purchase_orders)
        .dropna(subset="requested_delivery_date")
        .select(
            "product_sku",
            greatest("requested_delivery_date", lit(as_of)).alias("ready"),
            col("ordered_qty").alias("units"),
        )
    )
    # Aggregate by day first so each SKU's collected array is bounded by the number of days.
    supply = (
        union_by_name([stock, inbound])
        .filter("units > 0")
        .groupBy("product_sku", "ready")
        .agg(*sum_columns("units", "current_available"))
        .withColumn(
            "reached",
            F.sum("units").over(Window.partitionBy("product_sku").orderBy("ready")),
        )
        .groupBy("product_sku")
        .agg(
            *sum_columns("units", "current_available"),
            collect_list(struct("reached", "ready")).alias("steps"),
        )
    )

    sort_order = [
        asc_nulls_last(column)
        for column in ("requested_ship_date", "order_id", "order_line_id")
    ]
    line_columns = (
        "order_id",
        "order_line_id",
        "customer_id",
        "product_sku",
        "requested_ship_date",
        "open_units",
    )
    demand = with_preceding_sum(
        open_lines(orders, as_of).select(*line_columns),
        "product_sku",
        sort_order,
        "open_units",
        "ahead",
    )
    from_stock, filled_units = (
        expr(f"least(open_units, greatest({supply_column} - ahead, 0))")
        for supply_column in ("current_available", "units")
    )
    unfilled_units = col("open_units") - filled_units
    allocations = {
        "from_stock": from_stock,
        "from_inbound": filled_units - from_stock,
        "unfilled_units": unfilled_units,
    }
    promise_date = expr(
        "array_min(filter(steps, step -> step.reached >= ahead + open_units).ready)"
    )
    return (
        lookup_join(demand, supply, ["product_sku"])
        .withColumns(
            {
                name: units.cast(demand.schema["open_units"].dataType)
                for name, units in allocations.items()
            }
        )
        .withColumn("promise_date", promise_date)
        .withColumn("days_late", datediff("promise_date", "requested_ship_date"))
        .selectExpr(
            *line_columns,
            *allocations,
            "promise_date",
            "if(days_late < 0, 0, days_late) AS days_late",
        )
    )


def order_promise_dates(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Report the date on which each open order line can be filled; see `compute_promise_dates`."""
    models = Models(spark, location, settings)
    return compute_promise_dates(
        models.upto("stg_sales_orders", "shipped_units"),
        models.upto("stg_inventory_snapshots", "available_qty"),
        models.upto("stg_purchase_orders", "ordered_qty"),
        models.settings.as_of,
    )


def reconcile_stock_movements(
    snapshots: DataFrame, purchase_orders: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Compute receipts, shipments and unexplained variance between consecutive snapshots of each warehouse and SKU.

    A movement is assigned to the first snapshot on or after its date. If a day has multiple snapshots, the highest
    quantity is used. Customer pickup orders have no warehouse, so they remain unexplained. Snapshots and movements are
    pre-aggregated to one row per day, so a movement never matches more than one snapshot.
    """
    movement_columns = ("received_qty", "shipped_units")
    daily_stock = (
        union_by_name(
            [
                snapshots.selectExpr(
                    *STOCK_KEY, "snapshot_date AS to_date", "on_hand_qty"
                ),
                purchase_orders.selectExpr(
                    *STOCK_KEY, "received_date AS to_date", "received_qty"
                ),
                shipments.selectExpr(
                    *STOCK_KEY, "ship_date AS to_date", "shipped_units"
                ),
            ]
        )
        .dropna(subset=[*STOCK_KEY, "to_date"])
        .groupBy(*STOCK_KEY, "to_date")
        .agg(F.max("on_hand_qty").alias("closing_qty"), *sum_columns(*movement_columns))
    )
    stock_window = Window.partitionBy(*STOCK_KEY).orderBy("to_date")
    balances = daily_stock.withColumns(
        {column: F.sum(column).over(stock_window) for column in movement_columns}
    ).dropna(subset="closing_qty")
    periods = balances.withColumns(
        {
            "from_date": lag("to_date").over(stock_window),
            "opening_qty": lag("closing_qty").over(stock_window),
            **{
                column: col(column) - lag(column).over(stock_window)
                for column in movement_columns
            },
        }
    )
    unexplained_qty = expr(
        "double(closing_qty - opening_qty - received_qty + shipped_units) AS unexplained_qty"
    )
    return periods.dropna(subset="from_date").select(
        *STOCK_KEY,
        "from_date",
        "to_date",
        "opening_qty",
        "closing_qty",
        *map(reported, movement_columns),
        unexplained_qty,
    )


def inventory_flow_reconciliation(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Report stock changes reconciled against recorded receipts and shipments; see `reconcile_stock_movements`."""
    models = Models(spark, location, settings)
    return reconcile_stock_movements(
        models.upto("stg_inventory_snapshots", "on_hand_qty"),
        models.upto("stg_purchase_orders", "received_qty"),
        models.upto("stg_shipments", "shipped_units"),
    )
