"""Test reports and checks against hand-calculated results. All rows are synthetic; the as-of date is 2025-12-31."""

from datetime import date

import pytest

from chainmart.analytics import inventory, logistics, marketing, products
from chainmart.plans.jobs import run_all_checks
from chainmart.quality import feeds, impact
from tests.comparing import assert_same_rows
from tests.hostile import records, write_extracts


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on extracts given as CSV text and collects the result."""

    def run_query(query, **tables: str):
        return query(
            spark,
            write_extracts(
                tmp_path, {name: records(text) for name, text in tables.items()}
            ),
        ).collect()

    return run_query


ORDERS = """
    order_id, product_sku, order_date, requested_ship_date, ship_date,  order_status, ordered_units, shipped_units
    A,        P,           2025-12-01, 2025-12-20,          2025-12-19, Part Shipped, 100,           40
    B,        P,           2025-12-02, 2025-12-31,          ,           open,         30,
    C,        P,           2025-12-03, ,                    ,           OPEN,         50,            0
    D,        P,           2025-11-01, 2025-11-05,          2025-11-05, Shipped,      100,           90
    E,        P,           2025-11-01, 2025-11-05,          ,           Cancelled,    100,           0
    F,        P,           2026-01-02, 2026-01-05,          ,           Open,         100,           0
    G,        Q,           2025-12-30, 2026-01-09,          2026-01-08, Shipped,      5,             5
    H,        ,            2025-12-30, 2026-01-09,          ,           Open,         1,             0
"""
STOCK = """
    snapshot_date, warehouse_id, product_sku, available_qty
    2025-12-01,    W1,           P,           500
    2025-12-30,    W1,           P,           80
    2026-01-02,    W1,           P,           900
    2025-12-30,    W2,           P,           -10
    2025-12-30,    W1,           Q,           -3
"""


def test_backlog_includes_outstanding_units_of_partially_shipped_lines(report):
    assert_same_rows(
        report(
            inventory.open_order_backlog,
            sales_orders_raw=ORDERS,
            inventory_snapshots_raw=STOCK,
        ),
        [
            ("P", 3, 140.0, 60.0, date(2025, 12, 1), 70.0, 70.0),
            ("Q", 1, 5.0, 0.0, date(2025, 12, 30), -3.0, 5.0),
        ],
    )


def test_promise_dates(report):
    purchase_orders = """
        po_id, product_sku, requested_delivery_date, po_status, ordered_qty
        1,     P,           2025-12-15,              Open,      5
        2,     P,           2026-01-10,              open,      25
        3,     P,           ,                        Open,      1000
        4,     P,           2026-01-05,              Received,  1000
        5,     Q,           2026-01-05,              OPEN,      5
        6,     ,            2026-01-05,              Open,      5
    """
    rows = report(
        inventory.order_promise_dates,
        sales_orders_raw=ORDERS,
        inventory_snapshots_raw=STOCK,
        purchase_orders_raw=purchase_orders,
    )
    assert {row.order_id: row[5:] for row in rows} == {
        "A": (60, 60, 0, 0, date(2025, 12, 31), 11),
        "B": (30, 10, 20, 0, date(2026, 1, 10), 10),
        "C": (50, 0, 10, 40, None, None),
        "G": (5, 0, 5, 0, date(2026, 1, 5), 0),
        "H": (1, 0, 0, 1, None, None),
    }


def test_flow_reconciliation(report):
    rows = report(
        inventory.inventory_flow_reconciliation,
        inventory_snapshots_raw="""
            snapshot_date, warehouse_id, product_sku, on_hand_qty
            2025-01-01,    W,            P,           100
            2025-01-08,    W,            P,           120
            01/08/2025,    W,            P,           130
            2025-03-01,    W,            P,           90
            2025-01-01,    W,            Q,           7
        """,
        purchase_orders_raw="""
            po_id, warehouse_id, product_sku, received_date, received_qty
            1,     W,            P,           2025-01-01,    999
            2,     W,            P,           2025-01-08,    50
            3,     W,            P,           ,              999
        """,
        shipments_raw="""
            shipment_id, warehouse_id, product_sku, ship_date,  shipped_units
            1,           W,            P,           2025-01-02, 20
            2,           W,            P,           2025-01-09, 15
            3,           W,            P,           2025-03-02, 999
        """,
    )
    assert sorted(rows) == [
        ("W", "P", date(2025, 1, 1), date(2025, 1, 8), 100, 130, 50, 20, 0),
        ("W", "P", date(2025, 1, 8), date(2025, 3, 1), 130, 90, 0, 15, -25),
    ]


def test_efficiency_is_rounded_once(report):
    units_and_spend_by_sku = {
        "just below": ("266", "7320.06"),
        "exact": ("36338", "1000000"),
        "half up": ("72677", "2000000"),
        "negative below": ("-266", "7320.06"),
        "negative exact": ("-36338", "1000000"),
        "half down": ("-72677", "2000000"),
        "huge": ("99999999999999", "0.0001"),
        "free": ("5", "0"),
    }

    def build_csv(header: str, row_template: str) -> str:
        return "\n".join(
            [
                header,
                *(
                    row_template.format(sku, *values)
                    for sku, values in units_and_spend_by_sku.items()
                ),
            ]
        )

    rows = report(
        products.product_sales_ranking,
        products_raw=build_csv("product_sku", "{0}"),
        retail_pos_raw=build_csv("product_sku, pos_units", "{0}, {1}"),
        marketing_campaigns_raw=build_csv(
            "campaign_id, product_sku, campaign_start_date", "{0}, {0}, 2025-01-01"
        ),
        marketing_performance_raw=build_csv(
            "campaign_id, spend, performance_date", "{0}, {2}, 2025-01-01"
        ),
    )
    assert {row.product_sku: row.efficiency_rank for row in rows} == {
        "huge": 1,
        "half up": 2,
        "just below": 3,
        "exact": 3,
        "negative below": 5,
        "negative exact": 5,
        "half down": 7,
        "free": None,
    }


def test_budget_pacing(report):
    rows = report(
        marketing.campaign_budget_pacing,
        marketing_campaigns_raw="""
            campaign_id, campaign_start_date, campaign_end_date, budget
            C,           2025-03-01,          2025-03-10,        1000
        """,
        marketing_performance_raw="""
            campaign_id, performance_date, platform, spend
            C,           2025-02-28,       One,      50
            C,           2025-03-04,       One,      600
            C,           2025-03-04,       Two,      350
            C,           2025-03-12,       One,      1
            Unknown,     2025-03-04,       One,      9
        """,
    )
    assert sorted(rows) == [
        ("C", date(2025, 2, 28), 50, 50, 1000, 0, False),
        ("C", date(2025, 3, 4), 950, 1000, 1000, 400, False),
        ("C", date(2025, 3, 12), 1, 1001, 1000, 1000, True),
    ]


def test_sales_lift(report):
    rows = report(
        marketing.campaign_sales_lift,
        marketing_campaigns_raw="""
            campaign_id, product_sku, campaign_start_date, campaign_end_date
            C,           P,           2025-03-03,          2025-03-10
            Unsold,      Q,           2025-03-03,          2025-03-10
        """,
        retail_pos_raw="""
            retailer_id, product_sku, week_start_date, pos_units
            R,           P,           2024-12-30,      999
            R,           P,           2025-01-06,      10
            R,           P,           2025-02-24,      30
            R,           P,           2025-03-03,      25
            S,           P,           2025-03-03,      15
            R,           P,           2025-03-10,      20
            R,           P,           2025-03-17,      999
        """,
    )
    assert sorted(rows) == [
        ("C", "P", 60, 2, 40, 2, 1.5),
        ("Unsold", "Q", 0, 0, 0, 0, None),
    ]


def test_supplier_scorecard(report):
    rows = report(
        logistics.supplier_scorecard,
        partners_raw="partner_type, partner_id, partner_name, lead_time_days \n supplier, S, Mill, 12",
        purchase_orders_raw="""
            po_id, supplier_id, po_create_date, requested_delivery_date, received_date, ordered_qty, received_qty
            1,     S,           2025-01-01,     2025-01-11,              2025-01-11,    10,          10
            2,     S,           2025-01-01,     2025-01-11,              2025-01-09,    10,          9
            3,     S,           2025-01-01,     2025-01-11,              2025-01-22,    10,          10
            4,     S,           2025-01-01,     2025-01-11,              ,              10,
            5,     S,           2025-01-01,     2025-01-11,              2024-12-30,    10,          10
        """,
    )
    assert rows == [("S", 5, 3, 2, 1, 3, 10, 12)]


SHIPMENTS = """
    shipment_id, order_id, product_sku, warehouse_id, carrier_id, ship_date,  tracking_number
    1,           O,        P,           W,            K,          2025-05-03, T1
    2,           O,        P,           W,            K,          2025-05-05,
    3,           O,        P,           W,            K,          2025-05-05, T3
"""
SCANS = """
    shipment_id, event_type, event_timestamp
    1,           PICKED_UP,  2025-05-03 12:00
    1,           DELIVERED,  2025-05-05 12:00
    2,           PICKED_UP,  2025-05-07 00:00
    2,           DELIVERED,  2025-05-11 14:00+02:00
    3,           PICKED_UP,  2025-05-07 00:00
    3,           DELIVERED,  2025-05-06 00:00
"""


def test_carrier_scorecard(report):
    carriers = "partner_type, partner_id, partner_name, contracted_transit_days \n carrier, K, Vans, 2"
    rows = report(
        logistics.carrier_scorecard,
        partners_raw=carriers,
        shipments_raw=SHIPMENTS,
        shipment_events_raw=SCANS,
    )
    assert rows == [("K", date(2025, 5, 1), 2, 3, 1, 2, 3.25, 0.5)]


def test_cycle_times(report):
    orders = "order_id, order_line_id, product_sku, order_date \n O, 1, P, 2025-05-01 \n O, 2, P, 2025-05-02"
    rows = report(
        logistics.order_cycle_times,
        sales_orders_raw=orders,
        shipments_raw=SHIPMENTS,
        shipment_events_raw=SCANS,
    )
    assert rows == [("W", date(2025, 5, 1), 2, 3, 1, 3, 7, 10)]


def test_version_order_audit(report):
    versions = """
        shipment_id, ship_date
        wrong,       2024-12-31
        wrong,       01/15/2025
        right,       2025-01-15
        right,       12/31/2024
        unreadable,  TBD
        unreadable,  2025-02-01
    """
    assert sorted(report(impact.audit_version_order, shipments_raw=versions)) == [
        ("shipments_raw", "unreadable", None, "TBD", date(2025, 2, 1)),
        ("shipments_raw", "wrong", None, "2024-12-31", date(2025, 1, 15)),
    ]


def test_campaign_listings_audit(report):
    rows = report(
        impact.audit_campaign_listings,
        marketing_campaigns_raw="""
            campaign_id, platform, product_sku, campaign_start_date
            C,           One,      P,           2025-01-01
            C,           Two,      P,           2025-01-01
            C,           Two,      Q,           2025-01-01
            Once,        One,      P,           2025-01-01
        """,
        marketing_performance_raw="campaign_id, performance_date, spend \n C, 2025-01-01, 4 \n C, 2025-01-02, 6",
    )
    assert rows == [("C", 3, 2, 10, 90)]


def test_retail_feeds_audit(report):
    weekly_pos = """
        retailer_id, product_sku, week_start_date, pos_units, feed_date
        R,           P,           2025-01-06,      10,        2025-01-14
        R,           P,           2025-01-06,      12,        2025-02-20
        R,           Q,           2025-01-06,      -1,        2025-01-18
        R,           P,           2025-01-27,      5,
    """
    assert report(feeds.audit_retail_feeds, retail_pos_raw=weekly_pos) == [
        ("R", date(2025, 1, 6), date(2025, 1, 27), 2, 3, 1, 1, 10)
    ]


def test_common_data_quality_issues_trigger_exactly_the_expected_warnings(report):
    rows = report(
        run_all_checks,
        products_raw="product_sku \n Sold \n Dormant",
        inventory_snapshots_raw="""
            snapshot_date, warehouse_id, product_sku, on_hand_qty, allocated_qty, available_qty
            2025-06-02,    unbalanced,   Sold,        0,           8,             0
            2025-06-02,    negative,     Sold,        -3,          0,             -3
        """,
        marketing_performance_raw="""
            performance_date, campaign_id, impressions, clicks, conversions
            2025-06-02,       C,           90,          -2,     0
        """,
        retail_pos_raw="""
            retailer_id, week_start_date, product_sku, pos_units, pos_sales
            R,           2025-06-02,      Sold,        -2,        -7.5
        """,
        sales_orders_raw="order_id, order_line_id, product_sku, order_date \n O, 1, Unlisted, 2025-06-02",
        purchase_orders_raw="po_id, po_line_id, po_create_date, received_date \n P, 1, 2025-06-02, 2025-05-30",
        shipments_raw="shipment_id, tracking_number \n untracked, \n backwards, T",
        shipment_events_raw="""
            shipment_id, event_type, event_timestamp
            backwards,   PICKED_UP,  2025-06-02 15:00
            backwards,   DELIVERED,  2025-06-02 09:00
        """,
    )
    assert {
        f"{row.model}.{row.check_name}": row.violations
        for row in rows
        if row.violations
    } == dict.fromkeys(
        [
            "stg_inventory_snapshots.inventory_math",
            "stg_inventory_snapshots.negative_stock",
            "fact_inventory_position.negative_available",
            "stg_marketing_performance.funnel_order",
            "stg_retail_pos.negative_pos",
            "fact_commercial_sales.negative_gross",
            "stg_purchase_orders.received_before_created",
            "fact_inbound_supply.received_before_created",
            "stg_shipment_events.event_sequence",
            "fact_shipment_fulfillment.negative_duration",
            "stg_shipments.missing_tracking",
            "fact_commercial_sales.orphan_product",
            "mart_product_performance.cross_domain_orphan",
        ],
        1,
    )
