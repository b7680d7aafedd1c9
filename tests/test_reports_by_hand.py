"""Report tests on small synthetic datasets with hand-computed results, mostly covering boundary conditions."""

from datetime import date
from typing import NamedTuple

import pytest

from tests.records import (
    at,
    make_customer,
    make_order_item,
    make_order,
    make_product,
    collect_sorted_rows,
    write_exports,
)
from tillworks.queries.catalog import QUERIES

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


class ReportCase(NamedTuple):
    feeds: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    condition: str = "true"


def lines(*raw_lines: str) -> list[dict]:
    return [
        {"entity": "orders", "batch_no": batch_no, "line": line}
        for batch_no, line in enumerate(raw_lines, start=1)
    ]


def batch(batch_no: int, size: int, **status_counts: int) -> list[dict]:
    """Build a batch of `size` orders with the given count per status, defaulting the rest to SHIPPED."""
    statuses = [status for status, count in status_counts.items() for _ in range(count)]
    return [
        make_order("o", batch_no, status=status)
        for status in statuses + ["SHIPPED"] * (size - len(statuses))
    ]


def make_items_with_revenue(**revenues: float | None) -> list[dict]:
    return [
        make_order_item(product_id, product_id=product_id, line_total=revenue)
        for product_id, revenue in revenues.items()
    ]


CASES = {
    # Cumulative revenue is exactly 80% before b, one cent below 95% before c, and above 95% before d.
    "product_abc_classes": ReportCase(
        {
            "orders": [make_order("o1")],
            "order_items": make_items_with_revenue(
                a=80.0, b=14.99, d=2.5, c=2.5, e=0.01, free=0.0
            ),
        },
        "product_id abc_class",
        [("a", "A"), ("b", "B"), ("c", "B"), ("d", "C"), ("e", "C")],
    ),
    # Batch 1 has a reject rate of exactly 15%, and batch 5 has exactly 1.5 times the baseline volume.
    "batch_health_monitor": ReportCase(
        {
            "orders": batch(1, 20, LOST=3)
            + batch(2, 20, LOST=4)
            + batch(3, 20)
            + batch(4, 20)
            + batch(5, 30)
            + batch(6, 34),
            "products": [make_product("p1", 9)],
        },
        "batch_no usual_count alert",
        [
            (1, None, "ok"),
            (2, None, "rejects"),
            (5, 20, "ok"),
            (6, 22.5, "volume"),
            (9, 26, "missing"),
        ],
        "entity = 'orders' AND batch_no NOT IN (3, 4)",
    ),
    "order_total_reconciliation": ReportCase(
        {
            "orders": [make_order(order_id, order_total=0.3) for order_id in "abcde"],
            "order_items": [
                make_order_item(
                    f"{order_id}{index}", order_id=order_id, line_total=total
                )
                for order_id, totals in {
                    "a": [0.1, 0.2],
                    "b": [0.29],
                    "c": [0.31],
                    "d": [0.3, None],
                    "x": [1],
                }.items()
                for index, total in enumerate(totals)
            ],
        },
        "order_id difference verdict",
        [
            ("a", 0, "match"),
            ("b", 0.01, "header_higher"),
            ("c", -0.01, "header_lower"),
            ("d", 0, "incomplete"),
            ("e", None, "no_items"),
        ],
    ),
    # An order in two categories counts once per subtotal. The unknown product's null category is its own group.
    "sales_rollup": ReportCase(
        {
            "customers": [make_customer("c1")],
            "products": [make_product("p1")],
            "orders": [make_order("o1"), make_order("o2", status="CANCELLED")],
            "order_items": [
                *make_items_with_revenue(p1=5.0, unknown=None),
                make_order_item("cancelled", order_id="o2"),
            ],
        },
        "level region category order_count revenue",
        [
            (0, None, None, 1, 5),
            (1, None, None, 1, 5),
            (2, "North", None, 1, 5),
            (3, "North", None, 1, 0),
            (3, "North", "Kitchen", 1, 5),
        ],
    ),
    "payment_status_mix": ReportCase(
        {
            "orders": [
                make_order("o1", payment_method=" card"),
                make_order("o2", payment_method="CARD", status="cancelled"),
                make_order("o3", payment_method=" ", status="CANCELLED"),
            ]
        },
        "payment_method shipped cancelled cancel_rate revenue",
        [("CARD", 1, 1, 0.5, 10), ("UNSTATED", 0, 1, 1, 0)],
    ),
    # The date spine starts on 25 January, so the month boundary falls between days 7 and 8.
    "daily_sales_trend": ReportCase(
        {
            "orders": [
                make_order(
                    f"o{day}", order_timestamp=at(days=day), order_total=7.0 * day
                )
                for day in (24, 31, 32)
            ]
        },
        "order_date month_to_date average_7_days week_change",
        [
            (date(2025, 1, 30), 168, None, None),
            (date(2025, 1, 31), 168, 24, None),
            (date(2025, 2, 1), 217, 31, pytest.approx(7 / 24)),
            (date(2025, 2, 2), 441, 63, None),
        ],
        "order_date >= '2025-01-30'",
    ),
    # The earliest order for c1 arrives in the last batch and is timestamped one second before month end.
    "customer_cohort_retention": ReportCase(
        {
            "orders": [
                make_order("o1", order_timestamp=at(days=31)),
                make_order("o2", customer_id="c2"),
                make_order("o3", customer_id="c3", status="CANCELLED"),
                make_order("o4", customer_id="c3", order_timestamp=at(days=31)),
                make_order("o5", 9, order_timestamp=at(days=31, seconds=-1)),
            ]
        },
        "cohort_month months_since cohort_size retention",
        [(JANUARY, 0, 2, 1), (JANUARY, 1, 2, 0.5), (FEBRUARY, 0, 1, 1)],
    ),
    "customer_rfm_scores": ReportCase(
        {
            "customers": [make_customer(key) for key in "abcdef"],
            "orders": [
                make_order(key, customer_id=key, order_total=total)
                for key, total in zip("abcde", [1, 1.01, 1.01, 2, 3])
            ],
        },
        "customer_id frequency_score monetary_score",
        [("a", 1, 1), ("b", 1, 2), ("c", 1, 2), ("d", 1, 4), ("e", 1, 5)],
    ),
    # Three products tie for the last two ranks. Ties are broken by product ID, with uppercase sorting first.
    "top_products_per_category": ReportCase(
        {
            "orders": [make_order("o1")],
            "order_items": make_items_with_revenue(
                x=9.0, y=8.0, z=7.0, b=1.0, a=1.0, C=1.0
            ),
        },
        "place product_id",
        [(1, "x"), (2, "y"), (3, "z"), (4, "C"), (5, "a")],
    ),
    "audit_duplicate_keys": ReportCase(
        {
            "orders": [
                *(
                    make_order(key, order_total=total)
                    for key, total in [("a", 0), (" a ", -0.0), ("a", 0), ("A", 1)]
                ),
                *(make_order("b", payment_method=method) for method in (None, "")),
                *(make_order(key) for key in (None, " ", "")),
            ]
        },
        "entity key_count duplicate_groups surplus_records conflicting_groups largest_group",
        [("orders", 3, 2, 3, 1, 3), ("products", 0, 0, 0, 0, 0)],
        "entity IN ('orders', 'products')",
    ),
    "audit_orphan_references": ReportCase(
        {
            "customers": [make_customer("C1")],
            "products": [make_product("p1", unit_price=-1.0)],
            "orders": [
                make_order("o1", 3, status="CANCELLED"),
                make_order("bad", status="LOST"),
            ],
            "order_items": [
                make_order_item("i1", 4),
                make_order_item("i2", 2, order_id="bad", line_total=None),
            ],
        },
        "missing_key row_count amount first_batch quarantined",
        [("bad", 1, 0, 2, True), ("c1", 1, 10, 3, False), ("p1", 2, 10, 2, True)],
    ),
    "quarantine_resolution": ReportCase(
        {
            "orders": [
                make_order("a", 2, status="LOST"),
                make_order("a", 2),
                make_order("a", 2, status="LOST"),
                make_order("a", 1, status="LOST"),
                make_order("b", status="LOST"),
                make_order(" "),
            ]
        },
        "record_id resolution batches_waited",
        [
            (1, "corrected", 0),
            (3, "already_accepted", None),
            (4, "corrected", 1),
            (5, "open", None),
            (6, "unidentifiable", None),
        ],
    ),
    "feed_column_profile": ReportCase(
        {
            "orders": [
                make_order("o", status=status, order_total=total)
                for status, total in zip(
                    ["", " ", "\t", "🌿🌿", None],
                    [0.0, -0.0, float("nan"), float("nan"), 0.0],
                )
            ]
        },
        "column_name null_count distinct_count top_count blank_count max_length",
        [
            ("order_total", 0, 2, 3, None, None),
            ("payment_method", 5, 0, 0, 0, None),
            ("status", 1, 4, 1, 2, 2),
        ],
        "column_name IN ('order_total', 'payment_method', 'status')",
    ),
    "rescued_field_report": ReportCase(
        {
            "lines": lines(
                '{"Status":"x","order_total":"1"}',
                "{",
                " ",
                '{"Status":1,"x":{"y":1}}',
                '{"z":null}',
            )
        },
        "field_name problem first_batch last_batch line_share",
        [
            ("", "malformed", 2, 2, 0.25),
            ("Status", "wrong_case", 1, 4, 0.5),
            ("order_total", "wrong_type", 1, 1, 0.25),
            ("x", "unknown_field", 4, 4, 0.25),
        ],
    ),
    "rescued_orders_repair": ReportCase(
        {
            "lines": lines(
                '{"order_id":"a","customer_id":"c","Status":"lost","STATUS":"shipped","order_total":"$1.50"}',
                '{"order_id":"a","ORDER_ID":"b","order_total":"1,50"}',
                '{"order_id":"needs no repair"}',
            )
        },
        "batch_no order_id status order_total repaired_count _validation_error",
        [
            (1, "a", "shipped", 1.5, 2, None),
            (2, "a", None, None, 0, "missing_customer_id"),
        ],
    ),
    # The status distribution of batch 2 is at a distance of exactly 15% from that of batch 1.
    "order_mix_drift": ReportCase(
        {"orders": batch(1, 20) + batch(2, 20, CANCELLED=3) + batch(3, 10, LOST=2)},
        "batch_no distance rising_value drifted",
        [(1, None, None, None), (2, 0.15, "CANCELLED", False), (3, 0.2, "LOST", True)],
        "attribute = 'status'",
    ),
    # p1 goes from 2 units at a unit price of 10 to 3 units at 12.
    "revenue_bridge": ReportCase(
        {
            "orders": [make_order("o1"), make_order("o2", order_timestamp=at(days=31))],
            "order_items": [
                make_order_item("i1", quantity=2, line_total=20.0),
                make_order_item("i2", product_id="lost", line_total=5.0),
                make_order_item("i3", order_id="o2", quantity=3, line_total=36.0),
                make_order_item("i4", order_id="o2", product_id="new", line_total=0.01),
            ],
        },
        "order_month previous_revenue volume_effect price_effect new_products lost_products revenue",
        [(FEBRUARY, 25, 10, 6, 0.01, -5, 36.01)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_computed_result(spark, tmp_path, side_by_side, name):
    def run_report(name: str) -> list[tuple]:
        feeds, columns, _, condition = CASES[name]
        return collect_sorted_rows(
            QUERIES[name](spark, write_exports(tmp_path / name, **feeds)).filter(
                condition
            ),
            *columns.split(),
        )

    assert side_by_side(run_report) == CASES[name].expected
