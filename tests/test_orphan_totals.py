"""Tests that the orphan audit aggregates only referenced or rejected keys."""

from tests.records import (
    make_customer,
    make_order_item,
    make_order,
    make_product,
    collect_sorted_rows,
    write_exports,
)
from tests.traffic import get_operator_metric
from tillworks.queries.audits import audit_orphan_references


def test_unreferenced_valid_keys_are_excluded_from_aggregation(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    exports = write_exports(
        tmp_path,
        customers=[make_customer(f"c{i}") for i in range(500)],
        products=[
            *(make_product(f"p{i}") for i in range(500)),
            make_product("bad", unit_price=-1.0),
            make_product(None),
        ],
        orders=[make_order("o1"), make_order("o2", customer_id="p1")],
        order_items=[
            make_order_item("i1"),
            make_order_item("i2", 2, order_id="lost", product_id="bad"),
        ],
    )
    orphans_df = audit_orphan_references(spark, exports)

    assert collect_sorted_rows(orphans_df) == [
        ("item_order", "lost", 1, 10.0, 2, False),
        ("item_product", "bad", 1, 10.0, 2, True),
        ("order_customer", "p1", 1, 10.0, 1, False),
    ]
    assert max(get_operator_metric(orphans_df, "HashAggregate", "numOutputRows")) < 20
