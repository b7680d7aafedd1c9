"""Tests for listing existing order items whose order or product arrived late."""

from tests.records import (
    make_order_item,
    make_order,
    make_product,
    collect_sorted_rows,
    write_exports,
)
from tests.traffic import get_exchange_row_counts
from tillworks.queries.changes import fact_items_late_repair


def test_listing_repaired_items_does_not_shuffle_new_items(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    existing_items = [
        make_order_item("i1"),
        make_order_item("i2", order_id="o2"),
        make_order_item("i3", product_id="p2"),
        make_order_item("i4", order_id="lost"),
    ]
    exports = write_exports(
        tmp_path,
        products=[make_product("p1"), make_product("p2", 2)],
        orders=[make_order("o1"), make_order("o2", 2)],
        order_items=existing_items
        + [make_order_item(f"new{i}", 2) for i in range(500)],
    )
    repaired_df = fact_items_late_repair(spark, exports, first_batches=1)

    actual = collect_sorted_rows(
        repaired_df, "order_item_id", "order_found", "product_found"
    )
    assert actual == [("i2", True, False), ("i3", False, True)]
    assert max(get_exchange_row_counts(repaired_df)) < 10
