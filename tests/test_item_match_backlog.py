"""Tests for matching a full backlog of order items to orders in one load."""

from unittest.mock import Mock

from tests.records import make_feed_df, make_order_item, make_order, collect_sorted_rows
from tillworks.feeds import ORDER_ITEMS, ORDERS
from tillworks.operators.frames import cached
from tillworks.storage.loads import LoadTable
from tillworks.streaming.item_match import ItemOrderMatch


def test_backlog_is_not_cached_and_unmatched_items_stay_pending(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        "tillworks.streaming.triggers.cached", cache_spy := Mock(wraps=cached)
    )
    items, orders = (
        LoadTable(warehouse, name, "silver", "Records.") for name in ("items", "orders")
    )

    def append_and_match(
        load_id: int, new_items: list[dict], new_orders: list[dict]
    ) -> list[tuple]:
        items.append(make_feed_df(spark, ORDER_ITEMS, new_items), load_id)
        orders.append(make_feed_df(spark, ORDERS, new_orders), load_id)
        matcher = ItemOrderMatch(warehouse)
        matcher.follow(items, orders)
        return collect_sorted_rows(matcher.read(), "order_item_id", "matched")

    assert append_and_match(
        0,
        [make_order_item("i1"), make_order_item("i2", order_id="o2")],
        [make_order("o1")],
    ) == [("i1", True), ("i2", False)]
    cache_spy.assert_not_called()
    assert append_and_match(1, [make_order_item("i3", 2)], [make_order("o2", 2)]) == [
        ("i1", True),
        ("i2", True),
        ("i3", True),
    ]
