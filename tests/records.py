"""Builders for small test feeds. All customers, products and orders are synthetic."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillworks.feeds import DELIVERY_FIELDS, FEEDS, Feed

START = datetime(2025, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset: float) -> datetime:
    """Return the UTC timestamp at the given offset from the start of 2025."""
    return START + timedelta(**offset)


def make_customer(customer_id: str | None, batch_no: int = 1, **overrides) -> dict:
    defaults = {
        "first_name": "Ida",
        "last_name": "Venn",
        "city": "Elmby",
        "region": "North",
        "updated_at": START,
    }
    return {"customer_id": customer_id, "batch_no": batch_no, **defaults, **overrides}


def make_product(product_id: str | None, batch_no: int = 1, **overrides) -> dict:
    defaults = {
        "product_name": "Oak Tray",
        "category": "Kitchen",
        "unit_price": 10.0,
        "active": "y",
        "updated_at": START,
    }
    return {"product_id": product_id, "batch_no": batch_no, **defaults, **overrides}


def make_order(order_id: str | None, batch_no: int = 1, **overrides) -> dict:
    defaults = {
        "customer_id": "c1",
        "order_timestamp": START,
        "status": "SHIPPED",
        "order_total": 10.0,
    }
    return {"order_id": order_id, "batch_no": batch_no, **defaults, **overrides}


def make_order_item(order_item_id: str | None, batch_no: int = 1, **overrides) -> dict:
    defaults = {
        "order_id": "o1",
        "product_id": "p1",
        "quantity": 1,
        "unit_price": 10.0,
        "line_total": 10.0,
    }
    return {
        "order_item_id": order_item_id,
        "batch_no": batch_no,
        **defaults,
        **overrides,
    }


def _table(rows: Iterable[dict], fields: dict[str, str]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}),
    )


def _delivered(records: Iterable[dict]) -> list[dict]:
    """Add a sequential `record_id` in input order and a `landed_at` that advances one week per batch."""
    return [
        {"record_id": record_id, "landed_at": at(weeks=record["batch_no"]), **record}
        for record_id, record in enumerate(records, start=1)
    ]


def make_feed_df(spark: SparkSession, feed: Feed, records: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_table(_delivered(records), feed.record_fields))


def write_exports(
    folder: Path,
    lines: Iterable[dict] = (),
    documents: Iterable[dict] = (),
    **feeds: list[dict],
) -> str:
    """Write every export table to `folder` as Parquet; omitted tables are written empty."""
    tables = {
        f"raw_{feed.name}": _table(
            _delivered(feeds.get(feed.name, [])), feed.record_fields
        )
        for feed in FEEDS
    }
    tables["landing_lines"] = _table(
        _delivered(lines), {**DELIVERY_FIELDS, "entity": "string", "line": "string"}
    )
    tables["documents"] = _table(documents, {"doc_id": "bigint", "text": "string"})
    folder.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, with timestamps in UTC."""
    table = df.select(*(columns or df.columns)).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
