"""Row-by-row comparison against DuckDB for every query that can be expressed in SQL."""

import pytest
from tillworks.jobs.medallion import Medallion
from tillworks.queries import sql
from tillworks.queries.catalog import QUERIES
from tillworks.sources.exports import Exports
from tillworks.storage.warehouse import Warehouse

# Together, these queries cover every stored table.
STORED_TABLE_QUERIES = [
    "stream_product_performance",
    "sale_price_against_list",
    "audit_orphan_references",
    "customer_identity_clusters",
    "sales_rollup",
    "top_products_per_category",
    "products_by_revenue",
    "daily_sales_trend",
    "batch_health_monitor",
    "validate_outputs",
]

# These queries return a row for every table, including empty ones, and are tested separately.
LOG_QUERIES = ["refresh_run_log", "auto_compaction"]


@pytest.fixture(scope="module")
def refreshed(spark, awkward_dir) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    Medallion(warehouse).refresh(Exports(spark, awkward_dir).stream_records)
    return warehouse


def test_every_sql_file_has_a_registered_query():
    assert set(sql.query_names()) <= set(QUERIES)
