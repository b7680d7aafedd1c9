"""Tests that task count, rather than task size, scales with feed size."""

import pytest

from tillworks.feeds import ORDERS
from tillworks.session import INITIAL_PARTITIONS_SETTING, configure_task_sizes
from tillworks.sources.exports import Exports


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory) -> str:
    """Write about 25 MB of orders with synthetic ids and return the folder path."""
    folder = tmp_path_factory.mktemp("large")
    orders_df = spark.range(400_000).selectExpr("sha2(string(id), 256) order_id")
    orders_df.write.parquet(str(folder / "raw_orders.parquet"), compression="none")
    return str(folder)


@pytest.mark.parametrize("read", [Exports.records, Exports.stream_records])
def test_scan_and_shuffle_partitions_scale_with_feed_size(spark, large_dir, read):
    session = spark.newSession()
    for config_key in (
        "spark.sql.shuffle.partitions",
        "spark.sql.files.minPartitionNum",
    ):
        session.conf.set(config_key, "1")
    exports = Exports(session, large_dir)
    read(exports, ORDERS)
    assert int(session.conf.get(INITIAL_PARTITIONS_SETTING)) >= 6
    assert exports.table("raw_orders").rdd.getNumPartitions() >= 4


def test_explicit_config_is_preserved_and_partition_count_never_decreases(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64m")
    configure_task_sizes(session, 4 << 30)
    configure_task_sizes(session, 1 << 30)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "64m"
    assert session.conf.get(INITIAL_PARTITIONS_SETTING) == "1024"
