"""Multi-column clustering for data skipping: a filter on any one clustering column skips most files.

A plain sort only helps filters on its leading column. Here, rows are range-partitioned into equal-sized tiles by the
first column, each tile is split again by the second, and so on. Splits are rank-based, so a skewed value simply spans
several clusters. Split points are computed from value counts, so full rows are shuffled only once, for the final write.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    get,
    lit,
    pmod,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tillworks.jobs.maintenance import TARGET_FILE_BYTES
from tillworks.operators.frames import materialize
from tillworks.operators.running import Earlier, with_row_number, running_in_ranges
from tillworks.storage.keyed import MergeTable, loads_of
from tillworks.storage.loads import LoadTable
from tillworks.storage.tables import SnapshotTable

_TILE_SORT_COLUMNS = ("_value", "_tie", "_copy")


def cluster(
    table: LoadTable | MergeTable,
    columns: Sequence[str],
    clusters: int = 64,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Rewrite a table into at most ``clusters`` clusters, with each file belonging to a single cluster.

    The rewrite is committed with a single rename. Returns ``<table>_clusters``: each cluster's files, row count,
    and the minimum and maximum of each clustering column.
    """
    load_table = loads_of(table)
    if load_table.buckets:
        raise ValueError(
            f"{table.name} is bucketed by its key, and can have only one layout"
        )
    splits_per_column = int(clusters ** (1 / len(columns)) + 1e-9)
    files_per_cluster = math.ceil(
        load_table.size() / splits_per_column ** len(columns) / file_bytes
    )

    source_df = load_table.after(None)
    # Break ties with a row hash so that rows sharing a value can spread across many tasks. Duplicate rows are
    # distinguished by file name and row index.
    tiebreakers = {
        "_tie": xxhash64(*source_df.columns),
        "_copy": xxhash64("_metadata.file_name", "_metadata.row_index"),
    }
    df = source_df.withColumns({"_tile": lit(0), **tiebreakers})
    rows_per_tile = source_df.count()
    for column, num_splits in zip(
        columns,
        [splits_per_column] * (len(columns) - 1)
        + [splits_per_column * files_per_cluster],
        strict=True,
    ):
        rows_per_tile = max(math.ceil(rows_per_tile / num_splits), 1)
        df = df.withColumn("_value", col(column))
        df = _split_tiles(df, _compute_split_points(df, rows_per_tile), num_splits)
    num_files = splits_per_column ** len(columns) * files_per_cluster
    load_table.replace_parts(
        load_table.parts(),
        df.repartitionById(num_files, "_tile").select(source_df.columns),
    )
    table.publish()

    # Spark includes the id of the writing partition in each file name.
    cluster_no = (
        floor(split("_file", "-")[1].cast("int") / files_per_cluster)
        .cast("int")
        .alias("cluster_no")
    )
    min_max_exprs = (
        agg(column).alias(f"{agg.__name__}_{column}")
        for column in columns
        for agg in (F.min, F.max)
    )
    clustered_df = load_table.after(None).withColumn(
        "_file", col("_metadata.file_name")
    )
    stats_df = clustered_df.groupBy(cluster_no).agg(
        collect_set("_file").alias("files"), count("*").alias("rows"), *min_max_exprs
    )
    comment = f"The clusters of {table.name} when it was last rewritten."
    return SnapshotTable(
        table.warehouse, f"{table.name}_clusters", "metrics", comment
    ).replace(stats_df)


def _compute_split_points(df: DataFrame, rows_per_split: int) -> DataFrame:
    """Return the ascending start keys of each tile's splits. Only rows with a boundary value are ranked."""
    counts_df = df.groupBy("_tile", "_value").agg(count("*").alias("_count"))
    offsets_df = running_in_ranges(
        counts_df, ["_tile"], ["_value"], _below=Earlier.sum(col("_count"))
    ).fillna({"_below": 0})
    join_key = struct("_tile", "_value").alias("_span")
    has_split_point = pmod(-col("_below"), rows_per_split) < col("_count")
    boundary_values_df = materialize(
        offsets_df.filter(has_split_point).select(join_key, "_below")
    )
    # Safe to broadcast: there is at most one boundary value per split.
    boundary_rows_df = (
        df.select(join_key, "_tile", *_TILE_SORT_COLUMNS)
        .join(broadcast(boundary_values_df), "_span")
        .drop("_span")
    )
    ranked_df = with_row_number(
        materialize(boundary_rows_df),
        _TILE_SORT_COLUMNS[1:],
        "_rank",
        ["_tile", "_below"],
    )
    split_points_df = ranked_df.filter(
        (col("_below") + col("_rank") - 1) % rows_per_split == 0
    )
    sorted_split_points = sort_array(collect_list(struct(*_TILE_SORT_COLUMNS)))
    return materialize(
        split_points_df.groupBy("_tile").agg(sorted_split_points.alias("_starts"))
    )


def _split_tiles(
    df: DataFrame, split_points_df: DataFrame, num_splits: int
) -> DataFrame:
    """Assign each row a new tile id by binary search over its current tile's split points, without a shuffle."""
    df = df.join(broadcast(split_points_df), "_tile", "left").withColumn(
        "_piece", lit(0)
    )
    split_index = col("_piece")
    for power in reversed(range((num_splits - 1).bit_length())):
        is_at_or_after_split = get("_starts", split_index + 2**power) <= struct(
            *_TILE_SORT_COLUMNS
        )
        df = df.withColumn(
            "_piece",
            when(is_at_or_after_split, split_index + 2**power).otherwise(split_index),
        )
    return df.withColumn("_tile", col("_tile") * num_splits + split_index).drop(
        "_starts", "_piece"
    )
