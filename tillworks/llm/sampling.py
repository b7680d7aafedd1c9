"""Deterministic, bounded-size sampling for model training and cost estimation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from tillworks.llm.blocks import materialize_for_join
from tillworks.operators.dedup import top_n_per_key
from tillworks.operators.joins import join_dimension

# Extra rows the prefilter keeps beyond twice the sample size, so that small samples do not fall short by chance.
_OVERSAMPLE_ROWS = 64


def bounded_sample(
    df: DataFrame, size: int, id_column: str, per: str | None = None
) -> DataFrame:
    """Sample at most ``size`` rows overall, or per non-null value of ``per``, adding the group size as ``population``.

    Rows are selected by a hash of ``id_column``, so the sample does not depend on partitioning or retries.
    They are prefiltered during the scan, so only about twice the sample size is shuffled.
    """
    keyed_df = df.withColumn("_group", col(per) if per else lit(0))
    group_counts_df = materialize_for_join(
        keyed_df.groupBy("_group").agg(count("*").alias("population"))
    )
    if per:
        with_population_df = join_dimension(
            keyed_df, group_counts_df, ["_group"], "inner"
        )
    else:
        with_population_df = keyed_df.withColumn(
            "population", group_counts_df.select("population").scalar()
        )
    candidates_df = with_population_df.withColumn(
        "_ticket", pmod(xxhash64(id_column), col("population"))
    )
    candidates_df = candidates_df.filter(col("_ticket") < 2 * size + _OVERSAMPLE_ROWS)
    return top_n_per_key(
        candidates_df, ["_group"], ["_ticket", id_column], size, "_place"
    ).drop("_group", "_ticket", "_place")
