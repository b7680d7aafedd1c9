"""Cluster-based product recommendations.

Customers are clustered by purchase history. All products are ranked within each cluster by the number of
its members who bought them, and each customer is recommended the top products they have not yet bought.
The cost is linear in the number of purchases: there is no customer-product cross join or product self-join.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count_if,
    desc,
    exp,
    explode,
    get,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tillworks.operators.dedup import top_n_per_key
from tillworks.operators.frames import materialize
from tillworks.operators.joins import join_dimension, anti_join
from tillworks.operators.running import with_row_number

# Pseudocount of average buyers added to each product, which limits the influence of rare products.
_PRIOR_BUYERS = 8

# Fraction of each customer's purchases treated as noise, so that no single purchase can rule out a cluster.
_PURCHASE_PSEUDOCOUNT = 0.1

# Fitting stops when an iteration's relative improvement in mean log-likelihood falls below this value.
_CONVERGENCE_TOLERANCE = 0.03

# Pseudocount of average customers added to each cluster, which shrinks its scores towards overall popularity.
_PRIOR_CUSTOMERS = 20

_RANKS_PER_ROW = 1000

# Each task holds the responsibilities for one partition of customers in memory.
_CUSTOMERS_PER_BLOCK = 600_000


def recommend(
    purchases: DataFrame, top_n: int = 10, num_clusters: int = 16, seed: int = 1
) -> DataFrame:
    """From (``customer_id``, ``product_id``) rows, return each customer's top products among those only others bought.

    ``score`` estimates the fraction of the customer's cluster that buys the product.
    """
    distinct_purchases = materialize(
        purchases.select("customer_id", "product_id").distinct()
    )
    assignments = _cluster_customers(distinct_purchases, num_clusters, seed)
    rankings = with_row_number(
        _score_products(distinct_purchases, assignments, num_clusters),
        [desc("score"), "product_id"],
        "rank",
        ["taste"],
    )

    candidates = join_dimension(
        _generate_candidate_ranks(assignments, top_n),
        rankings,
        ["taste", "rank"],
        "inner",
    )
    recommendations = top_n_per_key(
        anti_join(candidates, distinct_purchases), ["customer_id"], ["rank"], top_n
    )
    return recommendations.select("customer_id", "place", "product_id", "score")


def _cluster_customers(purchases: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Return each customer's most likely cluster (``taste``) and number of purchased products (``owned``).

    Fits a multinomial mixture to all purchases by expectation maximization (EM), from random assignments until
    convergence. Customer responsibilities and product weights are both DataFrames with one column per cluster.
    """
    cluster_cols = [f"taste_{index}" for index in range(num_clusters)]
    initial_cluster = pmod(xxhash64("customer_id", lit(seed)), lit(num_clusters))
    responsibilities = materialize(
        purchases.groupBy("customer_id").agg(F.count("*").alias("owned"))
    )
    num_partitions = max(
        math.ceil(responsibilities.count() / _CUSTOMERS_PER_BLOCK),
        purchases.sparkSession.sparkContext.defaultParallelism,
    )
    responsibilities = responsibilities.withColumns(
        {
            cluster: (initial_cluster == index).cast("double")
            for index, cluster in enumerate(cluster_cols)
        }
    )
    cluster_weights = dict.fromkeys(cluster_cols, 1 / num_clusters)
    log_likelihood = -math.inf
    improvement = math.inf
    while improvement >= _CONVERGENCE_TOLERANCE * max(
        abs(log_likelihood), _CONVERGENCE_TOLERANCE
    ):
        responsibilities = materialize(
            _update_responsibilities(
                purchases, responsibilities, cluster_weights, num_partitions
            )
        )
        purchase_counts = (
            zeroifnull(F.sum(col("owned") * col(cluster))) + 1
            for cluster in cluster_cols
        )
        new_log_likelihood, *purchase_counts = responsibilities.agg(
            zeroifnull(avg("fit")), *purchase_counts
        ).first()
        cluster_weights = {
            cluster: count / sum(purchase_counts)
            for cluster, count in zip(cluster_cols, purchase_counts, strict=True)
        }
        log_likelihood, improvement = (
            new_log_likelihood,
            new_log_likelihood - log_likelihood,
        )
    best_cluster = (
        array_position(array(cluster_cols), array_max(array(cluster_cols))) - 1
    )
    return responsibilities.select(
        "customer_id", "owned", best_cluster.cast("int").alias("taste")
    )


def _update_responsibilities(
    purchases: DataFrame,
    responsibilities: DataFrame,
    cluster_weights: dict[str, float],
    num_partitions: int,
) -> DataFrame:
    """Run one EM iteration and return each customer's cluster responsibilities and log-likelihood (``fit``).

    Product weights exclude the customer being scored, so a rare product cannot just reinforce the previous estimate.

    Responsibilities are never shuffled with the purchases. Each customer partition emits one partial sum per product
    and receives the weights sorted by product, so the repeated values compress well in the shuffle.
    """
    partitioned_responsibilities = (
        responsibilities.select("customer_id", *cluster_weights)
        .repartition(num_partitions, "customer_id")
        .hint("shuffle_hash")
    )

    def join_responsibilities(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "customer_id").join(
            partitioned_responsibilities, "customer_id"
        )

    product_weights = (
        join_responsibilities(purchases)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("buyers"),
            *(
                F.sum(cluster).alias(f"buyers_of_{cluster}")
                for cluster in cluster_weights
            ),
        )
    )

    def log_likelihood(cluster: str) -> Column:
        other_buyers = (col(f"buyers_of_{cluster}") - col(cluster)) / cluster_weights[
            cluster
        ]
        lift = (other_buyers + _PRIOR_BUYERS) / (col("buyers") - 1 + _PRIOR_BUYERS)
        return F.sum(
            log(_PURCHASE_PSEUDOCOUNT + (1 - _PURCHASE_PSEUDOCOUNT) * lift)
        ).alias(cluster)

    by_customer = join_responsibilities(
        join_dimension(
            purchases, product_weights.hint("merge"), ["product_id"], "inner"
        )
    ).groupBy("customer_id")
    return (
        by_customer.agg(
            F.count("*").alias("owned"), *map(log_likelihood, cluster_weights)
        )
        .withColumn("best", array_max(array(*cluster_weights)))
        .withColumns(
            {cluster: exp(col(cluster) - col("best")) for cluster in cluster_weights}
        )
        .withColumn("total", sum(map(col, cluster_weights)))
        .withColumns(
            {cluster: col(cluster) / col("total") for cluster in cluster_weights}
        )
        .withColumn("fit", col("best") + log(col("total") / len(cluster_weights)))
    )


def _score_products(
    purchases: DataFrame, assignments: DataFrame, num_clusters: int
) -> DataFrame:
    """Score every product in every cluster by its smoothed purchase rate."""
    cluster_sizes = dict(assignments.groupBy("taste").count().collect())
    product_stats = (
        join_dimension(purchases, assignments, ["customer_id"], "inner")
        .groupBy("product_id")
        .agg(
            try_divide(F.count("*"), lit(sum(cluster_sizes.values()))).alias("overall"),
            array(
                *(count_if(col("taste") == cluster) for cluster in range(num_clusters))
            ).alias("by_taste"),
        )
    )
    cluster_size = get(
        lit([cluster_sizes.get(cluster, 0) for cluster in range(num_clusters)]),
        col("taste"),
    )
    score = (col("buyers") + _PRIOR_CUSTOMERS * col("overall")) / (
        cluster_size + _PRIOR_CUSTOMERS
    )
    buyers_per_cluster = product_stats.select(
        "*", posexplode("by_taste").alias("taste", "buyers")
    )
    return buyers_per_cluster.select("taste", "product_id", score.alias("score"))


def _generate_candidate_ranks(assignments: DataFrame, top_n: int) -> DataFrame:
    """Generate ranks 1 to ``owned + top_n`` per customer, so that enough remain after excluding purchased products.

    Ranks are generated in chunks, which spreads a customer who bought most of the catalog across many tasks.
    """
    max_rank = col("owned") + top_n
    start = col("start")
    chunks = assignments.withColumn(
        "start", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
    )
    ranks = sequence(start, least(max_rank, start + _RANKS_PER_ROW - 1))
    return chunks.repartition("customer_id", "start").select(
        "customer_id", "taste", explode(ranks).alias("rank")
    )
