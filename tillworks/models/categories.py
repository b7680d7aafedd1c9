"""Predict product categories from product names with a decision list (Yarowsky, 1994).

Each token predicts its most frequent category, and the highest-confidence token in a name determines
the result. Since the model consists only of counts, a product's own label can be subtracted exactly,
which gives each labelled product a leave-one-out prediction in a single pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from tillworks.functions.text import is_blank
from tillworks.operators.dedup import first_per_key, top_n_per_key
from tillworks.operators.frames import materialize
from tillworks.operators.joins import join_dimension

# A token's confidence is the fraction of its products in the category, smoothed by adding this to the denominator.
_SMOOTHING_COUNT = 2

# Added to every name, so the prediction falls back to the majority category when no real token has higher confidence.
_FALLBACK_TOKEN = ""


def predict_categories(products: DataFrame) -> DataFrame:
    """Predict each product's category from the other products' labels, and impute missing categories."""
    products = materialize(
        products.select(
            "product_id",
            "product_name",
            "category",
            (~is_blank("category")).alias("labelled"),
        )
    )
    name_tokens = regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{N}]+"), 0)
    tokens = products.withColumn(
        "word", explode(array_union(name_tokens, lit([_FALLBACK_TOKEN])))
    ).drop("product_name")

    candidates = join_dimension(
        tokens, _compute_word_stats(tokens.filter("labelled")), ["word"], "inner"
    ).select("*", inline("leaders"))
    support = col("votes") - _indicator(col("predicted_category") == col("category"))
    confidence = support / (
        col("uses") - _indicator(col("labelled")) + _SMOOTHING_COUNT
    )
    top_candidates = first_per_key(
        candidates.filter(support > 0),
        ["product_id"],
        [confidence.desc(), "predicted_category"],
    )

    filled_category = when(col("labelled"), col("category")).otherwise(
        col("predicted_category")
    )
    predictions = top_candidates.select("product_id", "predicted_category")
    return products.join(predictions, "product_id", "left").withColumn(
        "filled_category", filled_category
    )


def _compute_word_stats(tokens: DataFrame) -> DataFrame:
    """Return each token's product count and top two categories. Two suffice for leave-one-out prediction."""
    counts = materialize(
        tokens.groupBy("word", "category")
        .count()
        .toDF("word", "predicted_category", "votes")
    )
    top_categories = (
        top_n_per_key(counts, ["word"], [desc("votes"), "predicted_category"], 2)
        .groupBy("word")
        .agg(collect_list(struct("predicted_category", "votes")).alias("leaders"))
    )
    return top_categories.join(
        counts.groupBy("word").agg(F.sum("votes").alias("uses")), "word"
    )


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)
