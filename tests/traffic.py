"""Helpers for inspecting a query's shuffle, broadcast and operator metrics."""

import re

from pyspark.sql import DataFrame

from tests.comparison import get_query_plan


def get_exchange_row_counts(
    df: DataFrame, exchange_type: str = "Shuffle"
) -> list[float]:
    """Run the query and return the row count of each stage of the given type, ``Shuffle`` or ``Broadcast``."""
    df.toArrow()
    return [
        float(count)
        for count in re.findall(
            rf"{exchange_type}QueryStage.*rowCount=([^)]+)",
            get_query_plan(df, "formatted"),
        )
    ]


def get_operator_metric(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Run the query and return the metric's value for each physical operator with the given name."""
    df.toArrow()
    values = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == operator:
            values.append(node.metrics().apply(metric).value())
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return values
