"""Row-level data quality rules and expectations for batch and streaming DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

VALIDATION_ERROR_COLUMN = "_validation_error"


@dataclass(frozen=True)
class Rule:
    """A named SQL condition that identifies invalid rows. A null result passes."""

    name: str
    broken_when: str

    def fails(self) -> Column:
        return expr(self.broken_when).eqNullSafe(True)


@dataclass(frozen=True)
class Expectation:
    """A named SQL condition that every row should satisfy. A null result fails."""

    name: str
    condition: str

    def fails(self) -> Column:
        return ~expr(self.condition).eqNullSafe(True)


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule a row fails, or null if it passes all of them."""
    return coalesce(
        *(when(rule.fails(), rule.name) for rule in rules), lit(None).cast("string")
    )


def drop_invalid_rows(df: DataFrame, checks: Sequence[Rule | Expectation]) -> DataFrame:
    """Return the rows that pass every check."""
    for check in checks:
        df = df.filter(~check.fails())
    return df


def evaluate_checks(df: DataFrame, checks: Sequence[Rule | Expectation]) -> DataFrame:
    """Return each row's first failed rule and one failure flag per check."""
    rules = [check for check in checks if isinstance(check, Rule)]
    failure_flags = [
        check.fails().alias(f"fails_{index}") for index, check in enumerate(checks)
    ]
    return df.select(
        first_failed_rule(rules).alias(VALIDATION_ERROR_COLUMN), *failure_flags
    )


def summarize_check_results(
    check_results: DataFrame, checks: Sequence[Rule | Expectation]
) -> DataFrame:
    """Aggregate ``evaluate_checks`` output in one pass into passed, failed and first-failure counts per check."""
    counts = [
        struct(
            lit(check.name).alias("rule_name"),
            count_if(~col(f"fails_{index}")).alias("passed"),
            count_if(f"fails_{index}").alias("failed"),
            count_if(col(VALIDATION_ERROR_COLUMN) == check.name).alias("first_failed"),
        )
        for index, check in enumerate(checks)
    ]
    return check_results.agg(array(*counts).alias("counts")).select(inline("counts"))
