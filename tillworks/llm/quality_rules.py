"""Heuristic text quality filters, evaluated as a short-circuiting chain of built-in expressions.

Each rule's cost and rejection rate are estimated on a sample. The rules then become the branches of a single
``CASE`` in descending order of rejections per unit cost, which minimizes the expected cost for independent
rules. The order affects performance, but never which texts are rejected.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    get,
    lit,
    posexplode,
    reflect,
    size,
    struct,
    when,
    zeroifnull,
)

from tillworks.llm import text_measures as measures
from tillworks.llm.batches import sanitize_text
from tillworks.llm.sampling import bounded_sample
from tillworks.llm.text_measures import bind
from tillworks.session import unique_name

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class TextRule:
    """A quality rule that rejects a text when ``fails(text, words)`` is true. Neither argument is ever null."""

    name: str
    fails: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class RuleEstimate:
    rule: TextRule
    rejected_share: float
    nanoseconds_per_text: float

    @property
    def rejections_per_second(self) -> float:
        return 1e9 * self.rejected_share / max(self.nanoseconds_per_text, 1)


def is_too_short(n_words: Column) -> Column:
    return n_words < MIN_WORDS


def is_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words.cast("long") > MAX_REPEAT_PERCENT * n_words.cast("long")


def _has_repeated_passages(_: Column, words: Column) -> Column:
    return is_repetitive(
        measures.count_words_in_repeated_windows(words, REPEAT_WINDOW), size(words)
    )


def _has_duplicate_lines(text: Column, _: Column) -> Column:
    return bind(
        measures.non_blank_lines(text),
        lambda lines: measures.count_duplicates(lines) > 0.4 * size(lines),
    )


def _has_consecutive_repeats(_: Column, words: Column) -> Column:
    repeated_words = F.filter(words, lambda word, i: word.eqNullSafe(get(words, i + 1)))
    return size(repeated_words) > 0.3 * size(words)


def _has_odd_word_length(_: Column, words: Column) -> Column:
    return ~measures.word_characters(words).between(
        3.0 * size(words), 12.0 * size(words)
    )


def _is_symbol_heavy(text: Column, words: Column) -> Column:
    return measures.count_symbols(text) > 0.1 * size(words)


def _make_char_ratio_check(character_class: str) -> Callable[[Column, Column], Column]:
    def exceeds_char_ratio(text: Column, words: Column) -> Column:
        return measures.count_matching_chars(
            text, character_class
        ) > 0.5 * measures.word_characters(words)

    return exceeds_char_ratio


BASE_RULES = (
    TextRule("too_short", lambda _, words: is_too_short(size(words))),
    TextRule("repeated_passages", _has_repeated_passages),
)
STYLE_RULES = (
    TextRule("repeated_lines", _has_duplicate_lines),
    TextRule("stuttering", _has_consecutive_repeats),
    TextRule("odd_word_length", _has_odd_word_length),
    TextRule("symbol_heavy", _is_symbol_heavy),
    TextRule("mostly_capitals", _make_char_ratio_check(r"\p{Lu}")),
    TextRule("mostly_digits", _make_char_ratio_check("[0-9]")),
)
ALL_RULES = BASE_RULES + STYLE_RULES


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[TextRule] = ALL_RULES,
    sample_size: int = 500,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> list[RuleEstimate]:
    """Profile each rule on at most ``sample_size`` texts and sort the estimates by descending rejections per second.

    Ties are broken by lower cost, then by input order, which is also the order for empty input. Each rule is timed
    on the executor, so scheduling and I/O overhead do not distort the costs.
    """

    def nano_time() -> Column:
        return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def profile_rule(rule: TextRule, words: Column) -> Column:
        failed = rule.fails(col("text"), words)
        return struct(
            nano_time().alias("began"),
            failed.cast("int").alias("failed"),
            nano_time().alias("ended"),
        )

    texts = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    trials = bind(
        measures.words(col("text")),
        lambda words: array(*(profile_rule(rule, words) for rule in rules)),
    )
    averages = (
        bounded_sample(texts, sample_size, "id")
        .select(posexplode(trials).alias("place", "trial"))
        .groupBy("place")
        .agg(
            avg(zeroifnull("trial.failed")),
            avg(col("trial.ended") - col("trial.began")),
        )
    )
    rule_stats = {
        i: (rejection_rate, cost) for i, rejection_rate, cost in averages.collect()
    }
    estimates = [
        RuleEstimate(rule, *rule_stats.get(i, (0.0, 0.0)))
        for i, rule in enumerate(rules)
    ]
    return sorted(
        estimates,
        key=lambda estimate: (
            -estimate.rejections_per_second,
            estimate.nanoseconds_per_text,
        ),
    )


def first_failed_rule(text: Column, rules: Sequence[TextRule]) -> Column:
    """Return the name of the first rule a non-null text fails, or null if all pass. Later rules are not evaluated."""

    def build_case_when(bound_text: Column, words: Column) -> Column:
        first_branch, *other_branches = [
            (rule.fails(bound_text, words), rule.name) for rule in rules
        ]
        return reduce(
            lambda acc, branch: acc.when(*branch), other_branches, when(*first_branch)
        )

    return bind(
        text,
        lambda bound: bind(
            measures.words(bound), lambda words: build_case_when(bound, words)
        ),
    )


def apply_rules(
    docs: DataFrame,
    rules: Sequence[TextRule] = ALL_RULES,
    sample_size: int = 500,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Apply one or more rules, adding ``kept`` and, for rejected texts, the first ``failed_rule``.

    If several rules fail, the one reported depends on measured timings; ``kept`` does not. Null and empty texts have
    no words and fail only ``too_short`` among the built-in rules. Long texts are not truncated, duplicate rows are
    preserved, and existing columns with the output names are replaced. Only the sample is shuffled.
    """
    ordered_rules = [
        estimate.rule
        for estimate in estimate_rules(docs, rules, sample_size, text_column, id_column)
    ]
    evaluated = docs.withColumn(
        "failed_rule", first_failed_rule(sanitize_text(text_column), ordered_rules)
    )
    return evaluated.withColumn("kept", col("failed_rule").isNull())


def add_text_metrics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add or replace ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    These are the metrics the rules use, computed for every text whether or not it passes. All are 0 for a null text.
    """
    text = sanitize_text(text_column)
    metrics: dict[str, Callable[[Column], Column]] = {
        "n_words": size,
        "word_chars": measures.word_characters,
        "n_symbols": lambda _: measures.count_symbols(text),
        "n_dup_lines": lambda _: measures.count_duplicates(
            measures.non_blank_lines(text)
        ),
        "n_repeat_words": lambda words: measures.count_words_in_repeated_windows(
            words, REPEAT_WINDOW
        ),
    }

    def build_metrics_struct(words: Column) -> Column:
        return struct(
            *(
                metric(words).cast("long").alias(name)
                for name, metric in metrics.items()
            )
        )

    metrics_column = unique_name("_figures")
    with_metrics = docs.withColumn(
        metrics_column, bind(measures.words(text), build_metrics_struct)
    )
    return with_metrics.withColumns(
        {name: col(metrics_column)[name] for name in metrics}
    ).drop(metrics_column)
