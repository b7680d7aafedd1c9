import random
import re
from collections import Counter

from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    sha2,
    size,
    transform,
)

from tests.comparison import get_query_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, generate_text
from tillworks.llm.quality_rules import (
    ALL_RULES,
    TextRule,
    apply_rules,
    estimate_rules,
    first_failed_rule,
    add_text_metrics,
)
from tillworks.llm.queries import rule_verdicts

# Synthetic low-quality texts, each keyed by the only rule it fails.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(19, 1),
    "repeated_passages": " ".join(
        [generate_text(10, 2), generate_text(20, 3), generate_text(10, 2)]
    ),
    "repeated_lines": generate_text(40, 4) + "\nmenu\nhome" * 3,
    "stuttering": " ".join(f"{word} {word}" for word in generate_text(20, 5).split()),
    "odd_word_length": " ".join(word * 4 for word in generate_text(30, 6).split()),
    "symbol_heavy": generate_text(30, 7) + " #### $$",
    "mostly_capitals": generate_text(30, 8).upper(),
    "mostly_digits": " ".join(map(str, range(1000, 1030))),
}


def reference_text_metrics(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b\n"], k=rng.randint(5, 80))) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        *repetitive_texts,
        "w " * 8,
        "w " * 9,
        "w " * 100_000,
        generate_text(50_000, 9) * 2,
    ]
    rows = sorted(add_text_metrics(documents(spark, texts)).drop("text").collect())
    assert [row[1:] for row in rows] == [
        reference_text_metrics(text or "") for text in texts
    ]


def test_rules_reject_only_low_quality_text_regardless_of_order(spark):
    docs_df = documents(
        spark,
        [
            *LOW_QUALITY_TEXTS.values(),
            None,
            generate_text(20, 1),
            generate_text(5000, 2),
        ],
    )
    expected = [*LOW_QUALITY_TEXTS, "too_short", None, None]
    assert column(apply_rules(docs_df), "failed_rule") == expected
    reversed_rules_expr = first_failed_rule(coalesce("text", lit("")), ALL_RULES[::-1])
    assert (
        column(docs_df.withColumn("failed_rule", reversed_rules_expr), "failed_rule")
        == expected
    )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def expensive_predicate(text, words):
        hashes = transform(words, lambda word: sha2(concat(word, text), 512))
        return size(array_distinct(hashes)) > 0

    rules = [
        TextRule("never", lambda _, words: size(words) < 0),
        TextRule("always_but_slowly", expensive_predicate),
        TextRule("often_and_quickly", lambda _, words: size(words) % 2 == 0),
    ]
    docs_df = documents(spark, [generate_text(1000 + i, i) for i in range(20)])
    estimates = [
        (estimate.rule.name, estimate.rejected_share)
        for estimate in estimate_rules(docs_df, rules)
    ]
    assert estimates == [
        ("often_and_quickly", 0.5),
        ("always_but_slowly", 1.0),
        ("never", 0.0),
    ]
    assert [
        estimate.rule for estimate in estimate_rules(docs_df.limit(0), rules)
    ] == rules


def test_rule_evaluation_short_circuits_on_first_failure(spark):
    raising_rule = TextRule(
        "exploding", lambda text, _: raise_error(text).cast("boolean")
    )
    failed_rule = first_failed_rule(col("text"), [ALL_RULES[0], raising_rule])
    assert documents(spark, ["short"]).select(failed_rule).first()[0] == "too_short"


def test_rule_verdicts_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        get_query_plan(rule_verdicts(spark, sample_dir), "simple"),
    )
