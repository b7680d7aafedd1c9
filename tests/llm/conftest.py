import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_corpus

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "id ids score kept n_tokens n_words count label length vector secrets held_out document".split()


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Edge-case and very long texts, a duplicate row, a null ID, nulls in every column and conflicting column names."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(30_000, seed=1),
        generate_text(50, seed=2),
        generate_text(60, seed=3),
    ]
    ids = [*range(len(texts)), len(texts) - 1, None]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        ids,
        [*texts, texts[-1], "no id"],
        CONFLICTING_COLUMN_NAMES,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], [], [])
