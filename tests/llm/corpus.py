"""Helpers for building small tables for the corpus tests. All texts are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.frames import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "word",
    "  two  spaces   and a trailing one ",
    "two trailing  ",
    "line\r\nbreaks\n\n\nand\ttabs \n x",
    "It's we'll THEY'RE 1234567 3.14 !!! ...",
    "<s> </s> <unk> <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> <0x0A>",
    "marks ▁ as▁spaces▁ ▁",
    "Straße İstanbul ΟΔΟΣ ǅ ﬁ é ́ café  voilà  x",
    "no  break    wide　  next\u0085  line ᠎  x\x1c  \x1f y",
    "日本語のテキスト привет мир 👩‍👩‍👧 🙂🙂",
    "nul\x00 and � and \U0010ffff",
    "x" * 20_000,
    "same same",
    "same same",
]


def generate_text(
    num_words: int, seed: int, syllables: str = "ba ke li mo nu ra se ti vo wu"
) -> str:
    """Generate a text of random words, each with two to five syllables."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 5))) for _ in range(num_words)
    )


def generate_fuzz_texts(num_texts: int) -> list[str]:
    """Generate random strings from the characters that most often cause tokenizer mismatches."""
    rng = random.Random(5)
    parts = [*"   \n\t\r'sStT1.éß日🙂▁ \u0085 ́", "the", "ing", "'ll", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(num_texts)]


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return create_local_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(2)


def column(df: DataFrame, column_name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return (
        df.select("doc_id", df[column_name].alias("value"))
        .toArrow()
        .sort_by("doc_id")["value"]
        .to_pylist()
    )


def read_sample_table(data_dir: str, table_name: str) -> pa.Table:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])


def write_corpus(
    output_dir: Path,
    ids: Sequence[int | None],
    texts: Sequence[str | None],
    extra_column_names: Sequence[str],
) -> str:
    """Write all four input tables with the given IDs, texts and extra columns. The remaining columns include nulls."""

    def cycle_values(data_type: pa.DataType, *values: object) -> pa.Array:
        return pa.array(
            [values[(row_id or 0) % len(values)] for row_id in ids], data_type
        )

    id_array = pa.array(ids, pa.int64())
    text_array = pa.array(texts, pa.string())
    metadata_columns = {
        "source": cycle_values(pa.string(), None),
        "n_chars": cycle_values(pa.int64(), None),
    }
    tables = {
        "documents": {
            "doc_id": id_array,
            "text": text_array,
            "lang": cycle_values(pa.string(), "en", "fr", None),
            **metadata_columns,
        },
        "labels": {
            "doc_id": id_array,
            "quality": cycle_values(pa.int32(), 1, 1, 1, 0, None),
        },
        "embeddings": {
            "vec_id": id_array,
            "embedding": cycle_values(
                pa.list_(pa.float32()), [1, 2], None, [0, 0], [2, 1]
            ),
        },
        "pages": {
            "page_id": id_array,
            "url": cycle_values(pa.string(), None, "http://example.com/a b\r\n"),
            "html": text_array,
        },
    }
    extra_columns = dict.fromkeys(
        extra_column_names, cycle_values(pa.string(), "extra")
    )
    for table_name, columns in tables.items():
        pq.write_table(
            pa.table(columns | extra_columns), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)
