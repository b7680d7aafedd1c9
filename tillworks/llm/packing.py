"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

The packing plan is built from the histogram of chunk lengths (see ``packing_plan``). It assigns a position to the
n-th chunk of each length, so the cluster only needs to compute row numbers within each length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.batches import sanitize_text, with_computed_columns
from tillworks.llm.blocks import materialize_for_join
from tillworks.llm.document_tokens import load_encoder
from tillworks.llm.fragments import TOKEN_ID_DTYPE
from tillworks.llm.packing_plan import Layout, plan_layouts
from tillworks.operators.frames import materialize, create_local_df
from tillworks.operators.joins import join_dimension
from tillworks.operators.running import with_row_number
from tillworks.session import unique_name

_SLOT_SCHEMA = "length long, first_number long, last_number long, first_sequence long, per_sequence long, first_offset long"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_token: int,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Tokenize each document, append ``end_token``, and split it into chunks of at most ``capacity`` tokens.

    Returns the id, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids`` (little-endian 32-bit token
    ids as binary). A null or empty text produces only the end token. Duplicate rows and rows with a null id are
    chunked like any other, and other columns are ignored. The tokenizer file is read where the job is submitted.
    """
    encode = load_encoder(tokenizer_path)
    end_bytes = end_token.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
    chunk_bytes = capacity * TOKEN_ID_DTYPE.itemsize

    def chunk_texts(texts: pa.Array) -> list[list[list[bytes]]]:
        token_ids, offsets = encode(texts)
        documents = (
            token_ids[start:end].astype("<u4").tobytes() + end_bytes
            for start, end in pairwise(offsets)
        )
        return [
            [
                [
                    doc[start : start + chunk_bytes]
                    for start in range(0, len(doc), chunk_bytes)
                ]
                for doc in documents
            ]
        ]

    texts = docs.select(id_column, sanitize_text(text_column)).toDF("id", "text")
    return (
        with_computed_columns(texts, col("text"), "pieces array<binary>", chunk_texts)
        .select("id", posexplode("pieces").alias("piece", "ids"))
        .select(
            col("id").alias(id_column),
            "piece",
            (col("piece").cast("long") * capacity).alias("start"),
            (octet_length("ids") / TOKEN_ID_DTYPE.itemsize)
            .cast("long")
            .alias("length"),
            "ids",
        )
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    depth: int = 4,
    key_columns: Iterable[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` so that chunks fill each sequence contiguously from offset 0.

    Accepts any rows with a ``length`` from 1 to ``capacity``; other lengths raise ``ValueError``. ``depth`` limits
    the chunks per fitted pattern, not per sequence. Chunks of equal length are ordered by a hash of ``key_columns``,
    so the result is deterministic. Duplicate rows each get their own position, and empty input yields no sequences.

    Only the histogram (at most ``capacity`` counts) is collected. Row numbers are computed in ranges across many
    tasks, regardless of how many chunks have the same length.
    """
    row_id_column = unique_name("_row")
    indexed = materialize(
        chunks.drop("sequence_id", "offset").withColumn(
            row_id_column, monotonically_increasing_id()
        )
    )
    lengths = indexed.select(
        row_id_column, col("length").cast("long"), xxhash64(*key_columns).alias("order")
    )
    histogram = dict(
        lengths.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    slots = create_local_df(
        chunks.sparkSession,
        _iter_slots(plan_layouts(histogram, capacity, depth)),
        _SLOT_SCHEMA,
    )
    numbered = with_row_number(
        lengths, ["order", row_id_column], "number", group=["length"]
    )
    in_slot_range = col("number").between(col("first_number"), col("last_number"))
    index_in_slot = col("number") - col("first_number")
    assignments = join_dimension(
        numbered, materialize_for_join(slots), ["length"], "inner", in_slot_range
    ).select(
        row_id_column,
        (
            col("first_sequence")
            + call_function("div", index_in_slot, col("per_sequence"))
        ).alias("sequence_id"),
        (
            col("first_offset") + index_in_slot % col("per_sequence") * col("length")
        ).alias("offset"),
    )
    return indexed.join(assignments, row_id_column).drop(row_id_column)


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    chunks = sort_array(
        collect_list(struct("offset", col(id_column).alias("id"), "ids"))
    ).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    sequences = (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select("sequence_id", "pieces.id", "pieces.offset", token_ids)
    )
    return sequences.toDF("sequence_id", "doc_ids", "offsets", "ids")


def _iter_slots(layouts: Iterable[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per run of each layout, with its range of chunk row numbers and the first chunk's position."""
    assigned_counts, sequence_id = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in layout.runs:
            first_number = assigned_counts[length] + 1
            assigned_counts[length] += per_sequence * layout.repeats
            yield length, first_number, assigned_counts[
                length
            ], sequence_id, per_sequence, offset
            offset += length * per_sequence
        sequence_id += layout.repeats
