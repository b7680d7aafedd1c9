"""Streaming deduplication with bounded state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tillworks.feeds import ARRIVAL_ORDER
from tillworks.operators.dedup import first_per_key
from tillworks.operators.joins import narrowed_to, anti_join
from tillworks.storage.loads import LoadTable
from tillworks.storage.warehouse import Warehouse, quote_sql_string
from tillworks.streaming.triggers import run_available_now


class BoundedDeduplicator:
    """Deduplicates records by key within ``state_ttl``, an interval on ``landed_at`` such as '21 days'.

    Within a load, the earliest record per key is kept. There is no watermark, so a record with a new key is never
    dropped as late. Each load writes a snapshot of the unexpired keys, which is the only state the next load reads.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, key: Sequence[str], state_ttl: str
    ):
        self.key = list(key)
        self.memory = expr(f"INTERVAL {quote_sql_string(state_ttl)}")
        self.table = LoadTable(
            warehouse, name, "silver", "Records that repeat no recent one."
        )
        self.remembered = LoadTable(
            warehouse,
            f"{name}_keys",
            "silver",
            "After each load, the keys not yet expired.",
        )

    def follow(self, stream_df: DataFrame) -> None:
        """Deduplicate and store the records added to the stream since the last call. Keys must be non-null."""
        run_available_now([stream_df], self.table, self._add)

    def _add(self, batch_df: DataFrame, load_id: int) -> None:
        deduped_df = first_per_key(batch_df, self.key, ["landed_at", *ARRIVAL_ORDER])
        state_df = self.remembered.previous(load_id)
        if state_df is not None:
            deduped_df = anti_join(
                deduped_df,
                narrowed_to(state_df.select(self.key), batch_df.select(self.key)),
            )
        self.table.append(deduped_df, load_id)

        new_keys = self.table.load(load_id).select(*self.key, "landed_at")
        keys = new_keys if state_df is None else new_keys.union(state_df)
        expiry_cutoff = batch_df.agg(F.max("landed_at") - self.memory).scalar()
        self.remembered.append(
            keys.filter(coalesce(col("landed_at") >= expiry_cutoff, lit(True))), load_id
        )
