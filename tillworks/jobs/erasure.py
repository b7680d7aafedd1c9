"""Erase customer data from every layer while retaining the customers' sales.

Erasure requests are recorded first, which immediately blocks those customers from all later loads. Stored loads that
still contain an erased customer are then rewritten under their original load IDs. This keeps progress, checkpoints
and gold table metadata valid, so the next refresh is still incremental.
"""

from collections.abc import Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trim

from tillworks.feeds import CUSTOMERS
from tillworks.functions.money import sum_or_zero
from tillworks.jobs.maintenance import find_obsolete_folders
from tillworks.jobs.medallion import Medallion
from tillworks.jobs.upserts import CurrentCustomers, CustomerHistory
from tillworks.operators.frames import materialize, union_by_name
from tillworks.operators.joins import join_dimension
from tillworks.session import run_concurrently
from tillworks.storage.folders import Folder
from tillworks.storage.keyed import MergeTable, loads_of
from tillworks.storage.loads import LOAD_COLUMN, LoadTable
from tillworks.storage.warehouse import Warehouse

# Customer attributes denormalized onto orders, excluding the customer ID.
_ORDER_PII_COLUMNS = ("customer_name", "customer_region")


class CustomerErasure:
    """Erases customer data from a warehouse, including its downstream history and current-customer tables."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._medallion = Medallion(warehouse)
        self._customers = self._medallion.feeds[CUSTOMERS]
        self._erased = self._customers.erased
        job_warehouse = self._medallion.follower_home(warehouse, CUSTOMERS)
        self.history = CustomerHistory(job_warehouse)
        self._followers = (self.history, CurrentCustomers(job_warehouse))

    def erase(self, requests_df: DataFrame) -> None:
        """Delete the rows for each requested ``customer_id`` and null out the name and region on their orders.

        IDs are trimmed, deduplicated and matched case-sensitively. Null and blank IDs are ignored; unknown IDs are
        still blocked. Each call also reapplies earlier requests, so it resumes an interrupted erasure and is
        idempotent after a completed one. Obsolete copies of the tables remain until ``purge`` is called.
        """
        # Catch up downstream jobs first so they do not depend on loads that are about to be superseded.
        for job in self._followers:
            if job.table.checkpoint.exists():
                job.follow(self._medallion.bronze_stream)
        self._record(requests_df)

        gold = self._medallion.gold
        tables = [
            self._customers.bronze,
            self._customers.silver,
            gold["dim_customer"],
            gold["gold_customer_metrics"],
        ]
        tables += [
            table for job in self._followers for table in (*job.state, job.table)
        ]
        steps = [partial(self._rewrite, table) for table in tables]
        steps.append(partial(self._rewrite, gold["fact_orders"], _ORDER_PII_COLUMNS))
        run_concurrently(self.warehouse.spark, steps)

    def purge(self) -> list[Folder]:
        """Delete obsolete folders written by this run, and return those from other runs without modifying them.

        An erasure is final once the returned folders have expired. Call this only after all streams have caught up.
        """
        root = self.warehouse.root
        gold = self._medallion.gold
        base_dirs = [
            root / "feeds" / CUSTOMERS.name,
            root / "followers" / CUSTOMERS.name,
        ]
        base_dirs += [
            gold[name].folder
            for name in ("dim_customer", "fact_orders", "gold_customer_metrics")
        ]
        obsolete_folders = [
            folder
            for base_dir in base_dirs
            for folder in find_obsolete_folders(base_dir)
        ]
        self.warehouse.discard_own_writes(obsolete_folders)
        return [folder for folder in obsolete_folders if folder.size()]

    def report(self) -> DataFrame:
        """Return each erased customer's deleted row, blocked record and retained order counts, and order total."""
        erased = self._erased.read()
        orders = self._medallion.gold["fact_orders"]
        blocked = self._customers.blocked
        zeros = {
            "blocked_records": lit(0),
            "orders_kept": lit(0),
            "order_total": lit(0).cast("decimal(18,2)"),
        }
        dfs = [erased.withColumns(zeros)]
        if blocked.exists():
            dfs.append(blocked.read())
        if orders.exists():
            # An order's customer never changes, so it is safe to filter before resolving the latest row versions.
            order_versions_df, _ = self._erased.split(orders.changes.after(None))
            retained_df = orders.latest(order_versions_df)
            dfs.append(
                retained_df.select(
                    "customer_id", lit(1).alias("orders_kept"), "order_total"
                )
            )
        counts = (
            F.sum(name).alias(name)
            for name in (*erased.columns[1:], "blocked_records", "orders_kept")
        )
        return (
            union_by_name(dfs)
            .groupBy("customer_id")
            .agg(*counts, sum_or_zero("order_total").alias("total_kept"))
        )

    def _record(self, requests_df: DataFrame) -> None:
        """Record newly requested customer IDs with the number of rows to be deleted for each."""
        customer_id = trim("customer_id").alias("customer_id")
        ids_df = (
            requests_df.select(customer_id).filter(col("customer_id") != "").distinct()
        )
        ids_df = materialize(self._erased.other_records(ids_df))
        if self._erased.exists() and ids_df.isEmpty():
            return
        layers = self._customers
        tables = {
            "bronze_rows": layers.bronze,
            "silver_rows": layers.silver,
            "history_rows": self.history.table,
        }
        dfs = [ids_df.withColumns(dict.fromkeys(tables, lit(0)))] + [
            join_dimension(
                table.read().select(customer_id, lit(1).alias(name)),
                ids_df,
                ["customer_id"],
                "left_semi",
            )
            for name, table in tables.items()
            if table.exists()
        ]
        counts_df = (
            union_by_name(dfs)
            .groupBy("customer_id")
            .agg(*(F.sum(name).alias(name) for name in tables))
        )
        self._erased.append(counts_df, self._erased.next_load())

    def _rewrite(
        self, table: LoadTable | MergeTable, columns_to_null: Sequence[str] = ()
    ) -> None:
        """Delete erased customers' rows, or just clear ``columns_to_null`` if given. Unaffected loads are skipped."""
        if not table.exists():
            return
        log = loads_of(table)
        matched_df, _ = self._erased.split(log.after(None))
        if columns_to_null:
            matched_df = matched_df.dropna(how="all", subset=columns_to_null)
        load_ids = [
            load_id
            for (load_id,) in matched_df.select(LOAD_COLUMN).distinct().collect()
        ]
        for is_affected, group in groupby(
            log.parts(), lambda part: any(map(part.holds, load_ids))
        ):
            if is_affected:
                erased_df, retained_df = self._erased.split(
                    log.read_parts(affected_parts := list(group))
                )
                if columns_to_null:
                    retained_df = union_by_name(
                        [retained_df, erased_df.drop(*columns_to_null)]
                    )
                log.replace_parts(affected_parts, retained_df)
        table.publish()
