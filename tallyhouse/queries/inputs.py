"""Access to the input tables and the derived DataFrames that the queries share."""

import posixpath
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import gold, silver
from tallyhouse.operators.frames import repartition_small_scan
from tallyhouse.operators.merge import (
    flag_upsert_states,
    high_water_mark,
    filter_after_watermark,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schemas import FEED_SCHEMA, LANDING_SCHEMA, RULES_SCHEMA
from tallyhouse.session import run_concurrently
from tallyhouse.sources.exports import Exports, open_exports
from tallyhouse.sources.parquet import read_parquet
from tallyhouse.sources.rows import get_latest_rows
from tallyhouse.storage.scratch import Scratch
from tallyhouse.storage.table import Table


@dataclass(frozen=True)
class Inputs:
    """The Parquet input tables in `folder`, each opened on first use.

    * `customer_transactions.parquet`: the landing table as of the last load.
    * `transaction_feed.parquet`: delivered rows that aren't loaded yet.
    * `csv_files.parquet` and `csv_lines.parquet`, or `*.csv` files: exports that aren't loaded yet.
    * `check_rules.parquet`: user-defined data quality rules.

    Queries write side outputs to `store`. If it isn't set, they last only for the lifetime of the application.
    """

    spark: SparkSession
    folder: str
    store: str | None = None

    def location(self, table: str) -> str:
        return posixpath.join(self.folder, f"{table}.parquet")

    @cached_property
    def landed(self) -> DataFrame:
        return read_parquet(
            self.spark, self.location("customer_transactions"), LANDING_SCHEMA
        )

    @cached_property
    def feed(self) -> DataFrame:
        return read_parquet(self.spark, self.location("transaction_feed"), FEED_SCHEMA)

    @cached_property
    def rules(self) -> DataFrame:
        return read_parquet(self.spark, self.location("check_rules"), RULES_SCHEMA)

    @cached_property
    def exports(self) -> Exports:
        return open_exports(self.spark, self.folder)

    @cached_property
    def scratch(self) -> Scratch:
        return Scratch(self.spark)

    @cached_property
    def silver(self) -> DataFrame:
        return silver.transaction(repartition_small_scan(self.landed, "transaction_id"))

    @cached_property
    def facts(self) -> DataFrame:
        return gold.transaction_fct(self.silver)

    @cached_property
    def calendar(self) -> DataFrame:
        return gold.date_dim(self.spark)

    def members(self, dimension: gold.Dimension) -> DataFrame:
        """Return a dimension's members for an initial build, as a lazy query over the landing table."""
        return dimension.members(silver.trim_source_columns(self.landed))

    def staged_members(self, *dimensions: gold.Dimension) -> list[DataFrame]:
        """Materialize each dimension's members, so Spark knows their sizes and broadcasts small ones in fact joins."""
        return run_concurrently(
            self.spark,
            [partial(self.scratch.stage, self.members(dim)) for dim in dimensions],
        )

    def new_rows(self) -> DataFrame:
        """Return the latest feed rows after the high-water mark, as landing rows."""
        return get_latest_rows(
            filter_after_watermark(
                self.feed, high_water_mark(self.landed), "delivered_at"
            )
        )

    def facts_around_feed(self) -> DataFrame:
        """Return facts flagged as present `before` and `after` landing the feed and running an incremental build."""
        changes = self.scratch.stage(
            gold.transaction_fct(silver.transaction_changes(self.new_rows()))
        )
        return flag_upsert_states(self.facts, changes, ["transaction_id"])

    def empty_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, Scratch(self.spark).folder)

    def new_warehouse(self) -> Warehouse:
        """Create a warehouse with no models built, seeded with the input landing table without copying its data."""
        warehouse = self.empty_warehouse()
        warehouse.landing.table.adopt(self.location("customer_transactions"))
        return warehouse

    def output_folder(self, name: str) -> str:
        return posixpath.join(self.store or self.scratch.folder, name)

    def output_table(self, name: str) -> Table:
        return Table(self.spark, self.output_folder(name))
