"""Aggregates over a merged table, maintained incrementally from its changes instead of recomputed in full."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.operators.frames import union_all
from tallyhouse.storage.table import Snapshot, Table


@dataclass(frozen=True)
class RunningTotals:
    """The result of applying `summarize` to `source`, materialized in `store` with the source version it reflects.

    `measures` must be additive across sets of rows with disjoint keys, and the first must be a count. All other
    columns are grouping columns. Stored totals are reused only if their source and `recipe` match.
    """

    source: Table
    store: Table
    summarize: Callable[[DataFrame], DataFrame]
    measures: Sequence[str]
    recipe: str = ""

    def catch_up(self) -> DataFrame:
        """Refresh and return the totals, adding newly written rows and retracting the rows they replaced.

        The totals are computed in full on the first run and after the source is overwritten.
        """
        current = self.source.current()
        stored = self.store.snapshot()
        recipe = [self.source.folder, self.recipe]
        processed_version = (
            get_source_version(stored)
            if stored and stored.progress["recipe"] == recipe
            else 0
        )
        if processed_version == current.version:
            return stored.read()
        if processed_version < current.origin:
            totals = self.summarize(current.read())
        else:
            new_rows = current.read(since_version=processed_version)
            replaced_rows = current.replaced_in(self.source.snapshot(processed_version))
            retractions = self.summarize(replaced_rows).withColumns(
                {name: -col(name) for name in self.measures}
            )
            partial_totals = union_all(
                [stored.read(), self.summarize(new_rows), retractions]
            )
            group_columns = [
                name for name in partial_totals.columns if name not in self.measures
            ]
            totals = partial_totals.groupBy(group_columns).agg(
                *(F.sum(name).alias(name) for name in self.measures)
            )
        progress = {"source_version": current.version, "recipe": recipe}
        return self.store.replace(
            totals.filter(col(self.measures[0]) != 0), progress
        ).read()


def get_source_version(totals: Snapshot) -> int:
    """Return the source version the totals reflect. The next refresh reads that version, so it must be retained."""
    return totals.progress["source_version"]
