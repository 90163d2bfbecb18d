"""Full-model data quality checks, computed incrementally from the changed rows.

Bronze, silver and the fact table have one row per sale. The warehouse stores the check counts for each of them,
plus per-key fact sums for the marts. These running totals are updated from the merges and are about the size of the
dimensions. The results match those of a full table scan.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.models.marts import MARTS, totals_per_key
from tallyhouse.models.registry import BRONZE, FACTS, MODELS, SILVER
from tallyhouse.quality.checks import Check, tally
from tallyhouse.quality.suite import run_warehouse_checks
from tallyhouse.storage.table import Table
from tallyhouse.storage.totals import RunningTotals

if TYPE_CHECKING:
    from tallyhouse.plans.warehouse import Warehouse

_MART_SUMS = "mart_sums"


def totals_tables(warehouse: "Warehouse") -> dict[str, tuple[Table, Table]]:
    """Return the (source table, totals table) pair for each set of running totals used by the checks."""
    sources = {
        SILVER: warehouse.table(SILVER),
        FACTS: warehouse.table(FACTS),
        _MART_SUMS: warehouse.table(FACTS),
    }
    if not warehouse.external_landing:
        sources[BRONZE] = warehouse.landing.table
    totals_folder = partial(warehouse.folder, "audit", "totals")
    return {
        name: (source, Table(warehouse.spark, totals_folder(name)))
        for name, source in sources.items()
    }


def marts_from_totals(
    warehouse: "Warehouse", names: Collection[str]
) -> dict[str, DataFrame]:
    """Compute the named marts from up-to-date totals, avoiding a full fact table scan. Redefined marts are skipped."""
    marts = [
        mart
        for mart in MARTS
        if mart.name in names and warehouse.models[mart.name] == MODELS[mart.name]
    ]
    if not marts:
        return {}
    mart_sums = RunningTotals(
        *totals_tables(warehouse)[_MART_SUMS],
        totals_per_key,
        ("rows", "valued_rows", "exact"),
    )
    totals_df = mart_sums.catch_up().withColumn(
        "exact", when(col("valued_rows") > 0, col("exact"))
    )
    return {
        mart.name: mart.revenue_from_totals(totals_df, warehouse.read(mart.dimension))
        for mart in marts
    }


def run_model_checks(
    warehouse: "Warehouse", checks: Sequence[Check], overrides: Mapping[str, DataFrame]
) -> DataFrame:
    """Run one model's checks on its DataFrame in `overrides` if present, otherwise on all its current rows."""
    name, counts_df = checks[0].model_name, None

    def read_current(model_name: str) -> DataFrame:
        is_view = warehouse.models[model_name].materialization == "view"
        return (
            warehouse.views.preview(model_name)
            if is_view
            else warehouse.read(model_name)
        )

    relations = {
        check.parent_name: read_current(check.parent_name)
        for check in checks
        if check.parent_name
    }
    relations[name] = overrides[name] if name in overrides else read_current(name)
    if name not in overrides and (tables := totals_tables(warehouse).get(name)):
        fingerprint = repr([replace(check, error_over=0) for check in checks])
        count_fn = partial(tally, checks=checks, key=tables[0].key)
        counts_df = RunningTotals(
            *tables, count_fn, ["row_count"], fingerprint
        ).catch_up()
    return run_warehouse_checks(relations, checks, counts_df)
