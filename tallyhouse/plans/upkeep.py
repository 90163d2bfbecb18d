"""Warehouse storage maintenance."""

from collections import defaultdict
from collections.abc import Iterator

from tallyhouse.models.marts import MARTS
from tallyhouse.plans.inspection import totals_tables
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.storage.files import list_names
from tallyhouse.storage.table import Table
from tallyhouse.storage.totals import get_source_version
from tallyhouse.streaming.serving import MaintainMonthlyRevenue


def stored_tables(warehouse: Warehouse) -> list[Table]:
    """Return every published table that a target reads or writes."""
    spark = warehouse.spark
    tables = [
        *warehouse.landing.tables,
        warehouse.check_results,
        warehouse.invalid_values,
    ]
    tables += [
        warehouse.table(name)
        for name, model in warehouse.models.items()
        if model.materialization != "view"
    ]
    tables += [totals_table for _, totals_table in totals_tables(warehouse).values()]
    for parent in (warehouse.folder("streams"), warehouse.landing.declared_folder):
        for folder in (f"{parent}/{name}" for name in list_names(spark, parent)):
            tables += [
                Table(spark, f"{folder}/{name}") for name in list_names(spark, folder)
            ]
    return [table for table in tables if table.journal]


def find_obsolete_paths(warehouse: Warehouse, keep_versions: int) -> Iterator[str]:
    """Yield the paths that are safe to delete because no recent version, pinned mart or running total needs them."""
    pinned_versions = defaultdict(set)
    for target in warehouse.targets():
        stream_totals = MaintainMonthlyRevenue(target).totals
        for source, totals_table in (
            *totals_tables(target).values(),
            (stream_totals.source, stream_totals.store),
        ):
            if snapshot := totals_table.snapshot():
                pinned_versions[source.folder].add(get_source_version(snapshot))
        for mart in filter(target.is_published, (mart.name for mart in MARTS)):
            for name, version in target.views.record(mart)["held_at"].items():
                pinned_versions[target.table(name).folder].add(version)
    for table in stored_tables(warehouse):
        yield from table.obsolete_parts(keep_versions, pinned_versions[table.folder])
