"""Warehouse views: track which table versions they read and keep their SQL registrations up to date."""

import zlib
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from threading import RLock
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from tallyhouse.models.descriptions import documentation
from tallyhouse.models.registry import BRONZE
from tallyhouse.plans.catalog import model_sql, refresh_catalog
from tallyhouse.storage.table import MissingTableError, Snapshot

if TYPE_CHECKING:
    from tallyhouse.plans.warehouse import Warehouse


class Views:
    """Manage a warehouse's views, which are stored as journal records rather than materialized.

    A view reads the current versions of its input tables, unless a gated build pins it to earlier ones. It is
    registered in the session as `sql_name`, and in the catalog by schema and name once the warehouse is published there.
    """

    def __init__(self, warehouse: "Warehouse"):
        self._warehouse = warehouse
        self._lock = RLock()
        self._stale: set[str] | None = None

    def sql_name(self, name: str) -> str:
        """Return the temporary view name. Its hash suffix distinguishes warehouses that share a session."""
        warehouse = self._warehouse
        folder = warehouse.folder(warehouse.models[name].layer)
        return f"{warehouse.schema_name(warehouse.models[name].layer)}_{name}_{zlib.crc32(folder.encode()):08x}"

    def record(self, name: str) -> dict:
        record = self._warehouse.table(name).journal.latest()
        if record is None:
            raise MissingTableError(
                f"the view {name} isn't published in {self._warehouse.location}"
            )
        return record

    def inputs(self, name: str, held: bool = True) -> list[Snapshot]:
        """Return the input snapshots that a view reads. If `held` is False, ignore pins and use the current ones."""
        if name == BRONZE:
            return [self._warehouse.landed()]
        versions = self.record(name)["held_at"] if held else {}
        tables = {
            table: self._warehouse.table(table)
            for table in self._warehouse.models[name].inputs
        }
        return [
            table.snapshot(versions[name]) if versions else table.current()
            for name, table in tables.items()
        ]

    def read(self, name: str) -> DataFrame:
        """Read a published view, respecting any pinned versions."""
        return self._rows(name, held=bool(self.record(name)["held_at"]))

    def preview(self, name: str) -> DataFrame:
        """Return the rows that the view would contain if it were published now."""
        return self._rows(name, held=False)

    def publish(self, name: str) -> None:
        """Publish a view so that it tracks its current input tables. Fails if it can't be resolved against them."""
        record = {"held_at": {}, "documentation": documentation(name)}
        if name == BRONZE:
            record["landing_table"] = self._warehouse.external_landing
        df = self.preview(name)
        journal = self._warehouse.table(name).journal
        if journal.latest() != record:
            journal.append(record)
        with self._lock:
            self._name_in_session(name, df)
            refresh_catalog(self._warehouse, [name])
            if self._stale:
                self._stale.discard(name)

    def hold(self, name: str) -> None:
        """Pin a view to the table versions it currently reads until it is republished. No-op if it is unpublished."""
        record = self._warehouse.table(name).journal.latest()
        if record and not record["held_at"]:
            input_snapshots = zip(
                self._warehouse.models[name].inputs, self.inputs(name), strict=True
            )
            pinned_versions = {
                table: snapshot.version for table, snapshot in input_snapshots
            }
            self._warehouse.table(name).journal.append(
                record | {"held_at": pinned_versions}
            )

    def follow(self, table_name: str) -> None:
        """Refresh the SQL registrations that depend on a table so that they read its new version."""
        names = {
            name
            for name in self._warehouse.models
            if table_name in (name, *self._viewed(name))
        }
        with self._lock:
            if self._stale is None:
                self._refresh(names)
            else:
                self._stale |= names

    @contextmanager
    def following_at_end(self) -> Iterator[None]:
        """Defer refreshes until the block exits, so each SQL registration is refreshed once across multiple writes."""
        self._stale = set()
        try:
            yield
        finally:
            with self._lock:
                names, self._stale = self._stale, None
                self._refresh(names)

    def _viewed(self, name: str) -> tuple[str, ...]:
        model = self._warehouse.models[name]
        return model.inputs if model.materialization == "view" else ()

    def _rows(self, name: str, held: bool) -> DataFrame:
        return self._warehouse.models[name].define(
            *(snapshot.read() for snapshot in self.inputs(name, held))
        )

    def _refresh(self, names: Collection[str]) -> None:
        names = [name for name in names if self._warehouse.is_published(name)]
        for name in filter(self._viewed, names):
            self._name_in_session(name, self.read(name))
        refresh_catalog(self._warehouse, names)

    def _name_in_session(self, name: str, df: DataFrame) -> None:
        warehouse = self._warehouse
        if name == BRONZE and warehouse.external_landing:
            # The external table changes without notification. A SQL-defined view re-lists its files on every read.
            warehouse.spark.sql(
                f"CREATE OR REPLACE TEMP VIEW {self.sql_name(name)} AS {model_sql(warehouse, name)}"
            )
        else:
            df.createOrReplaceTempView(self.sql_name(name))
