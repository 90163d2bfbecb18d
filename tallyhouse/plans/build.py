"""Run a warehouse build: update the models stage by stage and run their data quality checks."""

import logging
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from concurrent.futures import Future
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import partial
from threading import Lock
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, when

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.models.descriptions import documentation
from tallyhouse.models.marts import MARTS
from tallyhouse.models.registry import (
    BRONZE,
    LAYERS,
    SILVER,
    STAGES,
    Model,
    with_downstream,
)
from tallyhouse.models.silver import repartition_by_day, invalid_values
from tallyhouse.operators.frames import (
    literal_rows,
    parameterized_literal,
    raise_if_any_rows,
)
from tallyhouse.plans.increments import (
    Cursor,
    Increment,
    get_cursor,
    next_increment,
    read_since_cursor,
)
from tallyhouse.plans.inspection import marts_from_totals, run_model_checks
from tallyhouse.quality.checks import Check
from tallyhouse.quality.suite import REPORT_COLUMNS, WAREHOUSE_CHECKS
from tallyhouse.session import JobPool, run_concurrently
from tallyhouse.storage.table import Snapshot, Table

if TYPE_CHECKING:
    from tallyhouse.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

_CHECK_STATUSES = ("pass", "warn", "error")


@dataclass(frozen=True, kw_only=True)
class BuildOptions:
    """Configuration for a warehouse build.

    Attributes:
        checks: The data quality checks to run and record for the models being built.
        check_changes_only: Check only the rows that this build ingests or writes, and skip the marts. This validates
            a batch in isolation, but misses duplicates of values in existing rows.
        gate_from: The first layer in which a failed check blocks downstream models. If None, failures block nothing.
            If set, the marts keep serving their previous data until a build finishes without errors.
        full_refresh: Rebuild the incremental tables from scratch.
        take_late_rows: Also merge newly landed rows with a timestamp at or before the high-water mark. In an
            externally managed landing table, these can't be distinguished from existing rows.
        skip_static: Don't rebuild the calendar table if it already exists.
        strict: Fail on invalid dates and numbers, which would otherwise become null, and list them in
            `Warehouse.invalid_values`.
    """

    checks: Sequence[Check] = WAREHOUSE_CHECKS
    check_changes_only: bool = False
    gate_from: str | None = None
    full_refresh: bool = False
    take_late_rows: bool = False
    skip_static: bool = True
    strict: bool = False

    def __post_init__(self) -> None:
        if self.gate_from not in (None, *LAYERS):
            raise ValueError(f"unknown layer: {self.gate_from}")
        if self.gate_from and self.check_changes_only:
            raise ValueError(
                "a gate must see whole tables, or the next build would let the failed rows through"
            )

    def forgives(self, layer: str) -> bool:
        """Return whether the layer is upstream of `gate_from`, so its errors are downgraded to warnings."""
        return self.gate_from is not None and LAYERS.index(layer) < LAYERS.index(
            self.gate_from
        )


@dataclass
class BuildResult:
    """The outcome of a warehouse build.

    A model's `status` is either 'skipped' or its most severe check status: 'pass', 'warn' or 'error'. `checks` has
    one row per executed check. `before` and `after` hold each table's snapshots from before and after the build.
    """

    load_time: str = field(
        default_factory=lambda: datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S.%f")
    )
    status: dict[str, str] = field(default_factory=dict)
    checks: list[Row] = field(default_factory=list)
    before: dict[str, Snapshot | None] = field(default_factory=dict)
    after: dict[str, Snapshot] = field(default_factory=dict)

    def earlier_rows(self, name: str) -> DataFrame:
        """Return the rows that a table contained before the build."""
        before = self.before[name]
        return before.read() if before else self.after[name].read().limit(0)

    def written_rows(self, name: str) -> DataFrame:
        """Return the rows that the build wrote to a table."""
        before = self.before[name]
        return self.after[name].read(since_version=before.version if before else 0)


class QualityGateError(RuntimeError):
    """Raised when a build fails its quality gate. Models that aren't downstream of the failure are still built."""

    def __init__(self, result: BuildResult):
        failed = ", ".join(
            name for name, status in result.status.items() if status == "error"
        )
        super().__init__(f"checks failed on {failed}")
        self.result = result


class BuildRun:
    """A single execution of `Warehouse.build`."""

    def __init__(self, warehouse: "Warehouse", options: BuildOptions):
        self.warehouse = warehouse
        self.options = options
        self.result = BuildResult()
        self._landed: dict[Cursor | None, Increment] = {}
        self._lock = Lock()

    def run(self, selected: Collection[str]) -> BuildResult:
        if self.options.gate_from:
            for mart in with_downstream(selected).intersection(
                mart.name for mart in MARTS
            ):
                self.warehouse.views.hold(mart)
        self._run_stages(selected)
        if self.result.checks:
            report = literal_rows(
                self.warehouse.spark, self.result.checks, **REPORT_COLUMNS
            )
            self.warehouse.check_results.merge(
                report.withColumn(
                    "checked_at", timestamp_ntz_literal(self.result.load_time)
                )
            )
        if self.options.gate_from and "error" in self.result.status.values():
            raise QualityGateError(self.result)
        return self.result

    def _run_stages(self, selected: Collection[str]) -> None:
        """Run each stage, overlapping its checks with the next stage's writes unless a quality gate is set.

        Only this thread records check results. Without a gate they are recorded last, so errors block nothing.
        """
        spark = self.warehouse.spark
        views = self.warehouse.views
        pending_models, pending_checks = set(selected), [
            check for check in self.options.checks if check.model_name in selected
        ]
        check_futures: list[Future] = []
        with JobPool(spark) as pool:
            for stage in STAGES:
                names = [model.name for model in stage if model.name in selected]
                run_concurrently(
                    spark,
                    [
                        partial(self._materialize, model)
                        for model in self._unblocked(names)
                    ],
                )
                # Defer each check until its parent model is also built.
                pending_models.difference_update(names)
                ready = [
                    check
                    for check in pending_checks
                    if not pending_models & {check.model_name, check.parent_name}
                ]
                pending_checks = [
                    check for check in pending_checks if check not in ready
                ]
                check_futures.append(
                    pool.submit(
                        self._check, self._possible(ready), self._changed_rows(ready)
                    )
                )
                if self.options.gate_from:
                    self._record(check_futures.pop().result())
            run_concurrently(
                spark,
                [
                    partial(views.publish, mart.name)
                    for mart in MARTS
                    if self._may_show(mart.name)
                ],
            )
        for future in check_futures:
            self._record(future.result())

    def _unblocked(self, names: Sequence[str]) -> list[Model]:
        """Return the models with no upstream errors, and mark the rest as skipped."""
        self.result.status |= {
            name: "skipped" if self._is_blocked(name) else "pass" for name in names
        }
        return [
            self.warehouse.models[name]
            for name in names
            if self.result.status[name] == "pass"
        ]

    def _is_blocked(self, name: str) -> bool:
        """Return whether any direct or transitive dependency of the model has a recorded error."""
        upstream = [
            dep
            for dep in self.warehouse.models[name].inputs
            if dep in self.warehouse.models
        ]
        return any(
            self.result.status.get(dep) == "error" or self._is_blocked(dep)
            for dep in upstream
        )

    def _may_show(self, mart: str) -> bool:
        """Return whether the mart can be published.

        A new mart only needs its own lineage to be error-free. Published marts are updated together or not at all.
        """
        if self.result.status.get(mart) not in ("pass", "warn") or self._is_blocked(
            mart
        ):
            return False
        return (
            "error" not in self.result.status.values()
            or not self.warehouse.is_published(mart)
        )

    def _record(self, check_results: Iterable[Row]) -> None:
        for row in check_results:
            self.result.checks.append(row)
            self.result.status[row.model_name] = max(
                self.result.status[row.model_name],
                row.status,
                key=_CHECK_STATUSES.index,
            )

    def _materialize(self, model: Model) -> None:
        """Write a table, or publish the bronze view. Marts are published after their checks."""
        if model.name == BRONZE:
            self.warehouse.views.publish(BRONZE)
        if model.materialization == "view":
            return
        table = self.warehouse.table(model.name)
        before = after = table.snapshot()
        if model.materialization == "incremental":
            after = self._catch_up(
                model, table, None if self.options.full_refresh else before
            )
        elif before is None or not self.options.skip_static:
            after = table.replace(
                model.define(self.warehouse.spark),
                {"documentation": documentation(model.name)},
            )
        self.result.before[model.name], self.result.after[model.name] = before, after
        log.info("%s is at version %d", model.name, after.version)

    def _catch_up(
        self, model: Model, table: Table, snapshot: Snapshot | None
    ) -> Snapshot:
        """Write pending changes to the table, committing the new cursor together with the rows."""
        cursor = get_cursor(snapshot)
        # Only a full load needs repartitioning by day, since incremental batches already cover just recent days.
        rows, new_cursor = self._changes(
            model, cursor, by_day=cursor is None and model.cluster_by is not None
        )
        # An unchanged cursor only implies there is no new data if it has a version or a watermark.
        if new_cursor == cursor and (new_cursor.version or new_cursor.mark):
            return snapshot
        if model.follows_mark:
            rows = rows.withColumn(
                "load_timestamp",
                parameterized_literal(timestamp_ntz_literal(self.result.load_time)),
            )
        write = table.merge if snapshot else table.replace
        return write(
            rows,
            {"cursor": asdict(new_cursor), "documentation": documentation(model.name)},
        )

    def _changes(self, model: Model, cursor: Cursor | None, by_day: bool) -> Increment:
        """Apply the model to its input rows after the cursor. If `by_day`, silver's input is repartitioned by day."""
        if model.inputs == (SILVER,):
            rows, new_cursor = self._new_in_silver(cursor, by_day)
        else:
            landed_rows, new_cursor = (
                self._past_mark(cursor)
                if model.follows_mark
                else self._newly_landed(cursor)
            )
            rows = self.warehouse.models[BRONZE].define(landed_rows)
        if model.name == SILVER:
            if self.options.strict:
                self._refuse_invalid_values(rows)
            rows = repartition_by_day(rows) if by_day else rows
        transform = (
            model.define_changes if cursor and model.define_changes else model.define
        )
        return Increment(transform(rows), new_cursor)

    def _refuse_invalid_values(self, bronze: DataFrame) -> None:
        with self._lock:
            invalid = self.warehouse.invalid_values.replace(invalid_values(bronze))
        raise_if_any_rows(
            invalid.read(),
            f"the values listed in {self.warehouse.invalid_values.folder} are invalid",
        )

    def _newly_landed(self, cursor: Cursor | None) -> Increment:
        snapshot = self.warehouse.landed()
        return Increment(
            read_since_cursor(BRONZE, snapshot, cursor),
            Cursor(BRONZE, snapshot.version, mark=None),
        )

    def _past_mark(self, cursor: Cursor | None) -> Increment:
        """Return the next landing increment, cached per cursor because computing the watermark runs a Spark job."""
        with self._lock:
            if cursor not in self._landed:
                snapshot = self.warehouse.landed()
                self._landed[cursor] = next_increment(
                    BRONZE, snapshot, cursor, self.options.take_late_rows
                )
            return self._landed[cursor]

    def _new_in_silver(self, cursor: Cursor | None, by_day: bool) -> Increment:
        snapshot = self.warehouse.table(SILVER).snapshot()
        if snapshot is None:
            return self._changes(self.warehouse.models[SILVER], cursor, by_day)
        rows = read_since_cursor(SILVER, snapshot, cursor, stamp="landed_at")
        return Increment(
            rows, Cursor(SILVER, snapshot.version, get_cursor(snapshot).mark)
        )

    def _possible(self, checks: Iterable[Check]) -> list[Check]:
        """Exclude checks on skipped models, and relationship checks whose parent is neither built nor published."""
        built = {
            name for name, status in self.result.status.items() if status != "skipped"
        }
        return [
            check
            for check in checks
            if check.model_name in built
            and (
                check.parent_name in (None, *built)
                or self.warehouse.is_published(check.parent_name)
            )
        ]

    def _changed_rows(self, checks: Iterable[Check]) -> dict[str, DataFrame] | None:
        """Return the changed rows of each checked model, or None unless `check_changes_only` is set.

        For tables these are the rows that the build wrote. For bronze they are the rows it is about to ingest.
        """
        if not self.options.check_changes_only:
            return None
        names = {check.model_name for check in checks}
        changes = {
            name: self.result.written_rows(name)
            for name in names & self.result.after.keys()
        }
        if BRONZE in names:
            silver = self.result.before.get(
                SILVER, self.warehouse.table(SILVER).snapshot()
            )
            changes[BRONZE] = self._past_mark(
                None if self.options.full_refresh else get_cursor(silver)
            ).rows
        return changes

    def _check(
        self, checks: Iterable[Check], changes: dict[str, DataFrame] | None
    ) -> list[Row]:
        """Check the models concurrently and return one result row per check."""
        checks_by_model = defaultdict(list)
        for check in checks:
            if changes is None or check.model_name in changes:
                checks_by_model[check.model_name].append(check)
        overrides = (
            marts_from_totals(self.warehouse, checks_by_model)
            if changes is None
            else changes
        )

        def check_model(name: str) -> list[Row]:
            report = run_model_checks(self.warehouse, checks_by_model[name], overrides)
            if self.options.forgives(self.warehouse.models[name].layer):
                report = report.withColumn(
                    "status", when(col("status") == "pass", "pass").otherwise("warn")
                )
            return report.collect()

        reports = run_concurrently(
            self.warehouse.spark,
            (partial(check_model, name) for name in checks_by_model),
        )
        return [row for report in reports for row in report]
