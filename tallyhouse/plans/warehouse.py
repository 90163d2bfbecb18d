"""Warehouse storage layout and the entry points for building and reading models."""

import posixpath
import re
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.registry import BRONZE, FACTS, MODELS, Model
from tallyhouse.plans.build import BuildRun, BuildOptions, BuildResult
from tallyhouse.plans.landing import Landing
from tallyhouse.plans.views import Views
from tallyhouse.storage.files import list_names, qualify_path
from tallyhouse.storage.table import Snapshot, Table

PRODUCTION = "pro"

_IDENTIFIER_PATTERN = re.compile(r"\w+", re.ASCII)


class Warehouse:
    """One target's models under `location`. All targets share the landing table there as a read-only source.

    Production schemas are named after the layers. In any other target, each `user` has their own schemas.

    If `landing_table` is set, the models are built from that externally managed Parquet table instead.
    It is read in place and never written to. The target persists its path for later runs.
    """

    models: Mapping[str, Model] = MODELS

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        target: str = PRODUCTION,
        user: str | None = None,
        landing_table: str | None = None,
    ):
        if target != PRODUCTION and not all(
            _IDENTIFIER_PATTERN.fullmatch(name or "") for name in (target, user)
        ):
            raise ValueError(
                "outside production, a target and a user of letters, digits and underscores are needed"
            )
        self.spark = spark
        self.location = location
        self.target = target
        self.user = user
        self.views = Views(self)
        self.landing = Landing(
            spark, posixpath.join(location, "landing"), on_publish=self._follow_landing
        )
        self.check_results = Table(spark, self.folder("audit", "check_results"))
        self.invalid_values = Table(spark, self.folder("audit", "invalid_values"))
        self._landing_table = landing_table

    def schema_name(self, layer: str) -> str:
        return layer if self.target == PRODUCTION else f"{self.user}_{layer}"

    def folder(self, layer: str, *names: str) -> str:
        return posixpath.join(
            self.location, self.target, self.schema_name(layer), *names
        )

    @cached_property
    def external_landing(self) -> str | None:
        """The path of the externally managed landing table, if there is one."""
        if self._landing_table:
            return qualify_path(self.spark, self._landing_table)
        return (self.table(BRONZE).journal.latest() or {}).get("landing_table")

    def landed(self) -> Snapshot:
        """Return the current snapshot of the landing table."""
        external_path = self.external_landing
        return (
            Snapshot.of_files(self.spark, external_path)
            if external_path
            else self.landing.table.current()
        )

    def table(self, name: str) -> Table:
        model = self.models[name]
        # Every mart and report scans the fact table, so its merges don't defer any work.
        merge_options = {"max_pending": 0} if name == FACTS else {}
        folder = self.folder(model.layer, name)
        refresh_views = partial(self.views.follow, name)
        return Table(
            self.spark,
            folder,
            model.key,
            cluster_by=model.cluster_by,
            on_publish=refresh_views,
            **merge_options,
        )

    def is_published(self, name: str) -> bool:
        return bool(self.table(name).journal)

    def published(self) -> list[str]:
        return [name for name in self.models if self.is_published(name)]

    def read(self, name: str) -> DataFrame:
        """Read a published model. Views are re-resolved on every call."""
        return (
            self.views.read(name)
            if self.models[name].materialization == "view"
            else self.table(name).read()
        )

    def documentation(self, name: str) -> Mapping:
        """Return the model `description` and the descriptions of its `fields`, as published."""
        is_view = self.models[name].materialization == "view"
        return (
            self.views.record(name) if is_view else self.table(name).current().progress
        )["documentation"]

    def build(self, select: Iterable[str] = MODELS, **options) -> BuildResult:
        """Build the selected models in dependency order, run their checks and record the results.

        Incremental tables get a full load on the first build and merge only new rows afterwards. If silver was never
        materialized, the gold tables clean the rows they need on the fly. `options` are passed to `BuildOptions`.
        A gated build raises `QualityGateError` if a check reports an error.
        """
        selected = set(select)
        if unknown := selected - set(self.models):
            raise ValueError(f"unknown models: {', '.join(sorted(unknown))}")
        with self.views.following_at_end():
            return BuildRun(self, BuildOptions(**options)).run(selected)

    def targets(self) -> Iterator["Warehouse"]:
        """Yield a `Warehouse` for each target and user with build output at this location."""
        for target in filter(
            _IDENTIFIER_PATTERN.fullmatch, list_names(self.spark, self.location)
        ):
            schemas = list_names(self.spark, posixpath.join(self.location, target))
            user_matches = (
                re.fullmatch(r"(\w+)_(?:bronze|silver|gold|streams)", schema, re.ASCII)
                for schema in schemas
            )
            for user in (
                [None]
                if target == PRODUCTION
                else {match[1] for match in user_matches if match}
            ):
                yield Warehouse(self.spark, self.location, target, user)

    def _follow_landing(self) -> None:
        for target in self.targets():
            target.views.follow(*MODELS[BRONZE].inputs)
