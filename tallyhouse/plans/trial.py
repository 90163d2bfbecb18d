"""Test model changes against another target's tables before releasing them."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StringType

from tallyhouse.functions.keys import pack_key
from tallyhouse.models.registry import MODELS, with_downstream
from tallyhouse.operators.frames import literal_rows
from tallyhouse.plans.build import BuildResult
from tallyhouse.plans.warehouse import PRODUCTION, Warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.storage.table import Table


class TrialBuild(Warehouse):
    """A per-user target containing only the changed models and those downstream. All other models defer to `base`.

    `changes` maps a model's name to its new definition, which takes one DataFrame for each of the model's inputs.
    """

    def __init__(
        self,
        base: Warehouse,
        user: str,
        changes: Mapping[str, Callable[..., DataFrame]],
        target: str = "dev",
    ):
        if unknown := changes.keys() - base.models.keys():
            raise ValueError(f"unknown models: {', '.join(sorted(unknown))}")
        if target == PRODUCTION or (target, user) == (base.target, base.user):
            raise ValueError("a trial needs schemas of its own")
        super().__init__(base.spark, base.location, target, user, base.external_landing)
        self.base = base
        self.models = {
            **base.models,
            **{
                name: replace(base.models[name], define=changes[name])
                for name in changes
            },
        }
        self.affected = with_downstream(changes)

    def table(self, name: str) -> Table:
        return super().table(name) if name in self.affected else self.base.table(name)

    def build(self, select: Iterable[str] = MODELS, **options) -> BuildResult:
        """Fully refresh and check the affected models. Deferred models are never written."""
        return super().build(
            self.affected.intersection(select),
            full_refresh=True,
            skip_static=False,
            **options,
        )

    def differences(self, build: BuildResult) -> DataFrame:
        """Count each model's rows in both targets, its removed and added rows, and its failed checks.

        Duplicate rows are counted and load timestamps are ignored. Deferred models report only their base row count.
        """

        def diff_model(name: str) -> tuple:
            if name not in self.affected:
                return (
                    name,
                    "deferred",
                    self.base.read(name).count(),
                    None,
                    None,
                    None,
                    None,
                )
            failed_checks = sum(
                row.model_name == name and row.failures > 0 for row in build.checks
            )
            return (
                name,
                "built",
                *_diff_counts(self.base.read(name), self.read(name)).first(),
                failed_checks,
            )

        count_schema = dict.fromkeys(
            ["pro_rows", "dev_rows", "rows_removed", "rows_added"], "bigint"
        )
        diffs = run_concurrently(
            self.spark, (partial(diff_model, name) for name in self.models)
        )
        return literal_rows(
            self.spark,
            diffs,
            model_name="string",
            action="string",
            **count_schema,
            failed_checks="int",
        )


def _diff_counts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count the old, new, removed and added rows. A column missing from one side is treated as null there."""
    tagged_dfs = old_df.withColumn("_new", lit(False)), new_df.withColumn(
        "_new", lit(True)
    )
    combined_df = (
        tagged_dfs[0]
        .unionByName(tagged_dfs[1], allowMissingColumns=True)
        .drop("load_timestamp")
    )
    string_columns = [
        field.name for field in combined_df.schema if field.dataType == StringType()
    ]
    combined_df = combined_df.withColumns(
        {name: pack_key(col(name)) for name in string_columns}
    )
    counts_df = combined_df.groupBy(combined_df.drop("_new").columns).agg(
        count_if(~col("_new")).alias("_before"), count_if("_new").alias("_after")
    )
    count_exprs = (
        "_before",
        "_after",
        "greatest(_before - _after, 0)",
        "greatest(_after - _before, 0)",
    )
    return counts_df.selectExpr(*(f"zeroifnull(sum({expr}))" for expr in count_exprs))
