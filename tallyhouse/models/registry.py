"""Registry of the eleven warehouse models, with their layers, dependencies and materializations."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.models import bronze, gold, silver
from tallyhouse.models.marts import MARTS
from tallyhouse.operators.frames import literal_rows
from tallyhouse.schemas import LANDING_SCHEMA

LAYERS = ("bronze", "silver", "gold", "data_marts")

BRONZE = "customer_transactions"
QUARANTINE = "missing_quantity"
SILVER = "transaction"
FACTS = "transaction_fct"
CALENDAR = "date_dim"


@dataclass(frozen=True)
class Model:
    """A warehouse model. `define` takes one DataFrame per input, or the SparkSession if there are no inputs.

    An incremental model has one input. New rows are transformed by `define_changes` if set, otherwise by `define`,
    and upserted on `key`. If `follows_mark` is set, the model processes rows that landed after its high-water mark
    and assigns them the build's load timestamp. Otherwise it processes whatever landed and keeps those timestamps.
    Files are clustered by `cluster_by`, which is determined by the key, so a merge only needs to scan a few files.
    """

    name: str
    layer: str
    materialization: Literal["view", "table", "incremental"]
    inputs: tuple[str, ...]
    define: Callable[..., DataFrame]
    key: tuple[str, ...] = ()
    define_changes: Callable[[DataFrame], DataFrame] | None = None
    follows_mark: bool = True
    cluster_by: str | None = None


_TRANSACTION_KEY = ("transaction_id",)

# The transaction date is hashed into the surrogate key, so the key determines the clustering column.
_SALES_OPTIONS = {"key": _TRANSACTION_KEY, "cluster_by": "transaction_date"}
_CLEANED_SALES_OPTIONS = {
    "define_changes": silver.transaction_changes,
    **_SALES_OPTIONS,
}

# Each stage depends only on earlier stages, so its models can be built in parallel.
STAGES = (
    (Model(BRONZE, "bronze", "view", ("landing",), bronze.customer_transactions),),
    (
        Model(
            QUARANTINE,
            "bronze",
            "incremental",
            (BRONZE,),
            bronze.missing_quantity,
            _TRANSACTION_KEY,
            follows_mark=False,
        ),
        Model(
            SILVER,
            "silver",
            "incremental",
            (BRONZE,),
            silver.transaction,
            **_CLEANED_SALES_OPTIONS
        ),
        Model(CALENDAR, "gold", "table", (), gold.date_dim),
    ),
    (
        Model(
            FACTS,
            "gold",
            "incremental",
            (SILVER,),
            gold.transaction_fct,
            **_SALES_OPTIONS
        ),
        *(
            Model(dim.name, "gold", "incremental", (SILVER,), dim.members, ("id",))
            for dim in gold.DIMENSIONS
        ),
    ),
    tuple(
        Model(mart.name, "data_marts", "view", (FACTS, mart.dimension), mart.revenue)
        for mart in MARTS
    ),
)

MODELS = {model.name: model for stage in STAGES for model in stage}
INCREMENTAL_MODELS = tuple(
    name for name, model in MODELS.items() if model.materialization == "incremental"
)


def with_downstream(model_names: Iterable[str]) -> set[str]:
    """Return the given models and all their direct and transitive dependents."""
    selected = set(model_names)
    for name, model in MODELS.items():
        if selected.intersection(model.inputs):
            selected.add(name)
    return selected


def build_empty_models(spark: SparkSession) -> dict[str, DataFrame]:
    """Return each model over an empty landing table, so its schema is available before anything is built."""
    column_types = {
        field.name: field.dataType.simpleString() for field in LANDING_SCHEMA
    }
    model_dfs = {"landing": literal_rows(spark, [], **column_types)}
    for name, model in MODELS.items():
        df = model.define(
            *([model_dfs[input_name] for input_name in model.inputs] or [spark])
        )
        is_incremental = model.materialization == "incremental"
        model_dfs[name] = (
            df.withColumn("load_timestamp", timestamp_ntz_literal(None))
            if is_incremental
            else df
        )
    return {name: model_dfs[name] for name in MODELS}
