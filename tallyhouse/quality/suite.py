"""Data quality checks for the warehouse models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, str_to_map

from tallyhouse.models.gold import CUSTOMERS, DIMENSIONS, FACT_COLUMNS
from tallyhouse.models.marts import BY_CUSTOMER, MARTS
from tallyhouse.models.registry import BRONZE, CALENDAR, FACTS, MODELS, SILVER
from tallyhouse.models.silver import SILVER_COLUMNS
from tallyhouse.operators.frames import union_all
from tallyhouse.quality.checks import (
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Check,
    Relations,
    run_checks,
)

# Up to this many nulls in a required field are a warning; more are an error.
NULL_ERROR_THRESHOLD = 20

REQUIRED_FIELDS = {
    BRONZE: ("transaction_date", "product_name", "quantity", "price", "tax"),
    SILVER: tuple(name for name in SILVER_COLUMNS if name != "customer_location_id"),
    FACTS: FACT_COLUMNS,
    **{dimension.name: ("id", *dimension.attributes) for dimension in DIMENSIONS},
    **{mart.name: (*mart.groups, mart.measure) for mart in MARTS},
}

NOT_NULL_CHECKS = tuple(
    Check(model, field, NOT_NULL, NULL_ERROR_THRESHOLD)
    for model, fields in REQUIRED_FIELDS.items()
    for field in fields
)

UNIQUE_CHECKS = (
    Check(SILVER, "transaction_id", UNIQUE),
    Check(SILVER, "customer_email", UNIQUE),
    Check(SILVER, "customer_phone", UNIQUE),
    Check(FACTS, "transaction_id", UNIQUE),
    *(Check(dimension.name, "id", UNIQUE) for dimension in DIMENSIONS),
    Check(CUSTOMERS.name, "email", UNIQUE),
    Check(BY_CUSTOMER.name, "customer_id", UNIQUE),
)

RELATIONSHIP_CHECKS = (
    *(
        Check(
            FACTS,
            dim.foreign_key,
            RELATIONSHIPS,
            parent_name=dim.name,
            parent_field="id",
        )
        for dim in DIMENSIONS
    ),
    Check(
        FACTS,
        "transaction_date",
        RELATIONSHIPS,
        parent_name=CALENDAR,
        parent_field="date",
    ),
)

WAREHOUSE_CHECKS = (*NOT_NULL_CHECKS, *UNIQUE_CHECKS, *RELATIONSHIP_CHECKS)

REPORT_COLUMNS = {
    "layer": "string",
    "model_name": "string",
    "field_name": "string",
    "check_kind": "string",
    "failures": "bigint",
    "error_over": "bigint",
    "status": "string",
}


def run_warehouse_checks(
    models: Relations,
    checks: Sequence[Check] = WAREHOUSE_CHECKS,
    probe_counts: DataFrame | None = None,
) -> DataFrame:
    """Apply `run_checks` to the warehouse models and return one row per check, with its status and model layer."""
    layers = str_to_map(
        lit(",".join(f"{model.name}:{model.layer}" for model in MODELS.values()))
    )
    return (
        run_checks(models, checks, probe_counts)
        .withColumn("layer", layers[col("model_name")])
        .select(*REPORT_COLUMNS)
    )


def find_orphans_by_state(
    facts: DataFrame, states: Mapping[str, Column], dimensions: Relations
) -> DataFrame:
    """Return foreign key values missing from their dimension, for multiple fact table states in one scan.

    `states` maps each `build_state` name to a predicate that selects the facts in that state.
    """
    join_keys = ["field_name", "field_value"]
    fields = [check.field_name for check in RELATIONSHIP_CHECKS]
    dimension_keys = union_all(
        dimensions[check.parent_name]
        .select(lit(field), col(check.parent_field).cast("string"))
        .toDF(*join_keys)
        for field, check in zip(fields, RELATIONSHIP_CHECKS, strict=True)
    )
    return (
        facts.withColumns(
            {**states, **{field: col(field).cast("string") for field in fields}}
        )
        .unpivot(list(states), fields, *join_keys)
        .groupBy(join_keys)
        .agg(*(count_if(state).alias(state) for state in states))
        .join(dimension_keys, join_keys, "left_anti")
        .unpivot(join_keys, list(states), "build_state", "fact_rows")
        .filter("field_value IS NOT NULL AND fact_rows > 0")
        .select("build_state", *join_keys, "fact_rows")
    )
