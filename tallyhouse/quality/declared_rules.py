"""User-defined data quality checks, declared as rows of a rules table."""

from collections.abc import Iterable
from operator import attrgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    map_from_entries,
    try_element_at,
    when,
)

from tallyhouse.operators.frames import (
    join_null_safe,
    literal_rows,
    literal_structs,
    raise_if_any_rows,
)
from tallyhouse.quality.checks import (
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Check,
    Relations,
    check_status,
    run_checks,
)
from tallyhouse.schemas import RULES_SCHEMA

_CHECK_FIELDS = (
    "model_name",
    "field_name",
    "check_kind",
    "parent_name",
    "parent_field",
)


def run_declared_rules(rules: DataFrame, relations: Relations) -> DataFrame:
    """Return each rule's `failures` and `status`, which is 'invalid' for unknown references or mismatched types.

    Only the distinct valid checks are collected and broadcast. Their number is bounded by the relations' columns
    regardless of the rule count, and rules that differ only in threshold are evaluated once.
    """
    resolved = _resolve_rules(rules, relations)
    checks = [
        Check(**row.asDict())
        for row in resolved.filter("valid").select(*_CHECK_FIELDS).distinct().collect()
    ]
    if checks:
        results = run_checks(relations, checks).select(*_CHECK_FIELDS, "failures")
        resolved = join_null_safe(resolved, broadcast(results), _CHECK_FIELDS, "left")
    else:
        resolved = resolved.withColumn("failures", lit(None).cast("bigint"))
    status = when(
        col("valid"), check_status(col("failures"), col("error_over"))
    ).otherwise("invalid")
    return resolved.select("rule_id", "failures", status.alias("status"))


def rules_to_checks(rules: DataFrame, relations: Relations) -> list[Check]:
    """Convert rules to build checks, keeping the strictest threshold among otherwise identical rules.

    An invalid rule raises an error, since silently skipping it would let bad rows through the quality gate.
    """
    resolved = _resolve_rules(rules, relations)
    raise_if_any_rows(
        resolved.filter("valid IS NOT TRUE").drop("valid"),
        "some rules name something unknown",
    )
    strictest_rules = resolved.groupBy(*_CHECK_FIELDS).agg(
        F.min("error_over").alias("error_over")
    )
    return sorted(
        (Check(**row.asDict()) for row in strictest_rules.collect()), key=repr
    )


def checks_to_rules(spark: SparkSession, checks: Iterable[Check]) -> DataFrame:
    """Convert checks to a rules table that users can store and edit."""
    rules = [
        (idx, *attrgetter(*_CHECK_FIELDS, "error_over")(check))
        for idx, check in enumerate(checks, start=1)
    ]
    return literal_rows(
        spark,
        rules,
        **{field.name: field.dataType.simpleString() for field in RULES_SCHEMA}
    )


def _resolve_rules(rules: DataFrame, relations: Relations) -> DataFrame:
    kind = col("check_kind")
    field_type = _lookup_column_type(relations, col("source_name"), col("field_name"))
    parent_type = _lookup_column_type(
        relations, col("parent_source"), col("parent_field")
    )
    has_parent = kind == RELATIONSHIPS
    is_valid = when(kind.isin(NOT_NULL, UNIQUE), field_type.isNotNull()).when(
        has_parent, field_type == parent_type
    )
    return rules.select(
        "rule_id",
        col("source_name").alias("model_name"),
        "field_name",
        kind,
        when(has_parent, col("parent_source")).alias("parent_name"),
        when(has_parent, col("parent_field")).alias("parent_field"),
        coalesce("error_over", lit(0)).alias("error_over"),
        is_valid.alias("valid"),
    )


def _lookup_column_type(
    relations: Relations, relation: Column, field: Column
) -> Column:
    """Return a column's data type name, or null if the relation or column is unknown."""

    def get_field_type(df: DataFrame) -> Column:
        return try_element_at(
            map_from_entries(literal_structs(df.dtypes, name="string", type="string")),
            field,
        )

    return coalesce(
        *(when(relation == name, get_field_type(df)) for name, df in relations.items())
    )
