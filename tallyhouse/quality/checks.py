"""Not-null, uniqueness and referential integrity checks, evaluated against an error threshold.

A single global aggregate counts all nulls in a relation. Only values under a uniqueness or relationship check are
shuffled, all in one pre-aggregated exchange. No check uses a join, so skewed values are not a problem. A probe
identifies what a check measures.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit, when

from tallyhouse.functions.keys import pack_key, unpack_key
from tallyhouse.operators.frames import literal_structs, union_all
from tallyhouse.operators.merge import Sieve, should_prefilter

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"

Relations = Mapping[str, DataFrame]

# SQL for the number of failures that one `_run_probes` row contributes, by check kind.
_FAILURE_COUNT_SQL = {
    NOT_NULL: "if(probe = '{probe}', row_count, 0)",
    UNIQUE: "if(probe = '{probe}', 1, 0)",
    RELATIONSHIPS: "if(probe = '{probe}', row_count, 0)",
}


@dataclass(frozen=True)
class Check:
    """A data quality check on one field. Up to `error_over` failures are a warning, and more are an error.

    Failures are null rows for `NOT_NULL`, duplicated values for `UNIQUE`, and rows whose value is missing from
    the parent field for `RELATIONSHIPS`. Nulls fail only `NOT_NULL` checks.
    """

    model_name: str
    field_name: str
    check_kind: str
    error_over: int = 0
    parent_name: str | None = None
    parent_field: str | None = None


def check_status(failures: Column, error_over: Column | int) -> Column:
    return (
        when(failures > error_over, "error")
        .when(failures > 0, "warn")
        .otherwise("pass")
    )


def run_checks(
    relations: Relations, checks: Sequence[Check], probe_counts: DataFrame | None = None
) -> DataFrame:
    """Return one row per check with the `Check` fields, the relation's `row_count`, `failures` and `status`.

    If all checks target one relation, pass its `tally` for those checks as `probe_counts` to avoid scanning it.
    """
    probes = _build_probes(relations, checks)
    row_counts = (
        f"zeroifnull(sum(if(probe = '{probe.relation}', row_count, 0)))"
        for probe in probes
    )
    failures = (f"zeroifnull(sum({probe.failures}))" for probe in probes)
    return (
        _run_probes(relations, probes, probe_counts)
        .selectExpr(
            f"array({', '.join(row_counts)}) AS row_count",
            f"array({', '.join(failures)}) AS failures",
        )
        .withColumn("check", _checks_literal(checks))
        .select(inline(arrays_zip("check", "row_count", "failures")))
        .select("check.*", "row_count", "failures")
        .withColumn("status", check_status(col("failures"), col("error_over")))
    )


def find_failing_values(relations: Relations, checks: Sequence[Check]) -> DataFrame:
    """Return each `field_value` that fails a uniqueness or relationship check, as a string, with its `row_count`."""
    probes = _build_probes(relations, checks)
    probe_names = ", ".join(f"'{probe.name}'" for probe in probes)
    return (
        _failing_values(relations, probes)
        .selectExpr(
            "*", f"posexplode(array({probe_names})) AS (check_no, probe_of_check)"
        )
        .filter("probe = probe_of_check")
        .withColumn("check", _checks_literal(checks)[col("check_no")])
        .select("check.model_name", "check.field_name", "field_value", "row_count")
    )


def tally(
    rows: DataFrame, checks: Sequence[Check], key: Sequence[str] = ()
) -> DataFrame:
    """Compute the counts needed to evaluate one relation's checks: `row_count` by `probe` and `field_value`.

    Counts are additive across inputs with disjoint `key` values. A key that occurs only once can therefore be
    omitted, and for a large relation only its hash is shuffled.
    """
    probes = _deduplicate_probes(_build_probes({checks[0].model_name: rows}, checks))
    value_probes = [probe for probe in probes if probe.check.check_kind != NOT_NULL]
    if not value_probes:
        return _null_counts(rows, probes)
    key_labels = [
        name
        for check, name, _ in value_probes
        if check.check_kind == UNIQUE and [check.field_name] == list(key)
    ]
    sources = [(rows, value_probes)]
    if key_labels and should_prefilter(rows):
        sources = [
            (
                Sieve.of_repeats(rows, key).passed(rows),
                [probe for probe in value_probes if probe.name in key_labels],
            ),
            (rows, [probe for probe in value_probes if probe.name not in key_labels]),
        ]
    counts = _aggregate_by_value(
        union_all(_unpivot_probe_values(df, group) for df, group in sources if group)
    )
    return counts.filter(
        ~col("probe").isin(key_labels) | (col("row_count") > 1)
    ).unionByName(_null_counts(rows, probes))


class _Probe(NamedTuple):
    """A check with labels for its metric and relation, kept short because they are shuffled with every value."""

    check: Check
    name: str
    relation: str

    @property
    def failures(self) -> str:
        return _FAILURE_COUNT_SQL[self.check.check_kind].format(probe=self.name)


def _build_probes(relations: Relations, checks: Sequence[Check]) -> list[_Probe]:
    """Build one probe per check. Checks of the same metric share labels, even across models that share a DataFrame."""
    relation_labels, labels, probes = {}, {}, []
    for check in checks:
        relation = relation_labels.setdefault(
            id(relations[check.model_name]), f"all{len(relation_labels)}"
        )
        dedup_key = replace(check, model_name=relation, error_over=0)
        probes.append(
            _Probe(
                check,
                labels.setdefault(dedup_key, f"{check.check_kind[0]}{len(labels)}"),
                relation,
            )
        )
    return probes


def _deduplicate_probes(probes: Sequence[_Probe]) -> list[_Probe]:
    return list({probe.name: probe for probe in probes}.values())


def _group_by_relation(
    relations: Relations, probes: Sequence[_Probe]
) -> list[tuple[DataFrame, list[_Probe]]]:
    groups = defaultdict(list)
    for probe in _deduplicate_probes(probes):
        groups[probe.relation].append(probe)
    return [(relations[group[0].check.model_name], group) for group in groups.values()]


def _run_probes(
    relations: Relations, probes: Sequence[_Probe], probe_counts: DataFrame | None
) -> DataFrame:
    """Union `_null_counts` and `_failing_values` for all probes. With `probe_counts`, uniqueness needs no shuffle."""
    if probe_counts is None:
        results = [
            _null_counts(df, group)
            for df, group in _group_by_relation(relations, probes)
        ]
        kinds_to_aggregate = (UNIQUE, RELATIONSHIPS)
    else:
        results = [
            probe_counts.filter(
                col("field_value").isNull()
                | (_is_unique_probe() & (col("row_count") > 1))
            )
        ]
        kinds_to_aggregate, probe_counts = (RELATIONSHIPS,), probe_counts.filter(
            ~_is_unique_probe()
        )
    if value_probes := [
        probe for probe in probes if probe.check.check_kind in kinds_to_aggregate
    ]:
        results.append(_failing_values(relations, value_probes, probe_counts))
    return union_all(results)


def _null_counts(rows: DataFrame, probes: Sequence[_Probe]) -> DataFrame:
    """Return the failing `row_count` of each not-null `probe`, plus the total row count under the relation's label."""
    count_exprs = {probes[0].relation: "count(*)"}
    for check, name, _ in probes:
        if check.check_kind == NOT_NULL:
            count_exprs[name] = (
                f"count(*) - count({_quote_identifier(check.field_name)})"
            )
    stack_args = ", ".join(
        f"'{name}', string(NULL), {expr}" for name, expr in count_exprs.items()
    )
    return rows.selectExpr(
        f"stack({len(count_exprs)}, {stack_args}) AS (probe, field_value, row_count)"
    )


def _failing_values(
    relations: Relations,
    probes: Sequence[_Probe],
    probe_counts: DataFrame | None = None,
) -> DataFrame:
    """Return each duplicated or orphaned `field_value` per `probe`, with its `row_count`."""
    value_dfs = (
        [_unpivot_probe_values(*pair) for pair in _group_by_relation(relations, probes)]
        if probe_counts is None
        else [probe_counts]
    )
    flagged_dfs = [df.withColumn("in_parent", lit(False)) for df in value_dfs]
    for probe in _deduplicate_probes(probes):
        if probe.check.check_kind == RELATIONSHIPS:
            flagged_dfs.append(
                _parent_values(relations[probe.check.parent_name], probe)
            )
    return (
        _aggregate_by_value(
            union_all(flagged_dfs).filter("field_value IS NOT NULL"),
            F.max("in_parent").alias("in_parent"),
        )
        .filter(
            when(_is_unique_probe(), col("row_count") > 1).otherwise(~col("in_parent"))
        )
        .drop("in_parent")
    )


def _is_unique_probe() -> Column:
    return col("probe").startswith(UNIQUE[0])


def _aggregate_by_value(probe_values: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum `row_count` and compute `extra_aggs` by `probe` and `field_value`, packing the value for the shuffle."""
    value = col("field_value")
    return (
        probe_values.withColumn("field_value", pack_key(value))
        .groupBy("probe", "field_value")
        .agg(F.sum("row_count").alias("row_count"), *extra_aggs)
        .withColumn("field_value", unpack_key(value))
    )


def _unpivot_probe_values(rows: DataFrame, probes: Sequence[_Probe]) -> DataFrame:
    value_exprs = (
        f"{_as_string_sql(rows, check.field_name)} AS {name}"
        for check, name, _ in probes
    )
    return rows.selectExpr("1L AS row_count", *value_exprs).unpivot(
        "row_count", None, "probe", "field_value"
    )


def _parent_values(parent: DataFrame, probe: _Probe) -> DataFrame:
    value_expr = f"{_as_string_sql(parent, probe.check.parent_field)} AS field_value"
    return parent.selectExpr(
        f"'{probe.name}' AS probe", value_expr, "0L AS row_count", "true AS in_parent"
    )


def _checks_literal(checks: Sequence[Check]) -> Column:
    return literal_structs(
        map(astuple, checks),
        model_name="string",
        field_name="string",
        check_kind="string",
        error_over="bigint",
        parent_name="string",
        parent_field="string",
    )


def _as_string_sql(rows: DataFrame, field: str) -> str:
    """Return SQL that casts the field to a string while preserving equality. Adding zero normalizes -0.0 to 0.0."""
    is_float = rows.schema[field].dataType.typeName() in ("float", "double")
    return (
        f"string({_quote_identifier(field)} + 0D)"
        if is_float
        else f"string({_quote_identifier(field)})"
    )


def _quote_identifier(field: str) -> str:
    return "`{}`".format(field.replace("`", "``"))
