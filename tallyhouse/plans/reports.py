"""Reports on warehouse contents and on the changes made by a build."""

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.keys import pack_key
from tallyhouse.functions.money import REPORTED_TYPE
from tallyhouse.models.marts import MARTS
from tallyhouse.models.registry import INCREMENTAL_MODELS, MODELS
from tallyhouse.operators.frames import literal_rows, union_all
from tallyhouse.operators.merge import Sieve, pack_keys, should_prefilter
from tallyhouse.plans.build import BuildResult
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.storage.places import (
    ROWS_PER_MASK,
    POSITION_COLUMNS,
    flag_masked_rows,
    build_masks,
)
from tallyhouse.storage.table import MAX_BROADCAST_MASKS


def model_inventory(warehouse: Warehouse) -> DataFrame:
    """List each published model with its schema, materialization and row count, obtained by reading the model."""

    def summarize_model(name: str) -> tuple:
        model = MODELS[name]
        schema = warehouse.schema_name(model.layer)
        return (
            warehouse.target,
            schema,
            name,
            model.materialization,
            warehouse.read(name).count(),
        )

    return literal_rows(
        warehouse.spark,
        run_concurrently(
            warehouse.spark,
            (partial(summarize_model, name) for name in warehouse.published()),
        ),
        target_name="string",
        schema_name="string",
        model_name="string",
        materialization="string",
        row_count="bigint",
    )


def model_statuses(warehouse: Warehouse, build: BuildResult) -> DataFrame:
    """Return each model's build status and number of recorded checks that failed (null for skipped models)."""
    statuses_df = literal_rows(
        warehouse.spark, build.status.items(), model_name="string", status="string"
    )
    results_df = warehouse.check_results.read().filter(
        col("checked_at") == timestamp_ntz_literal(build.load_time)
    )
    failed_checks = when(
        F.max("status") != "skipped", count_if(col("failures") > 0)
    ).cast("int")
    return (
        statuses_df.unionByName(
            results_df.select("model_name", "failures"), allowMissingColumns=True
        )
        .groupBy("model_name")
        .agg(F.max("status").alias("status"), failed_checks.alias("failed_checks"))
    )


def with_merge_action(build: BuildResult, name: str) -> DataFrame:
    """Return a table's post-build rows with a `merge_action` column of 'inserted', 'updated' or 'kept'.

    For large merges, only the keys and positions of rows that may be updates are shuffled.
    """
    before = build.before[name]
    after = build.after[name]
    written_df = build.written_rows(name)
    key_columns = list(after.key)
    written_keys = after.keys_of(written_df)
    previous_version = before.version if before else 0
    previous_df = build.earlier_rows(name).select(*{*key_columns, after.cluster_by})
    existing_keys_df = written_keys.narrow(previous_df).select(key_columns)
    if (
        should_prefilter(written_df)
        and existing_keys_df.dtypes == written_df.select(key_columns).dtypes
    ):
        with_positions_df = after.read(previous_version, placed=True)
        candidates_df = Sieve.of_keys(existing_keys_df, written_keys.count).passed(
            with_positions_df.select(*key_columns, *POSITION_COLUMNS)
        )
        masks_df = build_masks(
            pack_keys(candidates_df, key_columns).join(
                pack_keys(existing_keys_df, key_columns).distinct(),
                key_columns,
                "left_semi",
            )
        )
        if written_keys.count <= MAX_BROADCAST_MASKS * ROWS_PER_MASK:
            masks_df = broadcast(masks_df)
        merged_df = flag_masked_rows(with_positions_df, masks_df, "merge_action")
    else:
        merged_df = written_df.join(
            existing_keys_df.distinct().withColumn("merge_action", lit(True)),
            key_columns,
            "left",
        )
    action = when(col("merge_action"), "updated").otherwise("inserted")
    unchanged_df = after.unchanged_since(previous_version).withColumn(
        "merge_action", lit("kept")
    )
    return merged_df.withColumn("merge_action", action).unionByName(unchanged_df)


def merge_summary(warehouse: Warehouse, build: BuildResult) -> DataFrame:
    """Return each incremental table's row counts before and after a build, and its inserted and updated key counts.

    Only existing rows that match a merged key are grouped. The remaining metrics are derived from their counts.
    """

    def summarize_model(name: str) -> tuple:
        model = MODELS[name]
        previous_df = build.earlier_rows(name)
        # A merge without a watermark covers the whole landing table, even though it writes only newly landed rows.
        merged_df = (
            build.written_rows(name)
            if model.follows_mark
            else model.define(warehouse.landed().read())
        )
        merged_keys = build.after[name].keys_of(merged_df)
        replaced_counts_df = (
            merged_keys.matching(
                previous_df.select(*{*model.key, build.after[name].cluster_by})
            )
            .groupBy(*model.key)
            .count()
        )
        count_subquery = previous_df.agg(count("*")).scalar()
        keys_updated, rows_removed, rows_before = (
            replaced_counts_df.agg(count("*"), zeroifnull(F.sum("count")))
            .select("*", count_subquery)
            .first()
        )
        return (
            name,
            rows_before,
            merged_keys.count - keys_updated,
            keys_updated,
            rows_before - rows_removed + merged_keys.count,
        )

    return literal_rows(
        warehouse.spark,
        run_concurrently(
            warehouse.spark,
            (
                partial(summarize_model, name)
                for name in INCREMENTAL_MODELS
                if name in build.after
            ),
        ),
        model_name="string",
        rows_before="bigint",
        keys_inserted="bigint",
        keys_updated="bigint",
        rows_after="bigint",
    )


def refresh_summary(warehouse: Warehouse, build: BuildResult) -> DataFrame:
    """Count each incremental table's rows before and after a full refresh, and the keys dropped and added."""
    names = [name for name in INCREMENTAL_MODELS if name in build.after]
    columns = ("model_name", "key", "side")
    key_dfs = (
        snapshot.read().select(lit(name), *snapshot.key, lit(side)).toDF(*columns)
        for name in names
        for side, snapshot in (
            ("before", build.before[name]),
            ("after", build.after[name]),
        )
        if snapshot
    )
    # A placeholder row with a null side keeps empty tables in the report.
    placeholders_df = literal_rows(
        warehouse.spark,
        [(name, None, None) for name in names],
        **dict.fromkeys(columns, "string"),
    )
    before, after = col("before"), col("after")
    return (
        union_all([placeholders_df, *key_dfs])
        .groupBy("model_name", pack_key(col("key")))
        .agg(
            *(count_if(col("side") == side).alias(side) for side in ("before", "after"))
        )
        .groupBy("model_name")
        .agg(
            F.sum(before).alias("rows_before"),
            F.sum(after).alias("rows_after"),
            count_if((before > 0) & (after == 0)).alias("keys_dropped"),
            count_if((before == 0) & (after > 0)).alias("keys_added"),
        )
    )


def published_model_metrics(warehouse: Warehouse) -> DataFrame:
    """Return each published model's `row_count` and each mart's total `revenue`, as currently visible to readers."""
    measures = {mart.name: F.sum(mart.measure) for mart in MARTS}

    def summarize_model(name: str) -> tuple:
        return (
            name,
            *warehouse.read(name)
            .agg(count("*"), measures.get(name, lit(None)).cast("string"))
            .first(),
        )

    metrics = run_concurrently(
        warehouse.spark,
        (partial(summarize_model, name) for name in warehouse.published()),
    )
    return literal_rows(
        warehouse.spark,
        metrics,
        model_name="string",
        row_count="bigint",
        revenue=REPORTED_TYPE,
    )


def data_dictionary(warehouse: Warehouse) -> DataFrame:
    """List the documented fields of each published model, with their last recorded check kinds and null counts."""

    def describe_fields(name: str) -> list[tuple]:
        df = warehouse.read(name)
        docs = warehouse.documentation(name)
        fields = [field for field in df.columns if field in docs["fields"]]
        row_count, *non_null_counts = df.agg(count("*"), *map(count, fields)).first()
        model_info = (
            warehouse.schema_name(MODELS[name].layer),
            name,
            docs["description"],
        )
        field_docs = ((field, docs["fields"][field]) for field in fields)
        return [
            (*model_info, i + 1, *field, row_count, row_count - non_null_counts[i])
            for i, field in enumerate(field_docs)
        ]

    rows_per_model = run_concurrently(
        warehouse.spark,
        (partial(describe_fields, name) for name in warehouse.published()),
    )
    metadata_schema = dict.fromkeys(
        ["schema_name", "model_name", "model_description"], "string"
    )
    metadata_schema |= {
        "field_no": "int",
        "field_name": "string",
        "field_description": "string",
    }
    fields_df = literal_rows(
        warehouse.spark,
        chain(*rows_per_model),
        **metadata_schema,
        row_count="bigint",
        null_count="bigint",
    )
    if results_snapshot := warehouse.check_results.snapshot():
        check_kinds = array_join(array_sort(collect_set("check_kind")), ",").alias(
            "checks"
        )
        join_keys = ["model_name", "field_name"]
        fields_df = fields_df.join(
            results_snapshot.last_written().groupBy(join_keys).agg(check_kinds),
            join_keys,
            "left",
        )
    else:
        fields_df = fields_df.withColumn("checks", lit(None).cast("string"))
    return fields_df.select(*metadata_schema, "checks", "row_count", "null_count")
