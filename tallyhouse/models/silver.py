"""Silver layer: row-level cleaning, type conversion and surrogate keys for landed transactions, without a shuffle."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    substring,
    to_date,
    trim,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import detect_date_format, date_parse_status, parse_date
from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.numbers import (
    classify_amount,
    parse_amount,
    quantity_kind,
    round_to_int,
)
from tallyhouse.functions.text import blank_to_null
from tallyhouse.operators.frames import literal_rows, has_enough_parallelism
from tallyhouse.operators.merge import (
    latest_per_key,
    deduplicate_by_key,
    should_prefilter,
)

CUSTOMER_DETAILS = (
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_phone",
)

# Maps each surrogate key to the cleaned columns it is hashed from, in order.
NATURAL_KEYS = {
    "transaction_id": (*CUSTOMER_DETAILS, "product_name", "transaction_date"),
    "customer_id": CUSTOMER_DETAILS,
    "product_id": ("product_name",),
    "customer_location_id": ("customer_city", "customer_country"),
}

TRIMMED_COLUMNS = (
    "transaction_date",
    "product_name",
    "price",
    "tax",
    *CUSTOMER_DETAILS,
    "customer_country",
    "customer_city",
)

SILVER_COLUMNS = (
    "transaction_id",
    "customer_id",
    "product_id",
    "transaction_date",
    "product_name",
    *CUSTOMER_DETAILS,
    "customer_location_id",
    "customer_country",
    "customer_city",
    "quantity",
    "price",
    "tax",
)

# Lineage columns of a silver row. The row that sorts last by these columns is the latest.
LANDING_ORDER = ("landed_at", "source_transaction_id")

# Maximum number of groups, largest first, left in place when repartitioning by day. The rest are shuffled.
MAX_UNSHUFFLED_GROUPS = 20_000


@cache
def key_of(name: str) -> Column:
    """Return the expression that computes the named surrogate key from cleaned columns."""
    return surrogate_key(*map(col, NATURAL_KEYS[name]))


def trim_source_columns(df: DataFrame) -> DataFrame:
    """Trim source text columns and convert blank strings to null. Id columns are unchanged."""
    return df.withColumns({name: blank_to_null(col(name)) for name in TRIMMED_COLUMNS})


def clean_source_rows(df: DataFrame) -> DataFrame:
    """Parse source values and add surrogate keys. Unparseable values become null; other columns are preserved."""
    return (
        trim_source_columns(df)
        .withColumns(_typed_values())
        .withColumns({name: key_of(name) for name in NATURAL_KEYS})
    )


def transaction(bronze: DataFrame, **carried: Column) -> DataFrame:
    """Return one silver row per bronze row, with `LANDING_ORDER` and any `carried` columns from the raw row."""
    lineage_cols = {
        "landed_at": col("load_timestamp"),
        "source_transaction_id": col("transaction_id"),
        **carried,
    }
    return clean_source_rows(bronze.withColumns(lineage_cols)).select(
        *SILVER_COLUMNS, *lineage_cols
    )


def transaction_changes(new_bronze: DataFrame) -> DataFrame:
    """Return the rows to upsert into silver: the latest new row for each surrogate key.

    For large batches, only rows with duplicate keys are shuffled, and the other keys are computed afterwards.
    """
    if not should_prefilter(new_bronze):
        return latest_per_key(
            transaction(new_bronze), ["transaction_id"], LANDING_ORDER
        )
    keyed = clean_source_rows(new_bronze.withColumn("raw", struct("*"))).selectExpr(
        "raw.*", "transaction_id AS _key"
    )
    return transaction(deduplicate_by_key(keyed, ["_key"], _get_latest_per_key))


def _get_latest_per_key(keyed: DataFrame) -> DataFrame:
    """Return the latest row per `_key`. Spark shuffles one row per key per task and prunes unused columns."""
    latest_first = Window.partitionBy("_key").orderBy(
        desc("load_timestamp"), desc("transaction_id")
    )
    return (
        keyed.withColumn("_rank", row_number().over(latest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def build_conversion_audit(bronze: DataFrame) -> DataFrame:
    """Return each bronze row's typed values and parse statuses, with the original row in `raw`."""
    typed_cols = {f"typed_{name}": value for name, value in _typed_values().items()}
    date_text = col("transaction_date")
    parsed_date = col("typed_transaction_date")
    return (
        trim_source_columns(bronze.withColumn("raw", struct("*")))
        .withColumns(typed_cols)
        .select(
            "transaction_id",
            "raw",
            detect_date_format(date_text).alias("layout"),
            date_parse_status(date_text, parsed_date).alias("outcome"),
            parsed_date.alias("parsed_date"),
            *(
                col(f"typed_{name}").alias(name)
                for name in ("quantity", "price", "tax")
            ),
            quantity_kind(col("quantity"), col("typed_quantity")).alias(
                "quantity_kind"
            ),
            *(
                classify_amount(col(name), col(f"typed_{name}")).alias(f"{name}_kind")
                for name in ("price", "tax")
            ),
        )
    )


def invalid_values(bronze: DataFrame) -> DataFrame:
    """Return values that look like dates or numbers but are invalid, excluding missing values and unknown words."""
    status_cols = {
        "transaction_date": "outcome",
        "quantity": "quantity_kind",
        "price": "price_kind",
        "tax": "tax_kind",
    }
    invalid_fields = array(
        *(when(col(status) == "invalid", name) for name, status in status_cols.items())
    )
    raw_values = {
        name: when(col("field_name") == name, col(name)) for name in status_cols
    }
    return (
        build_conversion_audit(bronze)
        .select(
            "transaction_id",
            *(f"raw.{name}" for name in status_cols),
            invalid_fields.alias("failed"),
        )
        .withColumn("field_name", explode_outer("failed"))
        .filter("field_name IS NOT NULL")
        .select(
            "transaction_id",
            "field_name",
            coalesce(
                raw_values["transaction_date"], raw_values["price"], raw_values["tax"]
            ).alias("raw_text"),
            raw_values["quantity"].alias("raw_number"),
        )
    )


def repartition_by_day(bronze: DataFrame) -> DataFrame:
    """Repartition by the raw transaction date string, so each output file covers only a few days.

    Rows are grouped by transaction date and load date (`_lot`). Groups already colocated in one partition stay in
    place, and only the remaining rows of each day are shuffled. A day too large for one partition is split.
    """
    df = bronze.withColumn(
        "_day", substring(trim("transaction_date"), 1, len("2024-01-31"))
    )
    group_key = xxhash64("_day", to_date("load_timestamp"))
    colocated = (
        _find_colocated_groups(df.withColumn("_lot", group_key))
        if has_enough_parallelism(bronze)
        else []
    )
    if not colocated:
        return df.hint("rebalance", "_day").drop("_day")
    keys_df = broadcast(literal_rows(bronze.sparkSession, colocated, _lot="bigint"))
    colocated_df, remaining_df = (
        df.join(keys_df, group_key == col("_lot"), how)
        for how in ("left_semi", "left_anti")
    )
    return colocated_df.unionByName(remaining_df.hint("rebalance", "_day")).drop("_day")


def _find_colocated_groups(df: DataFrame) -> list:
    """Return the single-partition groups that share a partition with the largest such group of the same day."""
    single_partition_df = (
        df.select("_day", "_lot", spark_partition_id().alias("task"))
        .groupBy("_day", "_lot")
        .agg(
            F.min("task").alias("task"),
            F.max("task").alias("last_task"),
            count("*").alias("size"),
        )
        .filter("task = last_task")
    )
    colocated_df = single_partition_df.withColumn(
        "home", max_by("task", "size").over(Window.partitionBy("_day"))
    ).filter("task = home")
    return colocated_df.orderBy(desc("size")).select("_lot").take(MAX_UNSHUFFLED_GROUPS)


@cache
def _typed_values() -> dict[str, Column]:
    return {
        "transaction_date": parse_date(col("transaction_date")),
        "quantity": round_to_int(col("quantity")),
        "price": parse_amount(col("price")),
        "tax": parse_amount(col("tax")),
    }
