"""Release transactions from the missing-quantity quarantine once the source supplies a quantity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.models.registry import QUARANTINE
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.storage.scratch import stage


def release_resolved(warehouse: Warehouse) -> DataFrame:
    """Remove rows that now have a quantity from quarantine, and report every case as 'resolved' or 'open'."""
    table = warehouse.table(QUARANTINE)
    snapshot = table.current()
    quarantined_df = snapshot.read()
    candidates_df = snapshot.keys_of(quarantined_df).narrow(
        warehouse.landing.read().filter("quantity IS NOT NULL")
    )
    resolved_df = stage(
        candidates_df.join(quarantined_df, "transaction_id", "left_semi").selectExpr(
            "transaction_id",
            "load_timestamp AS resolved_at",
            "quantity AS resolved_quantity",
        )
    )
    table.replace(
        quarantined_df.join(resolved_df, "transaction_id", "left_anti"),
        snapshot.progress,
    )
    return quarantined_df.join(resolved_df, "transaction_id", "left").select(
        "transaction_id",
        when(col("resolved_quantity").isNull(), "open")
        .otherwise("resolved")
        .alias("status"),
        col("load_timestamp").alias("quarantined_at"),
        "resolved_at",
        "resolved_quantity",
    )
