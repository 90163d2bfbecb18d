"""Identity resolution: use shared emails and phones to cluster customer keys split by changes in contact details."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    regexp_replace,
    struct,
    when,
)

from tallyhouse.functions.money import sale_value, round_to_cents
from tallyhouse.functions.text import ascii_lower
from tallyhouse.models.silver import LANDING_ORDER
from tallyhouse.operators.components import connected_components, relabel
from tallyhouse.operators.slices import with_group_totals
from tallyhouse.storage.scratch import stage

MIN_PHONE_DIGITS = 7


def normalize_email(email: Column) -> Column:
    """Lowercase the ASCII letters in an email address. Return null if it has no '@'."""
    return when(email.contains("@"), ascii_lower(email))


def normalize_phone(phone: Column) -> Column:
    """Extract the ASCII digits of a phone number. Return null if there are fewer than `MIN_PHONE_DIGITS`."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def build_identity_clusters(customers_df: DataFrame) -> DataFrame:
    """Label each customer with the lowest id (`identity_id`) and size of its cluster of linked customers.

    To avoid pairwise comparisons, each customer is anchored to its own phone or, failing that, the lowest phone seen
    with its email. Edges only connect phones that share an email, so a contact shared by millions adds none by itself.
    """
    contacts_df = stage(
        customers_df.select(
            col("id").alias("customer_id"),
            # Fall back to the id for a missing email. It has no '@', so it cannot match a real address.
            coalesce(normalize_email(col("email")), concat(lit("id "), "id")).alias(
                "mailbox"
            ),
            normalize_phone(col("phone")).alias("phone"),
        )
    )
    anchored_df = stage(
        with_group_totals(
            contacts_df,
            ["mailbox"],
            salt_by="customer_id",
            least_phone=(F.min, "phone"),
        ).select(
            "customer_id", "phone", coalesce("least_phone", "mailbox").alias("anchor")
        )
    )
    components_df = connected_components(
        anchored_df.selectExpr("phone AS a", "anchor AS b")
    )
    clustered_df = relabel(anchored_df.drop("phone"), components_df, "anchor")
    cluster_aggs = {
        "identity_id": (F.min, "customer_id"),
        "member_count": (F.sum, lit(1)),
    }
    return with_group_totals(
        clustered_df, ["anchor"], salt_by="customer_id", **cluster_aggs
    ).drop("anchor")


def revenue_by_identity(silver_df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the row count, first and last transaction dates, revenue and most recently landed email per identity."""
    sortable_email = when(
        col("customer_email").isNotNull(), struct(*LANDING_ORDER, "customer_email")
    )
    customer_totals_df = silver_df.groupBy("customer_id").agg(
        count("*").alias("rows"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.sum(sale_value()).alias("exact"),
        F.max(sortable_email).alias("email"),
    )
    return (
        customer_totals_df.join(clusters, "customer_id")
        .groupBy("identity_id", "member_count")
        .agg(
            F.sum("rows").alias("fact_rows"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            round_to_cents(F.sum("exact")).alias("revenue"),
            F.max("email")["customer_email"].alias("latest_email"),
        )
    )
