"""Customer key mapping and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import customer_keys, identity
from tallyhouse.analytics.matching import match_customers
from tallyhouse.models.gold import CUSTOMERS
from tallyhouse.queries.inputs import Inputs


def customer_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map source customer IDs to surrogate keys, and flag mappings that aren't one-to-one.

    Silver drops the source IDs, so this crosswalk is needed to look up source customers in the marts.
    """
    return customer_keys.build_crosswalk(Inputs(spark, data_dir).landed)


def customer_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the surrogate key history of each source customer.

    Returns one row per version. A version spans the customer's consecutively landed rows with the same key.
    """
    return customer_keys.build_key_history(Inputs(spark, data_dir).landed)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer keys that are connected by shared emails and phone numbers.

    The `identity_id` is the smallest key in the cluster. Names are ignored, so households are clustered together.
    """
    return identity.build_identity_clusters(Inputs(spark, data_dir).members(CUSTOMERS))


def revenue_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by identity cluster, with each cluster's latest email.

    This recombines revenue that the customer mart splits across keys when a customer's details change.
    """
    inputs = Inputs(spark, data_dir)
    return identity.revenue_by_identity(
        inputs.silver, identity.build_identity_clusters(inputs.members(CUSTOMERS))
    )


def customer_fuzzy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer key to a person and their golden record, tolerating typos and shared contact details."""
    return match_customers(Inputs(spark, data_dir).landed)
