"""Revenue marts: views over the star schema."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, grouping, when

from tallyhouse.functions.money import sale_value, round_to_cents
from tallyhouse.operators.frames import pushdown_barrier


@dataclass(frozen=True)
class Mart:
    """Revenue aggregated by attributes of one dimension. `groups` maps the mart's columns to those attributes."""

    name: str
    dimension: str
    foreign_key: str
    dimension_key: str
    groups: Mapping[str, str]
    measure: str

    def members(self, dim_df: DataFrame) -> DataFrame:
        """Select the dimension key, aliased to the fact table's foreign key, and the grouping columns."""
        group_cols = (
            col(attr).alias(name)
            for name, attr in self.groups.items()
            if name != self.foreign_key
        )
        return dim_df.select(
            col(self.dimension_key).alias(self.foreign_key), *group_cols
        )

    def revenue(self, facts: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Return revenue for each group that has facts, or null if none of them has both a quantity and a price.

        Facts are pre-aggregated by key, so a hot customer, date or location contributes only one row to the join.
        """
        return self._rolled_up(
            facts.groupBy(self.foreign_key).agg(F.sum(sale_value()).alias("exact")),
            dim_df,
        )

    def own_totals(self, totals_df: DataFrame) -> DataFrame:
        """Filter the output of `totals_per_key` to this mart's rows."""
        return totals_df.filter(col("mart") == self.name)

    def revenue_from_totals(self, totals_df: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Compute the same result as `revenue` from the output of `totals_per_key` instead of the fact table."""
        return self._rolled_up(self.own_totals(totals_df), dim_df)

    def _rolled_up(self, totals_df: DataFrame, dim_df: DataFrame) -> DataFrame:
        return (
            totals_df.join(self.members(dim_df), self.foreign_key)
            .groupBy(*self.groups)
            .agg(round_to_cents(F.sum("exact")).alias(self.measure))
        )


MONTHLY = Mart(
    name="agg_sales_monthly",
    dimension="date_dim",
    foreign_key="transaction_date",
    dimension_key="date",
    groups={
        "year": "year_number",
        "month": "month_of_year",
        "quarter": "quarter_of_year",
    },
    measure="monthly_revenue",
)
BY_CUSTOMER = Mart(
    name="agg_sales_customer",
    dimension="customer_dim",
    foreign_key="customer_id",
    dimension_key="id",
    groups={"customer_id": "id"},
    measure="revenue",
)
# `monthly_revenue` covers all dates here. The name is kept for compatibility with existing consumers.
BY_COUNTRY = Mart(
    name="agg_sales_country",
    dimension="location_dim",
    foreign_key="customer_location_id",
    dimension_key="id",
    groups={"country": "country"},
    measure="monthly_revenue",
)
MARTS = (MONTHLY, BY_CUSTOMER, BY_COUNTRY)


def totals_per_key(facts: DataFrame) -> DataFrame:
    """Aggregate `rows`, `valued_rows` and `exact` revenue per `mart` and foreign key, for all marts in one pass."""
    foreign_keys = [mart.foreign_key for mart in MARTS]
    return (
        facts.select(*foreign_keys, sale_value().alias("value"))
        .groupingSets([[key] for key in foreign_keys], *foreign_keys)
        .agg(
            coalesce(
                *(when(grouping(mart.foreign_key) == 0, mart.name) for mart in MARTS)
            ).alias("mart"),
            count("*").alias("rows"),
            count("value").alias("valued_rows"),
            F.sum("value").alias("exact"),
        )
    )


def with_calendar_month(df: DataFrame, date_dim_df: DataFrame) -> DataFrame:
    """Add `year`, `month` and `quarter`, dropping rows whose `transaction_date` is not in the date dimension."""
    sales_df = df.withColumn(
        "transaction_date", pushdown_barrier(col("transaction_date"))
    )
    # The date dimension is safe to broadcast: it has one narrow row per day, regardless of sales volume.
    return sales_df.join(broadcast(MONTHLY.members(date_dim_df)), "transaction_date")
