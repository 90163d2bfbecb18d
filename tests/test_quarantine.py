"""Tests for releasing resolved records from quarantine."""

from tallyhouse.models.registry import QUARANTINE
from tallyhouse.plans.quarantine import release_resolved
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schemas import LANDING_SCHEMA
from tests.comparison import rows_of
from tests.samples import make_df, landed
from tests.traffic import measure_shuffle


def test_release_does_not_shuffle_unquarantined_landing_rows(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    warehouse = Warehouse(session, str(tmp_path))
    sales_df = session.range(20_000).selectExpr(
        "string(id) AS transaction_id", "if(id = 3, NULL, 1D) AS quantity"
    )
    landing_df = (
        make_df(session, [landed("1")], LANDING_SCHEMA)
        .drop(*sales_df.columns)
        .crossJoin(sales_df)
    )
    warehouse.landing.table.replace(landing_df)
    warehouse.table(QUARANTINE).replace(landing_df.filter("length(transaction_id) = 1"))

    assert measure_shuffle(session, lambda: release_resolved(warehouse)).rows < 1_000
    assert rows_of(warehouse.read(QUARANTINE), "transaction_id") == [("3",)]
