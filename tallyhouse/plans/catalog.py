"""Publishing a warehouse in Spark's catalog, so that SQL can read `data_marts.agg_sales_monthly` and the like."""

from collections.abc import Collection
from typing import TYPE_CHECKING

from tallyhouse.functions.money import REPORTED_TYPE
from tallyhouse.models.marts import MARTS, Mart
from tallyhouse.models.registry import BRONZE, MODELS
from tallyhouse.schemas import LANDING_COLUMNS
from tallyhouse.storage.files import Journal, qualify_path
from tallyhouse.storage.places import IS_MASKED, POSITION_COLUMNS
from tallyhouse.storage.table import Part, Snapshot, file_filter_sql

if TYPE_CHECKING:
    from tallyhouse.plans.warehouse import Warehouse

# View property that stores the path of the model backing the view.
_OWNER_PROPERTY = "tallyhouse.model"


def publish_to_catalog(warehouse: "Warehouse") -> None:
    """Create or replace a catalog view, with descriptions, for each published model.

    With a metastore, the views persist across sessions. Every later load and build of this warehouse refreshes them,
    until another warehouse publishes views with the same names.
    """
    if not _catalog_journal(warehouse):
        _catalog_journal(warehouse).append({})
    for name in warehouse.published():
        _create_view(warehouse, name)


def refresh_catalog(warehouse: "Warehouse", names: Collection[str]) -> None:
    """Point these models' views at their current data, if the warehouse has been published to the catalog."""
    if not (names and _catalog_journal(warehouse)):
        return
    spark = warehouse.spark
    for name in names:
        view = _qualified_name(warehouse, name)
        path = qualify_path(spark, warehouse.table(name).folder)
        is_missing = not spark.catalog.tableExists(view)
        if (
            is_missing
            or spark.sql(f"SHOW TBLPROPERTIES {view} ('{_OWNER_PROPERTY}')")
            .first()
            .value
            == path
        ):
            _create_view(warehouse, name)


def model_sql(warehouse: "Warehouse", name: str) -> str:
    """Return the SQL equivalent of `Warehouse.read`."""
    if warehouse.models[name].materialization != "view":
        return _table_sql(warehouse.table(name).current())
    if warehouse.models[name] != MODELS[name]:
        raise ValueError(f"the changed view {name} has no SQL")
    input_queries = [_table_sql(snapshot) for snapshot in warehouse.views.inputs(name)]
    if name == BRONZE:
        return f"SELECT {', '.join(LANDING_COLUMNS)} FROM ({input_queries[0]})"
    return _mart_sql(next(mart for mart in MARTS if mart.name == name), *input_queries)


def _catalog_journal(warehouse: "Warehouse") -> Journal:
    return Journal(warehouse.spark, warehouse.folder("audit", "_catalog"))


def _qualified_name(warehouse: "Warehouse", name: str) -> str:
    return f"`{warehouse.schema_name(MODELS[name].layer)}`.`{name}`"


def _create_view(warehouse: "Warehouse", name: str) -> None:
    spark = warehouse.spark
    layer = MODELS[name].layer
    docs = warehouse.documentation(name)
    location = _quote_literal(qualify_path(spark, warehouse.folder(layer)))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{warehouse.schema_name(layer)}` LOCATION {location}"
    )
    comments = {
        field: f" COMMENT {_quote_literal(text)}"
        for field, text in docs["fields"].items()
    }
    columns = ", ".join(
        f"`{field}`{comments.get(field, '')}" for field in warehouse.read(name).columns
    )
    spark.sql(f"""
        CREATE OR REPLACE VIEW {_qualified_name(warehouse, name)} ({columns})
        COMMENT {_quote_literal(docs["description"])}
        TBLPROPERTIES ('{_OWNER_PROPERTY}' = {_quote_literal(qualify_path(spark, warehouse.table(name).folder))})
        AS {model_sql(warehouse, name)}
    """)


def _table_sql(snapshot: Snapshot) -> str:
    """Return the SQL equivalent of `Snapshot.read`."""

    def parquet_source(location: str) -> str:
        return f"parquet.`{qualify_path(snapshot.spark, location).replace('`', '``')}`"

    def scan_sql(part: Part) -> str:
        file_columns = snapshot.spark.read.parquet(
            qualify_path(snapshot.spark, part.location)
        ).columns
        columns = ", ".join(
            f"`{name}`" if name in file_columns else f"NULL AS `{name}`"
            for name in snapshot.schema.names
        )
        source = (
            f"{parquet_source(part.location)} WHERE NOT {file_filter_sql(part.dropped)}"
        )
        if not part.masks:
            return f"SELECT {columns} FROM {source}"
        with_positions = f"SELECT *, {', '.join(f'{value} AS {name}' for name, value in POSITION_COLUMNS.items())} FROM {source}"
        mask_join = f"ANTI JOIN {parquet_source(part.masks)} AS masks ON {IS_MASKED}"
        return f"SELECT /*+ BROADCAST(masks) */ {columns} FROM ({with_positions}) {mask_join}"

    columns, key = (
        ", ".join(f"`{name}`" for name in names)
        for names in (snapshot.schema.names, snapshot.key)
    )
    query = " UNION ALL ".join(map(scan_sql, snapshot.settled))
    for updates in map(scan_sql, snapshot.pending):
        unchanged = f"SELECT /*+ BROADCAST(later) */ {columns} FROM ({query}) ANTI JOIN ({updates}) AS later USING ({key})"
        query = f"{updates} UNION ALL {unchanged}"
    return query


def _mart_sql(mart: Mart, facts_sql: str, dimension_sql: str) -> str:
    """Return the SQL equivalent of `Mart.revenue`."""
    group_columns = ", ".join(
        f"members.`{attribute}` AS `{name}`" for name, attribute in mart.groups.items()
    )
    return f"""
        SELECT {group_columns}, CAST(round(sum(exact), 2) AS {REPORTED_TYPE}) AS {mart.measure}
        FROM (SELECT {mart.foreign_key} AS member, sum(quantity * price) AS exact FROM ({facts_sql}) GROUP BY ALL)
        JOIN ({dimension_sql}) AS members ON member = members.`{mart.dimension_key}`
        GROUP BY ALL
    """


def _quote_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
