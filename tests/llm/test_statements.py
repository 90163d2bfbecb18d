import duckdb
import pytest

from tallyhouse.llm import queries, statements
from tests.comparison import assert_same_rows

REFERENCE_SQL = {
    queries.repeated_bytes: statements.REPEATED_BYTES_SQL,
    queries.repeated_words: statements.REPEATED_WORDS_SQL,
    queries.exact_duplicates: statements.EXACT_DUPLICATES_SQL,
    queries.near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        assert_same_rows(
            query(spark, str(data_dir)),
            connection.sql(REFERENCE_SQL[query]).to_arrow_table(),
        )
