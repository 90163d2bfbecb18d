import os
from pathlib import Path

import pytest

from tallyhouse.operators import merge
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import session_builder
from tallyhouse.storage.files import Journal
from tests.samples import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving time, which must not affect any result.
    # Disable the JVM's optimizing JIT compiler, which only adds overhead on tiny tables.
    session = (
        session_builder("tallyhouse-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the query plans used for large tables, regardless of input size."""
    monkeypatch.setattr(merge, "MAX_UNSPLIT_BYTES", 0, raising=False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the generated tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Input tables with edge-case values, duplicate keys, tied timestamps and malformed files."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def flaky_folders():
    """Yield a set of directories under which the first attempt to publish each table version fails."""
    folders, failed_versions = set(), set()
    original_write = Journal.write

    def flaky_write(journal: Journal, number: int, record: dict) -> None:
        if (
            journal.folder.startswith(tuple(folders))
            and (journal.folder, number) not in failed_versions
        ):
            failed_versions.add((journal.folder, number))
            raise OSError("storage went away")
        original_write(journal, number, record)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Journal, "write", flaky_write)
        yield folders
