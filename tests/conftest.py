from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.building import JobHarness
from thermolake import settings
from thermolake.folders import Folder
from thermolake.session import create_session_builder

FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        create_session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        # Test queries are too short to benefit from the JVM's optimising JIT compiler.
        .config("spark.driver.extraJavaOptions", FAST_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # A fractional-hour UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def stored_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(folder)
    return str(folder)


@pytest.fixture
def text_files(tmp_path: Path) -> Path:
    folder = tmp_path / "text"
    folder.mkdir()
    (folder / "a.txt").write_text(
        "s1\t1\t2.5\n\nS1\t2\t3\ns1\t3\t4\textra", encoding="utf-8"
    )
    return folder


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_slices(configure: Callable[[str, object], None]) -> None:
    """Split even small inputs into multiple slices so that most rows are near a slice boundary."""
    configure(settings.MIN_ROWS_PER_SLICE_KEY, 1)


@pytest.fixture
def deploy(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)
    return lambda job_class, **options: JobHarness(
        spark, tmp_path, job_class, **options
    )


@pytest.fixture
def crash_after_publishing(monkeypatch):
    """Fail the job once, right after it publishes a batch to a folder named in the returned set."""
    original_publish, targets = Folder.publish, set()

    def publish_then_crash(folder, name, write):
        published = original_publish(folder, name, write)
        if (
            folder_name := folder.path.rpartition("/")[2]
        ) in targets and not name.startswith("_"):
            targets.remove(folder_name)
            raise RuntimeError("planned")
        return published

    monkeypatch.setattr(Folder, "publish", publish_then_crash)
    return targets
