"""Shared fixtures for the Spark session and input directories."""

import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from platewise.settings import CATALOGUE_BYTES, HOT_KEY_ROWS, INLINE_LOOKUP_ROWS
from tests import awkward, builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session in a time zone with daylight saving, to expose any dependence on the time zone."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[tuple]]:
    return awkward.tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(
    tmp_path_factory: pytest.TempPathFactory, awkward_rows: dict[str, list[tuple]]
) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **awkward_rows
    )


@pytest.fixture(scope="session")
def empty_dir(
    tmp_path_factory: pytest.TempPathFactory, awkward_rows: dict[str, list[tuple]]
) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(awkward_rows, [])
    )


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory for DataFrames with an input table's schema: ``table("menu", (1, "soup", 4))``."""
    return partial(builders.frame, spark)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session configs for one test and restore them afterwards."""
    original_values = {}

    def set_config(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_config
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    """Force large-input query plans on small inputs by lowering the hot-key and small-table thresholds."""
    configure(HOT_KEY_ROWS.key, 12)
    configure(INLINE_LOOKUP_ROWS.key, 1)
    configure(CATALOGUE_BYTES.key, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
