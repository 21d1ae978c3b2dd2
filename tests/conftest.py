from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_dataset import generate_edge_case_tables
from tests.support import start_session, write_dataset
from viewlake.storage.declarations import WATCH_HISTORY, WATCH_QUARANTINE
from viewlake.storage.parquet import ParquetTable
from viewlake.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def history(warehouse: Warehouse) -> ParquetTable:
    return warehouse.create(WATCH_HISTORY)


@pytest.fixture
def quarantine(warehouse: Warehouse) -> ParquetTable:
    return warehouse.create(WATCH_QUARANTINE)
