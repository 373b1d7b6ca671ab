import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from matchframe.session import build_session
from tests import awkward_tables
from tests.support import spark_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(awkward_tables.build_tables(), []),
    )


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that small test data spans several tasks, as large data would."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
    }
    with spark_conf(spark, conf):
        yield


@pytest.fixture
def hadoop_only(spark, tmp_path) -> str:
    """Return a ViewFS URI for ``tmp_path``, which Spark can access but Arrow can't."""
    mount_table = f"lake-{uuid.uuid4().hex}"
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"
