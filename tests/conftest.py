import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLE_NAMES = (
    "landed_order_lines", "landed_customers", "landed_menu_items", "landed_restaurants",
    "landed_files", "filter_requests", "landed_restaurant_updates",
)


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ordermart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ordermart-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def tables_dir():
    return data_dir("sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ordermart-test-")
