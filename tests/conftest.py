import os

import pytest

from nearkin.session import build_session

LOCAL_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    # Fail on implicit cross joins.
    "spark.sql.crossJoin.enabled": "false",
    # Use a large UTC offset to verify that results do not depend on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


@pytest.fixture(scope="session")
def spark():
    return build_session("nearkin tests", LOCAL_SETTINGS)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory of generated input tables, large enough to include oversized blocks and a skewed bucket."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
