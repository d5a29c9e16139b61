"""Fixtures shared by all tests."""

import os

import pytest

from keyweave.plans.settings import HOT_GROUP_ROWS, HUB_DEGREE, TILE_ROWS
from keyweave.session import build_session
from tests import made_up_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "keyweave tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.codegen.useIdInClassName": "false",
            "spark.log.level": "OFF",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so the tests use one far from UTC.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def hot_key_settings():
    """Return thresholds low enough for tiny inputs to exercise the hot-key code paths."""
    return {HOT_GROUP_ROWS.key: 3, TILE_ROWS.key: 3, HUB_DEGREE.key: 5}


@pytest.fixture
def every_key_hot(configure, hot_key_settings):
    configure(hot_key_settings)


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return made_up_tables.write(
        tmp_path_factory.mktemp("odd"), made_up_tables.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def text_files(tmp_path):
    """Provide a function that writes each argument to its own text file and returns a glob matching them all."""

    def write_files(*contents: str) -> str:
        folder = tmp_path / f"input-{len(list(tmp_path.glob('input-*')))}"
        folder.mkdir()
        for index, content in enumerate(contents):
            (folder / f"{index}.txt").write_text(content, encoding="utf-8")
        return f"{folder}/*.txt"

    return write_files
