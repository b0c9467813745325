import numpy as np
import pytest

from orderlens.models import boosting
from orderlens.runtime import build_session, session_settings
from tests import made_up
from tests.support import LARGE_DATA_SETTINGS, SAMPLE_SETTINGS


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with a midnight DST gap, to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            **SAMPLE_SETTINGS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def generators(spark, monkeypatch):
    """Count the RNGs the booster creates: one per model, plus one each time a task samples rows from a block."""
    rng_count = spark.sparkContext.accumulator(0)

    class CountingNumpy:
        def __getattr__(self, name):
            rng_count.add(name == "random")
            return getattr(np, name)

    monkeypatch.setattr(boosting, "np", CountingNumpy())
    return rng_count


@pytest.fixture(scope="session")
def messy_folder(spark, tmp_path_factory):
    return made_up.write_shop(
        spark, tmp_path_factory.mktemp("messy"), made_up.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return made_up.write_shop(spark, tmp_path_factory.mktemp("empty"), {})
