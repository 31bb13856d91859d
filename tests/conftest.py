import os
import uuid
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_source
from tests.checks import LARGE_SCALE_CONF, configured
from tests.plain.world import ReferenceModel
from waymeter.plans.coverage import route_coverage
from waymeter.session import build_session

EDGE_CASE_DATASET = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help=f"input to compare on: '{EDGE_CASE_DATASET}' or a folder of TEST_DATA_DIR; may be repeated",
    )


def pytest_generate_tests(metafunc):
    if "world" in metafunc.fixturenames:
        samples = (
            ["sf0.001"]
            if metafunc.definition.get_closest_marker("also_on_sample")
            else []
        )
        datasets = metafunc.config.getoption("tables", None) or [
            EDGE_CASE_DATASET,
            *samples,
        ]
        metafunc.parametrize("tables", datasets, scope="session")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[3]",
        {
            "spark.sql.shuffle.partitions": "3",
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "4g",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def loaded_world(tables, data_dir, tmp_path_factory):
    if tables == EDGE_CASE_DATASET:
        return ReferenceModel(
            write_edge_case_source(tmp_path_factory.mktemp("awkward input"))
        )
    return ReferenceModel(data_dir / tables)


@pytest.fixture
def world(spark, tables, loaded_world):
    """Yield the reference model, forcing large-scale code paths for the edge-case dataset."""
    with configured(spark, LARGE_SCALE_CONF if tables == EDGE_CASE_DATASET else {}):
        yield loaded_world


@pytest.fixture(scope="session")
def covered_folder(spark, loaded_world, tmp_path_factory):
    """Run the route coverage job and return its output directory."""
    output_dir = str(tmp_path_factory.mktemp("covered"))
    route_coverage(spark, loaded_world.source, output_dir)
    return output_dir


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "tables")
