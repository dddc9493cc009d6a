"""Shared fixtures for the Spark session and input table directories."""

import os

import pytest

from cohortkit.plans.catalog import reports
from cohortkit.session import build_session
from cohortkit.sources.location import Location
from cohortkit.sources.workspace import Workspace
from tests.awkward_tables import write_edge_case_tables
from tests.support import write_tables

AWKWARD, EMPTY = "awkward", "empty"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"sf0.01,{AWKWARD}",
        help=f"the inputs on which reports are tested: folders of TEST_DATA_DIR, '{EMPTY}', and "
        f"'{AWKWARD}' or '{AWKWARD}<seed>' for generated rows full of nulls and ties",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("data_dir", names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "cohortkit-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.memory": "4g",
            # Hundreds of tiny jobs run faster without the JVM's optimizing compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC "
            "-XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=vfork",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp(AWKWARD), seed=0)


@pytest.fixture(scope="session")
def data_dir(request, spark, tmp_path_factory):
    name = request.param
    if name.startswith(AWKWARD):
        return write_edge_case_tables(
            tmp_path_factory.mktemp(name), int(name[len(AWKWARD) :] or 0)
        )
    if name == EMPTY:
        return write_tables(tmp_path_factory.mktemp(name), {})
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture
def workspace(spark, tmp_path):
    """Return a workspace factory. Each call writes new inputs but shares the output directory."""
    workspaces = []

    def open_workspace(strict=False, **tables):
        input_dir = write_tables(tmp_path / f"input-{len(workspaces)}", tables)
        workspaces.append(
            Workspace.open(spark, input_dir, str(tmp_path / "output"), strict)
        )
        return workspaces[-1]

    return open_workspace


@pytest.fixture
def report(spark, workspace):
    """Return a function that runs the named report on the given input tables."""
    return lambda name, **tables: reports()[name](
        spark, workspace(**tables).inputs.folder
    )


@pytest.fixture
def inbox(tmp_path):
    """Return the landing directory where tests write incoming files."""
    return tmp_path / "landing zone"


@pytest.fixture
def landing(spark, inbox):
    """Return ``inbox`` as the ``Location`` that jobs read from."""
    return Location(spark, str(inbox))
