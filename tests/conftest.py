import os

import pytest

from semgraph import local_session, runtime
from semgraph.operators import blocks
from semgraph.operators.graph import landmarks, small_spaces
from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--seed", type=int, default=7, help="seed of the random awkward tables"
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with a non-UTC one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = local_session(memory="6g", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the directory of realistic sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, pytestconfig, tmp_path_factory):
    """Write small tables dominated by edge cases and return their directory."""
    tables = generate_edge_case_tables(pytestconfig.getoption("seed"))
    return write_tables(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Force the large-input code paths on small inputs: disable broadcasts and split hot keys."""
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(blocks, "PART_ROWS", 2)
    monkeypatch.setattr(small_spaces, "MAX_EDGES", -1)


@pytest.fixture(params=[1, landmarks.MAX_PER_NAMESPACE])
def small_landmarks(request, monkeypatch):
    """Lower thresholds so even small graphs use one or more top-degree vertices as landmarks."""
    monkeypatch.setattr(small_spaces, "MAX_EDGES", -1)
    monkeypatch.setattr(landmarks, "MIN_SEARCHES", 1)
    monkeypatch.setattr(landmarks, "MIN_DEGREE", 4)
    monkeypatch.setattr(landmarks, "MAX_PER_NAMESPACE", request.param)


@pytest.fixture
def many_keys(spark, monkeypatch):
    """Yield 2,000 vectors and a 50-row subset whose keys exceed the broadcast threshold."""
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 1000)
    spark.conf.set(config_key, "-1")
    vectors_df = spark.range(2000).selectExpr(
        "'a' AS db_id",
        "format_string('00000000-0000-4000-8000-%012d', id) AS vector_id",
        "array(1F, float(id)) AS embedding",
        "'{}' AS metadata",
        "'{}' AS payload",
        "id AS seq",
    )
    yield vectors_df.drop("seq"), runtime.materialize(vectors_df.where("seq < 50"))
    spark.conf.unset(config_key)
