import inspect
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millrace.files import Files
from millrace.operators.ordering import LONG_SERIES_SETTING
from millrace.operators.relational import BROADCAST_BYTES_SETTING
from millrace.seen import SeenIds
from millrace.session import build_session
from millrace.sinks.workspace import Workspace
from millrace.sources.landed import SCHEMAS
from tests.support import awkward, faults
from tests.support.ahead import run_in_background
from tests.support.compare import collect_rows
from tests.support.landing import LandingData


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Short runs never earn back the time of the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Results are in UTC whatever the session's zone, so the tests use an awkward one.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark_as_if_huge(spark):
    """A session that takes the paths meant for large data: sliced series, no broadcasts, many Arrow batches."""
    session = spark.newSession()
    session.conf.set(LONG_SERIES_SETTING, "50")
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(scope="session", autouse=True)
def stoppable_commits():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Files, "write_text", faults.write_or_stop)
        patch.setattr(SeenIds, "add", faults.add_or_stop)
        yield


@pytest.fixture(scope="module")
def results(request, spark, plant):
    """By job, a future of its rows on the plant."""
    yield from run_in_background(
        request, spark, "job", lambda job: collect_rows(job(spark, plant.path))
    )


@pytest.fixture(scope="module")
def results_as_if_huge(request, spark_as_if_huge, plant):
    yield from run_in_background(
        request,
        spark_as_if_huge,
        "job",
        lambda job: collect_rows(job(spark_as_if_huge, plant.path)),
    )


@pytest.fixture(scope="module")
def running_bodies(request, spark, plant, tmp_path_factory):
    """A future for each test of the module that runs `concurrently`, in a session and folders of its own."""
    root = tmp_path_factory.mktemp("concurrent")

    def run(body):
        session = spark.newSession()
        folder = root / body.__name__
        own = {
            "landing": LandingData(folder / "landing area"),
            "workspace": Workspace(session, str(folder / "work space")),
        }
        fixtures = own | {"spark": session, "plant": plant}
        body(*(fixtures[name] for name in inspect.signature(body).parameters))

    yield from run_in_background(request, spark, "body", run)


@pytest.fixture(scope="session")
def plant(spark, tmp_path_factory):
    """A landing area with the sample tables of `TEST_DATA_SCALE` plus awkward rows, in random order."""
    sample = Path(os.environ["TEST_DATA_DIR"]) / os.environ.get(
        "TEST_DATA_SCALE", "sf0.01"
    )
    landing = LandingData(tmp_path_factory.mktemp("plant"))
    for table in SCHEMAS:
        rows = (
            pq.read_table(sample / f"{table}.parquet").to_pylist()
            + awkward.TABLES[table]
        )
        random.Random(0).shuffle(rows)
        landing.deliver(table, rows)
    landing.deliver(
        "mqtt_mappings_next",
        pq.read_table(sample / "mqtt_mappings_next.parquet").to_pylist(),
    )
    return landing


@pytest.fixture
def landing(spark, tmp_path):
    """An empty landing area."""
    return LandingData(tmp_path / "landing area")


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "work space"))


@pytest.fixture
def configure(spark):
    """A function that changes session settings until the test ends."""
    before = {}

    def change(settings):
        for name, value in settings.items():
            before.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield change
    for name, value in before.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
