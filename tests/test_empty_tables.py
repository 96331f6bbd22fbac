"""Every job handles empty landing tables."""

import pytest

from millrace.cli import get_available_jobs
from millrace.jobs.anonymization import SEED_CONFIG_KEY
from tests.support.ahead import run_in_background
from tests.support.landing import SCHEMAS, LandingData


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    empty_landing = LandingData(tmp_path_factory.mktemp("empty"))
    session = spark.newSession()
    session.conf.set(SEED_CONFIG_KEY, "made up for the test")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    for table in SCHEMAS:
        empty_landing.deliver(table, [])
    yield from run_in_background(
        request, session, "job", lambda job: job(session, empty_landing.path).toArrow()
    )


@pytest.mark.parametrize("job", get_available_jobs().values())
def test_empty_input_returns_no_rows(job, on_empty_tables):
    assert on_empty_tables[job].result().num_rows == 0
