"""Test every named query against its SQL spec on sample, dirty and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from marginmill.plans import jobs
from marginmill.plans.catalog import named_queries
from marginmill.plans.specs import get_spec
from marginmill.star import Star
from tests.support import assert_matches_spec

QUERIES_WITH_SPECS = {
    name: query for name, query in named_queries().items() if get_spec(query)
}


@pytest.fixture(scope="module")
def folders(request, awkward_dir, empty_dir):
    data_dirs = {"awkward": awkward_dir, "empty": empty_dir}
    with suppress(pytest.skip.Exception):
        data_dirs["sample"] = str(request.getfixturevalue("sample_data") / "sf0.001")
    return data_dirs


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since query planning dominates runtime on small inputs."""

    def run_query(name, dataset):
        # Jobs publish views under fixed names, so each needs its own session to avoid collisions.
        session = spark.newSession() if hasattr(jobs, name) else spark
        return QUERIES_WITH_SPECS[name](session, folders[dataset]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_query, **case)
        for case in cases
        if case["dataset"] in folders
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_sql_spec(results, folders, name, dataset):
    if dataset not in folders:
        pytest.skip("TEST_DATA_DIR isn't set")
    assert_matches_spec(
        results[name, dataset].result(),
        get_spec(QUERIES_WITH_SPECS[name]),
        folders[dataset],
    )


def test_dirty_dataset_has_enough_valid_sales_to_compare(spark, awkward_dir):
    star = Star.read(spark, awkward_dir)
    assert 200 < star.sales.count() < star.wide.count()
