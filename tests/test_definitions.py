"""Test each query against its reference SQL on several datasets."""

from functools import partial

import pytest

from claimtally.catalog import QUERIES
from claimtally.definitions import definition_files
from tests.compare import assert_matches_reference, side_by_side
from tests.tables import RULEBOOK, write_tables

QUERIES_WITH_REFERENCE = [name for name in QUERIES if name in definition_files()]

CASES = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "strained": ("strained_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in RULEBOOK}
    )


@pytest.fixture(scope="module", params=CASES)
def results(request):
    session, data_dir = map(request.getfixturevalue, CASES[request.param])
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["results"] == request.param
    ]

    def run_query(name):
        return QUERIES[name](session, data_dir).toArrow()

    with side_by_side(
        {name: partial(run_query, name) for name in selected_queries}
    ) as futures:
        yield data_dir, futures


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE)
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    assert_matches_reference(futures[name].result(), data_dir, name)
