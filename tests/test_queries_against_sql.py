"""Compare catalog queries with their reference SQL, where available, on the shared tables plus edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tickerchorus.operators.signals import build_signal_panel
from tickerchorus.plans import sql
from tickerchorus.plans.catalog import QUERIES
from tickerchorus.plans.corpus import Corpus
from tickerchorus.runtime import materialize

QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Run the selected queries concurrently, since a single query on small tables leaves most cores idle."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if "query" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda query_fn: query_fn(spark, tables).toArrow(), QUERIES[name]
        )
        for name in selected_queries
    }
    pool.shutdown(cancel_futures=True)


def test_symbol_universe_matches_reference_sql(spark, tables):
    assert_matches_sql(Corpus(spark, tables).universe(), "symbol_universe", tables)
