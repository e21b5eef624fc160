"""Test that each query with a reference SQL statement returns the same result as that SQL."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import snaptrain.queries
from snaptrain.operators.ordered import MIN_CHUNK_ROWS_CONF
from tests.comparison import assert_matches_sql
from tests.rows import write_tables


def _load_reference_queries() -> dict:
    queries = {}
    for module_info in pkgutil.iter_modules(
        snaptrain.queries.__path__, "snaptrain.queries."
    ):
        if not module_info.name.endswith("_sql"):
            statements = vars(importlib.import_module(f"{module_info.name}_sql"))
            for name, query in vars(importlib.import_module(module_info.name)).items():
                if (
                    name.upper() in statements
                    and getattr(query, "__module__", "") == module_info.name
                ):
                    queries[name] = query, statements[name.upper()]
    return queries


QUERIES = _load_reference_queries()


@pytest.fixture(scope="module")
def checks(request, spark, data_dir, awkward_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since query planning dominates their runtime."""
    chunking_session = spark.newSession()
    chunking_session.conf.set(MIN_CHUNK_ROWS_CONF, "4")
    datasets = {
        "sample": (spark, str(data_dir / "sf0.001")),
        "awkward": (chunking_session, awkward_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }

    def check_query(name: str, dataset: str) -> None:
        (query, sql), (session, dataset_dir) = QUERIES[name], datasets[dataset]
        assert_matches_sql(query(session, dataset_dir), sql, dataset_dir)

    selected = [item for item in request.session.items if "checks" in item.fixturenames]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        item.name: pool.submit(check_query, **item.callspec.params) for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(request, checks, name, dataset):
    checks[request.node.name].result()
