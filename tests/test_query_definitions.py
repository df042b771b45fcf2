"""Run each registered query on sample, edge-case and empty data, and compare it with its reference SQL, if any."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from tallyhouse.definitions import is_defined
from tallyhouse.registry import discover_queries, get_option_parsers
from tests.comparison import assert_matches_reference_sql, run_sql, collect_tuples

QUERIES = discover_queries()
QUERY_CATALOGUE_PATH = Path(__file__).parents[1] / "docs" / "queries.md"
SESSION_FIXTURE_BY_DATASET = {
    "sample_dir": "spark",
    "awkward_dir": "sharded_spark",
    "empty_dir": "spark",
}


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future[pa.Table]]]:
    """Run the selected test cases concurrently, since Spark overhead dominates on tables this small."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = dict.fromkeys(
        (params["name"], params["tables"]) for params in selected_params
    )
    get_fixture = request.getfixturevalue
    inputs = {
        dataset: (get_fixture(session), get_fixture(dataset))
        for dataset, session in SESSION_FIXTURE_BY_DATASET.items()
    }

    def run_query(name: str, dataset: str) -> pa.Table:
        return QUERIES[name](*inputs[dataset]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SESSION_FIXTURE_BY_DATASET)
@pytest.mark.parametrize("name", [name for name in QUERIES if is_defined(name)])
def test_query_matches_reference_sql(request, results, name, tables):
    assert_matches_reference_sql(
        results[name, tables].result(), request.getfixturevalue(tables), name
    )


@pytest.mark.parametrize("tables", SESSION_FIXTURE_BY_DATASET)
@pytest.mark.parametrize("name", ["catalogue_correction_run"])
def test_corrected_history_matches_reference_sql_with_one_surrogate_key_per_product(
    request, results, name, tables
):
    history = results[name, tables].result()
    data_dir = request.getfixturevalue(tables)
    assert_matches_reference_sql(
        history.drop_columns(["product_sk", "initial_sk"]),
        data_dir,
        "corrected_product_history",
    )
    keys = set(
        collect_tuples(history.select(["product_id", "product_sk", "initial_sk"]))
    )
    assert (
        len(keys)
        == len(history["product_id"].unique())
        == len(history["product_sk"].unique())
    )
    staged_ids = set(
        run_sql(data_dir, "SELECT product_id FROM stg_products")[
            "product_id"
        ].to_pylist()
    )
    assert all(
        sk > 0 and initial_sk == (sk if product_id in staged_ids else None)
        for product_id, sk, initial_sk in keys
    )


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if not is_defined(name) and not name.startswith(("dim_", "warehouse_"))
    ],
)
def test_approximate_and_model_queries_return_no_rows_for_empty_tables(
    results, name, tables
):
    assert results[name, tables].result().num_rows == 0


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_is_documented_with_its_columns_and_options(results, name, tables):
    (doc_row,) = [
        line
        for line in QUERY_CATALOGUE_PATH.read_text().splitlines()
        if line.startswith(f"| `{name}` |")
    ]
    columns = results[name, tables].result().column_names
    options = get_option_parsers(QUERIES[name])
    assert doc_row.endswith(f"| {', '.join(columns)} | {', '.join(options)} |")
