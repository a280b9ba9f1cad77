"""Test each job against its reference SQL query on generated data, hand-written edge cases and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_shop import EDGE_CASE_TABLES
from tests.support import assert_matches_sql, write_tables
from tillbook.cli import FOLDER_JOBS, discover_jobs
from tillbook.jobs import cleaning_sql, narration_sql, returns_sql

JOBS = {name: job for name, job in discover_jobs().items() if name not in FOLDER_JOBS}

# Jobs with free-text columns, mapped to (reference query for the other columns, free-text column names).
PARTIAL_SQL_REFERENCES = {
    "reconciliation_note": (cleaning_sql.RECONCILIATION_NOTE_FACTS, ("note",)),
    "outlier_note": (cleaning_sql.OUTLIER_NOTE_FACTS, ("note",)),
    "rate_chart_data": (returns_sql.RATE_CHART_SERIES, ("title",)),
    "narrative_prompts": (narration_sql.PROMPT_FACTS, ("prompt", "instruction")),
    "offline_narratives": (narration_sql.OFFLINE_NARRATIVE_FACTS, ("narrative",)),
    "narration_run": (narration_sql.NARRATION_ROUTES, ("narrative",)),
    "narratives_by_product": (narration_sql.PRODUCT_NARRATIVE_FACTS, ("narrative",)),
}

# Approximation, model and free-text jobs, mapped to their required non-null columns. Results are tested elsewhere.
JOBS_WITHOUT_SQL = {
    "approx_value_fences": ["q1", "median_value", "q3"],
    "approx_distinct_buyers": ["buyers"],
    "online_narratives": ["status"],
    "findings_to_narratives": ["source", "document_key", "route"],
    "return_odds_model": ["term", "order_count"],
    "return_risk_scores": ["risk"],
    "rating_prediction": ["predicted_rating"],
    "customer_segments": ["segment"],
    "category_revenue_forecast": ["actual_revenue", "forecast_revenue"],
}


@pytest.fixture(scope="module", params=["generated", "odd", "empty"])
def data_dir(request, spark, tmp_path_factory):
    if request.param == "generated":
        return request.getfixturevalue("small_data")
    return write_tables(
        tmp_path_factory.mktemp(request.param),
        **(EDGE_CASE_TABLES if request.param == "odd" else {}),
    )


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected job. Jobs run concurrently because each leaves most cores idle on small inputs."""
    selected_jobs = dict.fromkeys(
        i.callspec.params["name"]
        for i in request.session.items
        if i.module is request.module
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
        for name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITHOUT_SQL]
)
def test_job_matches_reference_sql(name, data_dir, results):
    sql_module = importlib.import_module(f"{JOBS[name].__module__}_sql")
    query, free_text_columns = PARTIAL_SQL_REFERENCES.get(name) or (
        getattr(sql_module, name.upper()),
        (),
    )
    assert_matches_sql(results[name].result(), query, data_dir, free_text_columns)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_required_columns_have_no_nulls(name, results):
    required_values = results[name].result().select(JOBS_WITHOUT_SQL[name]).to_pandas()
    assert required_values.notna().all(axis=None)
