"""Plan properties: JVM-only plans outside scoring, pushed filters and pruned scans."""

from __future__ import annotations

import pytest

from reviewlens.plans import dataset, insights, tables, training

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [dataset.build_ratings, dataset.orphan_reviews, dataset.repeat_ratings, insights.state_markers,
     insights.user_state_footprint_all, insights.best_catalog_row, training.split_summary],
    ids=lambda j: j.__name__,
)
def test_no_python_in_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_prune_columns_and_push_filters(spark, sf0001):
    plan = _plan(insights.reviews_per_user(spark, sf0001))
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
    assert "ReadSchema: struct<user_id:string>" in plan


def test_ratings_join_reads_only_needed_columns(spark, sf0001):
    plan = _plan(tables.ratings(spark, sf0001))
    # Each scan reads its key and value columns plus the Parquet row index used for ids.
    assert "ReadSchema: struct<review_id:string,user_id:string,business_id:string,stars:double,_tmp_metadata_row_index" in plan
    assert "ReadSchema: struct<user_id:string,_tmp_metadata_row_index:bigint>" in plan
    assert "ReadSchema: struct<business_id:string,_tmp_metadata_row_index:bigint>" in plan
