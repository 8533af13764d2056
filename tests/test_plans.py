"""Plan shape: broadcast lookups, year pruning, pushed filters and no Python in the hot path."""

import os

from casemart import jobs
from casemart.plans import star


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_questions_broadcast_dimensions_and_prune_years(spark, data_dir):
    tables = jobs.star_tables(spark, os.path.join(data_dir, "sf0.001"))
    p = plan(star.dw_top_municipality_years(tables, 2021))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "PartitionFilters: [isnotnull(ano" in p and "(ano#" in p
    assert "SortMergeJoin" not in p


def test_flat_questions_read_only_needed_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert "ReadSchema: struct<Classificacao:string,Evolucao:string>\n" in plan(jobs.flat_kpis(spark, folder))
    by_year = plan(jobs.flat_kpis(spark, folder, 2021))
    assert "ReadSchema: struct<DataNotificacao:string,Classificacao:string,Evolucao:string>" in by_year


def test_no_python_udf_in_jobs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("flat_prepare", "dw_monthly", "age_band_audit", "staged_value_counts"):
        p = plan(getattr(jobs, name)(spark, folder))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name
