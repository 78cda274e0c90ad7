"""End-to-end job tests against SQL definitions, edge-case tables and empty tables."""

import re

import pytest

from roadtally.llm import jobs, warc
from roadtally.llm.__main__ import main
from tests.comparing import assert_matches_definition, get_physical_plan

JOBS_WITH_SQL_DEFINITION = [
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.web_archive,
    jobs.benchmark_contamination,
    jobs.url_verdicts,
]
EDGE_CASE_ROW_COUNTS = {
    jobs.document_quality: 42,
    jobs.source_mix: 42,
    jobs.token_files: 42,
    jobs.page_texts: 21,
    jobs.nearest_neighbours: 4 * 3,
}


@pytest.mark.parametrize("job", JOBS_WITH_SQL_DEFINITION)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus_dir", "no_corpus_dir"])
def test_job_matches_sql_definition(request, spark, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert (assert_matches_definition(job, job(spark, data_dir), data_dir) == 0) == (
        tables == "no_corpus_dir"
    )


@pytest.mark.parametrize("job", EDGE_CASE_ROW_COUNTS)
def test_job_without_sql_definition_handles_edge_cases_and_empty_tables(
    spark, odd_corpus_dir, no_corpus_dir, job
):
    result_df = job(spark, odd_corpus_dir)
    assert len(result_df.collect()) == EDGE_CASE_ROW_COUNTS[job]
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert job(spark, no_corpus_dir).collect() == []


def test_cli_runs_job_and_saves_result(spark, odd_corpus_dir, tmp_path, out_dir):
    main(
        [
            "web_archive",
            odd_corpus_dir,
            "--out-dir",
            out_dir,
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/result").count()
        == warc.read_index(spark, out_dir).count()
        == 21
    )
    with pytest.raises(SystemExit):
        main(["url_verdicts", odd_corpus_dir, "--out-dir", out_dir])
