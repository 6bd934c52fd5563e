"""Test the built-in queries and the pipeline on sample data, edge-case rows and empty tables."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from patronlens import cli
from patronlens.llm import queries
from patronlens.llm.queries import statements
from patronlens.llm.queries.settings import read_table
from patronlens.queries.catalog import get_module_queries
from tests.llm.corpora import (
    benchmark,
    labels,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
)
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    run_sql,
    sample_data_dir,
    collect_sorted_values,
)

STAGES = dict(corpus_pipeline.STAGES)
PASSAGE = prose(random.Random(16), 30)


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(f"{sample_data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, statements.EXACT_DEDUP),
        (queries.benchmark_decontamination, statements.BENCHMARK_DECONTAMINATION),
        (queries.url_filter, statements.URL_FILTER),
    ],
    ids=["exact_dedup", "benchmark_decontamination", "url_filter"],
)
def test_query_matches_reference_sql(spark, query, statement):
    data_dir = sample_data_dir("sf0.01")
    assert_same_rows(collect_rows(query(spark, data_dir)), run_sql(statement, data_dir))


@pytest.mark.parametrize(
    "query", [*get_module_queries(queries).values(), corpus_pipeline.run]
)
def test_empty_tables_produce_no_rows(spark, query, empty_data):
    assert collect_rows(query(spark, empty_data)) == []


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_decontamination,
        queries.token_counts,
        queries.license_scan,
        queries.html_extraction,
        queries.sequence_packing,
    ],
)
def test_plan_has_one_scan_one_arrow_udf_and_no_shuffle(spark, query):
    plan = physical_plan(query(spark, sample_data_dir("sf0.001")))
    assert "Exchange" not in plan
    assert (
        plan.count("FileScan"),
        plan.count("ArrowEvalPython") + plan.count("MapInArrow"),
    ) == (1, 1)


def test_predicts_toxicity_for_held_out_documents(spark):
    data_dir = sample_data_dir("sf0.01")
    scored_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    outcomes = collect_sorted_values(scored_df, "toxic", "predicted")
    assert outcomes.count((1, 1)) >= 5 * (
        outcomes.count((1, 0)) + outcomes.count((0, 1))
    )


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        ("toxicity", [None, None, 1, 2, 3, 5, 5, 6, 6, 7]),
        ("exact_dedup", [None, 1, 3, 5, 6, 6, 7]),
        ("simhash_near_dedup", [None, 1, 5, 6, 6, 7]),
        ("benchmark_decontamination", [None, None, 1, 2, 3, 5, 5, 6, 6, 7]),
    ],
)
def test_filter_stages_leave_retained_edge_case_rows_unchanged(spark, stage, staying):
    input_df = make_edge_case_documents()
    output_rows = collect_rows(
        STAGES[stage](spark, input_df, sample_data_dir("sf0.001")).orderBy("doc_id")
    )
    assert [row["doc_id"] for row in output_rows] == staying
    input_rows = [list(row.items()) for row in collect_rows(input_df)]
    assert all(list(row.items()) in input_rows for row in output_rows)


def test_each_stage_removes_its_injected_documents(spark, tmp_path):
    rng = random.Random(17)
    clean_texts = [prose(rng, 1000) for _ in range(20)]
    # The insults are synthetic test data.
    injected_by_stage = {
        "toxicity": [f"{prose(rng, 40)} stupid worthless idiot" for _ in range(5)],
        "exact_dedup": [clean_texts[0].replace(" ", "\n ")],
        "simhash_near_dedup": [f"{clean_texts[1].title().replace('É', 'é')} ba"],
        "benchmark_decontamination": [f"{prose(rng, 40)} {PASSAGE}"],
    }
    texts = [
        *clean_texts[:-1],
        f"{clean_texts[-1]} {PASSAGE}",
        *(text for group in injected_by_stage.values() for text in group),
    ]
    docs_df = make_numbered_documents(texts).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    for name, df in {
        "documents": docs_df,
        "labels": labels([(0, 0)]),
        "benchmark": benchmark([(1, PASSAGE)]),
    }.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    expected_ids = set(range(len(texts)))
    for stage, injected_texts in injected_by_stage.items():
        docs_df = spark.createDataFrame(
            STAGES[stage](spark, docs_df, str(tmp_path)).toArrow()
        )
        expected_ids -= set(map(texts.index, injected_texts))
        assert collect_sorted_values(docs_df, "doc_id") == sorted(expected_ids)
    assert collect_sorted_values(docs_df.filter("doc_id = 19"), "text", "n_chars") == [
        (f"{clean_texts[-1]} ", len(clean_texts[-1]) + 1)
    ]
    assert collect_sorted_values(
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0"), "doc_id"
    ) == list(range(20))


def test_cli_runs_query_and_saves_output(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "token_counts",
            sample_data_dir("sf0.001"),
            "--limit",
            "0",
            "--save",
            f"{tmp_path}/n",
        ],
        get_module_queries(queries),
    )
    assert set(
        collect_sorted_values(
            spark.read.parquet(f"{tmp_path}/n").filter("n_bytes > 0"), "over_limit"
        )
    ) == {True}
