"""Test the pipeline stages end to end, and every query on an empty corpus."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shoptrail.llm import queries, recipe
from shoptrail.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    WORD_PATTERN,
    make_documents_df,
    load_sample_rows,
)
from tests.support import dataset_path, rows


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty corpus")
    for name in ("documents", "labels", "pages"):
        schema = pq.read_schema(f"{dataset_path('sf0.001')}/{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def _run_stages(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, dataset_path("sf0.01")), name)
        yield docs.toArrow()


def test_each_stage_transforms_previous_stage_output(spark):
    docs = recipe.table(spark, dataset_path("sf0.01"), "documents")
    *filtered, packed = _run_stages(spark, docs)
    quality_passed, line_deduped, doc_deduped, resampled = (
        dict(rows(t, "doc_id", "text")) for t in filtered
    )

    assert all(table.column_names == docs.columns for table in filtered)
    assert resampled.items() < doc_deduped.items() <= line_deduped.items()
    assert line_deduped.keys() < quality_passed.keys()
    assert {doc_id for (doc_id,) in rows(packed, "doc_id")} == resampled.keys()

    high_quality_ids = [
        row["doc_id"] for row in load_sample_rows("labels") if row["quality"]
    ]
    assert sum(doc_id in quality_passed for doc_id in high_quality_ids) > 0.95 * len(
        high_quality_ids
    )
    assert (
        min(len(WORD_PATTERN.findall(text)) for text in quality_passed.values()) >= 50
    )
    lines = [
        line
        for text in line_deduped.values()
        for line in text.split("\n")
        if WORD_PATTERN.search(line)
    ]
    assert len(set(lines)) == len(lines)
    assert all(
        len(text) == n_chars for text, n_chars in rows(filtered[1], "text", "n_chars")
    )


def test_all_stages_handle_edge_case_documents(spark):
    docs = make_documents_df(
        spark, [row | {"source": None} for row in EDGE_CASE_DOCUMENTS]
    )
    *filtered, packed = _run_stages(spark, docs)
    assert all(table.column_names == docs.columns for table in filtered)
    assert rows(filtered[2], "doc_id") == [
        (None,),
        (None,),
        (-(2**63),),
        (10,),
        (13,),
        (14,),
    ]
    assert set(rows(packed, "doc_id")) == set(rows(filtered[3], "doc_id"))


@pytest.mark.parametrize(
    "query",
    [
        queries.warc_round_trip,
        queries.domain_mixture,
        queries.simhash_groups,
        queries.quality_verdicts,
        queries.line_dedup,
        queries.toxicity_scores,
        queries.token_counts,
        queries.packed_pieces,
        queries.exact_duplicates,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_produces_empty_result(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_job_runs_from_cli(tmp_path):
    path_args = [
        "--corpus",
        dataset_path("sf0.001"),
        "--output",
        str(tmp_path / "examples"),
    ]
    command = [sys.executable, "-m", "shoptrail.llm", "chat-examples", *path_args]
    subprocess.run(
        command, check=True, timeout=300, cwd=Path(corpus_pipeline.__file__).parent
    )
    conv_ids = {row["conv_id"] for row in load_sample_rows("conversations", "sf0.001")}
    assert pq.read_table(tmp_path / "examples").num_rows == len(conv_ids)
