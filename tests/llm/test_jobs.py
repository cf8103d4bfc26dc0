"""Tests for the jobs and the pipeline on sample tables, edge-case rows and empty tables."""

import hashlib
import html
import re
import zlib
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from estatehub.llm import jobs
from estatehub.llm.corpus import SCHEMAS
from estatehub.session import run_concurrently
from estatehub.storage.folders import get_shared_scratch_dir
from tests.llm.support import documents, edge_case_rows, prose, with_clashing_columns
from tests.support import collect_dicts, frame, read_input, values

PER_DOCUMENT_JOBS = [
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.languages,
    jobs.secret_spans,
    jobs.benchmark_leaks,
    jobs.simhash_components,
    jobs.document_shards,
]
OTHER_JOBS = [
    jobs.main_texts,
    jobs.packed_pieces,
    jobs.deduplicated_lines,
    jobs.edit_components,
    jobs.spelling_variants,
    jobs.whitened_embeddings,
]


def write_tables(spark, output_dir, **rows_by_table) -> str:
    for name, schema in SCHEMAS.items():
        df = frame(spark, schema, *rows_by_table.get(name, ()))
        pq.write_table(
            with_clashing_columns(df).toArrow(), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_jobs(spark, input_dir, selected_jobs) -> dict:
    """Run the jobs concurrently in separate Spark sessions and return the rows keyed by job."""

    def run_job(job):
        return collect_dicts(job(spark.newSession(), str(input_dir)))

    return dict(
        zip(
            selected_jobs,
            run_concurrently(spark, [partial(run_job, job) for job in selected_jobs]),
        )
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    all_jobs = [*PER_DOCUMENT_JOBS, *OTHER_JOBS, corpus_pipeline.run]
    assert not any(run_jobs(spark, write_tables(spark, tmp_path), all_jobs).values())


def test_jobs_handle_edge_case_rows(spark, tmp_path):
    rows = [
        (doc_id, text, "xx" if doc_id else None, None, None)
        for doc_id, text in edge_case_rows()
    ]
    input_dir = write_tables(
        spark,
        tmp_path,
        documents=rows,
        labels=[(9006, 1, 0), (9006, 0, None), (9004, 0, 1), (None, None, None)],
        benchmark=[(None, None), (1, "")],
        pages=[
            (None, None, None),
            (1, "u", ""),
            *[(2, "u", f"<p>{prose(1, 50)}</p>")] * 2,
        ],
    )
    results = run_jobs(
        spark, input_dir, [*PER_DOCUMENT_JOBS, jobs.main_texts, jobs.packed_pieces]
    )
    for job in PER_DOCUMENT_JOBS:
        assert Counter(row["doc_id"] for row in results[job]) == Counter(
            row[0] for row in rows
        )
        assert all(0 <= row.get("score", 0) <= 1 for row in results[job])
    expected_for_null_text = {
        jobs.quality_scores: {"score": 0, "predicted": 0},
        jobs.toxicity_scores: {"toxic": False},
        jobs.languages: {"lang_pred": "und", "score": 0, "rejected": True},
        jobs.secret_spans: {"n_hex": 0, "spans": ""},
        jobs.document_shards: {"size": 16, "text_crc32": 0},
        jobs.benchmark_leaks: {"contaminated": False},
        jobs.simhash_components: {"fingerprint": "0" * 16, "component_id": 9001},
        jobs.packed_pieces: {"length": 1, "ids_crc32": zlib.crc32(b"\1\0\0\0")},
    }
    for job, expected in expected_for_null_text.items():
        (row,) = (row for row in results[job] if row["doc_id"] == 9001)
        assert {name: row[name] for name in expected} == expected
    assert sorted(row["text"] for row in results[jobs.main_texts]) == [
        "",
        "",
        *[prose(1, 50)] * 2,
    ]


def test_models_are_accurate_on_held_out_documents(spark, data_dir):
    sample_dir = data_dir / "sf0.1"
    results = run_jobs(
        spark, sample_dir, [jobs.quality_scores, jobs.toxicity_scores, jobs.languages]
    )

    def confusion_matrix(job, prediction_col, table, label_col) -> Counter:
        labels = {
            row["doc_id"]: row[label_col] for row in read_input(sample_dir, table)
        }
        held_out_rows = (
            row for row in results[job] if row["held_out"] and row["doc_id"] in labels
        )
        return Counter(
            (row[prediction_col], labels[row["doc_id"]]) for row in held_out_rows
        )

    def accuracy(counts: Counter) -> float:
        return (
            sum(n for (prediction, label), n in counts.items() if prediction == label)
            / counts.total()
        )

    assert (
        accuracy(
            confusion_matrix(jobs.quality_scores, "predicted", "labels", "quality")
        )
        > 0.98
    )
    assert (
        accuracy(confusion_matrix(jobs.languages, "lang_pred", "documents", "lang"))
        > 0.98
    )
    toxic_counts = confusion_matrix(jobs.toxicity_scores, "toxic", "labels", "toxic")
    assert (
        2
        * toxic_counts[1, 1]
        / (2 * toxic_counts[1, 1] + toxic_counts[1, 0] + toxic_counts[0, 1])
        > 0.9
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_item = prose("item", 30)
    shared_line = prose("shared", 40)
    words = prose("reflowed", 400).split()
    rows = [(n, prose(n, 80)) for n in range(40)]
    rows += [
        (100, None),
        (101, "12345"),
        (102, f"{shared_line}\n{prose(102, 60)}"),
        (103, f"{prose(103, 60)}\n{shared_line}!"),
        (104, prose(0, 80)),
        (105, " ".join(words)),
        (106, " ".join(words).upper()),
        (107, f"{prose(107, 60)} {benchmark_item}"),
        *[(108, prose(108, 5000))] * 2,
        (None, prose("no id", 60)),
    ]
    input_dir = write_tables(spark, tmp_path, benchmark=[(1, benchmark_item)])
    docs = with_clashing_columns(documents(spark, rows))
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = get_shared_scratch_dir(spark).keep(stage(spark, docs, input_dir))
        assert output_df.dtypes == documents(spark, []).dtypes
        dropped_ids.append(
            sorted(
                Counter(values(docs, "doc_id")) - Counter(values(output_df, "doc_id"))
            )
        )
        docs = output_df
    assert dropped_ids == [[100, 101], [104], [106, 108], [107]]
    deduped_row = docs.filter("doc_id = 103").first()
    assert (deduped_row.text, deduped_row.n_chars) == (
        prose(103, 60),
        len(prose(103, 60)),
    )

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir)
    assert values(pieces_df.filter("piece = 0"), "doc_id") == values(docs, "doc_id")
    seq_lengths = values(
        pieces_df.groupBy("sequence_id").agg(F.sum("length").alias("n")), "n"
    )
    assert max(seq_lengths) == 4096 and len(seq_lengths) == pytest.approx(
        sum(seq_lengths) / 4096, abs=1.1
    )


def test_keeps_documents_when_crawl_has_no_language_labels(spark, tmp_path):
    rows = [*((n, prose(n, 80)) for n in range(20)), (20, None), (21, "123")]
    crawl_df = documents(spark, rows).withColumn("lang", F.lit(None).cast("string"))
    result_df = corpus_pipeline.identify_languages(spark, crawl_df, str(tmp_path))
    assert values(result_df, "doc_id") == list(range(20))
