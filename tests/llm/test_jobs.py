"""Validate the corpus jobs on the sample tables against SQL, brute-force references and held-out labels."""

import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recordflow import cli
from recordflow.llm import jobs, sql
from tests.llm import test_suffix_dedup, test_weighted_minhash
from tests.llm.corpus import collect_by_id
from tests.llm.test_sanitisation import plain_identifiers
from tests.support import assert_rows, frames_written, plan_of, to_sorted_tuples


@pytest.fixture(scope="module")
def texts(sample_dir) -> list[tuple]:
    return to_sorted_tuples(
        pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.embedding_duplicates, sql.EMBEDDING_DUPLICATES_SQL),
        (jobs.benchmark_overlap, sql.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["embeddings", "benchmark"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "embeddings"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
        expected = pa.table(conn.sql(statement))
    result = job(spark, sample_dir).toArrow()
    assert [(f.name, f.type) for f in result.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(result, to_sorted_tuples(expected))


def test_near_duplicates_match_brute_force(spark, sample_dir, texts):
    assert_rows(
        jobs.near_duplicates(spark, sample_dir),
        test_weighted_minhash.brute_force(texts),
    )


def test_repeated_passages_match_brute_force(spark, sample_dir, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, spans, deduped_bytes in test_suffix_dedup.brute_force(texts, 50)
    ]
    assert_rows(jobs.repeated_passages(spark, sample_dir), expected)


def plain_secrets(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("job", "plain", "kinds"),
    [
        (jobs.personal_data, plain_identifiers, ["email", "ip", "card", "phone"]),
        (jobs.leaked_secrets, plain_secrets, ["assign", "access", "hex"]),
    ],
)
def test_scans_report_all_baseline_regex_spans(
    spark, sample_dir, texts, job, plain, kinds
):
    rows_by_id = collect_by_id(job(spark, sample_dir))
    assert len(rows_by_id) == len(texts)
    for doc_id, text in texts:
        row, spans = rows_by_id[doc_id], [
            ":".join(map(str, span)) for span in plain(text)
        ]
        assert [row[f"n_{kind}"] for kind in kinds] == [
            sum(span.startswith(kind) for span in spans) for kind in kinds
        ]
        assert row["base_sha256"] == sha256(",".join(spans).encode()).hexdigest()
        assert [
            span for span in row["spans"].split(",") if span.startswith(tuple(kinds))
        ] == spans


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")],
)
def test_classifiers_predict_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, job, label
):
    label_rows = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row[label]
        for row in label_rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    scores = collect_by_id(job(spark, sample_dir))
    assert all(
        scores[row["doc_id"]]["held_out"] == (row["doc_id"] in held_out)
        for row in label_rows
    )
    for target_class in (0, 1):
        is_correct = [
            scores[doc_id]["predicted"] == y_true
            for doc_id, y_true in held_out.items()
            if y_true == target_class
        ]
        assert np.mean(is_correct) > 0.8

    flipped_rows = [
        row | {label: 1 - row[label]} if row["doc_id"] in held_out else row
        for row in label_rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped_rows), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    assert collect_by_id(job(spark, str(tmp_path))) == scores


def test_source_mix_runs_from_cli_without_python_udfs(
    spark, sample_dir, texts, tmp_path
):
    with frames_written() as written_dfs:
        cli.main(
            ["source_mix", sample_dir, "--result", str(tmp_path / "mix")], jobs.JOBS
        )
    assert not any(re.search("Python|Arrow|Pandas", plan_of(df)) for df in written_dfs)
    total_size, sampled_size = np.sum(
        to_sorted_tuples(pq.read_table(tmp_path / "mix"), "size", "taken"), axis=0
    )
    assert total_size == sum(
        len(text.encode().split()) for _, text in texts
    ) and sampled_size == pytest.approx(total_size, rel=0.05)
