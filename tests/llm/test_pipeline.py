"""Test the pipeline on a synthetic corpus seeded with toxic text, duplicates, benchmark passages and email addresses."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from recordflow.sources import files
from recordflow.sources.workspace import materialize, shared_folder
from tests.llm.corpus import collect_by_id, random_text, insert_words
from tests.support import to_sorted_tuples

CONFLICTING_COLUMNS = ["row", "spans", "label", "kept", "size", "key"]


def write_corpus(data_dir, rows, toxic_labels, benchmark_texts) -> str:
    def write_table(name, **columns):
        pq.write_table(
            pa.table({key: pa.array(*column) for key, column in columns.items()}),
            data_dir / f"{name}.parquet",
        )

    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    write_table(
        "documents",
        doc_id=(ids, pa.int64()),
        text=(texts, pa.string()),
        lang=([None] * len(rows), pa.string()),
        source=([["a", "b", None][i % 3] for i in range(len(rows))], pa.string()),
        n_chars=([text and len(text) or None for text in texts], pa.int64()),
        **dict.fromkeys(CONFLICTING_COLUMNS, (["extra"] * len(rows), pa.string())),
    )
    write_table(
        "labels",
        doc_id=(list(toxic_labels), pa.int64()),
        toxic=(list(toxic_labels.values()), pa.int32()),
    )
    write_table(
        "benchmark",
        item_id=(range(len(benchmark_texts)), pa.int64()),
        text=(benchmark_texts, pa.string()),
    )
    return str(data_dir)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    rng = random.Random(10)
    texts = {doc_id: random_text(rng, 150) for doc_id in range(200)}
    toxic_labels = {doc_id: int(doc_id % 5 == 4) for doc_id in texts}
    texts |= {
        doc_id: insert_words(rng, texts[doc_id], ["nitwit", "blockhead"])
        for doc_id in texts
        if toxic_labels[doc_id]
    }
    benchmark_text = random_text(rng, 30)
    texts |= {
        300: texts[0],
        301: texts[1] + " more",
        302: f"{random_text(rng, 50)} {benchmark_text}",
        303: "Write to me@mail.example soon",
    }
    texts |= {
        304: None,
        305: "",
        306: random_text(rng, 40_000),
        307: "you blockhead. you nitwit",
    }
    common_words = " ".join(
        texts[doc_id].split()[0] for doc_id in toxic_labels if not toxic_labels[doc_id]
    )
    # The email addresses are synthetic.
    texts[308] = f"{common_words} other@mail.example"
    data_dir = write_corpus(
        tmp_path,
        [*texts.items(), (2, texts[2]), (None, "no id")],
        toxic_labels,
        [benchmark_text],
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        removed_ids.append(set(collect_by_id(input_df)) - set(collect_by_id(docs_df)))
    assert removed_ids == [
        {doc_id for doc_id in toxic_labels if toxic_labels[doc_id]} | {307},
        {300, 301, 305},
        {302},
        set(),
    ]
    rows_by_id = collect_by_id(docs_df)
    # The words in document 303 appear nowhere else, so each could re-identify its email address.
    redacted_text = "[REMOVED] [REMOVED] [EMAIL] [REMOVED]"
    assert docs_df.count() == len(rows_by_id) and (
        rows_by_id[303]["text"],
        rows_by_id[303]["n_chars"],
    ) == (redacted_text, 37)
    assert rows_by_id.pop(308)["text"] == f"{common_words} [EMAIL]"
    assert all(
        rows_by_id[doc_id]["text"] == texts[doc_id]
        for doc_id in set(rows_by_id) - {303, None}
    )

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert mixed_df.columns == [*docs_df.columns, "epoch"] and 304 not in collect_by_id(
        mixed_df
    )
    assert to_sorted_tuples(mixed_df.filter("source = 'a'").select("epoch").distinct())[
        0
    ] == (1,)


def test_run_cleans_up_intermediate_tables(spark, tmp_path):
    def list_tables():
        return {
            file.path.split("/")[-2]
            for file in files.list_data_files(spark, [shared_folder(spark)])
        }

    data_dir = write_corpus(
        tmp_path, [(1, "one two three"), (2, "one two three")], {}, []
    )
    tables_before = list_tables()
    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert to_sorted_tuples(mixed_df, "doc_id", "epoch") == [(1, 1)]
    assert list_tables() - tables_before == {
        path.split("/")[-2] for path in mixed_df.inputFiles()
    }


@pytest.mark.parametrize("rows", [[], [(None, None), (1, None), (1, None)]])
def test_corpus_without_words_returns_empty_mix(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, rows, {}, [])).isEmpty()
