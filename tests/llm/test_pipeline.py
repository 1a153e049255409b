"""Test that each pipeline stage processes the previous stage's output. All test documents are synthetic."""

import logging
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from panelrank.llm.execution import materialize
from panelrank.llm.stages import publish_stage
from panelrank.session import ensure_checkpoint_dir, create_small_dataframe
from panelrank.sources.stored_table import StoredTable
from tests.llm.samples import documents, mutate_text, generate_text


def write_tables(spark, directory, texts, benchmark_items):
    metadata_columns = {
        "lang": when(col("doc_id") % 12 != 1, "aa"),
        "source": lit(None).cast("string"),
    }
    docs_df = documents(spark, texts).withColumns(
        metadata_columns | {"n_chars": length("text").cast("long")}
    )
    docs_df.write.parquet(f"{directory}/documents.parquet")
    create_small_dataframe(
        spark, enumerate(benchmark_items), "item_id long, text string"
    ).write.parquet(f"{directory}/benchmark.parquet")
    return spark.read.parquet(f"{directory}/documents.parquet")


def test_each_stage_removes_only_expected_content(spark, tmp_path, tokenizer):
    rng = random.Random(12)
    footer = generate_text(rng, 12)
    benchmark_item = generate_text(rng, 20)
    clean_texts = [generate_text(rng, 200) for _ in range(9)] + [
        generate_text(rng, 20_000)
    ]
    texts = [f"{text}\n{footer}" for text in clean_texts[:6]] + clean_texts[6:]
    texts += [None, "", "12 + 34", "完全に別の言語"]
    texts += [
        mutate_text(rng, clean_texts[6], 2),
        clean_texts[7],
        f"{generate_text(rng, 300)} {benchmark_item}",
    ]
    docs_df = write_tables(spark, tmp_path, texts, [benchmark_item, None])

    remaining_ids = set(range(len(texts)))
    expected_dtypes = docs_df.dtypes
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{10, 11, 12, 13}, set(), {14, 15}, {16}]
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, str(tmp_path))),
            remaining_ids - removed_ids,
        )
        assert docs_df.dtypes == expected_dtypes and sorted(
            row.doc_id for row in docs_df.collect()
        ) == sorted(remaining_ids)
    expected = [*clean_texts[:5], texts[5], *clean_texts[6:]]
    assert [(row.text, row.n_chars) for row in docs_df.orderBy("doc_id").collect()] == [
        (t, len(t)) for t in expected
    ]

    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
        .orderBy("doc_id", "piece")
        .collect()
    )
    token_ids = memoryview(b"".join(piece.ids for piece in pieces)).cast("I").tolist()
    assert token_ids == [
        token for text in expected for token in (*tokenizer.encode(text).ids, 0)
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_later_stages_keep_null_and_empty_texts_and_deduplicate_rows(
    spark, tmp_path, name, stage
):
    docs_df = write_tables(spark, tmp_path, [None, "", "", "some words"], [""])
    assert sorted(
        row.doc_id for row in stage(spark, docs_df, str(tmp_path)).collect()
    ) == [0, 1, 2, 3]


def test_failed_run_resumes_after_last_completed_stage_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    calls, output_dir = [], str(tmp_path / "output")

    def make_spy_stage(name):
        def stage(spark, docs_df, sf_dir):
            calls.append(name)
            return (
                docs_df.filter("raise_error('stopped') IS NULL")
                if len(calls) == 2
                else docs_df
            )

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_spy_stage("first"), make_spy_stage("second")]
    )
    write_tables(spark, tmp_path, ["a"], ["b"])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    for _ in range(2):
        assert corpus_pipeline.run(spark, str(tmp_path), output_dir).count() == 3
        assert calls == ["first", "second", "second"]
    new_items_df = create_small_dataframe(
        spark, [(1, "c")], "item_id long, text string"
    )
    new_items_df.write.parquet(f"{tmp_path}/benchmark.parquet", mode="append")
    corpus_pipeline.run(spark, str(tmp_path), output_dir)
    assert calls[3:] == ["first", "second"]


def test_cli_publishes_assembled_sequences_idempotently(
    spark, tmp_path, tokenizer, monkeypatch, capsys, caplog
):
    caplog.set_level(logging.INFO, "panelrank")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    write_tables(spark, tmp_path, ["some words", None], [])
    for _ in range(2):
        corpus_pipeline.main(
            ["--corpus", str(tmp_path), "--output", str(tmp_path / "output")]
        )
    stdout_lines = capsys.readouterr().out.splitlines()
    assert stdout_lines[:2] == stdout_lines[2:] and stdout_lines[1].startswith(
        "sequences: 1 rows in "
    )
    (sequence,) = spark.read.parquet(
        stdout_lines[1].partition(" rows in ")[2]
    ).collect()
    assert memoryview(sequence.ids).cast("I").tolist() == [
        *tokenizer.encode("some words").ids,
        0,
        0,
    ]


def test_stage_cleans_up_only_its_own_intermediate_tables(spark, tmp_path):
    upstream_df = materialize(spark.range(5))
    checkpoint_dir = Path(ensure_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.iterdir())
    published_df = publish_stage(
        StoredTable(spark, tmp_path),
        lambda: materialize(materialize(upstream_df).filter("id < 3")),
        {},
    )
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert (published_df.count(), materialize(upstream_df).count()) == (3, 5)


def test_empty_input_returns_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
