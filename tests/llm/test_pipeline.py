"""End-to-end tests that each pipeline stage's results are reflected in the packed sequences."""

from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from tallyline import workspace
from tallyline.folders import Folder
from tallyline.llm.packing import assemble_sequences
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import reference_token_ids
from tests.support.compare import assert_same_rows

BENCHMARK_ITEM = generate_text("benchmark item", 25)


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(rows):
        with_conflicting_columns(documents(spark, rows)).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        benchmark_df = spark.createDataFrame(
            [(1, BENCHMARK_ITEM), (None, None)], "item_id bigint, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write


@pytest.fixture
def shared(spark, tmp_path, monkeypatch):
    """Isolate the shared directory so that no other session writes to it."""
    monkeypatch.setattr(workspace, "shared_folder", lambda _: f"{tmp_path}/shared")
    return Folder(spark, f"{tmp_path}/shared")


def test_stages_filter_despite_executor_loss_and_retain_only_final_table(
    spark, write_corpus, shared, losses
):
    article = generate_text("article", 3000)
    boilerplate = "All rights reserved"
    unique_text = generate_text("own", 40)
    rows = [
        (1, f"{article}\n{boilerplate}"),
        (2, "too short"),
        (3, f"{boilerplate.upper()}\n{unique_text}"),
        (4, f"{article} changed"),
        (5, f"{generate_text('host', 500)} {BENCHMARK_ITEM}"),
        *edge_case_rows(),
    ]
    packed_df = corpus_pipeline.run(spark, write_corpus(rows))
    retained_rows = [
        rows[0],
        (3, unique_text),
        *{row for row in edge_case_rows() if row[0] in (907, 909, None, -5) and row[1]},
    ]
    expected = zip(
        (doc_id for doc_id, _ in retained_rows),
        map(len, reference_token_ids(text for _, text in retained_rows)),
        strict=True,
    )
    assert_same_rows(packed_df.groupBy("doc_id").sum("length").collect(), expected)
    (remaining_dir,) = shared.names()
    assert Folder(spark, f"{shared.path}/{remaining_dir}").names() == [
        "packing"
    ] and len(losses) > len(corpus_pipeline.STAGES)


def test_interrupted_run_resumes_after_last_completed_stage_and_produces_sequences(
    spark, write_corpus, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError("stopped on purpose")

    text = generate_text("article", 300)
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, interrupt) for name, _ in stages]
    data_dir = write_corpus([(1, text), (2, "too short"), (3, BENCHMARK_ITEM)])
    argv = ["--data", data_dir, "--output", f"{data_dir}/stages"]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:2], *failing_stages[2:]])
    with pytest.raises(InterruptedError):
        corpus_pipeline.main(argv)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*failing_stages[:2], *stages[2:]])
    corpus_pipeline.main(argv)

    assert {path.name for path in Path(data_dir, "stages").iterdir()} == set(
        dict(stages)
    )
    (sequence,) = assemble_sequences(
        spark.read.parquet(f"{data_dir}/stages/packing")
    ).collect()
    (token_ids,) = reference_token_ids([text])
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *token_ids,
        *[0] * (sequence.window - len(token_ids)),
    ]


def test_empty_corpus_produces_empty_output(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([])).isEmpty()
