"""Tests for running the corpus jobs from the command line. The toxic word and the URLs are synthetic."""

import pytest

from tallyline.llm.__main__ import main
from tallyline.llm.quality import STRICT_POLICY, apply_policy
from tallyline.llm.toxicity import load_chain, save_chain
from tallyline.sinks.tables import read_published
from tests.llm.support import documents, generate_text


def test_stored_ledger_can_be_reevaluated_with_another_policy(spark, tmp_path):
    documents(spark, [(1, generate_text(1, 30))]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        f"quality_verdicts --data {tmp_path} --output {tmp_path}/ledger --save {tmp_path}/verdicts".split()
    )
    assert read_published(spark, f"{tmp_path}/verdicts").first().kept
    assert (
        not apply_policy(read_published(spark, f"{tmp_path}/ledger"), STRICT_POLICY)
        .first()
        .kept
    )


def test_saved_classifier_chain_scores_new_documents_and_cannot_be_overwritten(
    spark, tmp_path
):
    def make_text(doc_id):
        return generate_text(doc_id, 30, 300) + " snurk" * 2 * (doc_id % 4 == 0)

    training_df = spark.createDataFrame(
        [(make_text(n), n % 4 == 0) for n in range(200)], "text string, rude boolean"
    )
    training_df.write.parquet(f"{tmp_path}/labelled")
    holdout_rows = [
        (1, None),
        *[(doc_id, make_text(doc_id)) for doc_id in range(400, 408)],
    ]
    documents(spark, holdout_rows).write.parquet(f"{tmp_path}/documents.parquet")
    main(
        f"train_toxicity_chain --labelled {tmp_path}/labelled --categories rude --model {tmp_path}/model".split()
    )
    main(
        f"toxicity_scores --data {tmp_path} --model {tmp_path}/model --save {tmp_path}/scores".split()
    )
    predictions = {
        row.doc_id: row.rude
        for row in read_published(spark, f"{tmp_path}/scores").collect()
    }
    assert predictions == {doc_id: doc_id % 4 == 0 for doc_id, _ in holdout_rows}
    with pytest.raises(FileExistsError):
        save_chain(spark, load_chain(spark, f"{tmp_path}/model"), f"{tmp_path}/model")


def test_rules_override_saved_url_model(spark, tmp_path):
    spark.createDataFrame(
        [("http://a.example/", False)], ["url", "blocked"]
    ).write.parquet(f"{tmp_path}/labelled")
    pages = [
        (1, "http://www.b.example/x"),
        (2, "http://b.example/news/x"),
        (3, "http://c.example/"),
        (4, None),
    ]
    spark.createDataFrame(pages, ["page_id", "url"]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    rules = "--rules block:b.example allow:b.example/news/"
    main(
        f"train_url_model --labelled {tmp_path}/labelled --model {tmp_path}/model".split()
    )
    main(
        f"url_verdicts --data {tmp_path} --model {tmp_path}/model {rules} --save {tmp_path}/verdicts".split()
    )
    assert sorted(
        read_published(spark, f"{tmp_path}/verdicts")
        .select("page_id", "rule", "verdict")
        .collect()
    ) == [
        (1, "b.example/", "block"),
        (2, "b.example/news/", "allow"),
        (3, None, "allow"),
        (4, None, "allow"),
    ]


@pytest.mark.parametrize("rule", ["b.example/news/", "drop:b.example", "block:/news/"])
def test_rejects_malformed_rule(rule):
    with pytest.raises(SystemExit):
        main(["url_verdicts", "--data", "tables", "--model", "model", "--rules", rule])
