"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input data directory. Every stage except
the last preserves its input columns. Handling of null, empty and duplicate rows is documented on the operator
that each stage calls.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyline.folders import Folder
from tallyline.llm.corpus import read_corpus
from tallyline.llm.decontamination import drop_contaminated
from tallyline.llm.line_dedup import drop_duplicate_lines
from tallyline.llm.packing import checksummed_pieces
from tallyline.llm.quality import drop_low_quality
from tallyline.llm.simhash import drop_near_duplicates
from tallyline.session import create_session
from tallyline.workspace import resolve_output_folder, transient_tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including those with null or empty text."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document. All rows are retained, even if their text becomes empty."""
    return drop_duplicate_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return their segments with token IDs. Null or empty text yields only EOS."""
    return checksummed_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage to read.

    Losing an executor therefore recomputes at most part of one stage. If ``output`` is set, each stage's table is
    kept there under the stage name, and an interrupted run resumes after the last completed stage, so different
    input needs a different directory. Otherwise, tables are written to the shared directory and each is deleted
    as soon as the next one is written.
    """
    output_dir = resolve_output_folder(spark, "corpus_pipeline", output)
    docs = read_corpus(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = Folder(spark, f"{output_dir}/{name}")
        if not stage_dir.exists():
            with transient_tables(spark):
                created_dir = stage_dir.create_once(
                    stage(spark, docs, sf_dir).write.parquet
                )
            if previous_dir and not output:
                previous_dir.remove()
            previous_dir = created_dir
        docs = spark.read.parquet(stage_dir.path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of the tables documents and benchmark"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages' tables; name it again to resume",
    )
    args = parser.parse_args(argv)
    run(SparkSession.getActiveSession() or create_session(), args.data, args.output)


if __name__ == "__main__":
    main()
