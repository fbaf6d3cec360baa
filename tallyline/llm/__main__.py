"""Run a corpus job on a directory of stored tables, and publish or show its result."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyline.llm import (
    classifier_jobs,
    decontamination,
    html_text,
    line_dedup,
    packing,
    pseudonyms,
    quality,
    sharding,
    simhash,
)
from tallyline.llm.url_filter import UrlRule
from tallyline.session import create_session
from tallyline.sinks.tables import publish
from tallyline.workspace import transient_tables

JOBS = (
    html_text.page_texts,
    quality.quality_verdicts,
    quality.quality_rule_ablations,
    pseudonyms.pseudonymized_documents,
    line_dedup.repeated_line_report,
    simhash.near_duplicate_documents,
    decontamination.contamination_report,
    packing.packed_documents,
    sharding.shard_documents,
    classifier_jobs.train_url_model,
    classifier_jobs.url_verdicts,
    classifier_jobs.train_toxicity_chain,
    classifier_jobs.toxicity_scores,
)

# Maps job parameter names to CLI options. An option is required if its parameter has no default.
_OPTIONS = {
    "data_dir": ("--data", {"help": "folder of the input tables"}),
    "output": ("--output", {"help": "where the job keeps its own tables"}),
    "labelled": (
        "--labelled",
        {
            "help": "Parquet table of url and blocked, or of text and a flag per category"
        },
    ),
    "categories": (
        "--categories",
        {"nargs": "+", "help": "the label columns, in the order of the chain"},
    ),
    "model": (
        "--model",
        {"help": "folder of the saved model; training needs a new one"},
    ),
    "rules": (
        "--rules",
        {
            "nargs": "+",
            "type": UrlRule.parse,
            "help": "exceptions like block:example.org/ads/",
        },
    ),
    "policy_version": (
        "--policy",
        {"type": int, "choices": quality.POLICIES, "help": "version of the policy"},
    ),
    "max_bytes": (
        "--max-bytes",
        {"type": int, "help": "the most text that a shard may hold"},
    ),
    "tokenizer_dir": (
        "--tokenizers",
        {"help": "folder of the tokenizer file, in place of TOKENIZER_DIR"},
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    job, save_path = args.pop("job"), args.pop("save")
    spark = SparkSession.getActiveSession() or create_session()
    with transient_tables(spark):
        result = job(spark, **args)
        if save_path:
            publish(result, save_path)
        else:
            result.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--save",
            help="publish the result as a table there, instead of showing its first rows",
        )
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            flag, kwargs = _OPTIONS[name]
            is_required = parameter.default is parameter.empty
            job_parser.add_argument(
                flag,
                dest=name,
                required=is_required,
                default=parameter.default,
                **kwargs,
            )
    return parser


if __name__ == "__main__":
    main()
