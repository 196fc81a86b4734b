"""Command-line interface: ``python -m tillmart.llm JOB`` runs one operator with its production settings."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tillmart.llm import queries
from tillmart.scratch import releasing_scratch
from tillmart.session import build_session

JOBS = {
    "format-chats": queries.chat_examples,
    "scan-licenses": queries.license_scan,
    "group-near-duplicates": queries.simhash_groups,
    "count-tokens": queries.document_token_counts,
    "classify-quality": queries.weak_label_quality,
    "apply-quality-rules": queries.risk_controlled_rules,
    "search-embeddings": queries.top_inner_products,
    "pack": queries.packed_sequences,
    "judge-urls": queries.url_verdicts,
    "mix-sources": queries.source_mix,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="tillmart.llm",
        description="Jobs that prepare text for training language models.",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--tables",
            required=True,
            metavar="FOLDER",
            help="holds one <table>.parquet per table",
        )
        subparser.add_argument(
            "--target",
            required=True,
            metavar="FOLDER",
            help="a new folder for the Parquet result",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    with releasing_scratch():
        args.job(spark, args.tables).write.parquet(args.target)
