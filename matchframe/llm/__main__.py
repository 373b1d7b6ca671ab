"""Corpus jobs on the command line: ``python -m matchframe.llm <job> --documents PATH --output PATH``.

Each job reads Parquet and writes one new Parquet table. It refuses an output that exists before it
does any work, and it removes its intermediate tables whether it succeeds or fails.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from matchframe.llm import importance
from matchframe.llm.divergence import audit_sources
from matchframe.llm.frames import use_small_arrow_batches
from matchframe.llm.substrings import remove_duplicate_passages
from matchframe.session import build_session, temporary_scratch
from matchframe.sources.files import exists


def passages(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove from each document the passages that an earlier one holds."""
    return remove_duplicate_passages(
        docs, args.window, args.id_column, args.text_column, args.report_column
    )


def resample(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Draw the documents that resemble a target corpus."""
    target = docs.sparkSession.read.parquet(args.target)
    features = importance.HashedNgrams(args.longest, args.buckets)
    return importance.resample(
        docs,
        target,
        features,
        args.percent,
        args.least_words,
        args.seed,
        args.id_column,
        args.text_column,
    )


def audit(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Report how each source's vocabulary differs from that of the others in its language."""
    columns = (args.text_column, args.lang_column, args.source_column)
    return audit_sources(
        docs, args.least_documents, args.smoothing, args.top_terms, *columns
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m matchframe.llm")
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def options_of(job: Callable[..., DataFrame]) -> Callable[..., argparse.Action]:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--documents",
            required=True,
            metavar="PATH",
            help="the Parquet table to read",
        )
        command.add_argument(
            "--output",
            required=True,
            metavar="PATH",
            help="the Parquet table to create",
        )
        command.add_argument("--text-column", default="text")
        return command.add_argument

    option = options_of(passages)
    option(
        "--id-column",
        default="doc_id",
        help="integers; the smaller one is the earlier document",
    )
    option("--window", type=int, default=50, help="the words of the shortest passage")
    option("--report-column", help="a column to add for the removed spans of words")

    option = options_of(resample)
    option(
        "--target",
        required=True,
        metavar="PATH",
        help="the Parquet table of the texts to resemble",
    )
    option("--id-column", default="doc_id")
    option(
        "--percent",
        type=float,
        default=10,
        help="the share to draw of the documents that are long enough",
    )
    option(
        "--least-words", type=int, default=20, help="shorter documents are never drawn"
    )
    option(
        "--longest",
        type=int,
        default=importance.HashedNgrams.longest,
        help="the words of the longest n-gram",
    )
    option(
        "--buckets",
        type=int,
        default=importance.HashedNgrams.buckets,
        help="the n-grams' hash buckets",
    )
    option("--seed", type=int, default=0)

    option = options_of(audit)
    option("--lang-column", default="lang")
    option("--source-column", default="source")
    option(
        "--least-documents",
        type=int,
        default=10,
        help="rarer terms of a language are left out",
    )
    option("--smoothing", type=int, default=2, help="added to every term's count")
    option(
        "--top-terms",
        type=int,
        default=10,
        help="how many overused terms to list for a source",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if exists(spark, args.output):
        raise FileExistsError(f"{args.output} exists already.")
    use_small_arrow_batches(spark)
    with temporary_scratch(spark):
        args.job(spark.read.parquet(args.documents), args).write.parquet(args.output)


if __name__ == "__main__":
    main()
