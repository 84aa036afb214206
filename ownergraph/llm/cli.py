"""Command-line interface for the corpus jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ownergraph.llm import queries
from ownergraph.session import get_session
from ownergraph.sources.scratch import scratch_scope
from ownergraph.sources.tables import Table

JOBS = {
    job.__name__: job
    for job in (
        queries.repetition_quality,
        queries.near_duplicate_components,
        queries.benchmark_contamination,
        queries.surrogate_texts,
        queries.bpe_round_trip,
        queries.document_languages,
        queries.language_model_scores,
        queries.shard_documents,
        queries.archived_pages,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on a corpus directory, write the result, and print the output locations."""
    args = _parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    job = JOBS[args.job]
    result_table = Table(spark, f"{args.output}/result")
    options = (
        {"output": f"{args.output}/archives"} if job is queries.archived_pages else {}
    )
    with scratch_scope():
        result_table.replace(job(spark, args.input, **options))
    print(*result_table.locations())


def _parser() -> argparse.ArgumentParser:
    job_summaries = [
        f"  {name:27}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    ]
    parser = argparse.ArgumentParser(
        "ownergraph.llm",
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those listed below"
    )
    parser.add_argument("--input", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="folder to write to")
    return parser
