"""Command-line interface: ``python -m sensorlens.llm JOB --data DIR --save DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from sensorlens.llm import jobs
from sensorlens.session import build_session

JOBS = (
    jobs.page_texts,
    jobs.url_verdicts,
    jobs.page_quality,
    jobs.document_languages,
    jobs.document_quality,
    jobs.near_duplicate_documents,
    jobs.embedding_near_duplicates,
    jobs.benchmark_contamination,
    jobs.personal_data_report,
    jobs.cleanup_token_counts,
    jobs.packed_pieces,
    jobs.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="sensorlens.llm", description="Prepare text corpora for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data",
            required=True,
            help="the folder that holds each table as NAME.parquet",
        )
        subparser.add_argument(
            "--save", required=True, help="the new Parquet folder for the result"
        )
        for name in inspect.getfullargspec(job).kwonlyargs:
            subparser.add_argument("--" + name.replace("_", "-"))
    options = vars(parser.parse_args(argv))
    job, data_dir, output_dir = (options.pop(name) for name in ("job", "data", "save"))
    job(build_session(f"sensorlens {job.__name__}"), data_dir, **options).write.parquet(
        output_dir
    )


if __name__ == "__main__":
    main()
