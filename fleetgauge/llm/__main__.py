"""Run a corpus job on a directory of Parquet tables and write the result."""

import argparse

from fleetgauge.llm import jobs
from fleetgauge.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.web_archive,
        jobs.url_verdicts,
        jobs.collapse_loops,
        jobs.quality_scores,
        jobs.toxicity_scores,
        jobs.exact_dedup,
        jobs.simhash_dedup,
        jobs.embedding_dedup,
        jobs.lexical_search,
        jobs.indexed_search,
        jobs.token_counts,
        jobs.domain_mixing,
        jobs.best_fit_packing,
        jobs.token_store,
    )
}


def main() -> None:
    parser = argparse.ArgumentParser(prog="fleetgauge.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("folder", help="folder with the input tables")
        subparser.add_argument(
            "result", help="new folder to write the result to as Parquet"
        )
        if job in (
            jobs.exact_dedup,
            jobs.indexed_search,
            jobs.token_store,
            jobs.web_archive,
        ):
            subparser.add_argument(
                "--output", help="new folder for the index, the store or the archive"
            )
        if job is jobs.web_archive:
            subparser.add_argument(
                "--export", help="new folder for the records as .warc.gz files"
            )
    options = vars(parser.parse_args())
    job = JOBS[options.pop("job")]
    result_path = options.pop("result")
    job(build_session(), **options).write.parquet(result_path)


if __name__ == "__main__":
    main()
