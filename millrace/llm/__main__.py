"""Run one corpus job and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from millrace.llm.jobs import JOBS
from millrace.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="millrace.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, embeddings.parquet or pages.parquet",
    )
    parser.add_argument("out_dir", help="a new folder for the result")
    args = parser.parse_args(argv)
    jobs_by_name[args.job](build_session(), args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
