"""Run a service desk job: `python -m everwas.servicedesk JOB FOLDER [--output PATH]`."""

import argparse
from collections.abc import Sequence

from everwas.servicedesk.catalogue import discover_jobs
from everwas.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(
        "everwas.servicedesk",
        epilog="\n".join(f"{name:26}{job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "folder", help="the folder with the Parquet tables; it is only read"
    )
    parser.add_argument(
        "--output",
        help="a new Parquet folder for the result; without it the first rows are shown",
    )
    args = parser.parse_args(argv)
    result = jobs[args.job](build_session(), args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
