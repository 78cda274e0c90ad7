"""Run one corpus job on a data folder, and print the start of its result or save all of it."""

import argparse
from collections.abc import Sequence

from roadtally.llm import jobs
from roadtally.plans.catalog import jobs_in, options_of
from roadtally.session import build_session
from roadtally.sources.files import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    jobs_by_name = jobs_in(jobs)
    jobs_help = "\n".join(
        f"  {name:24} {job.__doc__.splitlines()[0]}"
        for name, job in jobs_by_name.items()
    )
    parser = argparse.ArgumentParser(
        "python -m roadtally.llm",
        description=__doc__,
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="job")
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument(
        "--save", metavar="PATH", help="a new folder for the result as Parquet"
    )
    parser.add_argument(
        "--out-dir",
        help="a new folder for the archives or token files of a job that writes any",
    )
    arguments = parser.parse_args(argv)
    job = jobs_by_name[arguments.job]
    options = {"out_dir": arguments.out_dir} if arguments.out_dir else {}
    if options.keys() - options_of(job):
        parser.error(f"{arguments.job} writes no files")
    result = job(build_session(), arguments.data_dir, **options)
    if arguments.save:
        write_parquet(result, arguments.save)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
