"""CLI entry point: ``python -m tallywatch JOB --data DIR [--output DIR] [--config FILE]``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Iterator, Sequence
from dataclasses import replace

from tallywatch.errors import TallywatchError
from tallywatch.jobs import discover_jobs
from tallywatch.plans.preparation import EXPORT_SPLIT, RAW_SPLIT
from tallywatch.session import session_builder
from tallywatch.settings import DEFAULT_SETTINGS, load_settings
from tallywatch.sources.locations import Location
from tallywatch.sources.tables import find_commit_stores


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job, or list them all if none is named."""
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(prog="tallywatch", description=main.__doc__)
    parser.add_argument("job", nargs="?", choices=jobs, metavar="JOB")
    parser.add_argument("--data", default=".", help="folder of the input tables")
    parser.add_argument(
        "--output", help="folder for stored tables, models and the run log"
    )
    parser.add_argument("--config", help="TOML file of settings")
    parser.add_argument(
        "--save", help="new folder for the job's result, in place of showing it"
    )
    parser.add_argument(
        "--superseded",
        metavar="DIR",
        help="list an output folder's superseded copies and sizes",
    )
    options = parser.parse_args(arguments)
    if options.superseded:
        root = Location(session_builder("tallywatch").getOrCreate(), options.superseded)
        for folder in find_superseded_folders(root):
            print(f"{folder.size()}\t{folder}")
        return
    if options.job is None:
        lines = [
            f"{name:28} {job.__doc__.splitlines()[0]}\n" for name, job in jobs.items()
        ]
        print("".join(lines), end="")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallywatch").setLevel(logging.INFO)
    try:
        settings = load_settings(options.config) if options.config else DEFAULT_SETTINGS
        settings = replace(settings, output_dir=options.output or settings.output_dir)
        spark = session_builder(f"tallywatch {options.job}").getOrCreate()
        result_df = jobs[options.job](spark, options.data, settings)
    except TallywatchError as error:
        parser.exit(1, f"tallywatch: {error}\n")
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)


def find_superseded_folders(output_root: Location) -> Iterator[Location]:
    """Yield superseded folders, excluding old models and splits, which may still be in use."""
    for commit_store in find_commit_stores(output_root):
        if commit_store.folder.name not in ("model", EXPORT_SPLIT, RAW_SPLIT):
            yield from commit_store.superseded()


if __name__ == "__main__":
    main()
