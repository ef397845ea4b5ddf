"""Run a corpus job on a folder of Parquet tables and write its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from meterlake.llm import queries
from meterlake.session import get_session

JOBS = {
    "languages": queries.document_languages,
    "page-texts": queries.page_texts,
    "near-duplicates": queries.near_duplicate_groups,
    "cut-repeats": queries.texts_without_repeats,
    "mix": queries.source_mix,
    "pack": queries.packed_pieces,
    "neighbours": queries.embedding_neighbours,
    "shards": queries.document_shards,
    "archive": queries.archived_pages,
}


def main(argv: Sequence[str] | None = None) -> None:
    jobs_help = "\n".join(
        f"  {name:17}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "python -m meterlake.llm",
        description=__doc__,
        epilog=jobs_help,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("data", help="the folder that holds the tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    options = {"target": f"{args.output}/archives"} if args.job == "archive" else {}
    JOBS[args.job](get_session(), args.data, **options).write.parquet(
        f"{args.output}/{args.job}.parquet"
    )


if __name__ == "__main__":
    main()
