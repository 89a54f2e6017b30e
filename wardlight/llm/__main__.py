"""Run a predefined corpus query on a data folder and save the result."""

from __future__ import annotations

import argparse

from wardlight.llm import queries
from wardlight.llm.steps import stored
from wardlight.session import build_session

QUERIES = (
    queries.near_duplicates,
    queries.archived_pages,
    queries.source_mix,
    queries.document_languages,
    queries.token_round_trip,
    queries.quality_rules,
    queries.page_texts,
    queries.quality_scores,
)


def main() -> None:
    """Parse the command-line arguments, run the query, save the result and show its first rows."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser("python -m wardlight.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--save", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args()
    spark = build_session(f"wardlight {args.name}")
    stored(queries_by_name[args.name](spark, args.data), args.save).show(truncate=60)


if __name__ == "__main__":
    main()
