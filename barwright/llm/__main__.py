"""Apply a text operator to a dataset folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from barwright.llm import queries
from barwright.session import build_session

COMMANDS = (
    queries.token_counts,
    queries.personal_data,
    queries.quality_rules,
    queries.near_duplicates,
    queries.language_id,
    queries.benchmark_overlap,
    queries.sentence_pieces,
    queries.line_dedup,
    queries.language_model_scores,
    queries.page_texts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI."""
    parser = argparse.ArgumentParser(
        prog="python -m barwright.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("data_dir")
        subparser.add_argument("output", help="a new folder")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = build_session(f"barwright {options.query.__name__}")
    options.query(spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
