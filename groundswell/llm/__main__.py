"""Run one corpus query over a data folder and write its whole result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from groundswell.llm import queries
from groundswell.session import build_session
from groundswell.sources import storage

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_verdicts,
        queries.nearest_vectors,
        queries.source_mix,
        queries.token_counts,
        queries.repeated_passages,
        queries.toxicity_scores,
        queries.token_round_trip,
        queries.archive_round_trip,
        queries.languages,
        queries.near_duplicates,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv``, failing fast if the output path already exists."""
    parser = argparse.ArgumentParser(
        prog="python -m groundswell.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(query)}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those below"
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables, each as <name>.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit has not set one"
    )
    args = parser.parse_args(argv)

    spark = build_session(f"groundswell {args.query}", args.master)
    if storage.exists(spark, args.output):
        parser.error(f"{args.output} already exists")
    QUERIES[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
