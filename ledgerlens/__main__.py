"""Command line: run the scoring job or one named query over a table folder.

    python -m ledgerlens score  --tables /data/lending --output /shared/scoring
    python -m ledgerlens score  --json /data/transactions.json --output /shared/scoring
    python -m ledgerlens query  credit_scores --tables /data/lending --output /shared/out/credit_scores
    python -m ledgerlens list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerlens.plans import queries as Q


def query_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(Q, inspect.isfunction):
        if fn.__module__ != Q.__name__ or name.startswith("_"):
            continue
        sig = inspect.signature(fn)
        required = [p for p in sig.parameters.values() if p.default is inspect.Parameter.empty]
        if [p.name for p in required] == ["spark", "base_dir"] and str(sig.return_annotation) == "DataFrame":
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    score = sub.add_parser("score", help="score every wallet and write the scores CSV and report tables")
    source = score.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding wallet_txns.parquet")
    source.add_argument("--json", help="JSON document, or folder of them, each one array of transactions")
    score.add_argument("--output", required=True, help="shared output folder (runs are committed as a whole)")
    query = sub.add_parser("query", help="run one named query and write its result as Parquet")
    query.add_argument("name", choices=query_names())
    query.add_argument("--tables", required=True)
    query.add_argument("--output", required=True)
    sub.add_parser("list", help="list the named queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(query_names()))
        return 0

    from ledgerlens.plans import jobs, runs
    from ledgerlens.session import build_session
    from ledgerlens.sources.tables import wallet_txns

    spark = build_session()
    if args.command == "score":
        if args.json:
            scores = runs.score_documents(spark, args.json, args.output)
        else:
            scores = jobs.wallet_credit_scoring(spark, wallet_txns(spark, args.tables), args.output)
        print(f"scored {scores.count()} wallets into {args.output}")
    else:
        getattr(Q, args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.output)
        print(f"wrote {args.name} to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
