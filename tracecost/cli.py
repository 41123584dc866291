"""Command line: run the jobs and named queries with spark-submit or python -m.

    python -m tracecost query cost_per_success /data/traces --output /data/out/cost
    python -m tracecost --warehouse /shared/tracecost refresh /data/traces --seed 7
    python -m tracecost --warehouse /shared/tracecost merge /data/landing/new /data/traces
    python -m tracecost stages /data/traces /shared/stages/run-1
    python -m tracecost ingest '/data/landing/*' /shared/sessions-stream
    python -m tracecost live /data/landing /shared/live-costs /data/traces

FOLDER holds the tables as `<name>.parquet` (agent_sessions, harness_rates,
model_rates, model_prices, session_landing). The session is taken with
`SparkSession.builder.getOrCreate()`, so spark-submit settings apply;
`--warehouse` sets the shared folder of published tables. refresh, merge and
stages take every calibration setting as an option (`--seed`, `--risk-max`,
`--null-tokens` ...; see `tracecost.config.Calibration`).
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import fields

from pyspark.sql import SparkSession

from tracecost.config import CLUSTER, LOCAL_SCRIPTS, Calibration
from tracecost.plans import jobs, queries
from tracecost.sources.rates import RateTables
from tracecost.sources.tables import read_landing, read_sessions, table_path
from tracecost.sources.warehouse import WAREHOUSE_SETTING, Warehouse
from tracecost.streaming.ingest import ingest_incremental
from tracecost.streaming.live_costs import count_landed_sessions


def query_names() -> list[str]:
    return sorted(n[: -len("_query")] for n in dir(queries) if n.endswith("_query") and not n.startswith("_"))


def _add_calibration(parser: argparse.ArgumentParser) -> None:
    for setting in fields(Calibration):
        kind = type(setting.default)
        how = {"action": argparse.BooleanOptionalAction} if kind is bool else {"type": kind}
        parser.add_argument(f"--{setting.name.replace('_', '-')}", **how)


def _calibration(args: argparse.Namespace, defaults: Calibration) -> Calibration:
    """The defaults with every setting given on the command line."""
    given = {f.name: getattr(args, f.name) for f in fields(Calibration)}
    return defaults.with_(**{name: value for name, value in given.items() if value is not None})


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tracecost", description="Cost of AI-agent traces on Spark.")
    p.add_argument("--warehouse", help=f"shared folder of published tables (sets {WAREHOUSE_SETTING})")
    sub = p.add_subparsers(dest="command", required=True)

    q = sub.add_parser("query", help="run a named query and write or show its rows")
    q.add_argument("name", choices=query_names())
    q.add_argument("folder")
    q.add_argument("--output", help="write the rows as Parquet to this folder (replaced if present)")
    q.add_argument("--show", type=int, default=20, help="rows to print when no output is given")

    r = sub.add_parser("refresh", help="bronze ingest, attempts, then tested marts")
    r.add_argument("folder")

    m = sub.add_parser("merge", help="insert-only merge of landed sessions into the published attempts")
    m.add_argument("landing", help="Parquet files of landed sessions")
    m.add_argument("folder", help="folder of the rate and price tables")

    s = sub.add_parser("stages", help="the three file stages: flatten, inject, price")
    s.add_argument("folder")
    s.add_argument("out")

    for command in (r, m, s):
        _add_calibration(command)

    i = sub.add_parser("ingest", help="append unseen landing files to a sessions table")
    i.add_argument("source", help="landing folder or glob of Parquet files")
    i.add_argument("table")
    i.add_argument("--full-refresh", action="store_true")

    live = sub.add_parser("live", help="count newly landed sessions and show each model's daily cost")
    live.add_argument("source", help="landing folder or glob of Parquet files")
    live.add_argument("table", help="folder that keeps the figures")
    live.add_argument("folder", help="folder of the rate and price tables")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName("tracecost").getOrCreate()
    if args.warehouse:
        spark.conf.set(WAREHOUSE_SETTING, args.warehouse)

    if args.command == "query":
        df = getattr(queries, f"{args.name}_query")(spark, args.folder)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "refresh":
        steps = queries.orchestrated_refresh_query(spark, args.folder, _calibration(args, CLUSTER))
        steps.show(truncate=False)
        return int(steps.filter("status != 'succeeded'").count() > 0)
    elif args.command == "merge":
        rates = RateTables.read(spark, args.folder).checked()
        inserted = jobs.merge_new_attempts(read_landing(spark, args.landing), rates, Warehouse.for_session(spark), _calibration(args, CLUSTER))
        print(f"inserted {inserted} attempts")
    elif args.command == "stages":
        rates, calib = RateTables.read(spark, args.folder).checked(), _calibration(args, LOCAL_SCRIPTS)
        sessions = read_sessions(spark, table_path(args.folder, queries.SESSIONS))
        jobs.run_flatten_stage(spark, sessions, f"{args.out}/calls")
        jobs.run_inject_stage(spark, f"{args.out}/calls", rates, f"{args.out}/augmented", calib)
        result = jobs.run_price_stage(spark, f"{args.out}/augmented", rates, f"{args.out}/final", calib)
        result.reports["cost_summary"].show(truncate=False)
    elif args.command == "ingest":
        added = ingest_incremental(spark, args.source, args.table, full_refresh=args.full_refresh)
        print(f"ingested {added} rows")
    elif args.command == "live":
        figures = count_landed_sessions(spark, args.source, args.table, RateTables.read(spark, args.folder).checked())
        figures.orderBy("model_request", "call_date").show(1000, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
