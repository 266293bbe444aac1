"""Command line: reports, dry runs and ingests against a folder of tables; publishing and backfilling.

    python -m rawloom report validate_load_config --tables /data/tables
    python -m rawloom dry-run --tables /data/tables --run fin_sites=run-0001
    python -m rawloom ingest --tables /data/tables --database bronze --strategy hash \\
        --run fin_sites=run-0001 [--landing /shared/landing] [--as-of "2024-03-15 12:00:00"]
    python -m rawloom publish --source bronze --target external --table fin.perf.Sites
    python -m rawloom backfill --source external --target bronze --table fin.perf.Sites

Reports are the job functions of ``rawloom.plans.landing`` and ``rawloom.plans.history``
taking (spark, folder); their rows are printed (``--show``) or written as Parquet
(``--out``). Under ``spark-submit`` the cluster's session settings apply.
"""

from __future__ import annotations

import argparse
import sys

from rawloom.plans import exchange, history, ingest, landing
from rawloom.plans.landing import Landing
from rawloom.session import build_session
from rawloom.sources.tables import CatalogTables


def _reports() -> dict:
    out = {}
    for module in (landing, history):
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if not name.startswith("_") and code is not None and code.co_varnames[:2] == ("spark", "base_dir") \
                    and fn.__module__ == module.__name__:
                out[name] = fn
    return out


def _runs(spark, pairs: list[str]):
    rows = []
    for p in pairs:
        name, _, run_id = p.partition("=")
        if not name or not run_id:
            raise SystemExit(f"--run expects PIPELINE=RUN_ID, got {p!r}")
        rows.append((name, run_id))
    return spark.createDataFrame(rows, "pipeline_name string, job_run_id string")


def _emit(df, show: int, out: str | None) -> None:
    if out:
        df.write.mode("errorifexists").parquet(out)
    else:
        df.show(show, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rawloom", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one report job")
    rep.add_argument("name", choices=sorted(_reports()))
    for p in (rep, sub.add_parser("dry-run", help="plan an ingest, writing nothing"),
              sub.add_parser("ingest", help="run an ingest")):
        p.add_argument("--tables", required=True, help="folder of <name>.parquet control and raw tables")
        p.add_argument("--show", type=int, default=50, help="rows to print")
        p.add_argument("--out", help="write the result as Parquet here instead of printing")
        if p is not rep:
            p.add_argument("--run", action="append", default=[], help="PIPELINE=RUN_ID, repeatable")
    ing = sub.choices["ingest"]
    ing.add_argument("--database", required=True, help="catalog database of the raw tables, ledger and audit")
    ing.add_argument("--strategy", required=True, choices=ingest.STRATEGIES)
    ing.add_argument("--landing", help="landing folder of workbook files (default: the workbook_files table)")
    ing.add_argument("--as-of", help="clock of the run, 'YYYY-MM-DD HH:MM:SS' (default: now)")
    ing.add_argument("--retry-all", action="store_true", help="try every failed load of an ended run again, not only those that are ready now")
    ing.add_argument("--add-columns", action="store_true", help="add columns that an existing table lacks, instead of failing the load")
    ing.add_argument("--apply-footer", action="store_true", help="leave out the footer rows that a mapping excludes")
    for p in (sub.add_parser("publish", help="copy the active rows of raw tables to another database"),
              sub.add_parser("backfill", help="append published rows to their raw tables")):
        p.add_argument("--source", required=True, help="database that is read")
        p.add_argument("--target", required=True, help="database that is written")
        p.add_argument("--table", action="append", required=True, help="name of a raw table, repeatable")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"rawloom-{args.command}")
    if args.command in ("publish", "backfill"):
        source, target = CatalogTables(spark, args.source), CatalogTables(spark, args.target)
        if args.command == "publish":
            exchange.publish({name: source.current(name) for name in args.table}, target)
        else:
            exchange.backfill({name: source.read(name) for name in args.table}, target)
    elif args.command == "report":
        _emit(_reports()[args.name](spark, args.tables), args.show, args.out)
    elif args.command == "dry-run":
        runs = _runs(spark, args.run)
        _emit(ingest.dry_run(Landing(spark, args.tables).for_pipelines(runs), runs), args.show, args.out)
    else:
        runs = _runs(spark, args.run)
        report = ingest.run_ingest(spark, args.tables, runs, args.strategy, CatalogTables(spark, args.database), args.as_of,
                                   landing_root=args.landing, raise_on_failure=True, retry_all=args.retry_all,
                                   add_columns=args.add_columns, apply_footer=args.apply_footer)
        _emit(report, args.show, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
