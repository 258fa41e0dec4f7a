"""Command-line interface. Run with `python -m casemill <command>` or through `spark-submit`."""

import argparse
import inspect
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from casemill.catalog import discover_queries
from casemill.definitions.files import read_sheets
from casemill.errors import InputError
from casemill.jobs.definitions import convert_sheet
from casemill.jobs.phenotypes import build_phenotypes
from casemill.jobs.store import StoreFolder, build_store
from casemill.jobs.workflow import StudyFolder, run_study
from casemill.maintenance import withdrawals
from casemill.maintenance.releases import refresh_study
from casemill.operators.store import SourceStore
from casemill.schemas import SOURCE_TABLES
from casemill.session import build_session
from casemill.sources import files
from casemill.sources.ancestry import read_ancestry
from casemill.sources.omop import conform_to_schema, open_source, read_file
from casemill.sources.tables import StagedRewrite

_PURGE_TARGETS = {
    "study": "output of run-study",
    "store": "output of build-store",
    "file": "a matrix or a covariate file",
    "ingest": "output of stream_store_ingest",
    "summaries": "output of stream_occurrence_summary",
    "labels": "output of stream_phenotype_labels",
}


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _strip_extension(path: str) -> str:
    folder, slash, name = path.rstrip("/").rpartition("/")
    return folder + slash + (name.rpartition(".")[0] or name)


def _build_store(args: argparse.Namespace) -> None:
    """Extract the analysis tables from the raw source tables."""
    build_store(
        _get_session(), args.catalog, args.dataset, args.ancestry, args.output, args.tsv
    )


def _convert_sheet(args: argparse.Namespace) -> None:
    """Validate a definition sheet and write it as JSON Lines."""
    sheet = int(args.sheet) if args.sheet.isdecimal() else args.sheet
    output = args.output or f"{_strip_extension(args.sheets)}.jsonl"
    convert_sheet(read_sheets(_get_session(), args.sheets), sheet, output)


def _build_phenotypes(args: argparse.Namespace) -> None:
    """Write the case/control matrix and the masked counts."""
    stem = _strip_extension(args.definitions)
    matrix_path = args.matrix or f"{stem}_matrix"
    counts_path = args.counts or f"{stem}_counts"
    build_phenotypes(
        _get_session(),
        args.definitions,
        args.store,
        matrix_path,
        counts_path,
        args.single_file,
    )


def _run_study(args: argparse.Namespace) -> None:
    """Run the full pipeline for every sheet, resuming an interrupted run."""
    cells_df = read_sheets(_get_session(), args.sheets)
    source_args = args.catalog, args.dataset, args.ancestry
    run_study(cells_df, *source_args, args.output, args.tsv, args.single_file)


def _read_updates(path: str) -> DataFrame:
    return conform_to_schema(
        read_file(_get_session(), path), path, SOURCE_TABLES["person_updates"]
    )


def _refresh_study(args: argparse.Namespace) -> None:
    """Merge a release of new events and participant updates into a study and recompute labels."""
    spark = _get_session()
    source = open_source(spark, args.catalog, args.dataset)
    release_store = SourceStore(source, read_ancestry(spark, args.ancestry))
    updates_df = _read_updates(args.updates)
    cells_df = read_sheets(spark, args.sheets)
    refresh_study(
        StudyFolder(spark, args.study),
        args.release,
        release_store,
        updates_df,
        cells_df,
    )


def _purge(args: argparse.Namespace) -> None:
    """Delete withdrawn participants from existing outputs."""
    spark, targets = _get_session(), {}
    for path in args.study:
        targets[path] = withdrawals.study_purge_target(StudyFolder(spark, path))
    for path in args.store:
        store_targets = withdrawals.store_purge_targets(StoreFolder(spark, path))
        targets |= {f"{path}/{name}": target for name, target in store_targets.items()}
    for path in args.ingest:
        ingest_targets = withdrawals.ingest_purge_targets(spark, path)
        targets[f"{path}/accepted"], targets[f"{path}/rejected"] = ingest_targets
    targets |= {path: withdrawals.person_file(spark, path) for path in args.file}
    targets |= {
        path: withdrawals.live_summaries(spark, path) for path in args.summaries
    }
    targets |= {path: withdrawals.live_labels(spark, path) for path in args.labels}
    for path in (
        path for target_type in _PURGE_TARGETS for path in getattr(args, target_type)
    ):
        if (
            not files.exists(spark, path)
            and not StagedRewrite(spark, path).unfinished()
        ):
            raise InputError(f"Nothing has been written at {path}")
    report_df = withdrawals.purge_withdrawn(_read_updates(args.updates), targets)
    report_df.show(len(targets), truncate=False)


def _list_queries(args: argparse.Namespace) -> None:
    """List the audits, reports, maintenance jobs, streams and models."""
    for name, query in discover_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    """Run a named query on a folder of tables."""
    query = discover_queries().get(args.name)
    if query is None:
        raise InputError(f"No query is called {args.name}; see `casemill list`")
    if args.output and "output" not in inspect.signature(query).parameters:
        raise InputError(f"{args.name} writes no files of its own; use --result")
    result_df = query(
        _get_session(), args.data, **({"output": args.output} if args.output else {})
    )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    source_options = argparse.ArgumentParser(add_help=False)
    source_options.add_argument(
        "--catalog", default="spark_catalog", help="prefix of an undotted dataset"
    )
    source_options.add_argument(
        "--dataset", required=True, help="catalog namespace, or folder of tables"
    )
    source_options.add_argument(
        "--ancestry", required=True, help="file of predicted ancestry"
    )
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument("--output", required=True, help="folder to write to")
    output_options.add_argument(
        "--no-tsv", dest="tsv", action="store_false", help="write no TSV copies"
    )
    sheet_options = argparse.ArgumentParser(add_help=False)
    sheet_options.add_argument(
        "sheets", help="CSV or TSV export of a sheet, or a table of cells"
    )
    layout_options = argparse.ArgumentParser(add_help=False)
    layout_options.add_argument(
        "--single-file", action="store_true", help="write one part per output"
    )
    update_options = argparse.ArgumentParser(add_help=False)
    update_options.add_argument(
        "--updates", required=True, help="file of changes to participants"
    )

    parser = argparse.ArgumentParser(
        "casemill", description="Case/control phenotypes on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("build-store", _build_store, source_options, output_options)

    convert_parser = add_command("convert-sheet", _convert_sheet, sheet_options)
    convert_parser.add_argument("--sheet", default="0", help="name, or position from 0")
    convert_parser.add_argument(
        "--output", help="default: the input's name with .jsonl"
    )

    phenotypes_parser = add_command(
        "build-phenotypes", _build_phenotypes, layout_options
    )
    phenotypes_parser.add_argument(
        "definitions", help="JSON Lines file, or folder of its parts"
    )
    phenotypes_parser.add_argument(
        "--store", required=True, help="output of build-store"
    )
    phenotypes_parser.add_argument(
        "--matrix", help="default: the input's name with _matrix"
    )
    phenotypes_parser.add_argument(
        "--counts", help="default: the input's name with _counts"
    )

    add_command(
        "run-study",
        _run_study,
        sheet_options,
        source_options,
        output_options,
        layout_options,
    )

    refresh_parser = add_command(
        "refresh-study", _refresh_study, sheet_options, source_options, update_options
    )
    refresh_parser.add_argument("--study", required=True, help="output of run-study")
    refresh_parser.add_argument(
        "--release", required=True, help="name under which it is merged once"
    )

    purge_parser = add_command("purge", _purge, update_options)
    for target_type, help_text in _PURGE_TARGETS.items():
        purge_parser.add_argument(
            f"--{target_type}",
            action="append",
            default=[],
            metavar="PATH",
            help=help_text,
        )

    add_command("list", _list_queries)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name")
    query_parser.add_argument("--data", required=True, help="folder of tables")
    query_parser.add_argument(
        "--output", help="folder for what the query itself writes or maintains"
    )
    query_parser.add_argument(
        "--result", help="new folder for the result as Parquet; default: show it"
    )
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run one command. On invalid input, print a one-line error and return exit status 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("casemill").setLevel(logging.INFO)
    try:
        args.run(args)
    except InputError as error:
        print(f"casemill: {error}", file=sys.stderr)
        return 1
    return 0
