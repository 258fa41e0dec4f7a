"""End-to-end job tests covering output files, invalid input, interruptions and reruns."""

import csv
import io
import json
import re
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from casemill import Source, SourceStore, Study
from casemill.cli import main
from casemill.errors import DefinitionError, IncompleteStoreError, SourceError
from casemill.jobs import queries
from casemill.jobs.matrix import LabelMatrix, read_matrix_cells
from casemill.jobs.phenotypes import build_phenotype_folder, build_phenotypes
from casemill.jobs.store import StoreFolder, build_store, compute_store_stats
from casemill.jobs.workflow import StudyFolder
from casemill.operators.lookup import look_up_events
from casemill.operators.store import EVENT_COLUMNS
from casemill.plans.broadcasts import materialize_with_size
from tests.building import as_set, frame, write_folder, read_output_parts
from tests.comparing import (
    assert_matches_sql,
    assert_same_table,
    get_physical_plan,
    run_reference_sql,
)

ELIGIBLE_PERSON = {
    "has_whole_genome_variant": 1,
    "has_ehr_data": 1,
    "sex_at_birth": "Male",
    "dob": date(1970, 1, 1),
}
STANDARD_CONCEPT = {"standard_concept": "S", "vocabulary_id": "SNOMED"}
TINY_TABLES = {
    "cb_search_person": [
        {"person_id": person} | ELIGIBLE_PERSON for person in (10, 9, 100)
    ],
    "concept": [
        {"concept_id": 1, "domain_id": "Condition"} | STANDARD_CONCEPT,
        {"concept_id": 2, "domain_id": "Procedure"} | STANDARD_CONCEPT,
    ],
    "condition_occurrence": [
        {
            "person_id": 10,
            "condition_concept_id": 1,
            "condition_start_date": date(2020, 1, 1),
        }
    ],
    "procedure_occurrence": [
        {
            "person_id": 100,
            "procedure_concept_id": 2,
            "procedure_date": date(2020, 1, 1),
        }
    ],
}
COUNTS_HEADER = "phenotype_id\tancestry\tncases\tncontrols\n"


class SimulatedInterruption(Exception):
    """Raised to simulate an interrupted job."""


def stop(*args, **kwargs):
    raise SimulatedInterruption


def read_tsv_parts(folder) -> tuple[list[str], list[list[str]]]:
    """Return the header and the rows of all part files in order, asserting the headers match."""
    parts = [
        list(csv.reader(io.StringIO(text, newline=""), delimiter="\t"))
        for text in read_output_parts(folder)
    ]
    assert all(part[0] == parts[0][0] for part in parts)
    return parts[0][0], [row for part in parts for row in part[1:]]


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    """Write a minimal source dataset and return its directory and ancestry file path."""
    folder = tmp_path_factory.mktemp("tiny")
    ancestry = folder / "ancestry.tsv"
    ancestry.write_text(
        "research_id\tancestry_pred\n9\teur\n9\tafr\n10\teur\n100\teur\n100\teur\n"
    )
    return write_folder(folder, TINY_TABLES), str(ancestry)


@pytest.fixture(scope="module")
def store(spark, tiny, tmp_path_factory):
    return build_store(
        spark, "main", *tiny, str(tmp_path_factory.mktemp("store")), tsv=False
    )


def test_store_records_ancestry_conflicts_and_can_skip_tsv_export(store):
    assert as_set(store.table("ancestry_conflicts").read()) == {(9, "afr", 2)}
    assert not (Path(store.path) / "tsv").exists()


def test_interrupted_build_is_incomplete_and_rebuild_overwrites_store(
    spark, tiny, tmp_path, monkeypatch
):
    source, ancestry = tiny
    output = str(tmp_path / "store")
    store = build_store(spark, "main", source, ancestry, output)

    with pytest.raises(SourceError):
        build_store(spark, "main", source, f"{source}/absent.tsv", output)
    assert store.open()["demographics"].count() == 3

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(StoreFolder, "write", stop)
        build_store(spark, "main", source, ancestry, output)
    with pytest.raises(IncompleteStoreError):
        build_phenotypes(spark, "unread.jsonl", output, "unwritten", "unwritten")

    new_source = write_folder(
        tmp_path / "emptier", TINY_TABLES | {"procedure_occurrence": []}
    )
    build_store(
        spark,
        "main",
        new_source,
        ancestry,
        output,
        False,
        datetime(2030, 1, 2, tzinfo=UTC),
    )
    assert ("procedure_occurrence", 0, 0, 0, 0) in as_set(compute_store_stats(store))
    assert read_output_parts(store.tsv_path("procedure_occurrence")) == [
        "person_id\tprocedure_concept_id\tprocedure_date\n"
    ]
    assert sorted(map(tuple, store.metadata.read().collect())) == [
        ("ancestry_source", ancestry),
        ("created_at_utc", "2030-01-02T00:00:00+00:00"),
        ("source_catalog", "main"),
        ("source_dataset", new_source),
    ]


def test_stored_events_are_sorted_by_concept_across_files(
    spark, awkward_dir, tmp_path, as_if_large
):
    queries.store_metadata(spark, awkward_dir, str(tmp_path))

    parts = sorted((tmp_path / "condition_occurrence").rglob("part-*"))
    concept_ids = [
        row.condition_concept_id
        for p in parts
        for row in spark.read.parquet(str(p)).collect()
    ]
    assert len(parts) > 1 and concept_ids == sorted(concept_ids)


def count_scanned_rows(df) -> int:
    """Execute a shuffle-free plan and return the number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_concept_filter_pushdown_prunes_scan_without_changing_results(
    spark, awkward_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    parquet_store = queries.store_from_folder(spark, awkward_dir, str(tmp_path)).open()
    library = Source.from_folder(spark, awkward_dir)["phenotype_library"]
    single_definition = frame(
        spark, "phenotype_library", [{"phenotype_id": "one", "case_cond": [150]}]
    )
    concept_sets = materialize_with_size(parquet_store.concept_sets(single_definition))

    all_events = parquet_store.records().collect()
    concept_keys = as_set(concept_sets.rows, "domain_id", "concept_id")
    matched_df = look_up_events(
        spark,
        parquet_store,
        condition_ids=[150, 999],
        icd_codes=["ZZZ"],
        procedure_ids=[150],
    )
    assert Counter(matched_df.select(*EVENT_COLUMNS).collect()) == Counter(
        row for row in all_events if (row.domain_id, row.concept_id) in concept_keys
    )
    assert (
        count_scanned_rows(parquet_store.pruned(parquet_store.records(), concept_sets))
        < len(all_events) / 3
    )
    assert "GreaterThanOrEqual(condition_concept_id,150)" in get_physical_plan(
        Study(parquet_store, single_definition).labels()
    )

    source_store = SourceStore.from_folder(spark, awkward_dir)
    replicated_definitions = library.withColumn(
        "copy", F.explode(F.lit(list(range(15))))
    )
    for definitions in (single_definition, replicated_definitions):
        pruned_df, unpruned_df = (
            Study(store, definitions).labels().distinct()
            for store in (parquet_store, source_store)
        )
        assert_same_table(pruned_df.toArrow(), unpruned_df.toArrow())


@pytest.mark.parametrize("odd_id", ['two\r\n"lines"', "x\n10\t1\t0\ny"])
def test_matrix_round_trips_ids_with_special_characters(
    spark, store, tmp_path, as_if_large, odd_id
):
    (tmp_path / "in").mkdir()
    records = [
        {"phenotype_id": odd_id, "case.cond": [1]},
        {"phenotype_id": "", "case.proc": [2]},
    ]
    lines = (json.dumps(record | {"phenotype_name": "n"}) for record in records)
    (tmp_path / "in" / "sound.jsonl").write_text("\n".join(lines))
    (tmp_path / "in" / "faulty.jsonl").write_text("[]")

    outputs = build_phenotype_folder(
        spark, str(tmp_path / "in"), store.path, str(tmp_path)
    )

    cells = read_matrix_cells(spark, outputs.pop("sound.jsonl").matrix)
    assert sorted(cells.collect()) == [
        *[("", 9, 0), ("", 10, 0), ("", 100, 1)],
        *[(odd_id, 9, 0), (odd_id, 10, 1), (odd_id, 100, 0)],
    ]
    assert odd_id.startswith("x") or not re.search(
        "Exchange|Window", get_physical_plan(cells)
    )
    assert not outputs
    assert read_tsv_parts(tmp_path / "rejected")[1] == [
        ["faulty.jsonl", "1", "not_object"]
    ]


def test_outputs_are_overwritten_unless_definitions_are_invalid(spark, store, tmp_path):
    definitions = tmp_path / "d.jsonl"
    matrix = tmp_path / "matrix"
    counts = tmp_path / "counts"

    def run_job(*records):
        definitions.write_text(
            "\n".join(json.dumps(r | {"phenotype_name": "n"}) for r in records)
        )
        build_phenotypes(
            spark, str(definitions), store.path, str(matrix), str(counts), True
        )

    run_job(
        {"phenotype_id": "z", "case.cond": [1], "ctrl.excl.proc": [2]},
        {"phenotype_id": 'a"', "case.proc": [2]},
    )
    with pytest.raises(DefinitionError, match="line 1: bad_list"):
        run_job({"phenotype_id": "z", "case.cond": ["1"]})
    assert read_output_parts(matrix) == [
        'person_id\tz\t"a"""\n9\t0\t0\n10\t1\t0\n100\tNA\t1\n'
    ]
    assert [row[:2] for row in read_tsv_parts(counts)[1]] == [
        ["z", "afr"],
        ["z", "eur"],
        ['a"', "afr"],
        ['a"', "eur"],
    ]

    run_job({"phenotype_id": "nobody", "universe.cond": [5]})
    assert read_output_parts(matrix) == ["person_id\tnobody\n9\tNA\n10\tNA\n100\tNA\n"]
    assert read_output_parts(counts) == [COUNTS_HEADER]


def test_row_order_is_preserved_across_part_files(
    spark, awkward_dir, tmp_path, as_if_large
):
    for name in ("phenotype_matrix", "phenotype_counts"):
        result = getattr(queries, name)(spark, awkward_dir, str(tmp_path / name))
        assert len(read_output_parts(tmp_path / name)) > 1
        assert_matches_sql(result, name, awkward_dir)


def test_covariate_file_matches_query_result(spark, awkward_dir, tmp_path):
    result = queries.covariate_export(spark, awkward_dir, str(tmp_path))

    header, rows = read_tsv_parts(tmp_path)
    dtypes = [int, str, int, int] + [float] * 10
    parsed_rows = [
        tuple(None if c == "NA" else dtype(c) for dtype, c in zip(dtypes, row))
        for row in rows
    ]
    assert (header, parsed_rows) == (
        result.columns,
        sorted(map(tuple, result.collect())),
    )


def test_each_stratum_contains_exactly_its_people_and_phenotypes(
    spark, awkward_dir, tmp_path
):
    strata = queries.analysable_strata(spark, awkward_dir, str(tmp_path)).toPandas()

    labels = run_reference_sql("statuses", awkward_dir).merge(
        run_reference_sql("universe_ancestry", awkward_dir)
    )
    expected = labels.merge(strata[["phenotype_id", "ancestry"]])
    expected["cell"] = expected.status.map({1: "1", 0: "0"}).fillna("NA")
    folders = {
        ancestry: folder
        for _, ancestry, folder in read_tsv_parts(tmp_path / "strata")[1]
    }
    assert folders == {name: f"ancestry={name}" for name in ("afr", "amr", "eur")}
    assert {folder.name for folder in tmp_path.iterdir()} == {
        "strata",
        *folders.values(),
    }
    for ancestry, cells in expected.groupby("ancestry"):
        header, rows = read_tsv_parts(tmp_path / folders[ancestry])
        actual = {
            (int(row[0]), *cell) for row in rows for cell in zip(header[1:], row[1:])
        }
        assert actual == set(zip(cells.person_id, cells.phenotype_id, cells.cell))


def test_resumed_study_skips_completed_stages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def list_part_files(folder):
        return set((tmp_path / folder).rglob("part-*"))

    original_write = LabelMatrix.write

    def write_or_interrupt(matrix, columns, path, **options):
        return (
            original_write(matrix, columns, path, **options)
            if "sheet=plain/" in path
            else stop()
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(LabelMatrix, "write", write_or_interrupt)
        queries.run_study(spark, awkward_dir, str(tmp_path))
    completed_parts = {
        folder: list_part_files(folder)
        for folder in ("store", "definitions", "results/sheet=plain")
    }

    assert_matches_sql(
        queries.run_study(spark, awkward_dir, str(tmp_path)), "run_study", awkward_dir
    )
    assert all(
        parts and parts == list_part_files(folder)
        for folder, parts in completed_parts.items()
    )
    rejected = {
        row[0] for row in read_tsv_parts(tmp_path / "definitions" / "rejected")[1]
    }
    assert rejected == {"bad 0", "bad 1", "bad 2", "bad 3"}


def test_cli_runs_jobs_individually(spark, tiny, tmp_path, capsys):
    source, ancestry = tiny
    sheet = tmp_path / "renal.csv"
    store = str(tmp_path / "store")
    sheet.write_text("phenotype_id,phenotype_name,case.cond\nckd,Kidney disease,1\n")
    store_args = [
        "build-store",
        "--dataset",
        source,
        "--ancestry",
        ancestry,
        "--output",
        store,
    ]
    phenotype_args = [
        "build-phenotypes",
        str(tmp_path / "renal.jsonl"),
        "--store",
        store,
        "--single-file",
    ]

    assert main(phenotype_args) == 1
    assert "missing or incomplete" in capsys.readouterr().err
    assert main(store_args) == 0
    assert main(["convert-sheet", str(sheet)]) == 0
    assert main(phenotype_args) == 0
    assert read_output_parts(tmp_path / "renal_matrix") == [
        "person_id\tckd\n9\t0\n10\t1\n100\t0\n"
    ]


def test_study_rerun_recomputes_results_after_sheet_edit(spark, tiny, tmp_path):
    source, ancestry = tiny
    sheet = tmp_path / "renal.csv"
    output = tmp_path / "study"
    command = [
        "run-study",
        str(sheet),
        "--dataset",
        source,
        "--ancestry",
        ancestry,
        "--no-tsv",
    ]

    for concept, expected_statuses in ((1, "010"), (5, "000")):
        sheet.write_text(
            f"phenotype_id,phenotype_name,case.cond\nckd,Kidney disease,{concept}\n"
        )
        assert main([*command, "--output", str(output)]) == 0
        _, rows = read_tsv_parts(output / "results" / "sheet=renal" / "matrix")
        assert "".join(row[1] for row in rows) == expected_statuses

    sheet.write_text("phenotype_id,phenotype_name,case.cond\nckd,Kidney disease,x\n")
    assert main([*command, "--output", str(output)]) == 0
    assert read_output_parts(output / "results" / "sheet=renal" / "matrix") == [
        "person_id\n"
    ]
    assert read_output_parts(output / "results" / "sheet=renal" / "counts") == [
        COUNTS_HEADER
    ]
    assert StudyFolder(spark, str(output)).read_labels().count() == 0


def test_cli_purges_and_refreshes_study(spark, tiny, tmp_path):
    source, ancestry = tiny
    sheet = tmp_path / "renal.csv"
    study = str(tmp_path / "study")
    sheet.write_text("phenotype_id,phenotype_name,case.cond\nckd,Kidney disease,1\n")
    withdrawal = {
        "person_id": 10,
        "change_type": "withdraw",
        "changed_at": datetime(2025, 1, 1),
    }
    events = [
        TINY_TABLES["condition_occurrence"][0] | {"person_id": person}
        for person in (9, 10)
    ]
    updated_tables = {
        "condition_occurrence": events,
        "person_updates": [withdrawal | {"update_id": 1}],
    }
    release = write_folder(tmp_path / "release", TINY_TABLES | updated_tables)
    update_args = ["--updates", f"{release}/person_updates.parquet"]
    input_args = [str(sheet), "--ancestry", ancestry, "--dataset"]

    assert (
        main(["run-study", *input_args, source, "--output", study, "--single-file"])
        == 0
    )
    assert main(["purge", *update_args, "--study", f"{study}-mistyped"]) == 1
    assert main(["purge", *update_args, "--study", study]) == 0
    assert (
        main(
            [
                "refresh-study",
                *input_args,
                release,
                *update_args,
                "--study",
                study,
                "--release=2",
            ]
        )
        == 0
    )

    assert read_output_parts(f"{study}/results/sheet=renal/matrix") == [
        "person_id\tckd\n9\t1\n100\t0\n"
    ]
    assert read_tsv_parts(f"{study}/store/tsv/condition_occurrence")[1] == [
        ["9", "1", "2020-01-01"]
    ]


def test_cli_lists_and_runs_queries(spark, tiny, tmp_path, capsys):
    command = ["query", "condition_extract", "--data", tiny[0]]

    assert main(["list"]) == 0
    assert "condition_extract" in capsys.readouterr().out
    assert main([*command, "--output", str(tmp_path)]) == 1
    assert main([*command, "--result", str(tmp_path / "result")]) == 0
    assert as_set(spark.read.parquet(str(tmp_path / "result"))) == {
        (10, 1, date(2020, 1, 1))
    }
