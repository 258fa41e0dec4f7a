"""Tests for definition sheets and JSON Lines files, using synthetic invalid cells and lines."""

import json
import math

import pytest

from casemill.definitions import json_lines
from casemill.definitions.files import (
    read_definition_folder,
    read_definitions,
    read_sheets,
)
from casemill.errors import DefinitionError, SourceError
from casemill.jobs.definitions import convert_sheet
from casemill.jobs.queries import definition_json_lines
from casemill.schemas import AGE_FIELDS, DEFINITION_FIELDS, LIST_FIELDS, file_key
from tests.building import as_set, frame, read_output_parts
from tests.comparing import SQL, run_sql

BASE_DEFINITION = {"phenotype_id": "gout", "phenotype_name": "Gout"}


def sheet(spark, *rows):
    """Build a sheet DataFrame from the given cells, inferring types as a spreadsheet would."""
    records = [
        {"sheet_name": "s", "row_id": n, **row} for n, row in enumerate(rows, start=2)
    ]
    return spark.createDataFrame(records)


def test_convert_sheet_writes_ascii_json_with_all_keys(spark, tmp_path):
    row = {
        "phenotype_id": " NA\xa0",
        "phenotype_name": "Sjögren 𝛽",
        "case.cond": "007, 200,,7",
        "case.cond.icd": "250.00, 008.45 ,m35",
        "case.proc": "N/A",
        "case.min.age": 30,
        "case.max.age": math.nan,
    }
    convert_sheet(sheet(spark, row), "s", str(tmp_path / "out"))

    (line,) = "".join(read_output_parts(tmp_path / "out")).splitlines()
    assert line.isascii()
    assert list(json.loads(line)) == [file_key(field) for field in DEFINITION_FIELDS]
    assert json.loads(line) == {file_key(field): [] for field in LIST_FIELDS} | {
        "phenotype_id": "NA",
        "phenotype_name": "Sjögren 𝛽",
        "case.cond": [7, 200, 7],
        "case.cond.icd": ["250.00", "008.45", "m35"],
        "case.min.age": 30.0,
        "case.max.age": None,
    }


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([BASE_DEFINITION], "row 2: Missing case.cond or case.cond.icd"),
        (
            [BASE_DEFINITION | {"case.cond": "1", "universe.min.age": "3"}],
            "Unknown columns: universe.min.age",
        ),
        (
            [{"phenotype_id": "a", "oops": "1"}],
            "Missing required columns: phenotype_name",
        ),
        (
            [BASE_DEFINITION | {"case.cond": "1", "case_cond": "2"}],
            "more than one column",
        ),
        (
            [
                BASE_DEFINITION | {"case.cond": "1"},
                BASE_DEFINITION | {"case.cond": "100.0"},
            ],
            "row 3: '100.0' in case.cond",
        ),
    ],
)
def test_invalid_sheet_reports_first_error_and_writes_nothing(
    spark, tmp_path, rows, message
):
    with pytest.raises(DefinitionError, match=message):
        convert_sheet(sheet(spark, *rows), 0, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("wanted", ["other", 1])
def test_unknown_sheet_raises_error(spark, tmp_path, wanted):
    with pytest.raises(DefinitionError, match="No such sheet"):
        convert_sheet(sheet(spark, BASE_DEFINITION), wanted, str(tmp_path / "out"))


def test_csv_export_preserves_sheet_name_and_row_numbers(spark, tmp_path):
    (tmp_path / "renal.csv").write_text('phenotype_id,case.cond\nb,"1,\n2"\n,\na,3\n')

    sheet_df = read_sheets(spark, str(tmp_path / "renal.csv"))

    expected = {("renal", 2, "b"), ("renal", 3, None), ("renal", 4, "a")}
    assert as_set(sheet_df, "sheet_name", "row_id", "phenotype_id") == expected


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_blank_csv_lines_count_toward_row_numbers(spark, tmp_path, end):
    lines = [
        "\ufeffphenotype_id,case.cond",
        '5" tall,1',
        "",
        f'b,"2,{end}{end}3"',
        "",
        "",
        "c,4",
    ]
    (tmp_path / "renal.csv").write_bytes(end.join(lines).encode())

    sheet_df = read_sheets(spark, str(tmp_path / "renal.csv"))

    expected = {(2, '5" tall', "1"), (4, "b", f"2,{end}{end}3"), (7, "c", "4")}
    assert as_set(sheet_df, "row_id", "phenotype_id", "`case.cond`") == expected


def test_unquoted_csv_list_raises_error_instead_of_truncating(spark, tmp_path):
    (tmp_path / "renal.csv").write_text("phenotype_id,case.cond\nckd,1,2\n")

    with pytest.raises(DefinitionError, match="one cell per column in ckd,1,2"):
        read_sheets(spark, str(tmp_path / "renal.csv"))


def test_json_lines_match_definitions_in_row_order(spark, awkward_dir):
    output_rows = definition_json_lines(spark, awkward_dir).collect()

    assert all(row.line_text.isascii() for row in output_rows)
    assert {
        (row.sheet_name, row.line_id): json.loads(row.line_text) for row in output_rows
    } == {
        (row["sheet_name"], row["definition_no"]): {
            file_key(f): row[f] for f in DEFINITION_FIELDS
        }
        for row in run_sql(SQL["prepare_definitions"], awkward_dir).to_pylist()
    }


def test_read_definition_folder_loads_valid_files_and_reports_rejected(spark, tmp_path):
    def make_json_line(phenotype_id):
        return json.dumps({"phenotype_id": phenotype_id, "phenotype_name": 1}) + "\r\n"

    files = {
        "a b+%41.jsonl": "\n" + make_json_line("x") + " \n" + make_json_line(7),
        "parts/part-0": make_json_line("first"),
        "parts/part-1": make_json_line("second"),
        "twice.jsonl": make_json_line("x") + make_json_line("X"),
        "empty.jsonl": "",
    }
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)

    valid_df = read_definition_folder(
        spark, str(tmp_path / "in"), str(tmp_path / "rejected")
    )

    assert as_set(valid_df, "file_name", "definition_no", "phenotype_id") == {
        ("a b+%41.jsonl", 1, "x"),
        ("a b+%41.jsonl", 2, "7"),
        ("parts", 1, "first"),
        ("parts", 2, "second"),
    }
    assert set("".join(read_output_parts(tmp_path / "rejected")).splitlines()) == {
        "file_name\tline_id\tproblem",
        "empty.jsonl\t1\tno_definitions",
        "twice.jsonl\t2\ttaken_id",
    }
    with pytest.raises(DefinitionError, match="no_definitions"):
        read_definitions(spark, str(tmp_path / "in" / "empty.jsonl"))
    with pytest.raises(SourceError):
        read_definitions(spark, str(tmp_path / "absent.jsonl"))


def expected_problem(text: str) -> str | None:
    """Return the first validation error for a single-line file, using Python's JSON parser."""
    if not text.strip():
        return "no_definitions"
    try:
        record = json.loads(text, parse_constant=int)
    except ValueError:
        return "not_object"
    if not isinstance(record, dict):
        return "not_object"
    for key, problem in (
        ("phenotype_id", "missing_id"),
        ("phenotype_name", "missing_name"),
    ):
        if type(record.get(key)) not in (str, int):
            return problem
    for name, field in LIST_FIELDS.items():
        items = record.get(file_key(name))
        if items is not None and not (
            isinstance(items, list)
            and all(type(item) is (str if field.holds_codes else int) for item in items)
            and (field.holds_codes or all(-(2**63) <= item < 2**63 for item in items))
        ):
            return "bad_list"
    if any(
        type(record.get(file_key(age))) not in (int, float, type(None))
        for age in AGE_FIELDS
    ):
        return "bad_age"
    return "taken_id" if str(record["phenotype_id"]).lower() == "person_id" else None


NUMBERS = [
    "1",
    "-0",
    "01",
    "+1",
    "1.0",
    "1.",
    "1e2",
    "1e999",
    "NaN",
    *map(str, (2**63 - 1, 2**63)),
]
STRINGS = ['"1"', '""', '"Person_ID"', '"\\u00e9"', '"\\x"', "'a'", '"\t"']
SCALARS = [
    *NUMBERS,
    str(10**40),
    *STRINGS,
    "null",
    "true",
    "{}",
    '{"k": 1, "k": 2}',
    "[]",
]
VALUES = [
    form.format(s) for s in SCALARS for form in ("{}", "[{}]", "[1, {}]", '["a", {}]')
]
KEYS = "phenotype_id phenotype_name case.cond case.cond.icd case.max.age Case.Cond _unreadable"
JSON_PREFIX = '{"phenotype_id": "a", "phenotype_name": "b"'
CASE_FIELDS = ', "case.cond": [1], "case.cond.icd": ["a"], "case.max.age": 1'
JSON_SUFFIXES = [
    "}",
    "} \r",
    "",
    ",}",
    "}]",
    "},",
    "} {}",
    "}, 1",
    "}], [{}",
    "} // x",
    "}\xa0",
]


def test_line_validation_matches_strict_json_parser(spark):
    members = [f', "{key}": {value}' for key in KEYS.split() for value in VALUES]
    lines = [
        JSON_PREFIX + body + "}"
        for m in members
        for body in (m, CASE_FIELDS + m, m + CASE_FIELDS)
    ]
    lines += [
        start + JSON_PREFIX + end
        for start in ("", " \t", "\xa0", "[", "﻿")
        for end in JSON_SUFFIXES
    ]
    rows = [
        {"file_name": str(n), "line_id": n, "line_text": text}
        for n, text in enumerate(lines)
    ]

    validated_df = json_lines.validate_lines(frame(spark, "definition_lines", rows))

    actual = {
        (lines[n], problem) for n, problem in as_set(validated_df, "line_id", "problem")
    }
    assert actual == {(text, expected_problem(text)) for text in lines}
