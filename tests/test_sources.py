"""Test source readers and table persistence. The malformed values are synthetic."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from casemill.errors import OutputError, SourceError
from casemill.sources import delimited
from casemill.sources.ancestry import read_ancestry
from casemill.sources.omop import (
    Source,
    conform_to_schema,
    open_source,
    qualified_dataset,
)
from casemill.sources.tables import Table, UpsertTable
from tests.building import as_set

HEADER = "procedure_date,extra,PERSON_ID,procedure_concept_id\n"


def load_procedures(spark, folder, csv_text):
    (folder / "procedure_occurrence.csv").write_text(csv_text)
    return Source.from_folder(spark, str(folder))["procedure_occurrence"]


def test_csv_columns_are_resolved_by_name_and_cast(spark, tmp_path):
    df = load_procedures(
        spark, tmp_path, HEADER + "2020-02-29 23:59:59,x,5000000000,7\n,x,,8\n"
    )

    assert df.columns == ["person_id", "procedure_concept_id", "procedure_date"]
    assert as_set(df) == {(5_000_000_000, 7, date(2020, 2, 29)), (None, 8, None)}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "row", ["2021-02-29,x,1,1", "2021,x,1,1", "2021-01-01,x,1.5,1"]
)
def test_malformed_id_or_date_fails(spark, tmp_path, configure, ansi, row):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(PySparkException, match="Unreadable"):
        load_procedures(spark, tmp_path, HEADER + row).collect()


def test_missing_table_or_column_fails(spark, tmp_path):
    with pytest.raises(SourceError, match="procedure_date"):
        load_procedures(spark, tmp_path, "person_id,procedure_concept_id\n")
    with pytest.raises(SourceError, match="concept not found"):
        Source.from_folder(spark, str(tmp_path)).open("concept")


def test_timezone_aware_timestamps_are_read_as_utc(spark):
    raw_df = spark.sql(
        "SELECT TIMESTAMP '2020-01-01 23:30:00Z' AS dob, dob AS received_at"
    )

    typed_df = conform_to_schema(
        raw_df, "people", {"dob": "date", "received_at": "timestamp_ntz"}
    )

    assert as_set(typed_df) == {(date(2020, 1, 1), datetime(2020, 1, 1, 23, 30))}


def test_catalog_namespace(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS release_7")
    pairs_df = spark.sql("SELECT 2 AS descendant_concept_id, 1 AS ancestor_concept_id")
    pairs_df.write.mode("overwrite").saveAsTable("release_7.concept_ancestor")

    for catalog, dataset in (
        ("spark_catalog", "release_7"),
        ("other", "spark_catalog.release_7"),
    ):
        assert qualified_dataset(catalog, dataset) == "spark_catalog.release_7"
        assert as_set(open_source(spark, catalog, dataset)["concept_ancestor"]) == {
            (1, 2)
        }
    with pytest.raises(SourceError):
        open_source(spark, "spark_catalog", "release_7")["concept"]


@pytest.mark.parametrize("id_column", ["research_id", "person_id"])
def test_ancestry_file(spark, tmp_path, id_column):
    path = tmp_path / "ancestry.txt"
    path.write_text(
        f"ancestry_pred\tpcs\t{id_column}\neur \t[1]\t1\nNA\t\t2\n NA\t\tNA\n\t\t\n"
    )

    rows = [tuple(row) for row in read_ancestry(spark, str(path)).collect()]

    assert rows == [(1, "eur "), (2, None), (None, " NA"), (None, None)]


@pytest.mark.parametrize("text", [None, "research_id\tlabel\n", "id\tancestry_pred\n"])
def test_missing_or_invalid_ancestry_file_fails(spark, tmp_path, text):
    if text:
        (tmp_path / "ancestry.tsv").write_text(text)
    with pytest.raises(SourceError):
        read_ancestry(spark, str(tmp_path / "ancestry.tsv"))


def test_tsv_round_trips_special_characters(spark, tmp_path):
    texts = [
        "a\tb",
        '"',
        'x""y',
        "a\n\nb",
        "a\r\nb",
        "\r",
        " pad ",
        "back\\",
        '\\"',
        "NA",
        "é𝛽",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string").coalesce(2)

    delimited.write_tsv(df, str(tmp_path))

    assert as_set(
        delimited.read_delimited(spark, str(tmp_path), "\t", df.schema)
    ) == as_set(df)
    records = {
        delimited.format_tsv_record([str(n), text]) for n, text in enumerate(texts)
    }
    assert {
        row.text for row in delimited.read_records(spark, str(tmp_path)).collect()
    } == {
        "n\ttext",
        *records,
    }


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_file_is_split_across_partitions(spark, tmp_path, configure, end):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )
    labels = ['a\t"b"', " pad ", "#é\\"]
    rows = [(n, labels[n % 3]) for n in range(9000)]
    lines = [delimited.format_tsv_record([str(n), label]) for n, label in rows]
    text = end.join(["\ufeffresearch_id\tancestry_pred", *lines, "\t", "", ""])
    (tmp_path / "ancestry.tsv").write_bytes(text.encode())

    df = read_ancestry(spark, str(tmp_path / "ancestry.tsv"))

    assert df.select(F.spark_partition_id()).distinct().count() > 5
    assert Counter(df.collect()) == Counter([*rows, (None, None)])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_quoted_line_breaks_are_preserved_with_lf_and_crlf(spark, tmp_path, end):
    lines = ["n,text", '1,"x\r\ny"', '2,"x\ny"', '3,"x\ry"', "4,z", ""]
    (tmp_path / "names.csv").write_bytes(end.join(lines).encode())

    df = delimited.read_delimited(spark, str(tmp_path / "names.csv"), ",")

    assert as_set(df, "n", "text") == {
        ("1", "x\r\ny"),
        ("2", "x\ny"),
        ("3", "x\ry"),
        ("4", "z"),
    }


@pytest.mark.parametrize("ends", [["\n"], ["\n", "\r\n"]])
def test_files_with_quoted_line_breaks_are_splittable(
    spark, tmp_path, configure, as_if_large, ends
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )
    texts = ["plain", 'a\n\n"b"\r\n', '5" disk', "\nn\ttext\n", '"\n"\t"', "x\ry"] * 300
    texts.insert(900, "long\n" * 3000)
    rows = [(str(n), text) for n, text in enumerate(texts)]
    lines = [
        "\t".join(row) if "disk" in row[1] else delimited.format_tsv_record(row)
        for row in rows
    ]
    for part, line_ending in enumerate(ends):
        (tmp_path / f"{part}.tsv").write_bytes(
            line_ending.join(["n\ttext", *lines, ""]).encode()
        )

    df = delimited.read_delimited(spark, str(tmp_path), "\t")

    actual = df.select("n", "text", F.spark_partition_id()).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows * len(ends))
    assert len({row[2] for row in actual}) > 5


def test_write_tsv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")

    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(OutputError, match="notes.txt"):
            delimited.write_tsv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def inject_write_failure(df):
    """Return `df` with an assertion that fails partway through a write."""
    return df.where(F.assert_true(F.col(df.columns[0]) != 2).isNull())


def test_failed_replace_preserves_the_previous_table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    with pytest.raises(SourceError):
        table.read()
    table.replace(spark.range(2), step=1)
    table.replace(table.read().union(spark.range(2, 4)), step=2)

    with pytest.raises(PySparkException):
        table.replace(inject_write_failure(table.read()), step=3)
    assert (as_set(table.read()), table.note()) == (
        {(0,), (1,), (2,), (3,)},
        {"step": 2},
    )

    table.replace(table.read().limit(0))
    assert (table.read().count(), table.read().dtypes) == (0, [("id", "bigint")])
    assert sorted(path.name for path in (tmp_path / "table").iterdir()) == ["0", "1"]


def test_upserts_handle_replays_failures_and_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], fold_every=3)
    table.create(spark.range(3).withColumn("value", F.lit(-1)))
    expected = dict.fromkeys(range(3), -1)

    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        value = None if batch_id == 4 else batch_id
        updates_df = spark.range(batch_id + 1, batch_id + 3).withColumn(
            "value", F.lit(value).cast("int")
        )
        table.upsert(updates_df, batch_id, seen=batch_id)
        expected |= dict.fromkeys(range(batch_id + 1, batch_id + 3), value)
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
        assert (table.last_batch(), table.note()) == (batch_id, {"seen": batch_id})

    with pytest.raises(PySparkException):
        table.upsert(inject_write_failure(table.read()), 5)
    assert (as_set(table.read()), table.last_batch()) == (set(expected.items()), 4)
    assert len(list((tmp_path / "changes").iterdir())) <= 3
