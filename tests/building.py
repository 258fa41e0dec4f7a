"""Helpers for building small test tables. All records are synthetic."""

from datetime import date
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from casemill.schemas import SOURCE_TABLES

Rows = list[dict[str, Any]]

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}

# Source columns that the library never reads.
_UNUSED_COLUMNS = {
    "condition_occurrence": {"condition_start_datetime": "timestamp_ntz"},
    "procedure_occurrence": {"procedure_datetime": "timestamp_ntz"},
}


def to_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Convert rows to an Arrow table with the source schema, filling missing columns with null."""
    columns = SOURCE_TABLES[table_name] | _UNUSED_COLUMNS.get(table_name, {})
    return pa.Table.from_pylist(
        rows, pa.schema({c: _ARROW_TYPES[dtype] for c, dtype in columns.items()})
    )


def frame(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table_name, rows)).coalesce(1)


def write_part(data_dir: Path, table_name: str, rows: Rows, part: int = 0) -> None:
    """Write one Parquet part file to a table under ``data_dir``."""
    (data_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows),
        data_dir / f"{table_name}.parquet" / f"part-{part}.parquet",
    )


def write_folder(data_dir: Path, tables: dict[str, Rows], n_parts: int = 1) -> str:
    """Write all source tables and return the directory path. Omitted tables are written empty."""
    for table_name in SOURCE_TABLES:
        for part in range(n_parts):
            write_part(
                data_dir, table_name, tables.get(table_name, [])[part::n_parts], part
            )
    return str(data_dir)


def build_tables(
    conditions_by_person: dict[int, list[int]], **definitions: dict
) -> dict[str, Rows]:
    """Build tables with the given conditions and definitions for eligible women of one ancestry."""
    person_defaults = {
        "has_whole_genome_variant": 1,
        "has_ehr_data": 1,
        "sex_at_birth": "Female",
    }
    event_defaults = {"condition_start_date": date(2020, 1, 1)}
    concept_defaults = {"domain_id": "Condition", "standard_concept": "S"}
    return {
        "cb_search_person": [
            person_defaults | {"person_id": p, "dob": date(1970, 1, 1)}
            for p in conditions_by_person
        ],
        "ancestry_preds": [
            {"research_id": p, "ancestry_pred": "eur"} for p in conditions_by_person
        ],
        "concept": [
            concept_defaults | {"concept_id": c}
            for c in set().union(*conditions_by_person.values())
        ],
        "condition_occurrence": [
            event_defaults | {"person_id": p, "condition_concept_id": concept}
            for p, concepts in conditions_by_person.items()
            for concept in concepts
        ],
        "phenotype_library": [
            {"phenotype_id": phenotype_id, "definition_no": 1, **fields}
            for phenotype_id, fields in definitions.items()
        ],
    }


def as_set(df: DataFrame, *columns: str) -> set[tuple]:
    return {tuple(row) for row in (df.select(*columns) if columns else df).collect()}


def read_output_parts(output_dir: Path | str) -> list[str]:
    """Return the contents of each part file in ``output_dir``, sorted by file name."""
    return [
        part.read_bytes().decode() for part in sorted(Path(output_dir).glob("part-*"))
    ]
