"""Track the input files used to produce a resumable output folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.errors import OutputError
from casemill.sources import files


def _fingerprint_input_files(df: DataFrame) -> dict[str, int | None]:
    """Return a table's file count and a hash of the file names, sizes and modification times."""
    metadata = df.metadataColumn("_metadata")
    file_hash = F.xxhash64(
        metadata["file_name"], metadata["file_size"], metadata["file_modification_time"]
    )
    input_files = df.select(
        metadata["file_path"].alias("path"), file_hash.alias("hash")
    ).distinct()
    return (
        input_files.selectExpr("count(*) AS n_files", "bit_xor(hash) AS hash")
        .first()
        .asDict()
    )


def register_output_folder(
    spark: SparkSession, folder: str, **tables: DataFrame
) -> None:
    """Register `folder` as the output location for `tables`, which must be read directly from files.

    Raises `OutputError` if the folder is registered to different input files, or is non-empty and
    unregistered. Only file metadata is read, not data columns.
    """
    marker_path = f"{folder}/_inputs.json"
    fingerprints = {name: _fingerprint_input_files(df) for name, df in tables.items()}
    stored_fingerprints = files.read_marker(spark, marker_path)
    if stored_fingerprints is None and not files.list_names(spark, folder):
        files.write_marker(spark, marker_path, fingerprints)
    elif stored_fingerprints != fingerprints:
        raise OutputError(
            f"{folder} was not begun with these tables; take a new folder"
        )
