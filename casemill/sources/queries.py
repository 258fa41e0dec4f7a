"""Initial data profiling for a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from casemill.schemas import OMOP_TABLES, SOURCE_TABLES
from casemill.sources.omop import Source, conform_to_schema
from casemill.sources.profile import profile_columns


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the six source tables, in any supported format, and profile their columns.

    This validates a data delivery, so all declared columns except timestamps are required, even
    those that are normally optional.
    """
    source = Source.from_folder(spark, data_dir).open(*OMOP_TABLES)

    def validate_table(table: str) -> DataFrame:
        schema = {
            c: dtype
            for c, dtype in SOURCE_TABLES[table].items()
            if dtype != "timestamp_ntz"
        }
        return conform_to_schema(source[table], table, schema)

    return profile_columns({table: validate_table(table) for table in OMOP_TABLES})
