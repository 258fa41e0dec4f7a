"""Reader for the genetic ancestry predictions file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.text import missing_to_null
from casemill.sources.omop import conform_to_schema, read_file


def ancestry_labels(df: DataFrame) -> DataFrame:
    """Select `person_id` and `ancestry_pred`, converting missing-value tokens to null.

    The id column may be called `research_id` or `person_id`. Other columns are ignored.
    """
    if "research_id" in df.columns:
        df = df.drop("person_id").withColumnRenamed("research_id", "person_id")
    schema = {"person_id": "bigint", "ancestry_pred": "string"}
    string_cols = [
        name for name, dtype in df.dtypes if name in schema and dtype == "string"
    ]
    cleaned = df.withColumns(
        {name: missing_to_null(F.col(name)) for name in string_cols}
    )
    return conform_to_schema(cleaned, "the ancestry file", schema)


def read_ancestry(spark: SparkSession, path: str) -> DataFrame:
    """Read an ancestry file (usually TSV), resolving columns by header name."""
    return ancestry_labels(read_file(spark, path))
