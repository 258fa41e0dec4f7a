"""TSV outputs with one row per person, such as a matrix or the covariates."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.plans.checkpoints import checkpoint
from casemill.plans.numbering import number_across_runs
from casemill.sources import delimited, files
from casemill.sources.tables import StagedRewrite, Filter

_STARTS_WITH_ID = r"^-?[0-9]+(\t|$)"


class PersonFile:
    """A folder of TSV part files, each with a header, sorted by the first column, `person_id`.

    In a matrix, only the header can contain a quoted line break, so it is read separately and the
    rest is scanned as plain, splittable text. Set `quoted` if data fields may also contain one.
    """

    def __init__(self, spark: SparkSession, path: str, quoted: bool = False):
        self.spark = spark
        self.path = path
        self._quoted = quoted
        self._draft = StagedRewrite(spark, path)

    def header(self) -> str:
        """Return the header record."""
        return delimited.read_header(self.spark, self.path)

    def _placed_lines(self) -> DataFrame:
        """Return each person's `line` with an increasing `position` in its `file` and `split`."""
        text_df = self.spark.read.text(self.path, lineSep="\n")
        has_open_quote = F.regexp_count("value", F.lit('"')) % 2 == 1
        is_multiline = self._quoted and not text_df.where(has_open_quote).isEmpty()
        if is_multiline or re.search(
            _STARTS_WITH_ID, self.header().replace("\r", "\n"), re.M
        ):
            records = delimited.read_records(self.spark, self.path).where(
                "record_no > 1"
            )
            return records.selectExpr(
                "text AS line", "file", "0L split", "record_no AS position"
            )
        lines = delimited.with_file_position(
            text_df.where(F.col("value").rlike(_STARTS_WITH_ID))
        )
        return lines.withColumnRenamed("value", "line")

    def read(self) -> DataFrame:
        """Return each `person_id` with its full, unparsed `line`."""
        if staging_table := self._draft.unfinished():
            return staging_table.read()
        person_id = F.substring_index("line", delimited.TAB, 1).cast("bigint")
        return self._placed_lines().select(person_id.alias("person_id"), "line")

    def numbered_lines(self) -> DataFrame:
        """Return each person's `line` with a 1-based `row_no` in file order."""
        numbered = number_across_runs(
            checkpoint(self._placed_lines()), "position", ["file", "split"]
        )
        return numbered.selectExpr("position AS row_no", "line")

    def retain(self, filter_fn: Filter) -> None:
        """Keep only the people that `filter_fn` returns. Single-part output stays a single part."""
        if staging_table := self._draft.unfinished():
            layout = staging_table.note()
        else:
            part_files = files.list_names(self.spark, self.path)
            layout = {"header": self.header(), "n_parts": len(part_files)}

        def write(df: DataFrame, path: str) -> None:
            df = df.union(self.spark.sql("SELECT NULL, NULL"))
            partitioned = df.repartitionByRange(layout["n_parts"], "person_id")
            delimited.write_lines(
                partitioned.sortWithinPartitions("person_id"), layout["header"], path
            )

        self._draft.rewrite(filter_fn(self.read()), write, **layout)
