"""Assign each definition in a run a slot: its position in the phenotype bitsets."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.functions.bitsets import BLOCK_SIZE
from casemill.plans.numbering import dense_ids
from casemill.schemas import LIST_FIELDS


class Panel:
    """Phenotype `definitions`, each assigned a `slot` from 0 to `size - 1` in arbitrary order.

    Definitions stored by an earlier panel keep their slots.
    """

    def __init__(self, definitions: DataFrame):
        self._sized = dense_ids(definitions, "slot", left_out=LIST_FIELDS)
        self.definitions = self._sized.rows.withColumn("slot", F.expr("int(slot)"))
        self.size = self._sized.n_rows
        # Use at least one block so that every person gets a row even with no definitions.
        self.n_blocks = max(1, math.ceil(self.size / BLOCK_SIZE))

    def per_block(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per `block`."""
        return df.selectExpr("*", f"explode(sequence(0, {self.n_blocks - 1})) AS block")

    def names(self, *fields: str) -> DataFrame:
        """Return `slot`, `phenotype_id` and any extra scalar `fields` as a small lookup table."""
        return self._sized.narrowed("int(slot) AS slot", "phenotype_id", *fields)

    def named(self, df: DataFrame, *fields: str) -> DataFrame:
        """Replace `slot` with `phenotype_id` and any extra `fields` as the leading columns."""
        return self.names(*fields).join(df, "slot").drop("slot")

    def completed(self, df: DataFrame, **dimensions: list[str]) -> DataFrame:
        """Like `named`, but add a row of nulls for each phenotype missing from `df`.

        `dimensions` maps extra columns to the values for which every phenotype must have a row.
        """
        expected_keys = self.definitions.select("slot", "phenotype_id")
        for column, values in dimensions.items():
            expected_keys = expected_keys.withColumn(column, F.explode(F.lit(values)))
        joined = expected_keys.join(df, ["slot", *dimensions], "left")
        return joined.selectExpr("phenotype_id", "* EXCEPT (slot, phenotype_id)")
