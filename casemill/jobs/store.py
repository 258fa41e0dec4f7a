"""Build the analysis store from raw tables."""

import logging
from contextlib import nullcontext
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casemill.errors import IncompleteStoreError
from casemill.operators.people import ancestry_conflicts
from casemill.operators.store import STORE_KEYS, SourceStore, Store
from casemill.plans.checkpoints import computed_once
from casemill.plans.parallel import map_concurrently, run_concurrently
from casemill.schemas import DOMAINS, OMOP_TABLES
from casemill.sources import delimited, files
from casemill.sources.ancestry import read_ancestry
from casemill.sources.omop import open_source, qualified_dataset
from casemill.sources.tables import Filter, Table

log = logging.getLogger(__name__)

# Metadata key that is present while a release merge is in progress.
UNFINISHED_RELEASE = "unfinished_release"

# A sort scans its input twice, first to sample range boundaries. These extracts may have no
# shuffle output to reuse, so without caching each scan would read and filter the raw table.
_TABLES_CACHED_FOR_SORT = {
    name for domain in DOMAINS for name in (domain.events, domain.descendants)
}

# ID of the partition that wrote a row, parsed from its file name (`part-<number>-...`).
_PART_NUMBER_SQL = (
    "int(substring_index(substring_index(_metadata.file_name, '-', 2), '-', -1))"
)


class StoreFolder:
    """A persisted store: one folder per table, TSV copies under `tsv`, and a `metadata` table.

    The metadata is cleared before a build and written afterwards to mark the store as complete.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.metadata = self.table("metadata")

    def table(self, name: str) -> Table:
        """Return the stored table with the given name."""
        return Table(self.spark, f"{self.path}/{name}")

    def tsv_path(self, name: str) -> str:
        """Return the folder path of a table's TSV copy."""
        return f"{self.path}/tsv/{name}"

    def has_tsv(self, name: str) -> bool:
        """Return whether a TSV copy of the table exists, even if partially written."""
        return files.exists(self.spark, self.tsv_path(name))

    def provenance(self) -> dict[str, str]:
        """Return the build time and sources, or an empty dict if the last build did not finish."""
        return self.metadata.note()

    def versions(self) -> dict[str, int | None]:
        """Return each analysis table's version, which increases on every build, merge and purge."""
        return {name: self.table(name).version() for name in STORE_KEYS}

    def open(self) -> Store:
        """Open the store. Raises `IncompleteStoreError` if a build or refresh is incomplete."""
        provenance = self.provenance()
        if not provenance or UNFINISHED_RELEASE in provenance:
            raise IncompleteStoreError(
                f"The store at {self.path} is missing or incomplete"
            )
        return Store(lambda name: self.table(name).read())

    def write(self, name: str, rows: DataFrame, tsv: bool = False, **note) -> None:
        """Overwrite a table, sorting by its key to enable data skipping for key filters.

        A TSV copy is written if `tsv` is set. An existing copy is always refreshed to stay in sync.
        """
        if sort_keys := STORE_KEYS.get(name):
            # Use the input partition ID as the last range key to spread skewed keys across tasks.
            salted_df = rows.withColumn("origin", F.spark_partition_id())
            rows = salted_df.repartitionByRange(*sort_keys, "origin").drop("origin")
            rows = rows.sortWithinPartitions(*sort_keys)
        self.table(name).replace(rows, **note)
        if tsv or self.has_tsv(name):
            self.export_tsv(name)

    def retain(self, name: str, row_filter: Filter) -> None:
        """Rewrite a table and its TSV copy with `row_filter` applied, and drop previous versions.

        Rows keep their existing partition, which avoids a scan to sample new range boundaries.
        A single-file table has no ranges to preserve, so it is repartitioned for parallelism.
        """
        table = self.table(name)
        sort_keys = STORE_KEYS.get(name)
        part_files = files.list_names(self.spark, table.folder())
        if sort_keys and len(part_files) > 1:
            n_partitions = 1 + max(
                int(file_name.split("-")[1]) for file_name in part_files
            )
            df = row_filter(table.read().withColumn("part", F.expr(_PART_NUMBER_SQL)))
            df = (
                df.repartitionById(n_partitions, "part")
                .drop("part")
                .sortWithinPartitions(*sort_keys)
            )
            table.replace(df, **table.note())
            if self.has_tsv(name):
                self.export_tsv(name)
        else:
            self.write(name, row_filter(table.read()), **table.note())
        table.forget_previous()

    def export_tsv(self, name: str) -> None:
        """Overwrite a table's TSV copy with its current rows."""
        delimited.write_tsv(self.table(name).read(), self.tsv_path(name))

    def record_provenance(self, provenance: dict[str, str]) -> None:
        """Overwrite the metadata table with `provenance` as key/value rows."""
        metadata_df = files.text_table(
            self.spark, key=list(provenance), value=list(provenance.values())
        )
        self.metadata.replace(metadata_df.coalesce(1), **provenance)


def report_ancestry_conflicts(ancestry: DataFrame, table: Table) -> None:
    """Write people with more than one ancestry label to `table`. Only their count is logged."""
    observation = Observation()
    table.replace(
        ancestry_conflicts(ancestry).observe(
            observation, F.count("*").alias("n_people")
        )
    )
    if n_people := observation.get["n_people"]:
        log.warning(
            "%d people have conflicting ancestry labels, see %s", n_people, table.path
        )


def build_store(
    spark: SparkSession,
    catalog: str,
    dataset: str,
    ancestry_path: str,
    output: str,
    tsv: bool = True,
    created_at: datetime | None = None,
) -> StoreFolder:
    """Extract the six analysis tables from `dataset` and write them to `output`.

    `dataset` is either a namespace (qualified with `catalog` if it has no dot) or the path to a
    folder of tables. A missing table, file or column fails before anything is written. Rebuilding
    over an existing or partially written store produces the same tables as a fresh build.
    """
    source, ancestry = run_concurrently(
        spark,
        lambda: open_source(spark, catalog, dataset).open(*OMOP_TABLES),
        lambda: read_ancestry(spark, ancestry_path),
    )
    source_store = SourceStore(source, ancestry)
    tables = {name: source_store[name] for name in STORE_KEYS}

    store = StoreFolder(spark, output)

    def write_table(name: str) -> None:
        cache_context = (
            computed_once if name in _TABLES_CACHED_FOR_SORT else nullcontext
        )
        with cache_context(tables[name]) as df:
            store.write(name, df, tsv)

    if store.provenance():
        store.record_provenance({})
    run_concurrently(
        spark,
        lambda: map_concurrently(spark, write_table, tables),
        lambda: report_ancestry_conflicts(ancestry, store.table("ancestry_conflicts")),
    )
    store.record_provenance(
        {
            "created_at_utc": (created_at or datetime.now(UTC))
            .astimezone(UTC)
            .isoformat(),
            "source_catalog": catalog,
            "source_dataset": qualified_dataset(catalog, dataset),
            "ancestry_source": ancestry_path,
        }
    )
    return store


def _has_string_columns(rows: DataFrame) -> bool:
    return "string" in dict(rows.dtypes).values()


def _read_tsv_copy(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    if _has_string_columns(rows):
        return delimited.read_delimited(spark, path, delimited.TAB, rows.schema)
    return spark.read.csv(path, rows.schema, sep=delimited.TAB, header=True)


def _build_table_metrics(store: StoreFolder, name: str) -> DataFrame:
    df = store.table(name).read()
    null_count_sql = " + ".join(f"int({column} IS NULL)" for column in df.columns)
    metrics_df = df.selectExpr(
        f"'{name}' AS table_name",
        f"string({STORE_KEYS[name][0]}) AS key",
        "1 AS n_rows",
        f"{null_count_sql} AS n_null_cells",
        "0 AS n_tsv_rows",
    )
    if not store.has_tsv(name):
        return metrics_df
    tsv_df = _read_tsv_copy(store.spark, store.tsv_path(name), df)
    return metrics_df.union(tsv_df.selectExpr(f"'{name}'", "NULL", "0", "0", "1"))


def compute_store_stats(store: StoreFolder) -> DataFrame:
    """Count the rows, distinct keys, null cells and TSV copy rows of each stored table."""
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_rows", "n_null_cells", "n_tsv_rows")
    ]
    table_names_df = files.text_table(store.spark, table_name=list(STORE_KEYS))
    metrics_dfs = map_concurrently(
        store.spark, lambda name: _build_table_metrics(store, name), STORE_KEYS
    )
    return (
        reduce(
            DataFrame.union,
            [
                *metrics_dfs,
                table_names_df.selectExpr("table_name", "NULL", "0", "0", "0"),
            ],
        )
        .groupBy("table_name", "key")
        .agg(*sum_exprs)
        .groupBy("table_name")
        .agg(F.count("key").alias("n_keys"), *sum_exprs)
        .select("table_name", "n_rows", "n_keys", "n_null_cells", "n_tsv_rows")
    )


def read_tsv_records(
    spark: SparkSession, folder: str, tables: dict[str, DataFrame]
) -> DataFrame:
    """Read raw records from the TSV copies of `tables` in `folder`, deduplicating the headers."""

    def get_paths(has_strings: bool) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in tables
            if _has_string_columns(tables[name]) == has_strings
        ]

    # Without string columns, every line is a record and only the header starts with a letter.
    unquoted_df = spark.read.text(get_paths(has_strings=False)).selectExpr(
        "_metadata.file_path AS file",
        "value RLIKE '^[a-z]' AS is_header",
        "value AS record_text",
    )
    quoted_df = delimited.read_records(spark, get_paths(has_strings=True)).selectExpr(
        "file", "record_no = 1 AS is_header", "text AS record_text"
    )
    records = unquoted_df.union(quoted_df).selectExpr(
        "substring_index(substring_index(file, '/', -2), '/', 1) AS table_name",
        "is_header",
        "record_text",
    )
    return records.where("NOT is_header").union(records.where("is_header").distinct())
