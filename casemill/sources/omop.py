"""Load the raw source tables and cast their columns, by name, to the declared types."""

from collections.abc import Callable, Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.errors import SourceError
from casemill.functions.dates import parse_date, to_utc_timestamp_ntz
from casemill.plans.parallel import map_concurrently
from casemill.schemas import OPTIONAL_COLUMNS, SOURCE_TABLES, ddl
from casemill.sources import files
from casemill.sources.delimited import TAB, read_delimited

_SEPARATORS = {"parquet": None, "orc": None, "csv": ",", "tsv": TAB}
FILE_FORMATS = tuple(_SEPARATORS)


class Source:
    """Raw tables keyed by name. Each is loaded and validated once, on first access."""

    def __init__(self, spark: SparkSession, load: Callable[[str], DataFrame]):
        self.spark = spark
        self._load = load
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Source":
        """Create a source from a folder of `<table>.parquet`, `.orc`, `.csv` or `.tsv` tables.

        Each table may be a single file or a folder of part files.
        """
        return cls(
            spark, lambda table: read_file(spark, find_table(spark, folder, table))
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> "Source":
        """Create a source from the tables in a catalog namespace."""

        def load(table: str) -> DataFrame:
            qualified_name = ".".join(
                f"`{part}`" for part in [*namespace.split("."), table]
            )
            try:
                return spark.table(qualified_name)
            except AnalysisException as error:
                raise SourceError(f"Table {table} not found in {namespace}") from error

        return cls(spark, load)

    def with_streams(self, folder: str, *tables: str, **options) -> "Source":
        """Return a copy that reads `tables` as Parquet file streams with their declared schemas.

        Each table is read from the file or folder `<folder>/<table>.parquet`. `options` are passed
        to Spark's file source, for example `maxBytesPerTrigger`.
        """

        def load(table: str) -> DataFrame:
            if table not in tables:
                return self[table]
            reader = self.spark.readStream.schema(ddl(SOURCE_TABLES[table])).options(
                **options
            )
            # The file source accepts a single file only as a glob, hence the braces.
            return reader.parquet(f"{folder}/{{{table}.parquet}}")

        return Source(self.spark, load)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            raw_df = self._load(table)
            self._tables[table] = conform_to_schema(
                raw_df, table, SOURCE_TABLES[table], OPTIONAL_COLUMNS
            )
        return self._tables[table]

    def open(self, *tables: str) -> "Source":
        """Load `tables` concurrently up front, so that a job fails fast if one is missing."""
        map_concurrently(self.spark, self.__getitem__, tables)
        return self


def qualified_dataset(catalog: str, dataset: str) -> str:
    """Prefix an unqualified dataset name with the catalog. Paths are returned unchanged."""
    return dataset if "." in dataset or "/" in dataset else f"{catalog}.{dataset}"


def open_source(spark: SparkSession, catalog: str, dataset: str) -> Source:
    """Open `dataset` as a folder if it contains a slash, otherwise as a catalog namespace."""
    if "/" in dataset:
        return Source.from_folder(spark, dataset)
    return Source.from_catalog(spark, qualified_dataset(catalog, dataset))


def find_table(spark: SparkSession, folder: str, table: str) -> str:
    """Return the path of a table in `folder`, trying each of the `FILE_FORMATS` in order."""
    for extension in FILE_FORMATS:
        if files.exists(spark, path := f"{folder}/{table}.{extension}"):
            return path
    raise SourceError(f"Table {table} not found in {folder}")


def _get_extension(path: str) -> str:
    return path.rstrip("/").removesuffix(".gz").rpartition(".")[2].lower()


def infer_separator(path: str) -> str | None:
    """Infer the field separator from the extension: None for Parquet and ORC, tab if unknown."""
    return _SEPARATORS.get(_get_extension(path), TAB)


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or a folder of part files, inferring the format from the extension."""
    if not files.exists(spark, path):
        raise SourceError(f"File not found: {path}")
    if separator := infer_separator(path):
        return read_delimited(spark, path, separator)
    return spark.read.format(_get_extension(path)).load(path)


def conform_to_schema(
    df: DataFrame,
    source_name: str,
    schema: dict[str, str],
    optional_cols: Collection[str] = (),
) -> DataFrame:
    """Select the columns in `schema` by name and cast them to their declared types.

    A missing required column fails immediately; an unparseable value fails when it is evaluated.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    missing = [
        name
        for name in schema
        if name not in actual_types and name not in optional_cols
    ]
    if missing:
        raise SourceError(f"Missing columns in {source_name}: {', '.join(missing)}")
    present = [name for name in schema if name in actual_types]
    casts = {
        name: _cast_column(name, actual_types[name], schema[name], source_name)
        for name in present
        if actual_types[name] != schema[name]
    }
    selected = df.selectExpr(*present)
    return selected.withColumns(casts) if casts else selected


def _cast_column(
    name: str, actual_type: str, target_type: str, source_name: str
) -> Column:
    value = F.col(name)
    if actual_type == "timestamp":
        return to_utc_timestamp_ntz(value).cast(target_type)
    if actual_type != "string":
        return value.cast(target_type)
    parsed = parse_date(value) if target_type == "date" else value.try_cast(target_type)
    error_message = F.concat(
        F.lit(f"Unreadable {target_type} in {source_name}.{name}: "), value
    )
    return F.when(value != "", F.coalesce(parsed, F.raise_error(error_message)))
