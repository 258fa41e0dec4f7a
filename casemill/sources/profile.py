"""Profile the source data so it can be reconciled with the data provider's reported figures."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.reshaping import stack
from casemill.sources.files import text_table


def _values(table: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell. Integers and dates go in `number` to keep their sort order."""
    cells = []
    for name, dtype in df.dtypes:
        number_expr = {"string": "NULL", "date": f"unix_date({name})"}.get(dtype, name)
        text_expr = name if dtype == "string" else "NULL"
        cells.append(
            (
                f"xxhash64('{table}', '{name}')",
                f"bigint({number_expr})",
                f"string({text_expr})",
            )
        )
    return df.selectExpr(stack(cells, "source", "number", "text"))


def _pack_distinct_values(values: DataFrame) -> DataFrame:
    """Aggregate to one row per distinct string, and one `present` bitmap per range of 64 numbers.

    IDs and dates are densely clustered, so this yields far fewer rows than distinct values.
    """
    return values.groupBy(
        "source", F.shiftright("number", 6).alias("word"), "text"
    ).agg(
        F.count("*").alias("count"),
        F.expr("bit_or(shiftleft(1L, int(number & 63))) AS present"),
    )


def _format_value(number_col: str, text_col: str) -> Column:
    as_date = F.date_from_unix_date(F.col(number_col).cast("int")).cast("string")
    as_string = F.coalesce(F.col(number_col).cast("string"), text_col)
    return F.when(F.col("kind") == "date", as_date).otherwise(as_string)


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts and min/max per integer, date and string column."""
    spark = next(iter(tables.values())).sparkSession
    column_specs = [
        (table, *column) for table, df in tables.items() for column in df.dtypes
    ]
    table_names, column_names, dtypes = map(list, zip(*column_specs, strict=True))
    columns_df = text_table(
        spark, table_name=table_names, column_name=column_names, kind=dtypes
    )

    values = reduce(
        DataFrame.unionByName, (_values(*entry) for entry in tables.items())
    )
    is_null = F.isnull("word") & F.isnull("text")
    stats_df = (
        _pack_distinct_values(values)
        .groupBy("source")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(is_null, F.col("count"))).alias("n_null"),
            F.expr("coalesce(sum(bit_count(present)), count(text)) AS n_distinct"),
            F.expr(
                "min(word * 64 + (instr(reverse(bin(present)), '1') - 1)) AS min_number"
            ),
            F.expr("max(word * 64 + (length(bin(present)) - 1)) AS max_number"),
            F.min("text").alias("min_text"),
            F.max("text").alias("max_text"),
        )
    )
    return (
        columns_df.withColumn("source", F.xxhash64("table_name", "column_name"))
        .join(stats_df, "source", "left")
        .fillna(0, ["n_rows", "n_null", "n_distinct"])
        .select(
            "table_name",
            "column_name",
            "n_rows",
            "n_null",
            "n_distinct",
            _format_value("min_number", "min_text").alias("min_value"),
            _format_value("max_number", "max_text").alias("max_value"),
        )
    )
