"""Landed lines of plain comma-separated text that may be broken.

A CSV reader guesses at a line that does not fit: it shifts values, drops quotes or spaces, or
fills up with NULL. Here a line either fits the table's columns as a whole or is kept as it is.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from encore.sources.files import RESCUE, load_new_files, load_schema, text_schema


def saved_schema(spark: SparkSession, path: str, first: StructType) -> StructType:
    """The column types saved at ``path``; at the first load, ``first`` is saved there.

    Later loads thus fill the table with the types it began with.
    """
    try:
        return load_schema(spark, path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    spark.createDataFrame([(json.dumps(first.jsonValue()),)], "schema STRING").coalesce(1).write.text(path)
    return first


def _value(text: Column, kind: object) -> tuple[Column, Column]:
    """Whether a field's text fits a type, and its value; an empty field is NULL."""
    filled = F.when(text != "", text)
    if isinstance(kind, StringType):
        return F.lit(True), filled
    if not isinstance(kind, (IntegerType, LongType)):
        raise ValueError(f"lines hold text and whole numbers, not {kind}")
    number = F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast(kind))
    return filled.isNull() | number.isNotNull(), number


def fit_line(line: Column, schema: StructType) -> list[Column]:
    """The columns of ``schema`` read from a line, and the rescue column.

    A line fits if it has one field for each column and every number is an optional sign and
    digits within its type's range. It gives its values, text with quotes and outer spaces
    included. Any other line gives NULLs, and the whole line in the rescue column.
    """
    fields = F.split(line, ",", -1)
    values = [_value(F.get(fields, i), field.dataType) for i, field in enumerate(schema.fields)]
    fits = reduce(Column.__and__, [F.coalesce(ok, F.lit(False)) for ok, _ in values], F.size(fields) == len(values))
    return [F.when(fits, value).alias(field.name) for (_, value), field in zip(values, schema.fields, strict=True)] + [
        F.when(~fits, line).alias(RESCUE)]


def load_lines(spark: SparkSession, landing: str, table: str, state: str, schema: StructType) -> DataFrame:
    """Append the files under ``landing`` that were not loaded before, and return the table.

    Each file begins with a header line. ``state`` is the folder for the saved column types and
    the record of loaded files; ``schema`` counts for the first load only.
    """
    schema = saved_schema(spark, f"{state}/schema", schema)
    load_new_files(spark, landing, table, f"{state}/files", text_schema(["value"]), fmt="text",
                   where=F.col("value") != ",".join(schema.names), select=fit_line(F.col("value"), schema))
    return spark.read.parquet(table)
