"""Shared helpers for corpus operators: preserving input columns and applying Python UDFs to text."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rxassay.functions.sql import with_columns, evaluate_once, project


def pack_columns(frame: DataFrame, /, **temp_columns: str) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return project(frame, row="struct(*)", **temp_columns)


def unpacked(frame: DataFrame, /, **result_columns: str) -> DataFrame:
    """Unpack the ``row`` struct and add the result columns, replacing any input columns with the same name."""
    row = col("row")
    for name, sql in result_columns.items():
        row = row.withField(name, expr(sql))
    return frame.select(row.alias("row")).select("row.*")


def content_hash(text: str) -> str:
    """Build SQL for the SHA-256 hash of a text, as 32 bytes."""
    return f"unhex(sha2({text}, 256))"


def apply_text_udf(
    frame: DataFrame, text: str, func: Callable[[str], object], result_ddl: str
) -> DataFrame:
    """Apply ``func`` to each full text, adding the column defined by ``result_ddl``. Nulls are passed as ``""``."""
    (field,) = StructType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(field.dataType)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py() or "") for value in texts], arrow_type)

    # Spark 4.1 fails on a Python UDF whose argument contains a lambda, so evaluate the text in a separate step.
    input_df = with_columns(frame, argument=evaluate_once(f"make_valid_utf8({text})"))
    return input_df.withColumn(
        field.name, arrow_udf(process_batch, field.dataType)("argument")
    ).drop("argument")
