"""Shared ground of the text operators: reading tables and running a function over every text.

Text functions run as Arrow UDFs: Spark cuts batches by rows and bytes
(``spark.sql.execution.arrow.maxBytesPerBatch``), so memory stays bounded when
texts are long, and the other columns of a row never leave the JVM.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.workspace import shared_base

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
}

#: Rows of a batch whose texts are Python strings at the same time.
ROWS_AT_ONCE = 200

#: White space of the word rules: a blank and the control characters 9 to 13.
BLANKS = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def measured(measure: Callable[[str], tuple], fields: dict[str, str], *columns: str | Column) -> Column:
    """A struct column of what ``measure`` returns for each row's texts; a null text reads as empty.

    ``fields`` names the returned values and their types (keys of ARROW_TYPES).
    """

    def over_batch(*batch: pa.Array) -> pa.Array:
        values = [
            measure(*(text or "" for text in row))
            for start in range(0, len(batch[0]), ROWS_AT_ONCE)
            for row in zip(*(column.slice(start, ROWS_AT_ONCE).to_pylist() for column in batch), strict=True)
        ]
        by_field = zip(*values, strict=True) if values else [[] for _ in fields]
        arrays = [pa.array(column, ARROW_TYPES[kind]) for column, kind in zip(by_field, fields.values(), strict=True)]
        return pa.StructArray.from_arrays(arrays, list(fields))

    # The number of columns must be visible in the signature: Spark reads the Arrow type hints.
    if len(columns) == 1:

        def run(a: pa.Array) -> pa.Array:
            return over_batch(a)

    else:

        def run(a: pa.Array, b: pa.Array) -> pa.Array:
            return over_batch(a, b)

    ddl = ", ".join(f"`{name}` {kind}" for name, kind in fields.items())
    return F.arrow_udf(run, ddl)(*columns)


def measured_rows(
    documents: DataFrame, id_column: str, text_column: str, measure: Callable[[str], tuple], fields: dict[str, str]
) -> DataFrame:
    """As ``measured``, for results as long as the texts: rows of the id and the values, sent back in small batches."""
    names = [id_column, *fields]

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                values = zip(*(measure(text or "") for text in part.column(1).to_pylist()), strict=True)
                arrays = [pa.array(column, ARROW_TYPES[kind]) for column, kind in zip(values, fields.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names)

    kind = documents.schema[id_column].dataType.simpleString()
    schema = ", ".join(f"`{name}` {type_}" for name, type_ in {id_column: kind, **fields}.items())
    return documents.select(id_column, text_column).mapInArrow(stream, schema)


def stored(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder under the shared checkpoint directory and read it back.

    What follows starts from files that every executor sees, so a lost
    executor costs no more than its own tasks.
    """
    folder = os.path.join(shared_base(spark), "gapwatch", name, uuid.uuid4().hex)
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)
