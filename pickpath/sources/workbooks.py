"""Reading a directory of spreadsheet workbooks as one typed table.

Every workbook is one row of Spark's binary file source, so the files
spread over the executors; each task decodes its files with the streaming
reader of ``pickpath.functions.workbook_format`` and hands rows back in Arrow
batches.  Only the chosen sheet and the chosen columns leave the task, all
as text; the typing then happens in Spark expressions, where a column
declared as a string is kept exactly as written (leading zeros and all).
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickpath.functions.workbook_format import read_sheet

# Rows per Arrow batch handed back from a task.
BATCH_ROWS = 8192


def _cells_schema(columns: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("row_no", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in columns])


def _decoder(columns: list[str], sheet: str | int, header_row: int):
    import pyarrow as pa

    schema = pa.schema([("source_file", pa.string()), ("row_no", pa.int64())]
                       + [(c, pa.string()) for c in columns])

    def flush(buffer):
        return pa.RecordBatch.from_arrays(
            [pa.array(col, type=f.type) for col, f in zip(zip(*buffer), schema)], schema=schema)

    def decode(batches: Iterator) -> Iterator:
        buffer = []
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(),
                                     batch.column("content").to_pylist()):
                name = path.rsplit("/", 1)[-1]
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    positions = None
                    for row_no, cells in read_sheet(zf, sheet):
                        if row_no < header_row:
                            continue
                        if positions is None:
                            captions = {v.strip(): k for k, v in cells.items()}
                            positions = [captions.get(c) for c in columns]
                            if row_no == header_row:
                                continue
                        values = [cells.get(p) if p is not None else None for p in positions]
                        if all(v is None for v in values):
                            continue
                        buffer.append((name, row_no, *values))
                        if len(buffer) >= BATCH_ROWS:
                            yield flush(buffer)
                            buffer = []
        if buffer:
            yield flush(buffer)

    return decode


def read_workbook_cells(spark: SparkSession, path: str, columns: list[str], sheet: str | int = 0,
                        glob: str = "*.xlsx", header_row: int = 1) -> DataFrame:
    """The chosen columns of one sheet of every workbook under ``path``, all as text.

    Columns are found by their caption in ``header_row``; a caption a file
    lacks gives nulls.  Rows whose chosen cells are all empty are skipped.
    The result has ``source_file`` and ``row_no`` (the sheet row) first.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInArrow(_decoder(list(columns), sheet, header_row), _cells_schema(list(columns)))


def _typed(name: str, kind: T.DataType):
    text = F.col(name)
    if isinstance(kind, T.StringType):
        return text.alias(name)
    if isinstance(kind, T.DateType):
        return F.to_date(F.try_to_timestamp(text)).alias(name)
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.try_to_timestamp(text).cast(kind).alias(name)
    if isinstance(kind, T.BooleanType):
        return (F.lower(text) == "true").alias(name)
    return text.try_cast(kind).alias(name)


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType, sheet: str | int = 0,
                   glob: str = "*.xlsx", header_row: int = 1) -> DataFrame:
    """Read the columns named in ``schema`` from one sheet of every workbook under ``path``.

    ``schema`` is both the column choice and the forced types: string
    columns keep the cell text as written, the others are converted with
    ``try_cast`` (a cell that does not convert is null).  The result has
    ``source_file`` and ``row_no`` first, then the schema's columns.
    """
    names = [f.name for f in schema.fields]
    cells = read_workbook_cells(spark, path, names, sheet, glob, header_row)
    return cells.select("source_file", "row_no", *[_typed(f.name, f.dataType) for f in schema.fields])


__all__ = ["read_workbook_cells", "read_workbooks"]
