"""Runs a function over batches of texts in Arrow, many tasks in parallel."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, _parse_datatype_string


def map_texts(
    docs: DataFrame,
    each: Callable[[list, list], dict],
    columns: str,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``each(keys, texts)`` gives the ``columns`` (a schema string) of a batch as lists or arrays.

    Only the key and the text are read, so other columns may have any name. The key's type is kept.
    """
    added = _parse_datatype_string(columns)
    schema = StructType([StructField(key, docs.schema[key].dataType), *added.fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = each(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            got.setdefault(key, batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [
                    a if isinstance(a := got[f.name], pa.Array) else pa.array(a, f.type)
                    for f in arrow
                ],
                schema=arrow,
            )

    return docs.select(key, text).mapInArrow(run, schema)


def keep_texts(docs: DataFrame, decide: Callable[[list], list], text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, for whose texts ``decide`` gives true."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(decide(batch.column(place).to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
