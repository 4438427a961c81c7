"""Apply NumPy kernels to the text column of a DataFrame in size-bounded batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starweave.llm.frames import row_key, temp_column_name, sanitized_text
from starweave.llm.ragged import slice_by_size

# Text per kernel call, sized so that its arrays fit in the CPU cache. Longer texts are not split.
KERNEL_BATCH_BYTES = 2**18
# Spark's default limit for Arrow batches sent to Python is too large for small executors.
ARROW_BATCH_BYTES = 2**22

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], Sequence[Any]]
"""A function that maps a batch of values to one array per output column."""


def add_kernel_columns(
    docs: DataFrame,
    kernel: Kernel,
    schema_ddl: str,
    source: Column | None = None,
    batch_size: int = KERNEL_BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl``, computed by ``kernel`` from ``source`` or the text."""
    limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute(values: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(kernel(values[batch_slice]), arrow_schema)
            for batch_slice in iter_batch_slices(values, batch_size)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for a filter on it.
    kernel_udf = F.arrow_udf(compute, schema).asNondeterministic()
    temp_column = temp_column_name(docs)
    result = docs.withColumn(
        temp_column, kernel_udf(sanitized_text() if source is None else source)
    )
    return result.withColumns(
        {field: F.col(temp_column)[field] for field in schema.names}
    ).drop(temp_column)


def map_texts(
    docs: DataFrame,
    kernel: Callable[[pa.Array, pa.Array], Sequence[Any]],
    schema_ddl: str,
    batch_size: int = KERNEL_BATCH_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to batches of row keys and texts, returning rows with ``schema_ddl``."""
    limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in (batch.columns for batch in batches):
            for batch_slice in iter_batch_slices(texts, batch_size):
                yield _to_record_batch(
                    kernel(keys[batch_slice], texts[batch_slice]), arrow_schema
                )

    return docs.select(row_key(), sanitized_text()).mapInArrow(compute, schema)


def broadcast_with_classes(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value with its class definitions. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))


class _PickleByValueWrapper:
    """Unpickles as the wrapped value, even where the value's module cannot be imported."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def iter_batch_slices(
    values: pa.Array, batch_size: int = KERNEL_BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``batch_size`` bytes of text, or elements for lists."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slice_by_size(length_fn(values).to_numpy(), batch_size)


def _to_record_batch(arrays: Sequence[Any], arrow_schema: pa.Schema) -> pa.RecordBatch:
    typed_arrays = [
        array.cast(dtype) if isinstance(array, pa.Array) else pa.array(array, dtype)
        for array, dtype in zip(arrays, arrow_schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(typed_arrays, schema=arrow_schema)
