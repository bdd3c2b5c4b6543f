"""Helpers for applying vectorised functions to a DataFrame in size-bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from realyield.llm.arrays import chunk_slices
from realyield.session import configured, add_library_to_worker_path

BLOCK_BYTES = 4 << 20
_SMALL_BATCH_BYTES = 1 << 20
Columns = Mapping[str, Any]


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batches sent to Python workers to about 1 MB for actions run inside a ``with`` block.

    By default a batch can be up to 64 MB, and both the worker and the JVM hold several off-heap buffers of
    that size.
    """
    return configured(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_SMALL_BATCH_BYTES)}
    )


def block_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of `texts` of at most `block_bytes` each. An oversized text gets its own slice."""
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), block_bytes)


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into blocks with at most `block_bytes` of ``text``. An oversized row gets its own block."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in block_slices(batch["text"], block_bytes)
    )


def by_name(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.column_names, batch.columns))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a `func` that yields mappings of column name to NumPy array, Arrow array or list."""
    add_library_to_worker_path(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_arrow(values: Any, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            if result := pa.record_batch(
                [to_arrow(columns[field.name], field.type) for field in arrow_schema],
                arrow_schema,
            ):
                yield result

    return df.mapInArrow(apply, schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each size-bounded block of `df`; see `blocks`."""
    return map_batches(
        df, lambda batches: map(func, blocks(batches, block_bytes)), schema
    )


def map_text_column(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to blocks of the `text` column as an Arrow UDF. All other columns stay in the JVM."""
    add_library_to_worker_path(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[block]) for block in block_slices(texts, block_bytes)]
        )

    return F.arrow_udf(apply, result_type)(text)
