"""Run vectorised code on size-bounded slices of text, so worker memory does not scale with Spark's batch size."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wristwise.llm.documents import TEXT

SLICE_BYTES = 2**20
BATCH_BYTES = 2**23
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = dict[str, object]


def slice_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of consecutive rows whose sizes total roughly ``limit``. An oversized row ends its slice."""
    row_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = [
        *np.flatnonzero(np.diff(row_offsets // limit, prepend=-1)),
        len(batch),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def text_slices(
    batch: pa.RecordBatch, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    return slice_batch(batch, pc.binary_length(batch[TEXT]).to_numpy(), limit)


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: object, dtype: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. Text batches are large and have several off-heap copies."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    slicer: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]] = text_slices,
) -> DataFrame:
    """Apply ``func`` to each slice. It may return any number of rows."""
    return map_partition_batches(
        df,
        lambda batches: (func(chunk) for batch in batches for chunk in slicer(batch)),
        schema_ddl,
    )


def map_partition_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to an ordered iterator over each partition's batches and return the rows it yields."""
    _set_default_arrow_batch_size(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return df.mapInArrow(
        lambda batches: (to_record_batch(columns, schema) for columns in func(batches)),
        schema_ddl,
    )


def apply_arrow_udf(
    func: Callable[[pa.RecordBatch], Columns], schema_ddl: str, *inputs: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF returning one struct per row. Columns other than ``inputs`` stay in the JVM."""
    _set_default_arrow_batch_size(SparkSession.active())
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_batch(rows):
        results = [
            to_record_batch(func(chunk), schema)
            for chunk in text_slices(pa.RecordBatch.from_struct_array(rows))
        ]
        return pa.chunked_array(
            [result.to_struct_array() for result in results], pa.struct(schema)
        ).combine_chunks()

    return arrow_udf(process_batch, StructType.fromDDL(schema_ddl))(struct(*inputs))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts as a flat array, along with the offsets that delimit each text."""
    utf32_bytes = str(unpack_binary_segments(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def pack_binary_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the raw bytes of the values between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary_segments(
    segments: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat values and offsets, inverting ``pack_binary_segments``. String arrays yield their UTF-8 bytes."""
    segments = segments.cast(pa.large_binary())
    if not len(segments):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = segments.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        segments.offset : segments.offset + len(segments) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def split_at_char_offsets(texts: pa.Array, char_offsets: np.ndarray) -> pa.Array:
    """Split the concatenated texts into UTF-8 byte segments at the given character offsets."""
    data = unpack_binary_segments(texts)[0]
    char_to_byte_offset = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return pack_binary_segments(data, char_to_byte_offset[char_offsets])


def without_ranges(text: AnyStr, ranges: Sequence[Sequence[int]]) -> AnyStr:
    """Remove ``ranges`` from ``text``. The ranges must be sorted and non-overlapping."""
    boundaries = [0, *chain(*ranges), len(text)]
    return text[:0].join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def all_unicode_characters() -> str:
    return (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, with one code per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
