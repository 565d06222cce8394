"""On-disk format for a tokenized corpus: one stream of token ids in ``doc_id`` order, in indexed, compressed chunks.

A folder holds two tables. Parquet is used only as a container, so that Spark's own writer commits the files and a
lost executor leaves no partial file behind.

``chunks``
    One file per *shard*, a range of documents. Its token ids are split into fixed-size blocks, of which only the
    last may be shorter. Each row holds a block's ``planes`` and the ``doc_ids`` it overlaps, with their ``starts``
    in the shard and their ``lengths``. ``offset`` is the block's position in the shard.
``index``
    One metadata row per chunk: its ``file``, its ``start`` in the whole stream, its document range, its sizes and a
    digest of the ``encoding``. The index is written last, and unindexed chunks are not part of the stream.

Texts are shuffled once, into their shards. Each shard is tokenized and written within a single task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    every,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    spark_partition_id,
    when,
)

from wristwise.llm.batches import (
    Columns,
    pack_binary_segments,
    map_slices,
    map_partition_batches,
    slice_batch,
    text_slices,
)
from wristwise.llm.cached_encoder import CachedEncoder
from wristwise.llm.documents import ID, TEXT, deduplicate_by_id, valid_utf8_text
from wristwise.llm.planes import (
    BIT_PLANES,
    BYTE_PLANES,
    ID_DTYPE,
    compress_planes,
    expand_planes,
)
from wristwise.operators.joins import broadcast_if_small
from wristwise.session import materialize, partition_count
from wristwise.sources.folders import HadoopFileSystem

ENCODE_BATCH_BYTES = 2**22
DECODE_BATCH_IDS = 2**20

CHUNK_SCHEMA = (
    "offset long, n_ids int, plane_bits int, planes array<binary>, stored_bytes long, "
    "doc_ids array<long>, starts array<long>, lengths array<long>"
)
FRAGMENT_SCHEMA = "doc_id long, start long, n_tokens long, place long, ids binary"


@dataclass(frozen=True)
class ChunkLayout:
    """Storage settings: token ids per chunk, bits of each id per plane, zstandard level, and text bytes per shard."""

    chunk_ids: int = 2**18
    plane_bits: int = BYTE_PLANES
    level: int = 1
    shard_bytes: int = 2**27

    def __post_init__(self) -> None:
        if self.plane_bits not in (BIT_PLANES, BYTE_PLANES):
            raise ValueError("A plane holds one bit or one byte of each id.")
        if min(self.chunk_ids, self.shard_bytes) < 1:
            raise ValueError("Chunks and shards cannot be empty.")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    layout: ChunkLayout = ChunkLayout(),
) -> TokenFiles:
    """Tokenize each distinct document, append ``end_id``, and write to a ``folder`` with no existing token files.

    ``doc_id`` must be an integer. A null or empty text produces only the end id, and an empty table produces no
    chunks. No special tokens are added; any that appear in a text are handled as configured in the tokenizer file.
    """
    files = TokenFiles(docs.sparkSession, folder)
    _write_shards(
        _texts(docs),
        files,
        _TokenizerConfig.of(tokenizer_file, end_id),
        layout,
        mode="error",
    )
    return files


def append_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    layout: ChunkLayout = ChunkLayout(),
) -> TokenFiles:
    """Append the documents after the last stored ``doc_id`` to the stream in ``folder``, creating it if needed.

    Existing files are never modified, and a stored ``doc_id`` is skipped even if its text has changed. The call is
    therefore idempotent, including after a failure that left orphaned chunks, which are never indexed. Raises
    ``ValueError`` if a new document sorts before the last stored one, or if the tokenizer or end id differs. The
    layout may vary between calls.
    """
    spark = docs.sparkSession
    texts = _texts(docs)
    encoding = _TokenizerConfig.of(tokenizer_file, end_id)
    files = TokenFiles(spark, folder)
    first_shard = 0
    start = 0
    if HadoopFileSystem(spark, folder).glob(folder, "chunks/*.parquet"):
        (first_shard,) = (
            files.chunks().agg(coalesce(F.max("shard") + 1, lit(0))).first()
        )
    if (
        HadoopFileSystem(spark, folder).glob(folder, "index/*.parquet")
        and not files.index().isEmpty()
    ):
        start, last_id = _get_append_position(files, encoding)
        stored = files.chunks().join(
            files.index().select("shard").distinct().hint("merge"), "shard", "left_semi"
        )
        earlier_ids = texts.select(ID).where(col(ID) <= last_id)
        if late_doc := earlier_ids.join(
            stored.select(explode("doc_ids").alias(ID)).hint("merge"), ID, "left_anti"
        ).first():
            raise ValueError(
                f"Document {late_doc[ID]} is new, but the stream has reached document {last_id}."
            )
        texts = texts.where(col(ID) > last_id)
        if texts.isEmpty():
            return files
    _write_shards(texts, files, encoding, layout, "append", first_shard, start)
    return files


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a folder of token files. ``ids`` are returned as bytes, packed as little-endian uint32."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/index")

    def chunks(self, **options: bool) -> DataFrame:
        return (
            self.spark.read.schema(f"{CHUNK_SCHEMA}, shard int")
            .options(**options)
            .parquet(f"{self.folder}/chunks")
        )

    def documents(self) -> DataFrame:
        """Return each document's ``start`` in the stream, ``n_tokens`` (including the end id) and ``ids``.

        Only documents that span a chunk boundary are shuffled, to reassemble their fragments.
        """
        shards = materialize(
            self.index().groupBy("shard").agg(F.min("start").alias("shard_start"))
        )
        return _reassemble_documents(
            self.chunks().join(broadcast_if_small(shards), "shard")
        )

    def documents_between(self, first_id: int, last_id: int) -> DataFrame:
        """Return the ``documents`` rows in an inclusive ``doc_id`` range, decoding only the chunks that hold them."""
        index_rows = self.index().where(
            (col("first_doc_id") <= last_id) & (col("last_doc_id") >= first_id)
        )
        chunks = self._chunks_of(index_rows).withColumn(
            "shard_start", col("start") - col("offset")
        )
        return _reassemble_documents(chunks).where(col(ID).between(first_id, last_id))

    def between(self, start: int, end: int) -> DataFrame:
        """Return the stream range ``[start, end)`` as one row of ``start`` and ``ids`` per overlapping chunk.

        Overlapping chunks are looked up in the index, and no other chunk is decompressed.
        """
        index_rows = self.index().where(
            (col("start") < end) & (col("start") + col("n_ids") > start)
        )

        def trim_to_range(batch: pa.RecordBatch) -> Columns:
            starts = batch["start"].to_pylist()
            ids = [
                ids[max(start - offset, 0) : end - offset].tobytes()
                for offset, ids in zip(starts, _decode_chunks(batch))
            ]
            return {"start": [max(start, offset) for offset in starts], "ids": ids}

        return map_slices(
            self._chunks_of(index_rows),
            trim_to_range,
            "start long, ids binary",
            _slice_chunk_batch,
        )

    def faults(self) -> DataFrame:
        """Return the index rows of unreadable chunks, to verify the integrity of a folder after copying it.

        ``fault`` is ``missing`` if the chunk's file is absent or unreadable, and ``damaged`` if a plane fails its
        checksum. The rows identify the documents that need to be re-encoded.
        """
        schema = "shard int, offset long, is_sound boolean"
        statuses = map_slices(
            self.chunks(ignoreCorruptFiles=True),
            _verify_chunks,
            schema,
            _slice_chunk_batch,
        )
        fault = when(isnull("is_sound"), "missing").when(~col("is_sound"), "damaged")
        checked = (
            self.index()
            .join(statuses.hint("merge"), ["shard", "offset"], "left")
            .withColumn("fault", fault)
        )
        return checked.dropna(subset="fault").drop("is_sound")

    def _chunks_of(self, index_rows: DataFrame) -> DataFrame:
        """Return the chunks for a contiguous range of index rows, each with its ``start``."""
        first_shard, last_shard = index_rows.agg(F.min("shard"), F.max("shard")).first()
        locations = broadcast_if_small(index_rows.select("shard", "offset", "start"))
        return (
            self.chunks()
            .where(col("shard").between(first_shard, last_shard))
            .join(locations, ["shard", "offset"])
        )


@dataclass(frozen=True)
class _TokenizerConfig:
    """Settings that determine a text's token ids: the tokenizer's JSON ``definition`` and the end-of-document id."""

    definition: str
    end_id: int

    @classmethod
    def of(cls, tokenizer_file: str, end_id: int) -> _TokenizerConfig:
        return cls(Path(tokenizer_file).read_text(encoding="utf-8"), end_id)

    @property
    def digest(self) -> str:
        return hashlib.sha256(f"{self.end_id} {self.definition}".encode()).hexdigest()


def _texts(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs.select(col(ID).cast("long"), TEXT)).select(
        ID, valid_utf8_text()
    )


def _get_append_position(
    files: TokenFiles, encoding: _TokenizerConfig
) -> tuple[int, int]:
    """Return the stream's token count and last ``doc_id``, checking that it matches ``encoding`` and has no gaps."""
    aggs = F.max(col("start") + col("n_ids")), F.sum("n_ids"), F.max("last_doc_id")
    end, n_ids, last_id, encoding_matches = (
        files.index().agg(*aggs, every(col("encoding") == encoding.digest)).first()
    )
    if not encoding_matches:
        raise ValueError(
            f"The ids in {files.folder} come from another tokenizer or end id."
        )
    if end != n_ids:
        raise ValueError(
            f"The index in {files.folder} lists {n_ids} ids of a stream of {end}."
        )
    return end, last_id


def _write_shards(
    texts: DataFrame,
    files: TokenFiles,
    encoding: _TokenizerConfig,
    layout: ChunkLayout,
    mode: str,
    first_shard: int = 0,
    start: int = 0,
) -> None:
    """Write the texts as shards numbered from ``first_shard``, then index them from stream offset ``start``."""
    n_bytes = texts.agg(F.sum(octet_length(TEXT) + 1)).first()[0] or 0
    n_shards = partition_count(texts.sparkSession, n_bytes, layout.shard_bytes)
    shards = texts.repartitionByRange(n_shards, ID).sortWithinPartitions(ID)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _chunks(
            _encode_batches(batches, encoding.definition, encoding.end_id), layout
        )

    chunks = map_partition_batches(shards, encode_partition, CHUNK_SCHEMA).withColumn(
        "shard", spark_partition_id() + first_shard
    )
    # The planes are already compressed, and small row groups let readers skip chunks they do not need.
    parquet_options = {
        "parquet.enable.dictionary": False,
        "parquet.block.size": 2**24,
        "parquet.page.size.row.check.min": 1,
    }
    chunks.write.options(compression="none", **parquet_options).parquet(
        f"{files.folder}/chunks", mode
    )
    index = _index(files.chunks().where(col("shard") >= first_shard), start)
    index.withColumn("encoding", lit(encoding.digest)).write.parquet(
        f"{files.folder}/index", mode
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the document ids, token counts and flattened token ids (including end ids) of each batch slice."""
    # Disable tokenizer parallelism because Spark allocates one core to this task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = CachedEncoder(definition)
    for batch in batches:
        for batch_slice in text_slices(batch, ENCODE_BATCH_BYTES):
            ids, offsets = encoder.encode(batch_slice[TEXT])
            yield batch_slice[ID].to_numpy(), np.diff(offsets) + 1, np.insert(
                ids, offsets[1:], end_id
            )


def _chunks(
    runs: Iterable[tuple[np.ndarray, ...]], layout: ChunkLayout
) -> Iterator[Columns]:
    """Split a shard's stream into blocks, buffering only a partial block and its document spans between batches."""
    buffer, offset, doc_spans = np.empty(0, ID_DTYPE), 0, np.empty((3, 0), np.int64)

    def build_chunk() -> Columns:
        block = buffer[: layout.chunk_ids]
        planes = compress_planes(block, layout.plane_bits, layout.level)
        doc_ids, starts, lengths = doc_spans[
            :, : np.searchsorted(doc_spans[1], offset + len(block))
        ]
        sizes = {
            "n_ids": len(block),
            "plane_bits": layout.plane_bits,
            "stored_bytes": sum(map(len, planes)),
        }
        row = {
            "offset": offset,
            "planes": planes,
            "doc_ids": doc_ids,
            "starts": starts,
            "lengths": lengths,
        } | sizes
        return {name: [value] for name, value in row.items()}

    for doc_ids, lengths, ids in runs:
        starts = offset + len(buffer) + np.cumsum(lengths) - lengths
        buffer, doc_spans = np.concatenate([buffer, ids]), np.hstack(
            [doc_spans, [doc_ids, starts, lengths]]
        )
        while len(buffer) >= layout.chunk_ids:
            yield build_chunk()
            buffer, offset = buffer[layout.chunk_ids :], offset + layout.chunk_ids
            doc_spans = doc_spans[:, doc_spans[1] + doc_spans[2] > offset]
    if len(buffer):
        yield build_chunk()


def _index(chunks: DataFrame, start: int) -> DataFrame:
    """Build the chunk index without reading any planes. Only the shard sizes are summed in a single partition."""
    size = col("size")
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shards = materialize(
        shards.withColumn(
            "shard_start", start + F.sum(size).over(Window.orderBy("shard")) - size
        )
    )
    return (
        chunks.withColumn("file", col("_metadata.file_name"))
        .join(broadcast_if_small(shards), "shard")
        .select(
            "file",
            "shard",
            "offset",
            (col("shard_start") + col("offset")).alias("start"),
            "n_ids",
            array_min("doc_ids").alias("first_doc_id"),
            array_max("doc_ids").alias("last_doc_id"),
            "stored_bytes",
        )
    )


def _slice_chunk_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return slice_batch(batch, batch["n_ids"].to_numpy(), DECODE_BATCH_IDS)


def _decode_chunks(chunks: pa.RecordBatch) -> Iterator[np.ndarray]:
    return map(
        expand_planes,
        *(chunks[name].to_pylist() for name in ("planes", "n_ids", "plane_bits")),
    )


def _verify_chunks(chunks: pa.RecordBatch) -> Columns:
    def is_decodable(row: int) -> bool:
        try:
            next(_decode_chunks(chunks.slice(row, 1)))
        except (zstandard.ZstdError, ValueError):
            return False
        return True

    return {
        "shard": chunks["shard"],
        "offset": chunks["offset"],
        "is_sound": list(map(is_decodable, range(len(chunks)))),
    }


def _reassemble_documents(chunks: DataFrame) -> DataFrame:
    whole_docs, fragments = (
        map_slices(
            chunks,
            partial(_extract_fragments, whole),
            FRAGMENT_SCHEMA,
            _slice_chunk_batch,
        )
        for whole in (True, False)
    )
    concatenated_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY place)")
    return whole_docs.drop("place").unionByName(
        fragments.groupBy(ID, "start", "n_tokens").agg(concatenated_ids.alias("ids"))
    )


def _extract_fragments(whole: bool, chunks: pa.RecordBatch) -> Columns:
    """Return the documents contained in a single chunk if ``whole``, otherwise the fragments of those spanning chunks."""
    tables = []
    for row, ids in enumerate(_decode_chunks(chunks)):
        doc_ids, starts, lengths = (
            chunks[name][row].values.to_numpy()
            for name in ("doc_ids", "starts", "lengths")
        )
        offset, shard_start = (
            chunks[name][row].as_py() for name in ("offset", "shard_start")
        )
        bounds = np.append(np.maximum(starts - offset, 0), len(ids))
        metadata = {
            ID: doc_ids,
            "start": shard_start + starts,
            "n_tokens": lengths,
            "place": offset + bounds[:-1],
        }
        fragments = pa.table(metadata | {"ids": pack_binary_segments(ids, bounds)})
        tables.append(fragments.filter(pa.array((np.diff(bounds) == lengths) == whole)))
    table = pa.concat_tables(tables)
    return dict(zip(table.column_names, table.columns))
