"""Write and read a corpus as bit-packed token files.

Each task attempt writes uniquely named files, and Spark commits the file list as the ``manifest``
table. Readers only use files in the manifest, so a failed or retried task can at worst leave
orphan files that are never read. See ``token_format`` for the file layout.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimewatch.llm.arrays.bit_packing import required_bit_width
from rimewatch.llm.arrays.chunks import ChunkCache
from rimewatch.llm.arrays.ragged import Ragged, split_by_size
from rimewatch.llm.byte_level import (
    ByteLevelVocabulary,
    broadcast_vocabulary,
    byte_level_vocabulary,
)
from rimewatch.llm.corpus import sanitize_text
from rimewatch.llm.tasks import BATCH_SIZE, batch_spans, configure_executors
from rimewatch.llm.token_format import TokenReader, TokenWriter
from rimewatch.operators.ordered import with_running_aggregate
from rimewatch.operators.slicing import Ordering
from rimewatch.sources.folders import Folder

IDS_PER_FILE = 2**27

_MANIFEST = "manifest"
_MANIFEST_COLUMNS = (
    "part long, sequence long, file string, n_documents long, n_tokens long"
)
_DOCUMENTS_PER_FILE = 2**21
_PARTS_PER_BAND = 4096


def write_token_files(
    docs: DataFrame,
    folder: Folder,
    tokenizer_path: str,
    eos_id: int,
    ids_per_file: int = IDS_PER_FILE,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and write the IDs in ascending ``doc_id`` order.

    The folder must be new and on a file system accessible to both Spark and PyArrow. IDs are packed
    at the minimum bit width for the vocabulary. Files roll over after the batch that reaches the
    size limit, and documents never span files. Returns the manifest.

    Null or empty text is written as just the EOS token. Rows with a null ``doc_id`` sort first,
    ties are broken by text hash, and duplicate rows are kept. Empty input produces no token files.
    """
    spark = docs.sparkSession
    output_uri = folder.uri()
    configure_executors(spark)
    vocab_broadcast = broadcast_vocabulary(spark, tokenizer_path)
    vocab_size = byte_level_vocabulary(vocab_broadcast.value).tokenizer.get_vocab_size()
    bit_width = required_bit_width(max(vocab_size, eos_id + 1))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode_batches(
            batches, byte_level_vocabulary(vocab_broadcast.value), eos_id
        )
        # Each iteration starts a new file; _write_file consumes more batches from this iterator.
        for sequence, (batch, ids) in enumerate(encoded):
            partition_id = batch["part"][0].as_py()
            file_name = (
                f"tokens-{partition_id:06d}-{sequence:04d}-{uuid.uuid4().hex}.bin"
            )
            pending_batches = chain([(batch, ids)], encoded)
            counts = _write_file(
                output_uri, file_name, pending_batches, bit_width, ids_per_file
            )
            entry = {
                "part": partition_id,
                "sequence": sequence,
                "file": file_name,
                **counts,
            }
            yield pa.RecordBatch.from_pylist([entry])

    sort_keys = ["doc_id", F.xxhash64("text")]
    manifest_df = (
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(write_partition, _MANIFEST_COLUMNS)
    )
    return (folder / _MANIFEST).write_parquet(manifest_df)


def read_token_files(folder: Folder) -> DataFrame:
    """Read one row per document with ``doc_id``, ``ids`` and its global token offset ``start``."""
    spark, input_uri = folder.spark, folder.uri()
    configure_executors(spark)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(input_uri, entry["file"], entry["start"])

    manifest_df = (folder / _MANIFEST).read_parquet()
    ordering = Ordering(
        [], ["part", "sequence"], band=lambda part: F.floor(part / _PARTS_PER_BAND)
    )
    return (
        with_running_aggregate(manifest_df, ordering, "end", F.col("n_tokens"), F.sum)
        .select("file", (F.col("end") - F.col("n_tokens")).alias("start"))
        .repartition(max(manifest_df.count(), 1))
        .mapInArrow(read_files, "doc_id long, start long, ids array<int>")
    )


def new_encoder(vocabulary: ByteLevelVocabulary) -> ChunkCache:
    """Create a per-task caching encoder that maps texts to the tokenizer's token IDs."""

    def encode_chunks(chunks: list[str]) -> Ragged:
        encoding = vocabulary.tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(encoding.word_ids, minlength=len(chunks))
        return Ragged.of_sizes(np.array(encoding.ids, np.int32), sizes)

    return ChunkCache(vocabulary.may_cut, encode_chunks)


def _encode_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: ByteLevelVocabulary, eos_id: int
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    encode = new_encoder(vocabulary)
    for batch in batches:
        for span in batch_spans(batch["text"]):
            ids = encode(batch["text"][span])
            ids_with_eos = np.insert(ids.values, ids.offsets[1:], eos_id)
            yield batch[span], Ragged.of_sizes(ids_with_eos, ids.sizes + 1)


def _write_file(
    folder_uri: str,
    file_name: str,
    pending_batches: Iterator[tuple[pa.RecordBatch, Ragged]],
    bit_width: int,
    ids_per_file: int,
) -> dict[str, int]:
    """Write batches until the file is full or the input ends; return document and token counts."""
    file_system, path = _resolve_filesystem(folder_uri)
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{file_name}") as stream:
        writer = TokenWriter(stream, bit_width)
        for batch, ids in pending_batches:
            writer.append(batch["doc_id"], ids)
            if (
                writer.n_tokens >= ids_per_file
                or writer.n_documents >= _DOCUMENTS_PER_FILE
            ):
                break
        writer.finish()
    return {"n_documents": writer.n_documents, "n_tokens": writer.n_tokens}


def _read_file(
    folder_uri: str, file_name: str, token_offset: int
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(folder_uri)
    with file_system.open_input_file(f"{path}/{file_name}") as stream:
        reader = TokenReader(stream)
        for span in split_by_size(np.diff(reader.starts), BATCH_SIZE // 4):
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids[span],
                    "start": token_offset + reader.starts[span],
                    "ids": reader.documents(span.start, span.stop).to_lists(),
                }
            )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a Hadoop-style URI, which is not percent-encoded."""
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri)
