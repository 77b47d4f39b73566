"""Read and write a corpus as files of Simple-8b encoded token ids.

A folder contains ``tokens-<range>-<number>.s8b`` files, whose names sort in document order, and a Parquet
``manifest`` table with each file's ``name``, ``n_docs``, ``n_tokens`` and global token offset (``start``).
The manifest is written last, so its presence marks the folder as complete.

Files are little-endian, and their sections are aligned so that a data loader can memory-map them::

    header          magic bytes, then as int64: documents, ids, blocks, words, escapes, bytes per escape
    doc_ids         int64 per document
    doc_offsets     int64 token offset per document, plus an end offset
    word_offsets    int64 per block, plus an end offset
    escape_offsets  int64 per block, plus an end offset
    words           uint64 each
    escapes         uint16 or uint32 each
    has_id          one byte per document, 0 where the doc_id is null
"""

import struct
import uuid
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, xxhash64

from claimloom.filesystem import HadoopFileSystem
from claimloom.llm.arrays import as_binary, rebatch_by_size, find_runs
from claimloom.llm.documents import Batches, doc_id, map_batches, text_bytes
from claimloom.llm.simple8b import PackedIds, pack
from claimloom.llm.tokenizing import broadcast_tokenizer, worker_encoder
from claimloom.operators.ordering import with_row_numbers, with_running_total
from claimloom.runtime import materialize, scratch_scope
from claimloom.sources.archives import resolve_arrow_path

TEXT_BYTES_PER_FILE = 8 << 20
FILES_PER_TASK = 16
IDS_PER_BATCH = 1 << 20
MAGIC = b"S8B-IDS1"
_HEADER = struct.Struct("<8s6q")
_FILE_SCHEMA = "name string, n_docs long, n_tokens long"


class TokenFile(NamedTuple):
    """The contents of a single token file."""

    doc_ids: pa.Array
    doc_offsets: np.ndarray
    ids: PackedIds

    def to_bytes(self) -> bytes:
        """Serialize to the on-disk format."""
        n_ids, word_offsets, escape_offsets, words, escapes = self.ids
        counts = (
            len(self.doc_ids),
            n_ids,
            len(word_offsets) - 1,
            len(words),
            len(escapes),
            escapes.itemsize,
        )
        index = np.concatenate(
            [
                self.doc_ids.fill_null(0).to_numpy(),
                self.doc_offsets,
                word_offsets,
                escape_offsets,
            ]
        )
        has_id = self.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        return b"".join(
            [_HEADER.pack(MAGIC, *counts), index.astype("<i8"), words, escapes, has_id]
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        """Deserialize a file without decoding its ids. Raises if it is truncated or is not a token file."""
        if len(content) < _HEADER.size or not content.startswith(MAGIC):
            raise ValueError("This is not a file of token ids.")
        _, n_docs, n_ids, n_blocks, n_words, n_escapes, escape_bytes = (
            _HEADER.unpack_from(content)
        )
        index_layout = [
            ("<i8", n_docs),
            ("<i8", n_docs + 1),
            ("<i8", n_blocks + 1),
            ("<i8", n_blocks + 1),
        ]
        sections, offset = [], _HEADER.size
        for dtype, count in [
            *index_layout,
            ("<u8", n_words),
            (f"<u{escape_bytes}", n_escapes),
            (bool, n_docs),
        ]:
            sections.append(np.frombuffer(content, dtype, count, offset))
            offset += sections[-1].nbytes
        doc_ids, doc_offsets, *packed_sections, has_id = sections
        return cls(
            pa.array(doc_ids, mask=~has_id),
            doc_offsets,
            PackedIds(n_ids, *packed_sections),
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
) -> None:
    """Encode all documents, each followed by ``end_id``, into a new or empty folder shared by all executors.

    Documents are sorted by ascending ``doc_id``, nulls first, with ties broken by a hash of the text. Duplicate rows
    are preserved. A null or empty text produces only the end id, and a long text is never split across files.
    Other columns are ignored, and empty input produces an empty manifest.

    Texts are shuffled once, to range-partition them by id. Writes are atomic and task retries are idempotent, so
    losing an executor only requires recomputing its own partitions.
    """
    spark = docs.sparkSession
    filesystem = HadoopFileSystem(docs.sparkSession)
    folder = filesystem.qualify(folder)
    if filesystem.entries(folder):
        raise FileExistsError(f"{folder} is not empty.")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def write_partition(batches: Batches) -> Batches:
        for file_index, batch in enumerate(
            rebatch_by_size(batches, text_bytes_per_file)
        ):
            ids, offsets = worker_encoder(tokenizer.value).encode(batch["text"], end_id)
            name = f"tokens-{TaskContext.get().partitionId():07d}-{file_index:07d}.s8b"
            _write_atomically(
                folder, name, TokenFile(batch["doc_id"], offsets, pack(ids)).to_bytes()
            )
            yield pa.record_batch(
                {"name": [name], "n_docs": [len(batch)], "n_tokens": [len(ids)]}
            )

    # Breaking ties by input partition lets a heavily duplicated row span several range partitions.
    tie_breakers = {"text_key": xxhash64("text"), "split": spark_partition_id()}
    rows = docs.select(doc_id(), text_bytes()).withColumns(tie_breakers)
    sorted_rows = rows.repartitionByRange("doc_id", *tie_breakers).sortWithinPartitions(
        "doc_id", *tie_breakers
    )
    with scratch_scope(spark):
        written_files = with_row_numbers(
            materialize(map_batches(sorted_rows, write_partition, _FILE_SCHEMA)),
            ["name"],
        )
        with_totals = with_running_total(written_files, "n_tokens", [])
        manifest = with_totals.selectExpr(
            "name", "n_docs", "n_tokens", "running_total - n_tokens AS start"
        )
        manifest.write.parquet(f"{folder}/manifest")


def _write_atomically(folder: str, name: str, content: bytes) -> None:
    filesystem, path = resolve_arrow_path(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as sink:
        sink.write(content)
    filesystem.move(temp_path, f"{path}/{name}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is a single binary value of little-endian unsigned 32-bit integers, including the end id.
    """
    folder = HadoopFileSystem(spark).qualify(folder)

    def read_partition(batches: Batches) -> Batches:
        filesystem, path = resolve_arrow_path(folder)
        for batch in batches:
            for entry in batch.to_pylist():
                with filesystem.open_input_stream(f"{path}/{entry['name']}") as source:
                    yield from _decode_documents(
                        TokenFile.from_bytes(source.readall()), entry["start"]
                    )

    manifest = spark.read.schema(f"{_FILE_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, manifest.count() // FILES_PER_TASK
    )
    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return map_batches(
        manifest.repartition(n_partitions, "name"), read_partition, schema
    )


def _decode_documents(file: TokenFile, base_offset: int) -> Batches:
    """Decode a file in batches of documents, unpacking only the blocks each batch needs."""
    batch_starts, _ = find_runs(file.doc_offsets[:-1] // IDS_PER_BATCH)
    for start, stop in pairwise([*batch_starts, len(file.doc_ids)]):
        offsets = file.doc_offsets[start : stop + 1]
        yield pa.record_batch(
            {
                "doc_id": file.doc_ids[start:stop],
                "start": base_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": as_binary(
                    file.ids.decode(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
        )
