"""Pack documents into training sequences so that related texts share a context window.

The corpus is split into shards of bounded size, and each text is routed to the shard of its nearest neighbour. Each
shard has its own BM25 index. A window starts with a seed document and is filled greedily with the seed's top-scoring
unused neighbours. A document that overflows the window is split, and its remainder seeds the next window, so only the
last window of a shard can be partially filled.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, sort_array, struct, xxhash64

from claimloom.llm.arrays import (
    ROW_BYTES,
    as_binary,
    lengths_to_offsets,
    release_memory,
)
from claimloom.llm.bm25 import ShardIndex, compute_corpus_statistics
from claimloom.llm.documents import Batches, doc_id, map_batches, text_bytes
from claimloom.llm.routing import split_into_shards, with_groups
from claimloom.llm.tokenizing import broadcast_tokenizer, worker_encoder

SHARD_BYTES = 4 << 20
# Keep shards per task low until the task count gets large; a shuffle into millions of partitions would be slow.
FEWEST_SHARDS_PER_TASK = 4
MOST_SHARDS_PER_TASK = 256
MANY_TASKS = 20_000
QUERY_TERMS = 64
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int,
    query_terms: int = QUERY_TERMS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the result into sequences of at most ``window`` tokens.

    Returns one row per document piece: its ``doc_id``, ``start`` within the document, ``length``, the document's
    ``doc_tokens``, its ``sequence_id``, its ``offset`` in that sequence, and its ``token_ids`` as little-endian
    unsigned 32-bit integers. Sequence ids are unique but not consecutive.

    Neighbours are retrieved using the seed's ``query_terms`` highest-weighted terms. While the window has space, the
    query is expanded, eventually to all terms. Ties go to the earlier document in the shard. Unrelated documents fill
    any remaining space.

    Every row is packed, even if its id is null or duplicated, and a window contains duplicate texts only if its shard
    has no other text left. A null or empty text yields just ``end_id``, and a long text spans as many windows as
    needed. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    df = docs.select(doc_id(), text_bytes())
    stats = spark.sparkContext.broadcast(compute_corpus_statistics(df))
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def pack_shard(shard: pa.RecordBatch, first_sequence_id: int) -> pa.RecordBatch:
        token_ids, offsets = worker_encoder(tokenizer.value).encode(
            shard["text"], end_id
        )
        release_memory()
        packer = _SequencePacker(
            ShardIndex(shard["text"], stats.value),
            shard["text_key"].to_numpy(),
            query_terms,
        )
        doc_lengths = np.diff(offsets)
        doc, start, length, sequence, offset = np.array(
            sorted(packer.pieces(doc_lengths.tolist(), window))
        ).T
        columns = {
            "doc_id": shard["doc_id"].take(doc),
            "start": start,
            "length": length,
            "doc_tokens": doc_lengths[doc],
            "sequence_id": first_sequence_id + sequence,
            "offset": offset,
            "token_ids": as_binary(token_ids, lengths_to_offsets(length)),
        }
        return pa.record_batch(columns)

    def pack_partition(batches: Batches) -> Batches:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for shard in split_into_shards(batches, shard_bytes):
            yield (pieces := pack_shard(shard, next_sequence_id))
            next_sequence_id = pieces["sequence_id"].to_numpy().max() + 1

    return map_batches(
        _sort_by_shard(df, stats, query_terms, shard_bytes),
        pack_partition,
        _PIECE_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate the pieces of each ``sequence_id`` into unpadded ``token_ids``, with ``length`` and ``doc_ids``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    concat_expr = "aggregate(pieces.token_ids, X'', (ids, piece) -> concat(ids, piece)) AS token_ids"
    return sequences.selectExpr(
        "sequence_id", "length", "pieces.doc_id AS doc_ids", concat_expr
    )


def _sort_by_shard(
    df: DataFrame, stats: Broadcast, query_terms: int, shard_bytes: int
) -> DataFrame:
    """Partition by neighbour group and sort deterministically, so that task retries see the same order.

    A corpus that fits in one shard is treated as a single group, since its documents are co-located anyway.
    """
    num_shards = (
        stats.value.text_bytes + stats.value.documents * ROW_BYTES
    ) // shard_bytes
    num_tasks = 1 + max(
        min(num_shards // FEWEST_SHARDS_PER_TASK, MANY_TASKS),
        num_shards // MOST_SHARDS_PER_TASK,
    )
    keyed = df.withColumn("text_key", xxhash64("text"))
    grouped = (
        with_groups(keyed, stats, query_terms, shard_bytes)
        if num_shards
        else keyed.withColumn("group", lit(0))
    )
    return grouped.repartition(num_tasks, "group").sortWithinPartitions(
        "group", "text_key", "doc_id"
    )


class _SequencePacker:
    """Packs the documents of one shard into context windows."""

    def __init__(self, index: ShardIndex, text_keys: np.ndarray, query_terms: int):
        self._index = index
        self._query_terms = query_terms
        self._unused = np.ones(len(text_keys), bool)
        docs_by_text = defaultdict(list)
        for doc, key in enumerate(text_keys.tolist()):
            docs_by_text[key].append(doc)
        duplicate_groups = [
            np.array(docs) for docs in docs_by_text.values() if len(docs) > 1
        ]
        self._copies = {
            doc: group for group in duplicate_groups for doc in group.tolist()
        }

    def pieces(
        self, doc_lengths: list[int], window: int
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield the document index, start, length, window index and offset of each piece."""
        position, neighbours = 0, self._neighbours(None)
        for _ in doc_lengths:
            doc, start = next(neighbours), 0
            self._unused[doc] = False
            while start < doc_lengths[doc]:
                sequence, offset = divmod(position, window)
                length = min(doc_lengths[doc] - start, window - offset)
                yield doc, start, length, sequence, offset
                position = position + length
                start = start + length
            if offset == 0:
                neighbours = self._neighbours(doc)

    def _neighbours(self, seed: int | None) -> Iterator[int]:
        """Yield unused documents: matches for the seed by descending score, then other texts, then duplicates."""
        is_eligible = self._unused.copy()
        if seed is not None:
            is_eligible[self._copies.get(seed, seed)] = False
            for scores in self._index.searches(seed, self._query_terms):
                yield from self._best_first(scores, is_eligible)
        while True:
            yield from self._best_first(is_eligible, is_eligible)
            is_eligible = self._unused.copy()

    def _best_first(self, scores: np.ndarray, is_eligible: np.ndarray) -> Iterator[int]:
        while (masked_scores := scores * is_eligible)[
            best := int(masked_scores.argmax())
        ]:
            is_eligible[self._copies.get(best, best)] = False
            yield best
