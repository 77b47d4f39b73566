"""Shard routing that co-locates each document with its nearest BM25 neighbour in the whole corpus.

Each chunk of the corpus is indexed once, by the task that reads it. Query blocks then scan the stored indexes and keep
only the best match so far. The search is exact and uses bounded memory. Storage and shuffle volume are linear in the
corpus size, but compute is quadratic. Texts connected by nearest-neighbour edges form a group, which is split at its
lowest-scoring edges only if it exceeds the shard size.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    isnull,
    length,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from claimloom.functions.frames import sort_merge_join
from claimloom.llm.arrays import (
    ROW_BYTES,
    rebatch_by_size,
    release_memory,
    rebatch_by_key,
)
from claimloom.llm.bm25 import (
    INDEX_COLUMNS,
    INDEX_ROWS,
    TERM_BYTES,
    SearchIndex,
    find_best_matches,
    build_index_batch,
    merge_indexes,
)
from claimloom.llm.documents import Batches, map_batches
from claimloom.operators.graphs import connected_components
from claimloom.operators.skew import SkewAwareJoin
from claimloom.runtime import IterationCheckpointer, materialize, scratch_folder
from claimloom.sources.archives import resolve_arrow_path

INDEX_TASK_BYTES = 256 << 20
TEXTS_PER_FAMILY = 1 << 18
QUERY_BLOCK_BYTES = 32 << 20
_MIN_TASK_BYTES = 1 << 20
_ROUTE_SCHEMA = pa.schema({"text_key": "int64", "group": "int64", "slices": "int64"})


def with_groups(
    rows: DataFrame, corpus: Broadcast, query_terms: int, shard_bytes: int
) -> DataFrame:
    """Add a ``group`` column to rows of ``doc_id``, ``text`` and ``text_key``. A group should stay in one shard."""

    def assign_groups(batches: Batches) -> Batches:
        return (
            _merge_neighbour_groups(batch, shard_bytes)
            for batch in rebatch_by_key(batches, "family")
        )

    texts = _materialize_distinct_texts(rows, corpus, query_terms)
    edges = _find_nearest_neighbours(texts, rows, corpus)
    # If a text's top-weighted terms match nothing, retry the search with all of its terms.
    truncated = texts.filter(length("query") == query_terms * TERM_BYTES).select(
        "text_key"
    )
    unmatched = materialize(truncated.join(edges, "text_key", "left_anti"))
    salt = xxhash64(coalesce("doc_id", spark_partition_id()), "text_key")
    if unmatched_count := unmatched.count():
        retry_rows = SkewAwareJoin(["text_key"], rows, unmatched_count).join(
            rows, unmatched, salt, "left_semi"
        )
        edges = edges.union(
            _find_nearest_neighbours(
                _materialize_distinct_texts(retry_rows, corpus, None), rows, corpus
            )
        )

    roots = connected_components(
        edges.selectExpr("text_key AS src", "neighbour AS dst")
    ).toDF("text_key", "root")
    nodes = texts.drop("query", "partitions")
    linked_nodes = materialize(
        nodes.join(edges, "text_key", "left").join(roots, "text_key", "left")
    )
    families = _with_blocking_key(
        linked_nodes, [coalesce("root", "text_key"), col("term"), col("second_term")]
    )
    sorted_by_score = families.repartition("family").sortWithinPartitions(
        "family", desc("score"), "text_key"
    )
    routes = map_batches(
        sorted_by_score, assign_groups, "text_key long, group long, slices long"
    )
    routed = _with_routes(
        rows, routes, texts.select("text_key", explode("partitions").alias("partition"))
    )
    return routed.select(
        *rows.columns,
        xxhash64("route.group", pmod(salt, "route.slices")).alias("group"),
    )


def split_into_shards(batches: Batches, shard_bytes: int) -> Batches:
    """Split rows sorted by ``group`` into shards. A shard may grow to twice its size to complete its last group."""
    shard = None
    for batch in rebatch_by_size(batches, shard_bytes):
        overflow_count = 0
        if shard:
            overflow_count = np.count_nonzero(
                batch["group"].to_numpy() == shard["group"][-1].as_py()
            )
            yield pa.concat_batches([shard, batch[:overflow_count]])
        shard = batch[overflow_count:]
    if shard:
        yield shard


def _materialize_distinct_texts(
    rows: DataFrame, corpus: Broadcast, query_terms: int | None
) -> DataFrame:
    """Materialize each distinct text's ``query``, two MinHash terms, total ``size`` and source ``partitions``."""

    def extract_features(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            queries = corpus.value.queries(batch["text"], query_terms)
            terms = {
                "term": corpus.value.key_terms(queries, 0),
                "second_term": corpus.value.key_terms(queries, 1),
            }
            yield pa.record_batch(
                {
                    "text_key": batch["text_key"],
                    "size": batch["size"],
                    "query": queries,
                    **terms,
                }
            )

    with_size = rows.select(
        "text_key", (length("text").cast("long") + ROW_BYTES).alias("size"), "text"
    )
    features = map_batches(
        with_size,
        extract_features,
        "text_key long, size long, query binary, term long, second_term long",
    )
    with_partition = features.withColumn("partition", spark_partition_id())
    by_text = with_partition.groupBy("text_key", "query", "term", "second_term")
    return materialize(
        by_text.agg(
            F.sum("size").alias("size"), collect_set("partition").alias("partitions")
        )
    )


def _with_routes(
    rows: DataFrame, routes: DataFrame, key_partitions: DataFrame
) -> DataFrame:
    """Add each row's ``route``. ``key_partitions`` maps each ``text_key`` to every ``partition`` it was read from.

    Routes are written to the shared folder by input partition, and each task reads its own. The table is too large
    to broadcast, and any other join would shuffle every text.
    """
    folder = scratch_folder(rows.sparkSession, "routes")
    partition_routes = sort_merge_join(key_partitions, routes, ["text_key"])
    partition_routes.repartition("partition").write.mode("append").partitionBy(
        "partition"
    ).parquet(folder)

    @arrow_udf("text_key long, group long, slices long")
    def lookup_route(keys: pa.Array) -> pa.Array:
        matches = _lookup_routes(
            f"{folder}/partition={TaskContext.get().partitionId()}", keys
        )
        # The input may be partitioned differently when re-read, so fall back to scanning all partitions.
        return _lookup_routes(folder, keys) if matches.null_count else matches

    return rows.withColumn("route", lookup_route("text_key"))


def _lookup_routes(folder: str, keys: pa.Array) -> pa.StructArray:
    """Return each key's route from the files under ``folder``, or null. Only matches stay in memory, once each."""
    filesystem, path = resolve_arrow_path(folder)
    matches, missing_keys = [], keys
    for file in filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=True)
    ):
        if len(missing_keys) and file.extension == "parquet":
            with filesystem.open_input_file(file.path) as source:
                for batch in pq.ParquetFile(source).iter_batches(use_threads=False):
                    matches.append(
                        batch.filter(pc.is_in(batch["text_key"], missing_keys)).cast(
                            _ROUTE_SCHEMA
                        )
                    )
                    missing_keys = missing_keys.filter(
                        pc.invert(pc.is_in(missing_keys, matches[-1]["text_key"]))
                    )
    routes = pa.Table.from_batches(matches, _ROUTE_SCHEMA)
    return (
        routes.to_struct_array()
        .combine_chunks()
        .take(pc.index_in(keys, routes["text_key"]))
    )


def _read_indexes(files: Iterable[str]) -> Iterator[SearchIndex]:
    for file in files:
        filesystem, path = resolve_arrow_path(unquote(file))
        with filesystem.open_input_file(path) as source:
            index_rows = pq.ParquetFile(
                source, buffer_size=1 << 20, pre_buffer=False
            ).iter_batches(1, use_threads=False)
            yield from map(
                _opened, map(pa.concat_batches, batched(index_rows, INDEX_ROWS))
            )


def _opened(rows: pa.RecordBatch) -> SearchIndex:
    release_memory()
    return SearchIndex(rows)


def _find_nearest_neighbours(
    texts: DataFrame, rows: DataFrame, corpus: Broadcast
) -> DataFrame:
    """Find the best-matching other text in ``rows``, if any, for each ``text_key`` of the materialized ``texts``.

    Tasks stream the indexes from the shared folder; a join would shuffle a copy of them for every query block.
    """

    def index_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, first_indices = np.unique(batch["text_key"].to_numpy(), return_index=True)
        return build_index_batch(keys, batch["text"].take(first_indices), corpus.value)

    def build_indexes(batches: Batches) -> Batches:
        return merge_indexes(map(index_batch, rebatch_by_size(batches)))

    # Every query searches every index, so coalesce small input partitions to limit the number of indexes.
    cores = texts.sparkSession.sparkContext.defaultParallelism
    index_tasks = cores * (1 + corpus.value.text_bytes // INDEX_TASK_BYTES // cores)
    index_input = rows.select("text_key", "text").coalesce(index_tasks)
    checkpointer = IterationCheckpointer()
    schema = ", ".join(f"{name} binary" for name in INDEX_COLUMNS)
    index_files = checkpointer.materialize(
        map_batches(index_input, build_indexes, schema)
    ).inputFiles()

    def search(batches: Batches) -> Batches:
        for block in rebatch_by_size(batches, QUERY_BLOCK_BYTES):
            keys = block["text_key"].to_numpy()
            neighbours, scores = find_best_matches(
                keys, block["text"], _read_indexes(index_files), corpus.value
            )
            yield pa.record_batch(
                {"text_key": keys, "neighbour": neighbours, "score": scores}
            ).filter(scores > 0)

    # Give each task just under one block so it reads the indexes once, and give every core the same number of tasks.
    query_bytes = texts.agg(F.sum(length("query") + ROW_BYTES)).first()[0] or 0
    waves = 1 + int(1.1 * query_bytes / QUERY_BLOCK_BYTES) // cores
    search_tasks = min(waves * cores, 1 + query_bytes // _MIN_TASK_BYTES)
    queries = texts.selectExpr("text_key", "query AS text").repartition(
        search_tasks, "text_key"
    )
    return checkpointer.materialize(
        map_batches(queries, search, "text_key long, neighbour long, score double")
    )


def _with_blocking_key(texts: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Add blocking key ``family`` from the first key. Split blocks too large for a task by later keys, then a salt."""
    coarsest_key, *finer_keys = (
        xxhash64(lit(level), *keys[: level + 1]) for level in range(len(keys))
    )
    members = texts.select(explode(array(coarsest_key, *finer_keys)).alias("family"))
    split_counts = members.groupBy("family").agg(
        ceil(count("*") / TEXTS_PER_FAMILY).alias("parts")
    )
    oversized = materialize(split_counts.filter("parts > 1"))
    texts = texts.withColumn("family", coarsest_key)
    for split_key in [*finer_keys, xxhash64("family", pmod("text_key", "parts"))]:
        family = when(isnull("parts"), col("family")).otherwise(split_key)
        texts = (
            texts.join(oversized, "family", "left")
            .withColumn("family", family)
            .drop("parts")
        )
    return texts


def _merge_neighbour_groups(texts: pa.RecordBatch, shard_bytes: int) -> pa.RecordBatch:
    """Merge each text's ``group`` with its neighbour's using union-find, in row order, if both fit in one shard.

    Texts that overflow the same neighbour's group are merged with each other. A text has multiple ``slices`` only if
    its own duplicates exceed the shard size.
    """
    columns = ("family", "text_key", "neighbour", "size")
    families, keys, neighbours, sizes = (
        texts[column].to_pylist() for column in columns
    )
    parents = list(range(len(keys)))
    node_by_key = {key: i for i, key in enumerate(zip(families, keys, strict=True))}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    def try_union(node: int, other: int | None) -> bool:
        if other is None:
            return False
        node, other = find_root(node), find_root(other)
        if node != other and sizes[node] + sizes[other] <= shard_bytes:
            parents[node], sizes[other] = other, sizes[node] + sizes[other]
        return parents[node] == other

    overflow_nodes = {}
    for node, neighbour_key in enumerate(zip(families, neighbours, strict=True)):
        if not (
            try_union(node, node_by_key.get(neighbour_key))
            or try_union(node, overflow_nodes.get(neighbour_key))
        ):
            overflow_nodes[neighbour_key] = node
    roots = [find_root(node) for node in range(len(keys))]
    slices = -(-np.take(sizes, roots) // shard_bytes)
    return pa.record_batch(
        {"text_key": keys, "group": texts["text_key"].take(roots), "slices": slices}
    )
