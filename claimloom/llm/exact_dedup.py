"""Exact deduplication by two-pass Bloom filtering, using only Spark built-in functions.

The first pass builds a Bloom filter of the hashes seen more than once. In the second pass, rows that are not in the
filter are known to be unique and skip the shuffle. Only the remaining candidates are shuffled and grouped by
SHA-256, which also eliminates the filter's false positives.

Texts are duplicates only if identical; a null text is treated as empty. Among duplicates, the row with the largest
``doc_id`` is kept, with null ids ranked lowest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)

from claimloom.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from claimloom.llm.documents import (
    doc_id,
    deduplicate_by_key,
    tie_breaker,
    text_bytes,
    wrap_in_struct,
)
from claimloom.operators.skew import SkewAwareJoin
from claimloom.runtime import materialize


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, its duplicate group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    Rows with the same id and text are all counted and get the same result. Other columns are ignored, and empty
    input returns no rows. Each text is hashed once, in full; both passes reuse the hashes.
    """
    digests = materialize(
        docs.select(doc_id(), unhex(sha2(text_bytes(), 256)).alias("digest"))
    )
    hash_col = xxhash64("digest")
    candidates, unique = BloomFilter.of(digests, hash_col, 2, max_filter_bytes).split(
        digests, hash_col
    )

    groups = materialize(
        candidates.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("size")
        )
    )
    joined = SkewAwareJoin(["digest"], groups, weight="size").join(
        candidates, groups, spark_partition_id()
    )
    singletons = unique.selectExpr("*", "doc_id AS keep_id", "1L AS size")
    return joined.unionByName(singletons).selectExpr(
        "doc_id",
        "keep_id",
        "size AS group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Keep one document per distinct text, preserving all input columns regardless of their names.

    Ties on both text and id are broken deterministically, keeping exactly one row. Empty input returns no rows.
    """
    wrapped = wrap_in_struct(docs, xxhash64(text_bytes()).alias("hashed"))
    hash_col = col("hashed")
    candidates, unique = BloomFilter.of(wrapped, hash_col, 2, max_filter_bytes).split(
        wrapped, hash_col
    )
    with_digest = candidates.withColumn(
        "digest", sha2(coalesce("row.text", lit("")), 256)
    )
    deduplicated = deduplicate_by_key(
        with_digest, ["digest"], desc("row.doc_id"), tie_breaker()
    )
    return unique.select("row.*").union(deduplicated.select("row.*"))
