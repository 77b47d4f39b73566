"""Run each operator with production settings on a directory of ``documents``, ``labels`` and ``embeddings`` tables.

The results are audit tables that represent token ids and texts by their digests. Tokenizer files are loaded from the
directory set in the ``TOKENIZER_DIR`` environment variable. The SQL constants are equivalent DuckDB queries.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    size,
)

from claimloom.functions.values import to_sorted_csv, as_flag
from claimloom.llm.boosted_trees import Forest
from claimloom.llm.exact_dedup import find_exact_duplicates
from claimloom.llm.inner_products import quantize, top_inner_products
from claimloom.llm.licenses import build_phrase_rules, scan_licenses, standard_rules
from claimloom.llm.mixing import MixConfig, count_repetitions
from claimloom.llm.packing import pack_by_retrieval
from claimloom.llm.quality import MIN_SCORE, score_quality, train_quality_model
from claimloom.llm.repeated_spans import remove_repeated_spans
from claimloom.llm.simhash import find_near_duplicates
from claimloom.llm.token_counts import count_tokens
from claimloom.llm.token_files import read_token_files, write_token_files
from claimloom.runtime import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
MIX_CONFIG = MixConfig(weights=(5, 2, 1), max_epochs=3)
# Phrases that are reported wherever they occur, even inside a longer license statement.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

EXACT_DUPLICATES_SQL = """
    SELECT
        doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
        doc_id = max(doc_id) OVER same_text AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scores
    QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are excluded from training."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def build_quality_model(docs: DataFrame, data_dir: str) -> Forest:
    """Train the quality classifier on ``docs`` and the labels in ``data_dir``, excluding the holdout set."""
    return train_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each piece with its token ids and their checksum."""
    pieces = pack_by_retrieval(
        docs, get_tokenizer_path(BYTE_TOKENIZER), end_id=0, window=1024
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as Simple-8b token files, then read them back and summarize each document."""
    temp_dir = scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, sf_dir, "documents"),
        temp_dir,
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    return read_token_files(spark, temp_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th embedding, quantized to 8 bits of precision."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license labels, with the count and first and last positions of base phrase matches."""
    rules = build_phrase_rules(BASE_PHRASES, priority=50) + standard_rules()
    scanned = scan_licenses(read_table(spark, sf_dir, "documents"), rules)
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"] < len(BASE_PHRASES)
    )
    return scanned.withColumn("base", base_detections).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        to_sorted_csv(array_distinct("base.label")).alias("base_labels"),
        to_sorted_csv(array_union("base.label", "labels")).alias("labels"),
        "score",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the quality score and predicted label of each document."""
    docs = read_table(spark, sf_dir, "documents")
    scores = score_quality(docs, build_quality_model(docs, sf_dir))
    predicted = as_flag(col("score") >= MIN_SCORE)
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    repetitions = count_repetitions(read_table(spark, sf_dir, "documents"), MIX_CONFIG)
    return repetitions.selectExpr(
        "doc_id", "size", "source_size", "target", "size * repetitions AS taken"
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SimHash fingerprint and near-duplicate group of each document."""
    grouped = find_near_duplicates(read_table(spark, sf_dir, "documents"))
    return grouped.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the byte and token counts of each document, flagging those over 512 tokens."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > 512)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics after removing every 400-byte substring that is repeated in the corpus."""
    return remove_repeated_spans(
        read_table(spark, sf_dir, "documents"), length=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents with their lexical neighbours and return the pieces without their token ids."""
    return pack_documents(read_table(spark, sf_dir, "documents")).drop("token_ids")
