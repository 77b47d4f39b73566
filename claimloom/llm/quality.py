"""Document quality classifier using gradient-boosted trees over full-text statistics.

The features need no vocabulary, so one model covers all languages with space-delimited words.
"""

import string
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, lit, spark_partition_id, xxhash64

from claimloom.functions.frames import sort_merge_join
from claimloom.llm.boosted_trees import BoostingParams, Forest, fit_forest
from claimloom.llm.documents import Batches, doc_id, map_batches, text_bytes
from claimloom.operators.skew import SkewAwareJoin, apply_bloom_filter
from claimloom.runtime import materialize, scratch_scope, ship_package

MAX_TRAINING_ROWS = 100_000
MIN_SCORE = 0.3
DEFAULT_BOOSTING = BoostingParams()

_PROSE_PUNCTUATION = b".,;:?'\"()-"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "beyond_ascii": bytes(range(0x80, 0x100)),
    "letter": string.ascii_letters.encode() + bytes(range(0x80, 0x100)),
    "digit": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stop": b".",
    "exclamation": b"!",
    "prose_mark": _PROSE_PUNCTUATION,
    "symbol": string.punctuation.encode().translate(None, _PROSE_PUNCTUATION),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
STATISTICS = [
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "byte_entropy",
    "words",
    "mean_word_bytes",
    "longest_word_bytes",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "mean_line_words",
    "distinct_line_share",
    "finished_line_share",
]


def _compute_word_and_line_statistics(text: bytes) -> tuple[float, ...]:
    words = text.split()
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    word_freqs = Counter(words)
    word_count = len(words) or 1
    line_count = len(lines) or 1
    return (
        len(words),
        len(text) / word_count,
        max(map(len, word_freqs), default=0),
        len(word_freqs) / word_count,
        (max(word_freqs.values(), default=1) - 1) / word_count,
        sum(map(eq, words, words[1:])) / word_count,
        len(words) / line_count,
        len(set(lines)) / line_count,
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / line_count,
    )


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`STATISTICS` per binary text. An empty text yields all zeros."""
    byte_freqs = np.zeros((len(texts), 256))
    stats = np.zeros((len(texts), len(STATISTICS) - len(_BYTE_CLASSES) - 1))
    for row, value in enumerate(texts):
        text = value.as_py()
        byte_freqs[row] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        stats[row] = _compute_word_and_line_statistics(text)
    sizes = byte_freqs.sum(axis=1, keepdims=True).clip(min=1)
    entropy = (byte_freqs * np.log2(sizes / byte_freqs.clip(min=1))).sum(
        axis=1, keepdims=True
    ) / sizes
    return np.hstack([byte_freqs @ _BYTE_CLASS_MATRIX / sizes, entropy, stats]).astype(
        np.float32
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = DEFAULT_BOOSTING,
) -> Forest:
    """Train a model to predict ``quality`` (0 or 1) from text alone, joining ``labels`` on ``doc_id``.

    The model is fitted on at most ``max_rows`` labelled documents, those with the lowest seeded hash of their id, and
    their features, not their texts, are collected to the driver. Null and unmatched labels are ignored, duplicate
    labels are averaged, and documents are deduplicated by id. With no labels, every text scores 0.5.
    """

    def extract_features(batches: Batches) -> Batches:
        for batch in batches:
            serialized = pa.array(
                [row.tobytes() for row in compute_document_statistics(batch["text"])],
                pa.binary(),
            )
            yield batch.drop_columns("text").append_column("statistics", serialized)

    avg_labels = (
        labels.select(doc_id(), "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    candidate_ids = apply_bloom_filter(
        docs.select(doc_id()), labels.select(doc_id()), ["doc_id"]
    ).distinct()
    matched_labels = sort_merge_join(avg_labels, candidate_ids, ["doc_id"], "left_semi")
    with scratch_scope(docs.sparkSession):
        sample = materialize(
            matched_labels.orderBy(
                xxhash64(lit(params.seed), "doc_id"), "doc_id"
            ).limit(max_rows)
        )
        texts = docs.select(doc_id(), text_bytes())
        labelled = SkewAwareJoin(["doc_id"], texts, max_rows).join(
            texts, sample, spark_partition_id()
        )
        features_df = map_batches(
            labelled, extract_features, "doc_id long, label double, statistics binary"
        )
        table = (
            features_df.groupBy("doc_id", "label")
            .agg(F.min("statistics").alias("statistics"))
            .toArrow()
        )
    table = table.sort_by("doc_id")
    features = np.frombuffer(
        b"".join(table["statistics"].to_numpy()), np.float32
    ).reshape(-1, len(STATISTICS))
    return fit_forest(features.astype(float), table["label"].to_numpy(), params)


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability that its full text is high quality.

    A null text is scored as empty, and identical texts get the same score regardless of id. Other columns are
    ignored, and empty input returns no rows. No shuffle is required.
    """
    return docs.select(doc_id(), _score(docs, model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose :func:`score_quality` score is at least ``min_score``, preserving all columns."""
    return docs.filter(_score(docs, model) >= min_score)


def _score(docs: DataFrame, model: Forest) -> Column:
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(compute_document_statistics(texts)))

    ship_package(docs.sparkSession)
    return score(text_bytes())
