"""Per-document token counts."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimloom.llm.arrays import BATCH_BYTES, rebatch_by_size
from claimloom.llm.documents import Batches, doc_id, map_batches, text_bytes
from claimloom.llm.tokenizing import broadcast_tokenizer, worker_encoder


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return the ``doc_id``, ``n_bytes`` and ``n_tokens`` of every document.

    Rows are regrouped into batches of about ``batch_bytes`` of text, long texts are split at safe boundaries, and
    the Python worker returns counts rather than tokens. No shuffle is needed.

    No special tokens are added, but a special token's string inside a text counts as that token. Null and empty texts
    have zero bytes and tokens, and long texts are not truncated. Each input row produces one output row, even if its
    id is null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, batch_bytes):
            byte_counts = pc.binary_length(batch["text"]).cast(pa.int64())
            token_counts = worker_encoder(tokenizer.value).count(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": byte_counts,
                    "n_tokens": token_counts,
                }
            )

    return map_batches(
        docs.select(doc_id(), text_bytes()),
        count_batch_tokens,
        "doc_id long, n_bytes long, n_tokens long",
    )
