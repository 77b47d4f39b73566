"""Batch encoding with a ``tokenizers`` file, several times faster than the library alone and with the same ids.

Texts are split at safe boundaries: positions that no token can span and that do not affect tokenization on either side.
The pieces are mostly single words, which repeat, so the library encodes each distinct piece of a batch once and each
worker caches the result. Splitting also bounds memory usage for very long texts.
"""

import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from claimloom.llm.arrays import as_binary, flatten, lengths_to_offsets
from claimloom.llm.piece_memory import PieceCache

ID_TYPE = np.dtype("<u4")
# About 90 MB per worker.
PIECE_CACHE_CAPACITY = 1_500_000
MAX_CACHED_PIECE_BYTES = 48
WINDOW_BYTES = 1 << 20
LIBRARY_BATCH_BYTES = 1 << 15

_BLANKS, _MARKS = b" \t\n\r", b".,;:!?)*#$%&"
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_BLANK, _MARK = 1, 2
_BYTE_CLASS_TABLE = bytes(
    _BLANK * (byte in _BLANKS) + _MARK * (byte in _MARKS) for byte in range(256)
)


def _build_boundary_table() -> np.ndarray:
    """Build a lookup, indexed by the preceding two bytes, of whether whitespace or punctuation may start a piece."""
    allowed = np.full((256, 256), _BLANK, np.uint8)
    spaces = [char for char in map(chr, range(0x3001)) if char.isspace()]
    for chars, class_mask in ((spaces, 0), (_LETTERS, _BLANK | _MARK)):
        for *leading, last in map(str.encode, chars):
            allowed[leading[-1] if leading else slice(None), last] = class_mask
    return allowed.ravel()


_BOUNDARY_TABLE = _build_boundary_table()


def find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets where whitespace begins or punctuation follows a Latin letter."""
    byte_classes = np.frombuffer(
        data[2:].tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )
    candidates = np.flatnonzero(byte_classes != 0)
    preceding_bytes = data.take(candidates).astype(np.intp) << 8 | data[1:].take(
        candidates
    )
    return (
        candidates[
            _BOUNDARY_TABLE.take(preceding_bytes) & byte_classes.take(candidates) != 0
        ]
        + 2
    )


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def respects_boundaries(definition: dict) -> bool:
    """Return whether every tokenizer component is known not to use context across a safe boundary."""
    *split_steps, last_step = _get_component_steps(
        definition["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    return (
        last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and split_steps == ([] if last_step.get("use_regex", True) else [_WORD_SPLIT])
        and all(
            step in _LOCAL_NORMALIZERS
            for step in _get_component_steps(definition["normalizer"], "normalizers")
        )
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )


class BatchEncoder:
    """Encodes batches of UTF-8 texts without special tokens, truncation or padding.

    Texts are not split if the tokenizer may use context across boundaries. Invalid UTF-8 is decoded as U+FFFD.
    """

    def __init__(
        self,
        definition: str,
        window_bytes: int = WINDOW_BYTES,
        remembered: int = PIECE_CACHE_CAPACITY,
    ):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits = respects_boundaries(json.loads(definition))
        self._symbols = {
            ord(char): self._model_symbols(char)
            for char in f" {_LETTERS}"
            if self._splits
        }
        self._merge = self._tokenizer.model.tokenize
        self._window_bytes = window_bytes
        self._memory = PieceCache(remembered)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        counts = np.zeros(len(texts), np.int64)
        for first_text_idx, window_counts, _ in self._windows(texts):
            counts[
                first_text_idx : first_text_idx + len(window_counts)
            ] += window_counts
        return counts

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets delimiting each text."""
        counts = np.zeros(len(texts), np.int64)
        id_chunks = [np.empty(0, ID_TYPE)]
        for first_text_idx, window_counts, ids in self._windows(texts):
            counts[
                first_text_idx : first_text_idx + len(window_counts)
            ] += window_counts
            id_chunks.append(ids)
        return np.insert(
            np.concatenate(id_chunks), counts.cumsum(), end_id
        ), lengths_to_offsets(counts + 1)

    def _windows(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the first text's index, the token count per text and the token ids for each byte window."""
        data, offsets = flatten(texts)
        start = 0
        while start < len(data):
            bounds = self._cuts(data, offsets, start)
            ids, id_offsets = flatten(
                self._look_up(as_binary(data[start : bounds[-1]], bounds - start))
            )
            first = np.searchsorted(offsets, start, "right") - 1
            last = np.searchsorted(offsets, bounds[-1])
            piece_offsets = np.searchsorted(
                bounds, offsets[first : last + 1].clip(start, bounds[-1])
            )
            yield first, np.diff(
                id_offsets[piece_offsets]
            ) // ID_TYPE.itemsize, ids.view(ID_TYPE)
            start = bounds[-1]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray, start: int) -> np.ndarray:
        """Return the safe boundaries and text ends in the window at ``start``, doubling its size until a piece fits."""
        size = self._window_bytes
        while True:
            window = data[start : start + size]
            is_boundary = np.zeros(len(window) + 1, bool)
            is_boundary[0] = is_boundary[
                offsets[(offsets >= start) & (offsets <= start + size)] - start
            ] = True
            if self._splits:
                is_boundary[find_safe_boundaries(window)] = True
            if len(bounds := np.flatnonzero(is_boundary)) > 1:
                return bounds + start
            size *= 2

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece. Only cache misses are converted to Python objects."""
        cached_ids = self._memory.recall(pieces)
        if not cached_ids.null_count:
            return cached_ids
        misses = pieces.filter(is_miss := cached_ids.is_null()).dictionary_encode()
        encoded = [b""] * len(misses.dictionary)
        for idx, ids in self._encode_new(
            misses.dictionary.to_numpy(zero_copy_only=False).tolist()
        ):
            encoded[idx] = array("I", ids).tobytes()
        new_ids = pa.array(encoded, pa.large_binary())
        is_cacheable = (
            pc.binary_length(misses.dictionary).to_numpy() <= MAX_CACHED_PIECE_BYTES
        )
        self._memory.add(
            misses.dictionary.filter(is_cacheable), new_ids.filter(is_cacheable)
        )
        return pc.replace_with_mask(cached_ids, is_miss, new_ids.take(misses.indices))

    def _encode_new(self, pieces: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """Encode uncached pieces, in small batches because the library's results are memory-intensive.

        A plain word is a single pre-token, so it can skip normalization and pre-tokenization, the most expensive steps.
        """
        batches, total_bytes = defaultdict(dict), 0
        for idx, piece in enumerate(pieces):
            text = piece.decode(errors="replace")
            if self._splits and _PLAIN_WORD.fullmatch(text):
                yield idx, [
                    token.id for token in self._merge(text.translate(self._symbols))
                ]
            else:
                total_bytes += len(piece)
                batches[total_bytes // LIBRARY_BATCH_BYTES][idx] = text
        for batch in batches.values():
            encodings = self._tokenizer.encode_batch_fast(
                list(batch.values()), add_special_tokens=False
            )
            yield from zip(batch, (encoding.ids for encoding in encodings), strict=True)

    def _model_symbols(self, char: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(char) if normalizer else char
        return "".join(
            symbols for symbols, _ in pre_tokenizer.pre_tokenize_str(normalized)
        )


def broadcast_tokenizer(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """Broadcast a driver-local tokenizer file to the executors. Its size scales with the vocabulary."""
    return spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> BatchEncoder:
    """Return the encoder shared by a worker process's tasks. Parallelism is disabled because a task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return BatchEncoder(definition)
