"""License detection using prioritized signature rules.

Text is tokenized into words: runs of a-z, digits and non-ASCII characters, with A-Z lowercased. Rules are regular
expressions matched against these words joined by single spaces, so punctuation, markup and line breaks are ignored.
A keyword prefilter skips most texts: a rule runs only if the text contains one of its keywords.

Overlapping matches are resolved in descending priority. A match is suppressed if it overlaps an unsuppressed match of
higher priority, or is contained in one of equal priority; for identical spans, the earlier rule wins. As a result, "GNU
Lesser General Public License, version 2.1" is reported once, without the licenses its substrings would match.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from importlib.resources import files
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimloom.llm.documents import Batches, doc_id, map_batches, text_bytes

TOP_PRIORITY = 100
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_DETECTION_SCHEMA = "rule: long, label: string, priority: long, start: long, stop: long, suppressed: boolean"


class Rule(NamedTuple):
    """A license signature. Every match must contain one of the ``keywords``. Unlabelled rules only suppress others."""

    label: str | None
    priority: int
    keywords: tuple[str, ...]
    pattern: str


class Detection(NamedTuple):
    """A match of the rule at index ``rule``, spanning zero-based word offsets ``start`` to ``stop`` (exclusive)."""

    rule: int
    label: str | None
    priority: int
    start: int
    stop: int
    suppressed: bool = False


_DETECTION_TYPE = pa.struct(
    zip(
        Detection._fields,
        ["int64", "string", "int64", "int64", "int64", "bool"],
        strict=True,
    )
)


def parse_rules(text: str) -> tuple[Rule, ...]:
    """Parse rules in the format documented in ``license_rules.txt``."""
    rules, macros, priority = [], {}, TOP_PRIORITY

    def expand(pattern: str) -> str:
        return re.sub(r"<([a-z]+)>", lambda match: f"(?:{macros[match[1]]})", pattern)

    for line in map(str.strip, text.splitlines()):
        if section := re.match(r"\[(\d+)\]", line):
            priority = int(section[1])
        elif macro := re.fullmatch(r"<([a-z]+)> += (.+)", line):
            macros[macro[1]] = expand(macro[2])
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            rules.append(
                Rule(
                    None if label == "-" else label,
                    priority,
                    tuple(keywords.split(",")),
                    expand(pattern),
                )
            )
    return tuple(rules)


@cache
def standard_rules() -> tuple[Rule, ...]:
    """Load the built-in rules for software, content, data and model licenses."""
    return parse_rules(
        (files(__package__) / "license_rules.txt").read_text(encoding="utf-8")
    )


def build_phrase_rules(labels: Mapping[str, str], priority: int) -> tuple[Rule, ...]:
    """Build one rule per literal phrase from a phrase-to-label mapping."""
    phrases = [
        (phrase.encode().translate(_NORMALIZATION_TABLE).split(), label)
        for phrase, label in labels.items()
    ]
    return tuple(
        Rule(label, priority, (words[0].decode(),), b" ".join(words).decode())
        for words, label in phrases
    )


class LicenseScanner:
    """Applies rules to individual texts. Each rule is compiled lazily, when one of its keywords is first seen."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._gated = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated[keyword.encode()].append(rule_id)
        self._keywords = frozenset(self._gated)
        self._compiled = cache(
            lambda rule_id: re.compile(f" (?:{rules[rule_id].pattern})(?= )".encode())
        )

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the text's word count and all detections, sorted by start offset."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        rule_ids = {
            rule_id
            for keyword in self._keywords.intersection(words)
            for rule_id in self._gated[keyword]
        }
        line = b" %s " % b" ".join(words) if rule_ids else b""
        matches = [
            (rule_id, match.span())
            for rule_id in rule_ids
            for match in self._compiled(rule_id).finditer(line)
        ]
        if not matches:
            return len(words), []
        spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == ord(" "))
        detections = [
            Detection(i, *self._rules[i][:2], *spaces.searchsorted(span).tolist())
            for i, span in matches
        ]
        return len(words), sorted(
            _resolve_overlaps(detections, len(words)), key=lambda d: (d.start, d.rule)
        )


def _resolve_overlaps(
    detections: list[Detection], word_count: int
) -> Iterator[Detection]:
    word_priorities = np.full(word_count, -1)
    sorted_detections = sorted(
        detections,
        key=lambda match: (-match.priority, match.start, -match.stop, match.rule),
    )
    for priority, matches in groupby(sorted_detections, lambda match: match.priority):
        max_stop = 0
        for match in matches:
            suppressed = bool(
                match.stop <= max_stop
                or word_priorities[match.start : match.stop].max() > priority
            )
            if not suppressed:
                word_priorities[match.start : match.stop], max_stop = (
                    priority,
                    match.stop,
                )
            yield match._replace(suppressed=suppressed)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, all ``detections``, sorted unsuppressed ``labels`` and ``score``.

    The score is the highest priority among labelled, unsuppressed detections, scaled to [0, 1], or 0 if there are none.
    Texts are scanned in full; null and empty texts have no words. Each input row yields one output row, even if its id
    is null or duplicated. Other columns are ignored, and empty input returns no rows. No shuffle is required.
    """
    rules = standard_rules() if rules is None else rules

    def scan_partition(batches: Batches) -> Batches:
        scanner = LicenseScanner(rules)
        for batch in filter(len, batches):
            word_counts, detections = zip(
                *(scanner.scan(text.as_py()) for text in batch["text"]), strict=True
            )
            columns = [
                batch["doc_id"],
                pa.array(word_counts),
                pa.array(detections, pa.list_(_DETECTION_TYPE)),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_words", "detections"])

    schema = f"doc_id long, n_words long, detections array<struct<{_DETECTION_SCHEMA}>>"
    unsuppressed_expr = (
        "filter(detections, found -> NOT found.suppressed AND found.label IS NOT NULL)"
    )
    return map_batches(
        docs.select(doc_id(), text_bytes()), scan_partition, schema
    ).selectExpr(
        "*",
        f"sort_array(array_distinct({unsuppressed_expr}.label)) AS labels",
        f"coalesce(array_max({unsuppressed_expr}.priority), 0) / {TOP_PRIORITY} AS score",
    )
