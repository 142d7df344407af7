"""Detection of license notices and license texts using ordered signature rules.

Each text is first normalized to lowercase words joined by single spaces, so punctuation, line breaks
and comment markers don't affect matching. A rule's regex runs only on texts that contain its
keyword. Overlapping matches are then resolved by priority and containment.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cache
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.llm.batches import map_texts, runs, as_utf8_bytes
from tetralens.llm.documents import doc_id
from tetralens.llm.hashes import SortedHashIndex
from tetralens.llm.words import NOT_PUNCTUATION, WordSpans
from tetralens.operators.python_tasks import Columns

# Macros for rule patterns: an optional "version" prefix, and a gap of up to twelve words.
_PATTERN_MACROS = {"<v>": "(?:v ?|ver |version )?", "<gap>": "(?: [^ ]+){0,12}?"}

_DETECTIONS_SCHEMA = (
    "detections array<struct<rule: string, label: string, start: bigint, end: bigint, "
    "priority: int, suppressed: boolean>>"
)


class Rule(NamedTuple):
    """``pattern`` matches whole words and must contain ``keyword``; ``priority`` is 1 to 100.

    A rule without a label matches known false positives in order to suppress them.
    """

    label: str | None
    priority: int
    keyword: str
    pattern: str


class Detection(NamedTuple):
    """A match of the pattern ``rule``, from word offset ``start`` to ``end`` (exclusive)."""

    rule: str
    label: str | None
    start: int
    end: int
    priority: int
    suppressed: bool = False


@cache
def standard_rules() -> tuple[Rule, ...]:
    """Load the rules from ``license_rules.txt`` in file order."""
    lines = (
        files(__package__).joinpath("license_rules.txt").read_text("utf-8").splitlines()
    )
    fields = (
        line.split(None, 3) for line in lines if line and not line.startswith("#")
    )
    return tuple(
        Rule(None if label == "-" else label, int(priority), keyword, pattern)
        for label, priority, keyword, pattern in fields
    )


@cache
def compile_pattern(pattern: str) -> re.Pattern[bytes]:
    """Expand macros and compile a rule's regex. It starts with a literal space for fast matching."""
    for macro, expansion in _PATTERN_MACROS.items():
        pattern = pattern.replace(macro, expansion)
    return re.compile(f" (?:{pattern})(?= )".encode())


class LicenseScanner:
    """Matches license rules, using an inverted index of keywords to select candidate rules."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        rule_ids_by_keyword: dict[bytes, list[int]] = {}
        for rule_id, rule in enumerate(rules):
            rule_ids_by_keyword.setdefault(rule.keyword.encode(), []).append(rule_id)
        keywords = WordSpans(list(rule_ids_by_keyword), NOT_PUNCTUATION, lower=True)
        if (keywords.counts != 1).any():
            raise ValueError("The keyword of a rule must be a single word")
        self._rules = rules
        self._gates = list(rule_ids_by_keyword.values())
        self._keywords = SortedHashIndex(
            keywords.hashes, np.arange(len(rule_ids_by_keyword))
        )

    def scan(self, texts: list[bytes]) -> tuple[np.ndarray, list[list[Detection]]]:
        """Return the word count and the detections for each text."""
        words = WordSpans(texts, NOT_PUNCTUATION, lower=True)
        word_positions, index_positions = self._keywords.find(words.hashes)
        text_indices = np.searchsorted(words.offsets, word_positions, "right") - 1
        detections = [[] for _ in texts]
        for start, count in zip(*runs(text_indices), strict=True):
            keyword_ids = set(
                self._keywords.columns[0][
                    index_positions[start : start + count]
                ].tolist()
            )
            rule_ids = sorted(
                rule_id
                for keyword_id in keyword_ids
                for rule_id in self._gates[keyword_id]
            )
            matches = self._detect(texts[text_indices[start]], rule_ids)
            detections[text_indices[start]] = resolve_overlaps(list(matches))
        return words.counts, detections

    def _detect(self, text: bytes, rule_ids: list[int]) -> Iterator[Detection]:
        normalized, word_offsets = WordSpans(
            [text], NOT_PUNCTUATION, lower=True
        ).joined()
        padded = b" " + normalized
        for label, priority, _, pattern in (
            self._rules[rule_id] for rule_id in rule_ids
        ):
            for match in compile_pattern(pattern).finditer(padded):
                start, end = word_offsets.searchsorted(match.span()).tolist()
                yield Detection(pattern, label, start, end, priority)


def resolve_overlaps(detections: list[Detection]) -> list[Detection]:
    """Flag suppressed detections and return all detections sorted by position in the text.

    Detections are processed by descending priority, then descending length, then input order. A
    detection is suppressed if it is contained in one already processed, or if it overlaps an
    unsuppressed detection of higher priority.
    """
    size = max((detection.end for detection in detections), default=0)
    max_priority = np.zeros(size, int)
    max_end = np.zeros(size, int)
    resolved = []
    for detection in sorted(detections, key=lambda d: (-d.priority, d.start - d.end)):
        span = slice(detection.start, detection.end)
        is_contained = max_end[detection.start] >= detection.end
        suppressed = bool(is_contained or max_priority[span].max() > detection.priority)
        if not suppressed:
            max_priority[span] = detection.priority
        max_end[span] = np.maximum(max_end[span], detection.end)
        resolved.append(detection._replace(suppressed=suppressed))
    return sorted(resolved, key=lambda d: (d.start, -d.end))


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` for every row.

    ``detections`` lists every match, including suppressed ones. ``labels`` holds the sorted distinct
    labels of the unsuppressed matches, and ``score`` is their highest priority divided by 100. A
    text with no matches, such as a null or empty one, gets empty lists and a score of 0. Null and
    duplicate ids are passed through, other columns are ignored, and empty input produces empty output.
    """
    scanner = LicenseScanner(standard_rules() if rules is None else rules)

    def scan_batch(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
        return [batch["doc_id"], *scanner.scan(texts)]

    schema = f"doc_id bigint, n_words bigint, {_DETECTIONS_SCHEMA}"
    active_detections = F.expr(
        "filter(detections, d -> NOT d.suppressed AND d.label IS NOT NULL)"
    )
    return map_texts(
        docs.select(doc_id(), as_utf8_bytes()), scan_batch, schema
    ).withColumns(
        {
            "labels": F.sort_array(F.array_distinct(active_detections["label"])),
            "score": F.zeroifnull(F.array_max(active_detections["priority"])) / 100,
        }
    )
