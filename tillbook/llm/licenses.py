"""Detects short licence notices in text, using fuzzy matching to tolerate typos and OCR errors.

A notice that allows `k` edits is split into `k + 1` seeds, so by the pigeonhole principle every occurrence
contains at least one exact seed. An Aho-Corasick automaton finds all seeds in a single pass over the text,
and fuzzy matching runs only on a small window around each hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.documents import doc_id, text_bytes
from tillbook.llm.tasks import Columns, map_partitions, text_chunks
from tillbook.llm.words import ALPHANUMERIC_WORD, NON_ALPHANUMERIC

_NON_ALPHANUMERIC_TO_SPACE = bytes.maketrans(
    NON_ALPHANUMERIC, b" " * len(NON_ALPHANUMERIC)
)
_SCHEMA = (
    "doc_id long, n_words long, "
    "spans array<struct<label: string, wording: string, edits: int, word: long, start: long, end: long>>"
)


@dataclass(frozen=True)
class Notice:
    """A phrase that indicates a licence, with the maximum Levenshtein distance allowed for a match."""

    label: str
    wording: str
    max_edits: int = 0


# These bare licence names must match exactly, because one edit can turn them into common phrases.
LICENSE_NAMES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)
# Standard short notices and distinctive phrases from the licence texts.
NOTICES = (
    *LICENSE_NAMES,
    Notice("mit", "under the mit license", 1),
    Notice("mit", "spdx license identifier mit", 1),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("apache", "under the apache license", 2),
    Notice("apache", "apache license version 2 0", 3),
    Notice("apache", "spdx license identifier apache 2 0", 2),
    Notice("gpl", "gnu general public license", 3),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution 4 0", 2),
    Notice("cc-by", "under cc by 4 0", 1),
    Notice("cc-by-sa", "under cc by sa", 1),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nd", "cc by nd"),
    Notice("public-domain", "released into the public domain", 3),
    Notice("proprietary", "all rights reserved", 2),
)


class _Match(NamedTuple):
    """A notice match, with character offsets into the normalised text."""

    start: int
    end: int
    edits: int
    notice: int


def scan_licenses(
    documents: DataFrame, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Return `doc_id`, `n_words`, `spans`, their sorted `labels` and a `score` per input row, without a shuffle.

    Texts and notices are normalised to alphanumeric words separated by single spaces, with ASCII letters
    lowercased. Matches cover whole words. Each span has its notice, edit count, first `word` index, and `start` and
    `end` code point offsets in the original text. Overlapping spans of the same notice are resolved by fewest
    edits, then leftmost position. The score is the highest `1 - edits / length(wording)`, or 0 with no spans.

    Null and empty texts have no words or spans, and long texts are not truncated. Null ids and duplicate rows
    are preserved, extra columns are ignored, and empty input gives an empty result.
    """
    for notice in notices:
        if not 0 <= notice.max_edits < len(_normalise_text(notice.wording.encode())):
            raise ValueError(f"{notice} must have more characters than edits")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        scanner = _LicenseScanner(notices)
        for chunk in text_chunks(batches):
            n_words, spans = zip(*map(scanner.scan, chunk["text"].to_pylist()))
            yield {"doc_id": chunk["doc_id"], "n_words": n_words, "spans": spans}

    similarities = F.transform(
        "spans", lambda span: 1 - span["edits"] / F.length(span["wording"])
    )
    return map_partitions(
        documents.select(doc_id(), text_bytes()), scan_partition, _SCHEMA
    ).withColumns(
        {
            "labels": F.array_sort(F.array_distinct("spans.label")),
            "score": F.coalesce(F.array_max(similarities), F.lit(0.0)),
        }
    )


def _normalise_text(text: bytes) -> str:
    return b" ".join(text.translate(_NON_ALPHANUMERIC_TO_SPACE).lower().split()).decode(
        errors="replace"
    )


class _LicenseScanner:
    def __init__(self, notices: Sequence[Notice]):
        self.notices = [
            Notice(n.label, _normalise_text(n.wording.encode()), n.max_edits)
            for n in notices
        ]
        self.patterns = [
            [
                regex.compile(rf" (?:{regex.escape(n.wording)}){{e<={edits}}} ")
                for edits in range(n.max_edits + 1)
            ]
            for n in self.notices
        ]
        self.seeds = ahocorasick.Automaton()
        for notice_idx, notice in enumerate(self.notices):
            num_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(notice.wording) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seed = notice.wording[start:end]
                self.seeds.add_word(
                    seed, [*self.seeds.get(seed, []), (notice_idx, end)]
                )
        self.seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and the matched spans, sorted by start offset."""
        normalised = _normalise_text(text)
        padded = f" {normalised} "
        hits = self.seeds.iter(padded) if self.notices else ()
        candidates = {
            (notice_idx, last + 1 - end)
            for last, entries in hits
            for notice_idx, end in entries
        }
        matches = _drop_overlapping_matches(
            {
                match
                for candidate in candidates
                for match in self._verified(padded, *candidate)
            }
        )
        return normalised.count(" ") + bool(normalised), (
            self._spans(text, normalised, matches) if matches else []
        )

    def _verified(
        self, padded: str, notice_idx: int, expected_start: int
    ) -> list[_Match]:
        """Return the whole-word match with the fewest edits near `expected_start`, if any."""
        notice = self.notices[notice_idx]
        margin = notice.max_edits + 1
        start = max(expected_start - margin, 0)
        end = expected_start + len(notice.wording) + margin
        for edits, pattern in enumerate(self.patterns[notice_idx]):
            if match := pattern.search(padded, start, end):
                return [_Match(match.start(), match.end() - 2, edits, notice_idx)]
        return []

    def _spans(
        self, text: bytes, normalised: str, matches: list[_Match]
    ) -> list[tuple]:
        word_starts = lengths_to_offsets(
            [
                len(word) + 1
                for word in normalised[: max(m.end for m in matches)].split(" ")
            ]
        )
        source_words = re.finditer(ALPHANUMERIC_WORD, text.decode(errors="replace"))
        source_spans = [word.span() for word in islice(source_words, len(word_starts))]
        spans = []
        for match in matches:
            first, last = (
                np.searchsorted(word_starts, [match.start, match.end - 1], side="right")
                - 1
            )
            notice = self.notices[match.notice]
            spans.append(
                (
                    notice.label,
                    notice.wording,
                    match.edits,
                    first,
                    source_spans[first][0],
                    source_spans[last][1],
                )
            )
        return spans


def _drop_overlapping_matches(matches: set[_Match]) -> list[_Match]:
    selected: list[_Match] = []
    for match in sorted(matches, key=lambda m: (m.notice, m.start, m.end)):
        if (
            not selected
            or selected[-1].notice != match.notice
            or selected[-1].end <= match.start
        ):
            selected.append(match)
        elif match.edits < selected[-1].edits:
            selected[-1] = match
    return sorted(selected)
