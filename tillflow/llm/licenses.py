"""Detect license texts and notices in documents by patience alignment against templates.

Words that occur exactly once in both the template and the text are anchors. The longest sequence of
anchors in the same order on both sides is kept, and the gaps between them are aligned recursively,
since more words are unique within a gap. Shared word trigrams (seeds) select the regions of a long
text to align: a window around each seed, and the full span of a seed chain, however large its gaps.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillflow.functions import to_columns
from tillflow.llm import spdx
from tillflow.llm.license_texts import (
    CATEGORIES,
    ALL_RIGHTS_RESERVED,
    SPDX_CATEGORIES,
    TEMPLATES,
    LicenseTemplate,
)
from tillflow.llm.runtime import make_arrow_udf, quoted
from tillflow.llm.words import split_alphanumeric, window_hashes

_SEED_WORDS = 3
_FILTER_BITS = np.uint64(20)

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "binding": pa.bool_(),
    }
)
_MATCHES_DDL = """array<struct<
    license: string, category: string, coverage: double, start: int, end: int, binding: boolean>>"""


def longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        chain = (pair, chains[pile - 1] if pile else None)
        pile_tops[pile : pile + 1], chains[pile : pile + 1] = [pair[1]], [chain]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _find_unique_word_positions(words: Sequence, start: int, stop: int) -> dict:
    counts = Counter(words[start:stop])
    return {words[pos]: pos for pos in range(start, stop) if counts[words[pos]] == 1}


def align(template: Sequence, text: Sequence) -> list[tuple[int, int]]:
    """Return the (template, text) positions of matching words, increasing on both sides."""
    aligned = []
    gaps = [(0, len(template), 0, len(text))]
    while gaps:
        left, right, start, stop = gaps.pop()
        # Extend each anchor over adjacent matching words, whether or not they are unique.
        while 0 < left < right and start < stop and template[left] == text[start]:
            aligned.append((left, start))
            left, start = left + 1, start + 1
        has_right_anchor = right < len(template)
        while (
            has_right_anchor
            and left < right
            and start < stop
            and template[right - 1] == text[stop - 1]
        ):
            right, stop = right - 1, stop - 1
            aligned.append((right, stop))
        text_positions = _find_unique_word_positions(text, start, stop)
        template_positions = _find_unique_word_positions(template, left, right).items()
        anchors = longest_increasing_subsequence(
            [
                (pos, text_positions[w])
                for w, pos in template_positions
                if w in text_positions
            ]
        )
        aligned += anchors
        if anchors:
            boundaries = [(left - 1, start - 1), *anchors, (right, stop)]
            gaps += [
                (a + 1, b, c + 1, d)
                for (a, c), (b, d) in zip(boundaries, boundaries[1:])
            ]
    return sorted(aligned)


class _Match(NamedTuple):
    fit: int
    template: int
    coverage: float
    places: list[int]
    # True if the match reaches both ends of the template, so no seed chain could extend it.
    whole: bool


def _hash_words(text: str) -> np.ndarray:
    return split_alphanumeric(pa.array([text])).hashes()


class LicenseScanner:
    """Finds templates that have at least ``min_coverage`` of their words aligned with a text."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._templates = templates
        self._min_coverage = min_coverage
        self._words = [_hash_words(template.text).tolist() for template in templates]
        self._key_words = [
            set(_hash_words(template.key_words).tolist()) for template in templates
        ]
        self._seeds: dict[int, list[tuple[int, int]]] = {}
        for template_idx, words in enumerate(self._words):
            if len(words) < _SEED_WORDS:
                raise ValueError(f"a template needs at least {_SEED_WORDS} words")
            seeds = window_hashes(np.array(words, np.uint64), _SEED_WORDS)[
                : 1 - _SEED_WORDS
            ]
            for pos, seed in enumerate(seeds.tolist()):
                self._seeds.setdefault(seed, []).append((template_idx, pos))

    def scan(self, texts: pa.Array) -> pa.ListArray:
        words = split_alphanumeric(texts)
        hashes = words.hashes()
        ngram_hashes = window_hashes(hashes, _SEED_WORDS)
        shift = np.uint64(64) - _FILTER_BITS
        seed_filter = np.zeros(2**_FILTER_BITS, bool)
        seed_filter[np.array(list(self._seeds), np.uint64) >> shift] = True
        hits = np.flatnonzero(seed_filter[ngram_hashes >> shift])
        # Seeds by text and template, as (position in the text, offset in the template).
        seeds: dict[int, dict[int, list[tuple[int, int]]]] = {}
        text_indices = np.searchsorted(words.offsets, hits, "right") - 1
        for text_idx, pos, ngram_hash in zip(
            text_indices.tolist(), hits.tolist(), ngram_hashes[hits].tolist()
        ):
            for template_idx, offset in reversed(self._seeds.get(ngram_hash, ())):
                seeds.setdefault(text_idx, {}).setdefault(template_idx, []).append(
                    (pos, offset)
                )

        results = [[] for _ in range(len(texts))]
        for text_idx, seeds_by_template in seeds.items():
            bounds = words.offsets[text_idx : text_idx + 2].tolist()
            matches = _remove_overlaps(
                [
                    match
                    for template_idx, template_seeds in seeds_by_template.items()
                    for match in self._matches(
                        template_idx, template_seeds, hashes, *bounds
                    )
                ]
            )
            if matches:
                spans = [
                    (words.starts[m.places[0]], words.ends[m.places[-1]])
                    for m in matches
                ]
                results[text_idx] = [
                    (*self._templates[match.template][:2], match.coverage, *span, True)
                    for match, span in zip(
                        matches, words.code_points(text_idx, np.array(spans))
                    )
                ]
        has_spdx_tag = pc.match_substring(pc.ascii_lower(texts), spdx.TAG.lower())
        for text_idx in pc.indices_nonzero(has_spdx_tag).to_pylist():
            results[text_idx] = _add_spdx_matches(
                results[text_idx], texts[text_idx].as_py()
            )
        return pa.array(map(_resolve_binding_matches, results), pa.list_(_MATCH_TYPE))

    def _matches(
        self,
        template_idx: int,
        seeds: list[tuple],
        hashes: np.ndarray,
        text_start: int,
        text_stop: int,
    ) -> Iterator[_Match]:
        """Yield candidate matches of one template in one text.

        Contiguous copies are aligned first, one at a time, because adjacent copies have no unique
        words to anchor on. In each remaining region, the longest chain of seeds in template order
        is aligned end to end, and the search repeats on both sides of each new match.
        """
        template_len = len(self._words[template_idx])
        slack = template_len // 4 + 1
        last_start = None
        matched_spans = set()
        for candidate_start in sorted({pos - offset for pos, offset in seeds}):
            if last_start is None or candidate_start - last_start > slack // 2:
                last_start, stop = candidate_start, min(
                    text_stop, candidate_start + template_len + slack
                )
                if match := self._aligned(
                    template_idx, hashes, max(text_start, candidate_start - slack), stop
                ):
                    if match.whole:
                        matched_spans.add((match.places[0], match.places[-1] + 1))
                    yield match
        boundaries = [
            (text_start, text_start),
            *sorted(matched_spans),
            (text_stop, text_stop),
        ]
        regions = [
            (start, stop) for (_, start), (stop, _) in zip(boundaries, boundaries[1:])
        ]
        while regions:
            start, stop = regions.pop()
            region_seeds = seeds[
                bisect_left(seeds, (start,)) : bisect_left(seeds, (stop,))
            ]
            if len(chain := longest_increasing_subsequence(region_seeds)) > 1:
                first, last = (pos - offset for pos, offset in (chain[0], chain[-1]))
                span = max(start, first - slack), min(stop, last + template_len + slack)
                if match := self._aligned(template_idx, hashes, *span):
                    regions += [(start, match.places[0]), (match.places[-1] + 1, stop)]
                    yield match

    def _aligned(
        self, template_idx: int, hashes: np.ndarray, start: int, stop: int
    ) -> _Match | None:
        template = self._words[template_idx]
        aligned = align(template, hashes[start:stop].tolist())
        coverage = len(aligned) / len(template)
        matched_words = {template[pos] for pos, _ in aligned}
        if (
            coverage < self._min_coverage
            or not self._key_words[template_idx] <= matched_words
        ):
            return None
        positions = [start + pos for _, pos in aligned]
        # Each insertion is penalized once, regardless of its length.
        penalty = (
            len(template)
            - len(aligned)
            + sum(b > a + 1 for a, b in zip(positions, positions[1:]))
        )
        is_complete = (
            aligned[0][0] < _SEED_WORDS
            and aligned[-1][0] >= len(template) - _SEED_WORDS
        )
        return _Match(
            len(aligned) - penalty, template_idx, coverage, positions, is_complete
        )


def _remove_overlaps(matches: list[_Match]) -> list[_Match]:
    """Keep the best fit among overlapping matches, breaking ties by coverage and template order."""
    selected, used_positions = [], set()
    for match in sorted(
        matches, key=lambda m: (-m.fit, -m.coverage, m.template, m.places)
    ):
        if used_positions.isdisjoint(match.places):
            used_positions.update(match.places)
            selected.append(match)
    return selected


def _add_spdx_matches(matches: list[tuple], text: str) -> list[tuple]:
    """Add licenses from SPDX tags, replacing any template match that starts inside one."""
    tag_matches = [
        (name, SPDX_CATEGORIES[name], 1.0, *span, is_binding)
        for (name, *span), is_binding in spdx.find_tagged_licenses(text)
    ]
    tagged_positions = {
        pos for *_, start, end, _ in tag_matches for pos in range(start, end)
    }
    return [
        match for match in matches if match[3] not in tagged_positions
    ] + tag_matches


def _resolve_binding_matches(matches: list[tuple]) -> list[tuple]:
    """Mark "all rights reserved" as non-binding if a license also matched, and sort by position."""
    has_license = any(name != ALL_RIGHTS_RESERVED for name, *_ in matches)
    resolved = (
        (*match[:5], match[5] and not (has_license and match[0] == ALL_RIGHTS_RESERVED))
        for match in matches
    )
    return sorted(resolved, key=lambda match: match[3])


def scan(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add the ``licenses`` found anywhere in ``text``, and the most restrictive ``category``.

    Each match has an identifier, a category, the fraction of template words that align, and a span
    in code points. Case, punctuation and line breaks are ignored. A match requires three
    consecutive template words and may contain insertions of any length. Only ``binding`` matches
    determine the category: "all rights reserved" is not binding alongside a license, and among the
    alternatives in an SPDX tag only the least restrictive is. Unknown SPDX identifiers are skipped.

    Null and empty texts have no licenses and a null category, and empty input returns no rows. Each
    row is scanned independently, without a shuffle. Other columns pass through unless they share a
    name with an output column.
    """
    scan_udf = make_arrow_udf(
        docs.sparkSession, LicenseScanner(templates, min_coverage).scan, _MATCHES_DDL
    )
    category_cases = " ".join(
        f"WHEN exists(licenses, m -> m.binding AND m.category = {quoted(category)}) THEN {quoted(category)}"
        for category in reversed(CATEGORIES)
    )
    scanned = docs.withColumn("licenses", scan_udf("text"))
    return scanned.withColumn("category", *to_columns(f"CASE {category_cases} END"))
