"""Parse ``SPDX-License-Identifier`` tags and determine which of their licenses are binding."""

import re
from collections import deque
from collections.abc import Iterator

from tillflow.llm.license_texts import CATEGORIES, SPDX_CATEGORIES

TAG = "SPDX-License-Identifier"

_TAGGED_LINE = re.compile(f"{TAG}:(.*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*")
_CANONICAL_NAMES = {name.lower(): name for name in SPDX_CATEGORIES}
# Opening parentheses nested deeper than this are ignored.
_MAX_DEPTH = 32

# License name with its start and end offsets in code points.
LicenseSpan = tuple[str, int, int]


def find_tagged_licenses(text: str) -> Iterator[tuple[LicenseSpan, bool]]:
    """Yield each known tagged license and whether it is binding. OR picks the least restrictive."""
    for tag_match in _TAGGED_LINE.finditer(text):
        tokens = deque(_TOKEN.finditer(text, *tag_match.span(1)))
        licenses, binding_licenses = (
            list(filter(None, map(_resolve_license, tokens))),
            set(),
        )
        while tokens:
            binding_licenses |= _parse_least_restrictive(tokens, 0)
        yield from ((span, span in binding_licenses) for span in licenses)


def _resolve_license(token: re.Match) -> LicenseSpan | None:
    name = _CANONICAL_NAMES.get(
        token[0].lower().removesuffix("-only").removesuffix("-or-later")
    )
    return name and (name, *token.span())


def _parse_least_restrictive(tokens: deque[re.Match], depth: int) -> set[LicenseSpan]:
    """Parse up to a closing parenthesis. Licenses not separated by OR are combined with AND."""
    alternatives = [set()]
    while tokens and (token := tokens.popleft())[0] != ")":
        if token[0].upper() == "OR":
            alternatives.append(set())
        elif token[0] == "(" and depth < _MAX_DEPTH:
            alternatives[-1] |= _parse_least_restrictive(tokens, depth + 1)
        elif license_span := _resolve_license(token):
            alternatives[-1].add(license_span)
    return min(filter(None, alternatives), key=_max_restrictiveness, default=set())


def _max_restrictiveness(licenses: set[LicenseSpan]) -> int:
    return max(CATEGORIES.index(SPDX_CATEGORIES[name]) for name, *_ in licenses)
