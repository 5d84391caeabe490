"""Tests for patience alignment and license detection in synthetic documents."""

import re
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    random_words,
    with_conflicting_columns,
)
from tillflow.llm import licenses
from tillflow.llm.license_texts import SPDX_CATEGORIES, TEMPLATES

SCANNER = licenses.LicenseScanner(TEMPLATES, 0.8)


def scan_licenses(*texts) -> list[list[dict]]:
    return SCANNER.scan(pa.array(texts, pa.string())).to_pylist()


def test_longest_increasing_subsequence_matches_brute_force(chance):
    for _ in range(200):
        pairs = list(enumerate(chance.sample(range(9), chance.randrange(9))))
        increasing = [
            list(subsequence)
            for length in range(len(pairs) + 1)
            for subsequence in combinations(pairs, length)
            if all(a[1] < b[1] for a, b in zip(subsequence, subsequence[1:]))
        ]
        longest = licenses.longest_increasing_subsequence(pairs)
        assert longest in increasing and len(longest) == len(increasing[-1])


def test_align_matches_repeated_words_between_anchors():
    template = "a x the y b z the w c"
    text = "the a q the q b q the q c the"
    aligned = licenses.align(template.split(), text.split())
    assert aligned == [(0, 1), (2, 3), (4, 5), (6, 7), (8, 9)]


def test_align_pairs_equal_words_in_order(chance):
    for _ in range(300):
        template, text = (
            random_words(chance, chance.randrange(30), 12) for _ in range(2)
        )
        aligned = licenses.align(template, text)
        assert all(template[a] == text[b] for a, b in aligned)
        assert all(a < c and b < d for (a, b), (c, d) in zip(aligned, aligned[1:]))


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_each_template_is_distinguished_from_similar_licenses(template, chance):
    prefix = f"é🙂 the {' '.join(random_words(chance, 50))} of the "
    comment = template.text.upper().replace("\n", "\n * ")
    ((match,),) = scan_licenses(f"{prefix}{comment} and the rest")
    assert (match["license"], match["coverage"]) == (template.license, 1.0)
    assert (match["start"], match["end"]) == (
        len(prefix),
        len(prefix) + len(comment.rstrip(".:")),
    )


def test_light_edits_lower_coverage_and_heavy_edits_do_not_match():
    words = TEMPLATES[0].text.split()
    lightly_edited, heavily_edited = (
        [w if n % step else "zzz" for n, w in enumerate(words)] for step in (10, 4)
    )
    (match,), *other_results = scan_licenses(
        " ".join(lightly_edited),
        " ".join(heavily_edited),
        " ".join(reversed(words)),
        "Released under the BSD License",
        "All rights",
        "reserved",
    )
    assert match["license"] == "MIT" and 0.85 < match["coverage"] < 0.92
    assert other_results == [[]] * 5


def test_detects_spdx_tags_in_source_files():
    cases = {
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint main;": ["GPL-2.0"],
        "# spdx-license-identifier: LGPL-2.1-only": ["LGPL-2.1"],
        "/* SPDX-License-Identifier: BSD-3-Clause */ All rights reserved.": [
            "BSD-3-Clause",
            "All-Rights-Reserved",
        ],
        **{f"SPDX-License-Identifier: {name}": [name] for name in SPDX_CATEGORIES},
        f"SPDX-License-Identifier: {'(' * 5000}MIT) OR )) ISC": ["MIT", "ISC"],
        "SPDX-License-Identifier: GPL-1.0": [],
        "An SPDX license identifier is a short name.": [],
    }
    actual = [
        [match["license"] for match in matches] for matches in scan_licenses(*cases)
    ]
    assert actual == list(cases.values())


def test_scan_matches_full_text_alignment_despite_insertions(chance):
    for template in [t for t in TEMPLATES if len(t.text) > 150] * 4:
        template_words = re.findall("[a-z0-9]+", template.text.lower())
        words = list(template_words)
        for pos in sorted(chance.sample(range(4, len(words) - 4, 4), 2), reverse=True):
            words[pos:pos] = random_words(chance, chance.choice([3, 45, 2000]))
        words = random_words(chance, 300) + words + random_words(chance, 300)
        ((match,),) = scan_licenses(" ".join(words))
        expected_coverage = len(licenses.align(template_words, words)) / len(
            template_words
        )
        assert (match["license"], match["coverage"]) == (
            template.license,
            expected_coverage,
        )


@pytest.mark.parametrize(
    ("name", "license"),
    [
        *(
            ("Apache-2.0", "Apache-2.0"),
            ("BSD", "BSD-3-Clause"),
            ("MPL-2.0", "MPL-2.0"),
        ),
        *(("GPL-2", "GPL-2.0"), ("GPL-3", "GPL-3.0")),
        *(("LGPL-2", "LGPL-2.0"), ("LGPL-2.1", "LGPL-2.1"), ("LGPL-3", "LGPL-3.0")),
    ],
)
def test_detects_system_license_files(name, license):
    path = Path("/usr/share/common-licenses", name)
    if not path.exists():
        pytest.skip("this system has no such file")
    (matches,) = scan_licenses(path.read_text())
    assert next(match["license"] for match in matches if match["binding"]) == license


def test_category_is_determined_by_binding_license(spark):
    bsd_text = next(t.text for t in TEMPLATES if t.license == "BSD-2-Clause")
    cases = {
        "SPDX-License-Identifier: MIT AND GPL-3.0-only": "copyleft",
        "SPDX-License-Identifier: GPL-2.0+ WITH Linux-syscall-note OR MIT": "permissive",
        "SPDX-License-Identifier: CC-BY-NC-4.0 AND (CC0-1.0 OR MIT)": "non-commercial",
        "SPDX-License-Identifier: CC-BY-NC-4.0 AND MIT OR CC0-1.0": "public-domain",
        f"Copyright 2020 Someone. All rights reserved. {bsd_text}": "permissive",
        "Copyright 2020 Someone. All rights reserved.": "proprietary",
        "GNU General Public License v3.0": "copyleft",
        "本作品采用CC BY-NC 3.0许可。": "non-commercial",
    }
    scanned_df = licenses.scan(documents(spark, cases))
    assert collect_by_doc_id(scanned_df, "category") == dict(enumerate(cases.values()))


def test_handles_edge_case_rows(spark, chance):
    notice = "Released under the MIT License. "
    long_text = f"{notice * 3}{' '.join(random_words(chance, 200_000))} CC BY-ND 4.0"
    docs = documents(spark, [None, "", long_text, notice, notice])
    scanned_df = licenses.scan(with_conflicting_columns(docs, "category", "licenses"))
    assert_conflicting_columns_preserved(scanned_df)
    expected_categories = {
        0: None,
        1: None,
        2: "proprietary",
        3: "permissive",
        4: "permissive",
    }
    assert collect_by_doc_id(scanned_df, "category") == expected_categories
    assert collect_by_doc_id(scanned_df, "licenses.license")[2] == ["MIT"] * 3 + [
        "CC-BY-ND-4.0"
    ]
    assert licenses.scan(documents(spark, [])).collect() == []
