"""Tests for license detection, using notices embedded in synthetic prose."""

import random
import re

import pytest

from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from tillmart.llm.license_templates import TEMPLATES, LicenseTemplate
from tillmart.llm.licenses import ScanSettings, with_licenses
from tillmart.llm.queries import license_scan, read_table


def make_shingles(text: str, width: int) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(*(words[offset:] for offset in range(width))))


def brute_force_licenses(text: str, templates) -> list[str]:
    """Return licenses for which a template-length window of the text contains at least 80% of the template's shingles."""
    matched = set()
    for license, template_text in templates:
        width = min(5, len(make_shingles(template_text, 1)))
        template_shingles, doc_shingles = make_shingles(
            template_text, width
        ), make_shingles(text, width)
        starts = (
            i for i, shingle in enumerate(doc_shingles) if shingle in template_shingles
        )
        if any(
            len(
                set(doc_shingles[i : i + len(template_shingles)])
                & set(template_shingles)
            )
            >= 0.8 * len(set(template_shingles))
            for i in starts
        ):
            matched.add(license)
    return sorted(matched)


def collect_licenses(scanned_df) -> list[list[str]]:
    return [
        licenses
        for _, licenses in collect_sorted_rows(scanned_df, "doc_id", "matches.license")
    ]


@pytest.mark.parametrize("rows_per_band", [1, 2])
def test_matches_brute_force_for_edited_templates_at_every_offset(spark, rows_per_band):
    rng = random.Random(1)
    templates = [
        LicenseTemplate(f"L{size}", generate_prose(size, size))
        for size in (2, 5, 8, 9, 20, 37, 68, 150)
    ]
    texts = []
    for offset in range(260):
        words = rng.choice(templates).text.split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "edited"
        texts.append(
            f"{generate_prose(1000 + offset, offset)} {' '.join(words)} {generate_prose(2000 + offset, offset % 3 * 50)}"
        )
    actual = collect_licenses(
        with_licenses(
            make_documents(spark, texts),
            templates,
            ScanSettings(rows_per_band=rows_per_band),
        )
    )
    assert actual == [brute_force_licenses(text, templates) for text in texts]
    assert 60 < sum(map(len, actual)) < 200


def test_band_count_bounds_miss_probability_at_lowest_similarity():
    for settings in (
        ScanSettings(),
        ScanSettings(rows_per_band=2, miss_probability=0.01),
    ):
        similarity = settings.lowest_similarity(
            template_shingles=35, window_shingles=128
        )
        assert similarity == 28 / 135
        assert (1 - similarity**settings.rows_per_band) ** settings.bands(
            similarity
        ) <= settings.miss_probability


def test_detects_each_known_license_regardless_of_formatting(spark):
    texts = [
        f"{generate_prose(n, n)}\n# " + template_text.upper().replace(" ", "\n# ", 2)
        for n, (_, template_text) in enumerate(TEMPLATES)
    ]
    assert collect_licenses(with_licenses(make_documents(spark, texts))) == [
        [license] for license, _ in TEMPLATES
    ]


def test_related_license_matches_only_with_separate_header(spark):
    header = "the GNU {} Public License as published by the Free Software Foundation, either version 3 of the License."
    lgpl = header.format("Lesser General")
    gpl = header.format("General")
    edited_gpl = gpl.replace("the License", "that text")
    texts = [
        lgpl,
        " ".join([lgpl] * 500),
        f"{lgpl} {gpl}",
        f"{lgpl} {edited_gpl}",
        edited_gpl,
    ]
    both = ["GPL-3.0", "LGPL-3.0"]
    assert collect_licenses(with_licenses(make_documents(spark, texts))) == [
        ["LGPL-3.0"],
        ["LGPL-3.0"],
        both,
        both,
        ["GPL-3.0"],
    ]


def test_locates_notice_at_end_of_long_text(spark):
    scanned_df = with_licenses(
        make_documents(spark, [generate_prose(1, 400_000) + " All rights reserved."])
    )
    assert [tuple(match) for match in scanned_df.first().matches] == [
        ("All-rights-reserved", 1.0, 400_000, 400_002)
    ]


def test_handles_edge_case_rows_and_ignores_notices_spanning_documents(spark):
    texts = [*EDGE_CASE_TEXTS, "All rights", "reserved"]
    scanned_df = with_licenses(
        make_documents(spark, texts), [*TEMPLATES, LicenseTemplate("wordless", "--")]
    )
    assert collect_licenses(scanned_df) == [[]] * len(texts)
    duplicates_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, *[(None, "All rights reserved")] * 2),
        "matches license",
    )
    assert (
        collect_licenses(with_licenses(duplicates_df)) == [["All-rights-reserved"]] * 2
    )
    assert collect_licenses(with_licenses(make_documents(spark, [None]))) == [[]]
    assert with_licenses(make_documents(spark, [])).count() == 0


def test_flags_exactly_the_sample_documents_with_license_notices(spark, supplied):
    expected_df = read_table(spark, supplied, "documents").filter(
        "text RLIKE '(icensed|eleased) under|rights reserved'"
    )
    assert (
        collect_sorted_rows(
            license_scan(spark, supplied).filter("has_license"), "doc_id"
        )
        == collect_sorted_rows(expected_df, "doc_id")
        != []
    )
