import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from patronlens.llm.licenses.alignment import align
from patronlens.llm.licenses.catalog import (
    Template,
    read_templates,
    load_standard_templates,
)
from patronlens.llm.licenses.index import WINNOW_WINDOW, winnow
from patronlens.llm.licenses.scan import MIN_COVERAGE, LicenseScanner, scan_licenses
from tests.llm.corpora import make_edge_case_documents, prose
from tests.support import collect_rows

TEMPLATES = load_standard_templates()
WORDINGS = {
    template.license: template.text
    for template in TEMPLATES
    if template.kind == "wording"
}
SCANNER = LicenseScanner(TEMPLATES, MIN_COVERAGE)
FILLER = prose(random.Random(14), 80)


def matches(text: str) -> list[dict]:
    return SCANNER.scan(pa.array([text]))[0].as_py()


def test_every_template_matches_its_own_license():
    results = SCANNER.scan(
        pa.array([f"{FILLER}\n{template.text}\n{FILLER}" for template in TEMPLATES])
    ).to_pylist()
    assert [
        [(match["license"], match["coverage"]) for match in doc_matches]
        for doc_matches in results
    ] == [[(template.license, 1.0)] for template in TEMPLATES]


def test_reports_every_occurrence_with_character_offsets():
    text = (
        "© Zoë. ALL RIGHTS\nRESERVED. All rights reserved. Émis under the MIT licence!"
    )
    assert [text[match["start"] : match["end"]] for match in matches(text)] == [
        "ALL RIGHTS\nRESERVED",
        "All rights reserved",
        "under the MIT licence",
    ]


def test_edited_license_reports_partial_coverage():
    words = WORDINGS["MIT"].split()
    edited_text = " ".join(
        [*words[:40], *FILLER.split()[:15], *words[40:100], *words[120:]]
    )
    (match,) = matches(f"{FILLER} {edited_text} {FILLER}")
    assert (match["license"], match["start"], match["end"]) == (
        "MIT",
        len(FILLER) + 1,
        len(FILLER) + len(edited_text),
    )
    assert match["coverage"] == pytest.approx(1 - 20 / 163, abs=0.01)


def test_match_spans_inserted_section_and_nested_match_is_reported():
    words = WORDINGS["MIT"].split()
    text = " ".join([*words[:80], FILLER, "All rights reserved.", *words[80:]])
    outer_match, nested_match = matches(text)
    assert (
        outer_match["license"],
        outer_match["coverage"],
        outer_match["start"],
        outer_match["end"],
    ) == ("MIT", 1, 0, len(text) - 1)
    assert nested_match["license"] == "all-rights-reserved"


def test_consecutive_copies_match_separately():
    assert [match["coverage"] for match in matches(WORDINGS["MIT"] * 3)] == [1, 1, 1]


def test_long_template_from_directory_matches_across_deletions_and_insertions(tmp_path):
    words = [f"clause{i}" for i in range(3000)]
    (tmp_path / "Made-Up-1.0.txt").write_text(" ".join(words))
    (tmp_path / "notes.md").write_text("no license")
    text = " ".join([*words[:900], *words[1200:2000], FILLER, FILLER, *words[2000:]])
    (match,) = (
        LicenseScanner(read_templates(tmp_path), MIN_COVERAGE)
        .scan(pa.array([text]))[0]
        .as_py()
    )
    assert (match["license"], match["coverage"], match["start"], match["end"]) == (
        "Made-Up-1.0",
        0.9,
        0,
        len(text),
    )


def test_detects_long_license_by_title():
    header = (
        "      GNU LESSER GENERAL PUBLIC LICENSE\n          Version 3, 29 June 2007\n\n"
    )
    assert [
        (match["license"], match["kind"]) for match in matches(header + FILLER)
    ] == [("LGPL-3.0", "title")]


@pytest.mark.parametrize(
    "text",
    [
        "under the GNU General Public License version 1",
        "the rights of all are reserved",
        WORDINGS["MIT"][:200],
    ],
)
def test_near_misses_do_not_match(text):
    assert matches(f"{FILLER} {text} {FILLER}") == []


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=10),
    st.lists(st.integers(-1, 2), min_size=1, max_size=14),
)
def test_full_band_alignment_score_matches_smith_waterman(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), dtype=int)
    for row, template_word in enumerate(template):
        for column, word in enumerate(text):
            diagonal_score = scores[row, column] + (2 if word == template_word else -1)
            scores[row + 1, column + 1] = max(
                0,
                diagonal_score,
                scores[row, column + 1] - 1,
                scores[row + 1, column] - 1,
            )
    assert (
        align(np.array(template), np.array(text), -len(template), len(text)).score
        == scores.max()
    )


@given(st.lists(st.integers(0, 50), min_size=1))
def test_winnowing_selects_fingerprint_in_every_window(hashes):
    assert np.diff([-1, *winnow(np.array(hashes)), len(hashes)]).max() <= WINNOW_WINDOW


def test_handles_edge_case_rows_with_custom_templates():
    rows = collect_rows(
        scan_licenses(
            make_edge_case_documents(),
            [Template("made-up", "statement", "One row, twice")],
        )
    )
    assert len(rows) == 10
    assert [
        (row["doc_id"], row["matches"][0]["end"]) for row in rows if row["matches"]
    ] == [(5, 13), (5, 13)]
