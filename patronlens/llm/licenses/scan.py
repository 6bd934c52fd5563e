"""Single-pass, shuffle-free license detection: look up candidates in a fingerprint index, then verify by alignment."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import groupby, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from patronlens.llm.licenses.alignment import Alignment, align, chain_alignments
from patronlens.llm.licenses.catalog import Template, load_standard_templates
from patronlens.llm.licenses.index import Candidate, FingerprintIndex
from patronlens.llm.support.ragged import to_lists
from patronlens.llm.support.tasks import BroadcastModel, map_texts
from patronlens.llm.support.words import ALPHANUMERIC, WordBatch, split_words

MIN_COVERAGE = 0.5
# Templates shorter than this require full coverage, because a single word can distinguish two licenses.
EXACT_MATCH_BELOW_WORDS = 25

_MATCHES_SCHEMA = """array<struct<license:string, kind:string, coverage:double, matched_words:bigint, start:bigint,
    end:bigint>>"""


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    *,
    min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Return ``doc_id`` and the license ``matches`` for each row, ordered by position in the text.

    ``templates`` defaults to the standard templates. Each match contains the template's ``license`` and ``kind``, the
    count and fraction (``coverage``) of template words matched, and the zero-based character span ``start:end``.
    Matching ignores ASCII case and punctuation as well as line breaks, and treats "licence" as "license". A match can
    span deletions, and insertions up to the template's length. When matches overlap by more than half their words, the
    one with the highest alignment score is reported. Ties go to the shorter template, then to the earlier one.

    Texts are never truncated; null and empty texts have no matches. Null ids and duplicate rows are processed
    normally, empty input returns no rows, and other columns are ignored.
    """
    templates = load_standard_templates() if templates is None else templates
    scanner = BroadcastModel(
        documents.sparkSession, LicenseScanner(templates, min_coverage)
    )
    matches = map_texts(
        lambda texts: scanner.value.scan(texts), _MATCHES_SCHEMA, "text"
    )
    return documents.select("doc_id", matches.alias("matches"))


class LicenseScanner:
    """Executor-side implementation of :func:`scan_licenses`."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._licenses = pa.array(
            [template.license for template in templates], pa.string()
        )
        self._kinds = pa.array([template.kind for template in templates], pa.string())
        words = split_words(
            pa.array([template.text for template in templates], pa.string()),
            ALPHANUMERIC,
        )
        self._vocabulary = _normalise_spelling(words.vocabulary).unique()
        word_ids = self._numbers(words)
        self._templates = [
            word_ids[start:end] for start, end in pairwise(words.offsets)
        ]
        self._lengths = np.diff(words.offsets)
        self._needed = (
            np.where(self._lengths < EXACT_MATCH_BELOW_WORDS, 1, min_coverage)
            * self._lengths
        )
        self._index = FingerprintIndex(self._templates)

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC)
        word_ids, rows = self._numbers(words), []
        for text_idx, candidates in groupby(
            self._index.candidates(word_ids, words.offsets), attrgetter("text")
        ):
            offset, end = words.offsets[text_idx : text_idx + 2]
            for match, template_idx in self._best_matches(
                word_ids[offset:end], candidates
            ):
                rows.append(
                    (
                        text_idx,
                        offset + match.in_text[0],
                        offset + match.in_text[-1] + 1,
                        template_idx,
                        match.matched,
                    )
                )
        text_idx, start, end, template_idx, n_matched = (
            np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T
        )
        fields = [
            self._licenses.take(template_idx),
            self._kinds.take(template_idx),
            n_matched / self._lengths[template_idx],
        ]
        matches = pa.StructArray.from_arrays(
            [*fields, n_matched, *words.character_spans(start, end)],
            ["license", "kind", "coverage", "matched_words", "start", "end"],
        )
        return to_lists(matches, text_idx, len(texts))

    def _best_matches(
        self, word_ids: np.ndarray, candidates: Iterable[Candidate]
    ) -> Iterator[tuple[Alignment, int]]:
        matches = []
        for template_idx, group in groupby(candidates, attrgetter("template")):
            template = self._templates[template_idx]
            alignments = (
                align(
                    template,
                    word_ids,
                    candidate.lowest,
                    candidate.highest,
                    candidate.part,
                )
                for candidate in group
            )
            matches += (
                (chained, template_idx)
                for chained in chain_alignments(alignments, len(template))
                if chained.matched >= self._needed[template_idx]
            )
        covered = np.zeros(len(word_ids), dtype=bool)
        for match, template_idx in sorted(
            matches, key=lambda pair: (-pair[0].score, self._lengths[pair[1]], pair[1])
        ):
            if covered[match.in_text].mean() <= 0.5:
                covered[match.in_text] = True
                yield match, template_idx

    def _numbers(self, words: WordBatch) -> np.ndarray:
        return replace(
            words, vocabulary=_normalise_spelling(words.vocabulary)
        ).numbered_by(self._vocabulary)


def _normalise_spelling(vocabulary: pa.Array) -> pa.Array:
    return pc.replace_substring(vocabulary, "licence", "license")
