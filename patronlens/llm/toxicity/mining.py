"""Mine a lexicon from manual labels to cover languages and slang missing from the built-in lexicons."""

import numpy as np
import pyarrow as pa

from patronlens.llm.support.ragged import mix64
from patronlens.llm.toxicity.terms import (
    STEM_LENGTHS,
    Lexicon,
    extract_words,
    stem_subsumes,
    iter_term_variants,
)

MAX_TERMS = 500
MIN_RATE_RATIO = 8
_SIGNIFICANCE_LEVEL = 0.05


def mine_lexicon(texts: pa.Array, is_toxic: np.ndarray) -> Lexicon:
    """Return the words and stems that are much more frequent in toxic than clean texts and pass a significance test.

    A word counts once per distinct pair of neighboring words, so duplicate texts and repeated lines add no evidence.
    """
    (toxic_words, toxic_contexts), (clean_words, clean_contexts) = (
        _count_distinct_contexts(texts.filter(is_toxic)),
        _count_distinct_contexts(texts.filter(~is_toxic)),
    )
    toxic_total = toxic_contexts.sum()
    clean_total = clean_contexts.sum()
    if not toxic_total or not clean_total:
        return ()
    candidates, num_tests = [], 0
    for variants in iter_term_variants(
        pa.concat_arrays([toxic_words, clean_words]), STEM_LENGTHS
    ):
        terms = variants.dictionary_encode(null_encoding="encode")
        toxic_codes, clean_codes = np.split(
            terms.indices.to_numpy(), [len(toxic_words)]
        )
        toxic_counts = np.bincount(toxic_codes, toxic_contexts, len(terms.dictionary))
        clean_counts = np.bincount(clean_codes, clean_contexts, len(terms.dictionary))
        pooled_rate = (toxic_counts + clean_counts) / (toxic_total + clean_total)
        llr = _log_likelihood_ratio(
            toxic_counts, pooled_rate * toxic_total
        ) + _log_likelihood_ratio(clean_counts, pooled_rate * clean_total)
        is_candidate = (toxic_counts > 1) & (
            toxic_counts / toxic_total
            >= MIN_RATE_RATIO * (clean_counts + 0.5) / clean_total
        )
        candidates += zip(
            llr[is_candidate].tolist(),
            terms.dictionary.filter(is_candidate).to_pylist(),
        )
        num_tests += len(terms.dictionary)
    min_llr = np.log(num_tests / _SIGNIFICANCE_LEVEL)
    significant_terms = {
        term: llr for llr, term in candidates if term and llr >= min_llr
    }
    return _remove_overlapping_terms(
        sorted(
            significant_terms,
            key=lambda term: (
                -significant_terms[term],
                term.endswith("*"),
                -len(term),
                term,
            ),
        )
    )


def _count_distinct_contexts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary and each word's number of distinct (previous word, next word) contexts."""
    words = extract_words(texts)
    codes = words.indices.to_numpy().view(np.uint32)
    contexts = mix64(mix64(mix64(np.roll(codes, 1)) + codes) + np.roll(codes, -1))
    return words.dictionary, np.bincount(
        codes[np.unique(contexts, return_index=True)[1]], None, len(words.dictionary)
    )


def _log_likelihood_ratio(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return observed * np.log(np.maximum(observed, 1) / expected)


def _remove_overlapping_terms(ranked_terms: list[str]) -> Lexicon:
    """Deduplicate terms that can match the same word, keeping the higher-ranked (more significant, then narrower)."""
    selected = []
    for term in ranked_terms:
        if len(selected) < MAX_TERMS and not any(
            stem_subsumes(term, other) or stem_subsumes(other, term)
            for other in selected
        ):
            selected.append(term)
    return tuple(selected)
