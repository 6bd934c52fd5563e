"""Term extraction and frequency scoring. A term is a lowercase word, or a prefix-matching stem such as ``idiot*``."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronlens.llm.support.ragged import segment_ids_at
from patronlens.llm.support.tasks import text_slices
from patronlens.llm.support.words import ALPHANUMERIC, split_words

Lexicon = tuple[str, ...]

STEM_LENGTHS = range(4, 9)
# Counting every word and stem takes about 50x a text's size in memory, so training uses small batches.
FITTING_SLICE_BYTES = 2**19
# Non-ASCII punctuation, which tokenization leaves attached to words.
_PUNCTUATION = "‘’‚“”„«»‹›¿¡…–—\N{NO-BREAK SPACE}"
_WORDS_PER_OCCURRENCE = 100


def stem_subsumes(stem: str, term: str) -> bool:
    """Return whether ``stem`` is a wildcard stem that differs from ``term`` and matches every word that it does."""
    return stem != term and stem.endswith("*") and term.startswith(stem[:-1])


def term_frequency_score(
    term_counts: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Return a saturating term frequency in [0, 1), length-normalized as one match in a long text is weak evidence."""
    return term_counts / (term_counts + 1 + word_counts / _WORDS_PER_OCCURRENCE)


def extract_repeated_terms(texts: pa.Array) -> pa.Array:
    """Return the words and stems that occur more than once across the texts."""
    words = extract_words(texts)
    counts = np.bincount(words.indices.to_numpy())
    repeated = []
    for variants in iter_term_variants(words.dictionary, STEM_LENGTHS):
        terms = variants.dictionary_encode(null_encoding="encode")
        repeated.append(
            terms.dictionary.filter(
                np.bincount(terms.indices.to_numpy(), counts) > 1
            ).drop_null()
        )
    return pa.concat_arrays(repeated)


def extract_words(texts: pa.Array) -> pa.DictionaryArray:
    """Tokenize the texts and concatenate their words into one dictionary-encoded array."""
    tokenized = (
        split_words(texts[batch], ALPHANUMERIC)
        for batch in text_slices(texts, FITTING_SLICE_BYTES)
    )
    encoded = [
        pa.DictionaryArray.from_arrays(batch.codes, batch.vocabulary)
        for batch in tokenized
    ]
    return pa.chunked_array(
        encoded, pa.dictionary(pa.int32(), pa.binary())
    ).combine_chunks()


def count_terms(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse term counts as (text index, term index, count) arrays, followed by each text's word count."""
    words = split_words(texts, ALPHANUMERIC)
    stem_lengths = (
        pc.utf8_length(terms.filter(pc.ends_with(terms, "*"))).unique().to_numpy() - 1
    )
    variants = pa.concat_arrays(
        iter_term_variants(words.vocabulary, stem_lengths.tolist())
    )
    term_lookup = (
        pc.index_in(variants, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(stem_lengths) + 1, len(words.vocabulary))
    )
    positions = np.flatnonzero((term_lookup >= 0).any(axis=0)[words.codes])
    term_idx = term_lookup[:, words.codes[positions]]
    pairs, counts = np.unique(
        (segment_ids_at(words.offsets, positions) * len(terms) + term_idx)[
            term_idx >= 0
        ],
        return_counts=True,
    )
    return *np.divmod(pairs, len(terms)), counts, np.diff(words.offsets)


def lexicon_scores(texts: pa.Array, lexicons: Sequence[Lexicon]) -> np.ndarray:
    """Return the :func:`term_frequency_score` of the combined term counts for each text and lexicon."""
    terms = sorted({term for lexicon in lexicons for term in lexicon})
    text_idx, term_idx, counts, word_counts = count_terms(
        texts, pa.array(terms, pa.string())
    )
    totals = [
        np.bincount(text_idx, counts * np.isin(terms, lexicon)[term_idx], len(texts))
        for lexicon in lexicons
    ]
    return term_frequency_score(np.column_stack(totals), word_counts[:, None])


def iter_term_variants(
    vocabulary: pa.Array, stem_lengths: Iterable[int]
) -> Iterator[pa.Array]:
    """Yield the normalized words, then their stems at each length, with null for words shorter than that length."""
    yield (
        normalized := pc.utf8_trim(
            pc.utf8_lower(vocabulary.view(pa.string())), _PUNCTUATION
        )
    )
    word_lengths = pc.utf8_length(normalized)
    for length in stem_lengths:
        stems = pc.if_else(
            pc.greater_equal(word_lengths, length),
            pc.utf8_slice_codeunits(normalized, 0, length),
            None,
        )
        yield pc.binary_join_element_wise(stems, "*", "")
