"""Test toxicity detection. The abusive text and the slang stem "zorg" are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from patronlens.llm.toxicity.detection import (
    SampleLimits,
    score_toxicity,
    train_toxicity_model,
)
from patronlens.llm.toxicity.label_model import fit_label_model
from patronlens.llm.toxicity.mining import mine_lexicon
from patronlens.llm.toxicity.voters import Voters
from tests.llm.corpora import (
    labels,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
)
from tests.support import collect_sorted_values

INSULTS = ("idiot", "Moron,", "scum", "worthless", "“stupid”")
SLANG = ("zorga", "zorgish", "Zorgo", "zorgen", "zorgul")


def generate_toxic_text(rng: random.Random, toxic_terms: tuple[str, ...]) -> str:
    words = prose(rng, rng.randint(20, 200)).split()
    words += rng.choices(toxic_terms, k=2 + len(words) // 40) if toxic_terms else []
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(10)
    terms_per_doc = rng.choices([(), INSULTS, SLANG], [8, 1, 1], k=500)
    return [generate_toxic_text(rng, terms) for terms in terms_per_doc], terms_per_doc


@pytest.fixture(scope="module")
def model(corpus):
    texts, terms_per_doc = corpus
    train_labels = [
        (doc_id, int(bool(terms))) for doc_id, terms in enumerate(terms_per_doc[:200])
    ]
    return train_toxicity_model(
        make_numbered_documents(texts),
        labels([*train_labels, train_labels[0], (300, None), (None, 1), (9999, 1)]),
    )


def test_classifies_unlabelled_documents_including_mined_slang(corpus, model):
    texts, terms_per_doc = corpus
    assert "zorg*" in model.voters.lexicons["from_labels"]
    predictions = collect_sorted_values(
        score_toxicity(make_numbered_documents(texts), model), "doc_id", "predicted"
    )
    assert predictions == [
        (doc_id, int(bool(terms))) for doc_id, terms in enumerate(terms_per_doc)
    ]


def test_classifier_learns_cooccurring_terms_from_weak_supervision_alone():
    rng = random.Random(11)
    threats = [
        f"{generate_toxic_text(rng, SLANG)} Shut up or I will hurt you."
        for _ in range(40)
    ]
    texts = [
        *threats,
        *(generate_toxic_text(rng, INSULTS) for _ in range(40)),
        *(generate_toxic_text(rng, ()) for _ in range(300)),
    ]
    trained_model = train_toxicity_model(
        make_numbered_documents(texts), bound=SampleLimits(texts=100)
    )
    unseen_texts = [
        generate_toxic_text(rng, SLANG),
        generate_toxic_text(rng, INSULTS),
        generate_toxic_text(rng, ()),
    ]
    assert trained_model.voters.vote(pa.array(unseen_texts))[0].as_py() == 0
    assert (
        trained_model.classifier.score(pa.array(unseen_texts)).to_numpy() >= 0.7
    ).tolist() == [True, True, False]


def test_lexicon_contradicted_by_labels_causes_no_false_positives():
    rng = random.Random(14)
    terms_per_doc = rng.choices([(), ("garbage", "trash"), SLANG], [6, 2, 2], k=300)
    docs_df = make_numbered_documents(
        generate_toxic_text(rng, terms) for terms in terms_per_doc
    )
    true_labels = [
        (doc_id, int(terms == SLANG)) for doc_id, terms in enumerate(terms_per_doc)
    ]
    trained_model = train_toxicity_model(docs_df, labels(true_labels[:120]))
    assert (
        trained_model.label_model.accuracies[
            trained_model.voters.names.index("contempt")
        ]
        < 0.1
    )
    assert (
        collect_sorted_values(
            score_toxicity(docs_df, trained_model), "doc_id", "predicted"
        )
        == true_labels
    )


def test_long_text_with_single_insult_scores_low(model):
    assert (
        model.classifier.score(pa.array([prose(random.Random(12), 3000) + " stupid"]))[
            0
        ].as_py()
        < 0.1
    )


def test_each_labelling_function_type_fires():
    voters = Voters()
    (vote_mask,) = voters.vote(
        pa.array(["You are such an IDIOT. ¡Estúpido! I'll kill you"])
    ).to_pylist()
    fired_names = [
        name for bit, name in enumerate(voters.names) if vote_mask >> bit & 1
    ]
    assert fired_names == [
        "insults",
        "spanish",
        "intensity_0.25",
        "intensity_0.5",
        "name_calling",
        "threat",
    ]


def test_label_model_recovers_accuracies_and_correlated_voters_without_labels():
    rng = np.random.default_rng(2)
    is_toxic = rng.random(100_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.1, 0.15], [0.8, 0.6, 0.7, 0.5]])
    votes = rng.random((len(is_toxic), 4)) < rates[is_toxic.astype(int)]
    correlated_votes = votes[:, 3] ^ (rng.random(len(is_toxic)) < 0.02)
    vote_masks, counts = np.unique(
        np.column_stack([votes, correlated_votes]) @ (1 << np.arange(5)),
        return_counts=True,
    )
    label_model = fit_label_model(
        vote_masks, np.full(len(vote_masks), np.nan), counts, 5
    )
    assert label_model.parents.tolist() in ([-1, -1, -1, -1, 3], [-1, -1, -1, 4, -1])
    assert label_model.toxic_share == pytest.approx(0.2, abs=0.02)
    assert label_model.rates[:, :3, 0] == pytest.approx(rates[:, :3], abs=0.05)
    assert label_model.posterior(np.array([0b11000]))[0] < 0.1


def test_duplicates_of_one_toxic_text_add_no_lexicon_terms():
    rng = random.Random(13)
    texts = [prose(rng, 100) + " quixotic notion"] * 50 + [
        prose(rng, 100) for _ in range(50)
    ]
    assert mine_lexicon(pa.array(texts), np.arange(100) < 50) == ()


def test_handles_edge_case_rows(model):
    scores = collect_sorted_values(
        score_toxicity(make_edge_case_documents(), model), "score", "predicted"
    )
    assert len(scores) == 10 and all(
        0 < score < 0.1 and not predicted for score, predicted in scores
    )
