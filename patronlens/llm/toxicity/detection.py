"""Train a toxicity classifier with weak supervision, and use it to score and filter documents.

1. Manual labels, if provided, add a labeling function built from the words and stems that separate the two classes.
2. All labeling functions are applied to every document, and the label model is fitted to the vote pattern counts.
3. The classifier is fitted to the posteriors. It is seeded with the reliable lexicons and learns additional terms.

The corpus text is never shuffled. Only the bounded samples in steps 1 and 3 leave the executors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.columns import ColumnOrName
from patronlens.llm.support.tasks import map_texts, sanitise_text
from patronlens.llm.toxicity.classifier import LinearClassifier, fit_classifier
from patronlens.llm.toxicity.label_model import LabelModel, fit_label_model
from patronlens.llm.toxicity.mining import mine_lexicon
from patronlens.llm.toxicity.voters import Voters
from patronlens.operators.joins import splittable_join
from patronlens.sources.scratch import materialize

THRESHOLD = 0.7


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the distinct texts and total bytes sampled to fit the lexicon and the classifier.

    Texts larger than 1/16 of ``total_bytes`` are excluded from sampling, but are still voted on and scored.
    """

    texts: int = 5000
    total_bytes: int = 6 * 2**20


@dataclass(frozen=True)
class ToxicityModel:
    voters: Voters
    label_model: LabelModel
    classifier: LinearClassifier

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the toxicity probability, computed from the full text alone. Null is treated as empty."""
        return map_texts(self.classifier.score, "double", text)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    *,
    voters: Voters = Voters(),
    bound: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train a model on the documents and optional ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Null and unmatched labels are ignored, and conflicting labels for a document are averaged. Duplicate rows each
    contribute votes, but are deduplicated for sampling. Other columns are ignored. With no documents, the model always
    scores 0.5.
    """
    if labels is None:
        labels = documents.select("doc_id", F.lit(0).alias("toxic")).limit(0)
    doc_labels = labels.groupBy("doc_id").agg(
        F.avg(F.col("toxic").cast("double")).alias("label")
    )
    texts = documents.select("doc_id", sanitise_text().alias("text"))
    texts = texts.withColumns(
        {"text_hash": F.xxhash64("text"), "bytes": F.octet_length("text")}
    )

    labeled_df = splittable_join(
        texts.drop("text"), doc_labels, ["doc_id"]
    ).withColumnRenamed("label", "toxic")
    sample_texts, sample_labels, _ = _sample_training_data(texts, labeled_df, bound)
    voters = voters.with_lexicon(
        "from_labels", mine_lexicon(sample_texts, sample_labels >= 0.5)
    )

    votes_df = texts.withColumn("votes", map_texts(voters.vote, "bigint", "text")).drop(
        "text"
    )
    votes_df = materialize(splittable_join(votes_df, doc_labels, ["doc_id"], "left"))
    vote_counts = votes_df.groupBy("votes", F.round("label")).count().toArrow()
    label_model = fit_label_model(
        *(column.to_numpy() for column in vote_counts.columns), len(voters.names)
    )

    @F.arrow_udf("double")
    def posterior(votes: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(votes.to_numpy()))

    soft_labels_df = votes_df.withColumn(
        "toxic", F.coalesce("label", posterior("votes"))
    )
    classifier = fit_classifier(
        *_sample_training_data(texts, soft_labels_df, bound),
        seed=voters.terms_of_those(label_model.is_reliable),
    )
    return ToxicityModel(voters, label_model, classifier)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``) for each row.

    Texts are never truncated. Null and empty texts score the same as a text with no matching terms. Null ids and
    duplicate rows are scored normally, empty input returns no rows, and other columns are ignored.
    """
    scored_df = documents.select("doc_id", model.score().alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    return documents.filter(model.score() < threshold)


def _sample_training_data(
    texts: DataFrame, labeled_df: DataFrame, bound: SampleLimits
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return texts, soft labels and sample weights for a stratified sample of the lowest text hashes per class.

    The weights restore the class proportions among distinct texts, so that scores are calibrated to the corpus.
    """
    deduplicated_df = labeled_df.groupBy("text_hash", "bytes").agg(
        F.avg("toxic").alias("toxic")
    )
    eligible_df = materialize(
        deduplicated_df.filter(F.col("bytes") <= bound.total_bytes // 16)
    )
    samples_by_hash = {}
    for stratum in (
        eligible_df.filter(F.col("toxic") < 0.5),
        eligible_df.filter(F.col("toxic") >= 0.5),
    ):
        rows = stratum.orderBy("text_hash").limit(bound.texts).collect()
        sampled_rows = rows[
            : np.searchsorted(
                np.cumsum([row.bytes for row in rows]), bound.total_bytes, side="right"
            )
        ]
        if sampled_rows:
            sample_weight = stratum.count() / len(sampled_rows)
            samples_by_hash |= {
                row.text_hash: (row.toxic, sample_weight) for row in sampled_rows
            }
    if not samples_by_hash:
        return pa.array([], pa.string()), np.zeros(0), np.zeros(0)
    hashes_df = texts.sparkSession.createDataFrame(
        pa.table({"text_hash": list(samples_by_hash)})
    )
    sample_df = (
        texts.join(F.broadcast(hashes_df), "text_hash")
        .select("text_hash", "text")
        .distinct()
    )
    sample = sample_df.toArrow().sort_by("text_hash")
    labels, sample_weight = np.array(
        [samples_by_hash[text_hash] for text_hash in sample["text_hash"].to_pylist()]
    ).T
    return sample["text"].combine_chunks(), labels, sample_weight / sample_weight.min()
