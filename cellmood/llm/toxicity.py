"""Toxicity scoring with a linear classifier trained by weak supervision.

1. Mine lexicons from the labelled rows, if any, and add them to the built-in labelling functions.
2. Apply the labelling functions to all documents. Only the count of each vote pattern is collected
   to the driver, where the label model estimates the functions' accuracies and correlations.
3. Use the posteriors as soft labels for a sample of all documents, and fit a logistic regression
   on words and stems. This lets the classifier learn terms that no labelling function covers.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmood.llm.batches import Columns, map_texts
from cellmood.llm.corpus import sample_texts
from cellmood.llm.label_model import LabelModel
from cellmood.llm.optimizer import Adam
from cellmood.llm.sketches import shingle_sets
from cellmood.llm.terms import Terms, Vocabulary, select_predictive_terms
from cellmood.llm.voters import LabellingFunctions, cover_positives
from cellmood.sources.storage import materialize

# Weight of the label model, as a pseudo-count, when blended with a vote pattern's labelled rows.
_PRIOR_ROWS = 5


@dataclass(frozen=True)
class TrainingParams:
    """Size limits and regularization settings for training.

    Lexicons are mined from at most ``max_labelled_rows`` labelled documents. The classifier is
    fitted on at most ``max_training_rows`` documents, with at most ``max_terms`` terms.
    """

    max_labelled_rows: int = 20_000
    max_training_rows: int = 30_000
    max_terms: int = 2_000
    n_mined_lexicons: int = 4
    l1_penalty: float = 0.1
    l2_penalty: float = 0.1
    n_steps: int = 400
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier, with the labelling functions and label model used to train it."""

    voters: LabellingFunctions
    label_model: LabelModel
    vocabulary: Vocabulary
    term_weights: np.ndarray
    summary_weights: np.ndarray

    def score(self, texts: pa.StringArray) -> Columns:
        """Return the probability that each text is toxic."""
        terms = Terms(texts)
        row_indices, term_indices = self.vocabulary.present(terms)
        margins = _build_summary_features(self.voters, terms) @ self.summary_weights
        margins += np.bincount(row_indices, self.term_weights[term_indices], len(texts))
        return {"score": np.where(terms.words.counts > 0, _sigmoid(margins), 0.0)}


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    params: TrainingParams = TrainingParams(),
) -> ToxicityModel:
    """Fit a model on documents and optional ``labels`` with ``doc_id`` and a 0/1 ``toxic``.

    Null labels and labels with no matching document are ignored. Duplicate labels resolve to their
    maximum. Without labels, only the built-in labelling functions are used. Without documents, all
    scores are low. The result does not depend on how the input is partitioned.
    """
    if labels is None:
        labels = docs.select("doc_id", F.lit(0).alias("toxic")).limit(0)
    gold_labels = (
        labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("double")).alias("target"))
    )
    voters = LabellingFunctions(_mine_lexicons(docs, gold_labels, params))
    doc_votes = map_texts(docs, partial(_compute_votes, voters), "ballot long").join(
        gold_labels, "doc_id", "left"
    )
    doc_votes = materialize(doc_votes)

    # There are at most three rows for each of the 2 ** len(voters.names) vote patterns.
    pattern_counts = doc_votes.groupBy("ballot", "target").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("ballot", "ascending"), ("target", "ascending")]
    )
    bitmasks, targets, counts = (column.to_numpy() for column in pattern_counts.columns)
    votes = (bitmasks[:, None] >> np.arange(len(voters.names)) & 1).astype(bool)
    label_model = LabelModel.fit(votes, counts, targets)

    posteriors = _calibrate_posteriors(
        bitmasks, counts, targets, label_model.posterior(votes)
    )
    weak_labels = doc_votes.join(
        F.broadcast(docs.sparkSession.createDataFrame(posteriors)), "ballot"
    )
    weak_labels = weak_labels.selectExpr(
        "doc_id", "coalesce(target, posterior) AS target"
    )
    examples = _sample_examples(
        docs, weak_labels, params.max_training_rows, params.seed
    )
    vocabulary = Vocabulary(select_predictive_terms(examples, params.max_terms))
    features = _collect_features(examples, voters, vocabulary)
    return ToxicityModel(
        voters, label_model, vocabulary, *_fit_weights(features, voters, params)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's ``keep`` columns and a ``score`` in [0, 1] based only on its text.

    Null texts and texts with no words score 0. Long texts are not truncated. Every input row
    produces one output row, including duplicates and rows with a null id.
    """
    return map_texts(docs, model.score, "score double", keep)


def _mine_lexicons(
    docs: DataFrame, gold_labels: DataFrame, params: TrainingParams
) -> list[np.ndarray]:
    examples = _sample_examples(
        docs, gold_labels, params.max_labelled_rows, params.seed
    )
    candidates = select_predictive_terms(examples, params.max_terms)
    features = _collect_features(examples, LabellingFunctions(), Vocabulary(candidates))
    is_toxic = features["target"].to_numpy() == 1
    lexicons = cover_positives(
        *_incidence_indices(features), is_toxic, params.n_mined_lexicons
    )
    return [candidates[term_indices] for term_indices in lexicons]


def _calibrate_posteriors(
    bitmasks: np.ndarray,
    counts: np.ndarray,
    targets: np.ndarray,
    posteriors: np.ndarray,
) -> pa.Table:
    """Return each vote pattern (``ballot``) and its ``posterior`` blended with observed labels."""
    patterns, first_indices, pattern_indices = np.unique(
        bitmasks, return_index=True, return_inverse=True
    )
    n_toxic, n_labelled = (
        np.bincount(pattern_indices, counts * (targets >= threshold))
        for threshold in (1, 0)
    )
    calibrated = (n_toxic + _PRIOR_ROWS * posteriors[first_indices]) / (
        n_labelled + _PRIOR_ROWS
    )
    return pa.table({"ballot": patterns, "posterior": calibrated})


def _sample_examples(
    docs: DataFrame, targets: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Materialize a sample of ``doc_id``, ``target`` and ``text`` with near-duplicates removed.

    Without deduplication, every rare word in a heavily duplicated toxic text would look abusive.
    """
    sample = sample_texts(docs, targets, max_rows, seed)
    with_signatures = map_texts(
        sample, _compute_minhash, "signature long", sample.columns
    )
    row_number = F.row_number().over(Window.partitionBy("signature").orderBy("doc_id"))
    return materialize(
        with_signatures.withColumn("copy_no", row_number).filter("copy_no = 1")[
            sample.columns
        ]
    )


def _compute_minhash(texts: pa.StringArray) -> Columns:
    shingles_per_text = shingle_sets(texts, 3)
    return {
        "signature": [
            int(shingles[:1].view(np.int64).sum()) for shingles in shingles_per_text
        ]
    }


def _compute_votes(voters: LabellingFunctions, texts: pa.StringArray) -> Columns:
    terms = Terms(texts)
    votes = voters.votes(voters.hits(terms), terms.words.counts)
    return {"ballot": votes @ (1 << np.arange(len(voters.names)))}


def _build_summary_features(voters: LabellingFunctions, terms: Terms) -> np.ndarray:
    """Build per-text features: intercept, log inverse length, votes, hits and hit densities."""
    hits = voters.hits(terms)
    n_words = np.maximum(terms.words.counts, 1)
    votes = voters.votes(hits, n_words)
    density = np.log1p(100 * hits / n_words[:, None])
    base_features = np.ones(len(hits)), np.log(100 / n_words)
    return np.column_stack([*base_features, votes, np.log1p(hits), density])


def _collect_features(
    examples: DataFrame, voters: LabellingFunctions, vocabulary: Vocabulary
) -> pa.Table:
    """Collect ``target``, ``terms`` and ``summary`` for a bounded sample, sorted by ``doc_id``."""

    def extract_features(texts: pa.StringArray) -> Columns:
        terms = Terms(texts)
        return {
            "terms": vocabulary.listed(terms),
            "summary": list(_build_summary_features(voters, terms)),
        }

    schema = "terms array<int>, summary array<double>"
    return (
        map_texts(examples, extract_features, schema, ["doc_id", "target"])
        .toArrow()
        .sort_by("doc_id")
    )


def _incidence_indices(features: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    terms = features["terms"].combine_chunks()
    return pc.list_parent_indices(terms).to_numpy(), terms.flatten().to_numpy()


def _fit_weights(
    features: pa.Table, voters: LabellingFunctions, params: TrainingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the regularized cross-entropy. Only the intercept may be negative."""
    targets, (row_indices, term_indices) = features[
        "target"
    ].to_numpy(), _incidence_indices(features)
    n_summary_features = 2 + 3 * len(voters.names)
    summaries = (
        features["summary"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_summary_features)
    )
    weights = {
        "terms": np.zeros(params.max_terms),
        "summary": np.zeros(n_summary_features),
    }
    weights["summary"][0] = np.log(
        (targets.sum() + 0.1) / (len(targets) - targets.sum() + 1)
    )
    optimizer = Adam(weights, rate=0.2, n_steps=params.n_steps)
    for _ in range(params.n_steps):
        margins = summaries @ weights["summary"]
        margins += np.bincount(
            row_indices, weights["terms"][term_indices], len(targets)
        )
        errors = _sigmoid(margins) - targets
        gradients = {
            name: params.l2_penalty * values for name, values in weights.items()
        }
        gradients["summary"][0] = 0
        gradients["summary"] += errors @ summaries
        gradients["terms"] += np.bincount(
            term_indices, errors[row_indices], params.max_terms
        )
        gradients["terms"] += params.l1_penalty
        optimizer.step(gradients)
        for constrained_weights in (weights["terms"], weights["summary"][1:]):
            np.maximum(constrained_weights, 0, out=constrained_weights)
    return weights["terms"], weights["summary"]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
