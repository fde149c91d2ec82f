"""Toxicity classification with a classifier chain (Read et al., 2011).

Categories are predicted sequentially by sparse logistic models, each of which takes a document's words and the
probabilities of all previous categories as input. Training uses out-of-fold probabilities to avoid leakage, which would
make later models rely on them more than their accuracy on unseen text justifies.

Spark draws a bounded sample, counts its words and selects the most informative ones. Only the sample's occurrences of
those features are collected to the driver for fitting. Scoring reads the full text and needs no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from coppice.llm.arrays import (
    LETTERS_AND_DIGITS,
    Texts,
    distinct,
    flatten,
    hash_ranges,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    row_indices_at,
    split_words,
)
from coppice.llm.frames import select_id_and_text, materialize, with_struct_fields
from coppice.llm.tasks import batched_text_udf

# English keywords that identify the category of a document already labelled as toxic.
CATEGORY_KEYWORDS = {
    "threat": ("hurt", "kill", "lynch", "murder", "shoot", "slaughter", "strangle"),
    "obscene": (
        "asshole",
        "bastard",
        "bitch",
        "bullshit",
        "crap",
        "damn",
        "fuck",
        "fucking",
        "piss",
        "shit",
    ),
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
        "ugly",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "parasite",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}

# Word prefixes of these byte lengths are also features, so inflections of a word share their evidence.
_STEM_BYTES = (4, 6)

# A candidate feature must occur in this many positive documents, and this many standard deviations above chance.
_MIN_SUPPORT = 3
_MIN_Z_SCORE = 4.0

# Feature ranking is smoothed with this many pseudo-documents at the base rate, which down-weights very rare features.
_PRIOR_DOCUMENTS = 20

_N_ITERATIONS = 30
_MAX_STEP_SIZE = 0.5


@dataclass(frozen=True)
class ChainSettings:
    """Training hyperparameters, and size limits for the sample collected to the driver.

    ``max_examples`` limits the labelled rows, ``max_features`` the words and stems, and ``max_occurrences`` the total
    occurrences of those features in those rows.
    """

    max_examples: int = 40_000
    max_features: int = 8192
    max_occurrences: int = 2_000_000
    folds: int = 3
    l1_penalty: float = 0.1
    l2_penalty: float = 3.0


class PresenceMatrix(NamedTuple):
    """A sparse binary document-feature matrix in coordinate (COO) format."""

    documents: np.ndarray
    features: np.ndarray


class CategoryModel(NamedTuple):
    """The logistic regression model for one category."""

    intercept: float
    word_weights: np.ndarray
    earlier_weights: np.ndarray

    def probabilities(
        self, presence: PresenceMatrix, prev_probs: np.ndarray
    ) -> np.ndarray:
        word_scores = np.bincount(
            presence.documents, self.word_weights[presence.features], len(prev_probs)
        )
        return _sigmoid(
            self.intercept + word_scores + prev_probs @ self.earlier_weights
        )


@dataclass(frozen=True, eq=False)
class ToxicityChain:
    """A trained chain. ``held_out`` has the precision and recall of each category's out-of-fold predictions."""

    features: np.ndarray
    links: dict[str, CategoryModel]
    held_out: dict[str, tuple[float, float]]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``<category>_probability`` for each category, and ``toxic``: whether any exceeds the ``threshold``.

        A word's contribution is independent of its position and of the text length. Null or empty text is never toxic.
        Rows are scored independently, so ids do not matter, and empty input gives an empty result.
        """
        prob_columns = [f"{category}_probability" for category in self.links]

        def score_batch(texts: pa.Array) -> pa.Array:
            presence = _build_presence_matrix(texts, self.features)
            probs = np.zeros((len(texts), 0))
            for model in self.links.values():
                probs = np.column_stack([probs, model.probabilities(presence, probs)])
            has_text = pc.binary_length(texts).fill_null(0).to_numpy() > 0
            toxic = has_text & (probs > threshold).any(axis=1)
            return pa.StructArray.from_arrays(
                [toxic, *probs.T], ["toxic", *prob_columns]
            )

        fields = "".join(f", `{name}`: double" for name in prob_columns)
        return with_struct_fields(
            docs,
            batched_text_udf(score_batch, f"struct<toxic: boolean{fields}>")("text"),
        )


def categories_from_keywords(
    label: str, keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS
) -> dict[str, Column]:
    """Derive categories from a binary label: a toxic document belongs to each category whose keywords it matches.

    Keywords are only used to label training examples. The binary label comes last in the chain and covers toxic
    documents that match no keyword.
    """
    toxic = col(label).cast("boolean")
    targets = {
        name: toxic & col("text").rlike(rf"(?i)\b({'|'.join(words)})s?\b")
        for name, words in keywords.items()
    }
    return targets | {label: toxic}


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] | Mapping[str, Column],
    settings: ChainSettings = ChainSettings(),
) -> ToxicityChain:
    """Train a chain over ``categories`` in order, given as columns of ``labels`` or expressions on those and the text.

    For reproducibility, the sample consists of the labelled documents with the smallest id hashes. Identical texts
    share a fold. A null label excludes the document from that category's training; labels without a document, and
    documents without text, are ignored. A category without positive examples is never predicted.
    """
    if not isinstance(categories, Mapping):
        categories = {name: col(name) for name in categories}
    if not categories or settings.folds < 2:
        raise ValueError("a chain needs at least one category and two folds")
    examples = _sample_examples(docs, labels, list(categories.values()), settings)
    features = _select_features(examples, len(categories), settings)

    def encode(texts: pa.Array) -> pa.Array:
        doc_indices, indices = _build_presence_matrix(texts, features)
        return to_list_array(
            indices.astype(np.int32),
            np.searchsorted(doc_indices, np.arange(len(texts) + 1)),
        )

    table = examples.select(
        "fold", "truth", batched_text_udf(encode, "array<int>")("text").alias("found")
    ).toArrow()
    feature_indices, offsets = flatten(table["found"])
    targets = flatten(table["truth"])[0].reshape(-1, len(categories))
    presence = PresenceMatrix(parent_indices(offsets), feature_indices)
    folds = table["fold"].to_numpy()
    models, oof_probs = fit_category_models(
        presence, len(features), targets, folds, settings
    )
    metrics = [
        _precision_and_recall(*columns) for columns in zip(oof_probs.T, targets.T)
    ]
    return ToxicityChain(
        features, dict(zip(categories, models)), dict(zip(categories, metrics))
    )


def fit_category_models(
    presence: PresenceMatrix,
    n_features: int,
    targets: np.ndarray,
    folds: np.ndarray,
    settings: ChainSettings,
) -> tuple[list[CategoryModel], np.ndarray]:
    """Fit a model per column of ``targets`` (NaN if unlabelled). Return the models and out-of-fold probabilities."""
    sort_order = np.argsort(presence.features, kind="stable")
    bounds = np.searchsorted(presence.features[sort_order], np.arange(n_features + 1))
    postings = np.split(presence.documents[sort_order], bounds[1:])[:-1]

    models = []
    prev_probs = np.zeros((len(targets), 0))
    for y in targets.T:
        labelled = ~np.isnan(y)
        oof_probs = np.zeros(len(y))
        for fold in range(settings.folds):
            model = _fit_category_model(
                presence,
                postings,
                prev_probs,
                y == 1,
                labelled & (folds != fold),
                settings,
            )
            oof_probs[folds == fold] = model.probabilities(presence, prev_probs)[
                folds == fold
            ]
        models.append(
            _fit_category_model(
                presence, postings, prev_probs, y == 1, labelled, settings
            )
        )
        prev_probs = np.column_stack([prev_probs, oof_probs])
    return models, prev_probs


def _sample_examples(
    docs: DataFrame, labels: DataFrame, targets: list[Column], settings: ChainSettings
) -> DataFrame:
    """Sample labelled documents, deduplicating documents by id. The limit keeps labels small enough to broadcast."""
    sample = (
        labels.drop("text")
        .where(isnotnull("doc_id"))
        .orderBy(xxhash64("doc_id"))
        .limit(settings.max_examples)
    )
    sample = broadcast(materialize(sample))
    texts = (
        select_id_and_text(docs)
        .where(octet_length("text") > 0)
        .join(sample, "doc_id", "left_semi")
    )
    labelled = (
        texts.groupBy("doc_id").agg(F.min("text").alias("text")).join(sample, "doc_id")
    )
    target_array = array(*(target.cast("boolean").cast("double") for target in targets))
    fold = pmod(xxhash64("text"), lit(settings.folds))
    return materialize(
        labelled.select("text", target_array.alias("truth"), fold.alias("fold"))
    )


def _select_features(
    examples: DataFrame, n_categories: int, settings: ChainSettings
) -> np.ndarray:
    """Select the features that most increase the probability of any category, up to the configured limits.

    The z-score threshold is half the one each fit applies to its own training rows, so that held-out labels do not
    determine which features it receives.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        hashes, offsets = _word_features(texts)
        doc_features = [
            distinct(hashes[start:stop]) for start, stop in zip(offsets, offsets[1:])
        ]
        return to_list_array(
            np.concatenate(doc_features),
            lengths_to_offsets([len(doc) for doc in doc_features]),
        )

    counts = [
        zeroifnull(F.sum(col("truth")[k])).alias(f"positive_{k}")
        for k in range(n_categories)
    ]
    n_examples, *n_positive = examples.agg(F.count("*"), *counts).first()
    gains, total = [lit(0.0)], col("total")
    for k, base_rate in enumerate(count / max(n_examples, 1) for count in n_positive):
        if 0 < base_rate < 1:
            pos_count = col(f"positive_{k}")
            is_significant = (pos_count >= _MIN_SUPPORT) & (
                _z_score(pos_count, total, base_rate) >= _MIN_Z_SCORE / 2
            )
            gains.append(
                when(
                    is_significant,
                    (pos_count - base_rate * total) / (total + _PRIOR_DOCUMENTS),
                )
            )
    top_features = (
        examples.select(
            "truth",
            explode(batched_text_udf(featurize, "array<long>")("text")).alias(
                "feature"
            ),
        )
        .groupBy("feature")
        .agg(F.count("*").alias("total"), *counts)
        .select("feature", total, array_max(array(*gains)).alias("gain"))
        .where(col("gain") > 0)
        .orderBy(desc("gain"), "feature")
        .take(settings.max_features)
    )
    within_limit = (
        np.cumsum([row.total for row in top_features]) <= settings.max_occurrences
    )
    return np.array([row.feature for row in top_features], np.int64)[within_limit]


def _z_score(pos_count, total, base_rate: float):
    """Return the z-score of ``pos_count`` of ``total`` documents against ``base_rate``. Accepts arrays or columns."""
    return (pos_count - base_rate * total) / (
        total * base_rate * (1 - base_rate) + 1
    ) ** 0.5


def _word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lower-cased words and their stems, and each text's offset into them."""
    lowered = Texts.of(pc.utf8_lower(texts))
    starts, stops, offsets = split_words(lowered, LETTERS_AND_DIGITS)
    hashes = [hash_ranges(lowered.data, starts, stops)]
    hashes += [
        hash_ranges(lowered.data, starts, np.minimum(stops, starts + size)) + size
        for size in _STEM_BYTES
    ]
    return np.column_stack(hashes).ravel().view(np.int64), offsets * len(hashes)


def _build_presence_matrix(texts: pa.Array, features: np.ndarray) -> PresenceMatrix:
    hashes, offsets = _word_features(texts)
    indices = pd.Index(features).get_indexer(hashes)
    matches = np.flatnonzero(indices >= 0)
    return PresenceMatrix(
        *np.divmod(
            distinct(row_indices_at(offsets, matches) << 32 | indices[matches]), 2**32
        )
    )


def _fit_category_model(
    presence: PresenceMatrix,
    postings: list[np.ndarray],
    prev_probs: np.ndarray,
    is_pos: np.ndarray,
    is_train: np.ndarray,
    settings: ChainSettings,
) -> CategoryModel:
    """Fit an elastic-net logistic regression on the ``is_train`` rows, using coordinate descent with clipped steps.

    Every input is scaled by its log-count ratio between the classes (Wang and Manning, 2012), so regularization does
    not suppress rare words that only occur in toxic documents. Word weights are non-negative, so benign text can never
    offset a toxic word.
    """
    is_pos, is_neg = is_pos & is_train, ~is_pos & is_train
    if not is_pos.any():
        return CategoryModel(
            -np.inf, np.zeros(len(postings)), np.zeros(prev_probs.shape[1])
        )

    def doc_frequency(doc_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            presence.features, doc_mask[presence.documents], len(postings)
        )

    base_rate = is_pos.sum() / (is_train.sum() + 1)
    n_pos = doc_frequency(is_pos)
    n_neg = doc_frequency(is_neg)
    intercept = np.log(base_rate / (1 - base_rate))

    def log_ratios(pos_counts: np.ndarray, neg_counts: np.ndarray) -> np.ndarray:
        return np.log((pos_counts + base_rate) / (neg_counts + 1 - base_rate)) - np.log(
            base_rate / (1 - base_rate)
        )

    word_ratios = log_ratios(n_pos, n_neg)
    prev_ratios = log_ratios(is_pos @ prev_probs, is_neg @ prev_probs)
    z_scores = np.where(
        n_pos >= _MIN_SUPPORT, _z_score(n_pos, n_pos + n_neg, base_rate), 0
    )
    selected = np.argsort(-z_scores, kind="stable")[
        : np.count_nonzero(z_scores >= _MIN_Z_SCORE)
    ]

    train_rows = np.flatnonzero(is_train)
    columns = [
        (postings[feature][is_train[postings[feature]]], word_ratios[feature])
        for feature in selected
    ]
    columns += [
        (train_rows, scaled_probs[train_rows])
        for scaled_probs in (prev_probs * prev_ratios).T
    ]
    weights, margins = np.zeros(len(columns)), np.full(len(is_train), intercept)

    def newton_step(
        rows: np.ndarray, values: np.ndarray | float, penalty_gradient: float
    ) -> float:
        probs = _sigmoid(margins[rows])
        gradient = ((is_pos[rows] - probs) * values).sum() - penalty_gradient
        hessian = (probs * (1 - probs) * values**2).sum() + settings.l2_penalty
        return min(max(gradient / hessian, -_MAX_STEP_SIZE), _MAX_STEP_SIZE)

    for iteration in range(_N_ITERATIONS):
        # Most weights stay at zero, so inactive ones are only revisited every tenth iteration.
        for k in np.flatnonzero((weights > 0) | (iteration % 10 == 0)):
            rows, values = columns[k]
            penalty_gradient = settings.l1_penalty + settings.l2_penalty * weights[k]
            if step := max(newton_step(rows, values, penalty_gradient), -weights[k]):
                weights[k] += step
                margins[rows] += step * values
        step = newton_step(train_rows, 1.0, 0.0)
        intercept += step
        margins += step
    word_weights = np.zeros(len(postings))
    word_weights[selected] = weights[: len(selected)] * word_ratios[selected]
    return CategoryModel(
        float(intercept), word_weights, weights[len(selected) :] * prev_ratios
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _precision_and_recall(probs: np.ndarray, y_true: np.ndarray) -> tuple[float, float]:
    predicted_pos = (probs > 0.5) & ~np.isnan(y_true)
    true_positives = int((predicted_pos & (y_true == 1)).sum())
    return true_positives / max(int(predicted_pos.sum()), 1), true_positives / max(
        int((y_true == 1).sum()), 1
    )
