"""A generalised additive classifier with pairwise interactions (Lou et al., KDD 2013).

The log-odds are a sum of lookup tables, each indexed by the bins of one or two features. Cyclic
gradient boosting updates each table in turn with a shallow tree scaled by the learning rate.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# L2 regularisation added to each leaf's Hessian to shrink leaves with few samples towards zero.
SMOOTHING = 2.0
# Stop boosting after this many consecutive rounds without improvement in validation loss.
EARLY_STOPPING_ROUNDS = 8


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for model size and boosting."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6
    rounds: int = 150
    learning_rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per feature, binned at ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the flat table index for each row of feature values."""
        bins = map(np.searchsorted, self.edges, values.T[list(self.features)])
        return np.ravel_multi_index(tuple(bins), self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.intercept)
        for term in self.terms:
            total += term.table.take(term.cells(values))
        return total

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(values))


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a classifier to 0/1 labels. The rows must already be shuffled.

    Main effects are fitted first, so interactions capture only the residual signal. With no
    training samples, the model always predicts 0.5.
    """
    model = AdditiveModel(
        float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))), ()
    )
    if not len(labels):
        return model
    edges = [_quantile_bin_edges(column, config.bins) for column in values.T]
    main_effects = [_init_term(edges, (feature,)) for feature in range(len(edges))]
    model = _boost(model, main_effects, values, labels, config)
    interactions = _select_interactions(model, values, labels, config)
    return _boost(model, interactions, values, labels, config)


def _quantile_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return edges for roughly equal-frequency bins, each midway between two observed values."""
    distinct = np.unique(column)
    quantiles = np.quantile(column, np.linspace(0, 1, n_bins + 1)[1:-1], method="lower")
    lower_idx = np.unique(
        np.minimum(distinct.searchsorted(quantiles), len(distinct) - 2)
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _init_term(edges: list[np.ndarray], features: tuple[int, ...]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


def _select_interactions(
    model: AdditiveModel, values: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> list[Term]:
    """Return zero-initialised terms for the feature pairs with the highest single-tree gain."""
    edges = [_quantile_bin_edges(column, config.pair_bins) for column in values.T]
    bins = list(map(np.searchsorted, edges, values.T))
    derivatives = _derivatives(model.log_odds(values), labels)

    def compute_gain(term: Term) -> float:
        cells = np.ravel_multi_index(
            [bins[feature] for feature in term.features], term.table.shape
        )
        histogram = _build_histogram(term, cells, derivatives)
        return (_fit_shallow_tree(histogram) * histogram[0]).sum()

    candidates = (
        _init_term(edges, pair) for pair in combinations(range(len(edges)), 2)
    )
    return sorted(candidates, key=compute_gain, reverse=True)[: config.pairs]


def _boost(
    model: AdditiveModel,
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    config: BoostingConfig,
) -> AdditiveModel:
    """Fit ``terms`` in place with cyclic boosting and return the model extended with them."""
    log_odds = model.log_odds(values)
    cells = [term.cells(values) for term in terms]
    n_train = len(labels) - len(labels) // 8
    best_loss, stale_rounds = np.inf, 0
    for _ in range(config.rounds):
        for term, term_cells in zip(terms, cells, strict=True):
            histogram = _build_histogram(
                term,
                term_cells[:n_train],
                _derivatives(log_odds[:n_train], labels[:n_train]),
            )
            step = config.learning_rate * _fit_shallow_tree(histogram)
            term.table[...] += step
            log_odds += step.take(term_cells)
        val_loss = np.logaddexp(
            0, log_odds[n_train:] * (1 - 2 * labels[n_train:])
        ).sum()
        best_loss, stale_rounds = (
            (val_loss, 0) if val_loss < best_loss else (best_loss, stale_rounds + 1)
        )
        if stale_rounds == EARLY_STOPPING_ROUNDS:
            break
    return AdditiveModel(model.intercept, (*model.terms, *terms))


def _derivatives(
    log_odds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of each sample's log loss."""
    probabilities = _sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_histogram(
    term: Term, cells: np.ndarray, derivatives: tuple[np.ndarray, ...]
) -> np.ndarray:
    sums = [np.bincount(cells, weights, term.table.size) for weights in derivatives]
    return np.reshape(sums, (2, *term.table.shape))


def _fit_shallow_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split per axis and return its Newton step for each cell."""
    grid = histogram.reshape(2, histogram.shape[1], -1)
    top_left = grid.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    leaves = np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        axis=-1,
    )
    steps = leaves[0] / (leaves[1] + SMOOTHING)
    row, column = np.unravel_index(
        (steps * leaves[0]).sum(axis=-1).argmax(), grid.shape[1:]
    )
    rows, columns = np.indices(grid.shape[1:])
    return steps[row, column, 2 * (rows > row) + (columns > column)].reshape(
        histogram.shape[1:]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
