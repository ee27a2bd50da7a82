"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
_MAX_STEPS = 2000


class LinearChainCRF(NamedTuple):
    """CRF parameters: an item labelled 1 scores ``features @ weights``, and a transition ``transitions[a, b]``."""

    weights: np.ndarray
    transitions: np.ndarray


def viterbi(
    model: LinearChainCRF, features: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring labels for each sequence delimited by ``bounds``. Ties resolve to label 1."""
    scores = (features * model.weights).sum(axis=1).tolist()
    (trans_00, trans_01), (trans_10, trans_11) = model.transitions.tolist()
    labels = [False] * len(scores)
    for start, end in pairwise(np.unique(bounds).tolist()):
        best_0 = 0.0
        best_1 = scores[start]
        backpointers = []
        for score in scores[start + 1 : end]:
            backpointers.append(
                (
                    best_1 + trans_10 >= best_0 + trans_00,
                    best_1 + trans_11 >= best_0 + trans_01,
                )
            )
            best_0, best_1 = (
                max(best_0 + trans_00, best_1 + trans_10),
                max(best_0 + trans_01, best_1 + trans_11) + score,
            )
        label = labels[end - 1] = best_1 >= best_0
        for position in range(end - 2, start - 1, -1):
            label = labels[position] = backpointers[position - start][label]
    return np.array(labels, bool)


def fit_crf(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    prior: LinearChainCRF,
    prior_std: float = 1.0,
) -> LinearChainCRF:
    """Fit the maximum a posteriori (MAP) model to ``(features, labels)`` sequences, each of which must be non-empty.

    Each parameter has a Gaussian prior centred on its value in ``prior``, with standard deviation ``prior_std``.
    Parameters for which the training data gives no evidence therefore keep their prior values.
    """
    if not sequences:
        return prior
    lengths = np.array([len(labels) for _, labels in sequences])
    valid_mask = np.arange(lengths.max()) < lengths[:, None]
    features = np.zeros((*valid_mask.shape, len(prior.weights)))
    labels = np.zeros(valid_mask.shape, int)
    features[valid_mask], labels[valid_mask] = (
        np.concatenate(arrays) for arrays in zip(*sequences)
    )
    transition_counts = np.bincount(
        (2 * labels[:, :-1] + labels[:, 1:])[valid_mask[:, 1:]], minlength=4
    )
    observed = np.concatenate([features[labels == 1].sum(axis=0), transition_counts])
    prior_mean = np.concatenate([prior.weights, prior.transitions.ravel()])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_partition, expected = _forward_backward(
            _params_to_model(params), features, valid_mask
        )
        l2_gradient = (params - prior_mean) / prior_std**2
        return (
            log_partition - params @ observed + l2_gradient @ (params - prior_mean) / 2,
            expected - observed + l2_gradient,
        )

    return _params_to_model(_minimise(loss_and_gradient, prior_mean))


def _params_to_model(params: np.ndarray) -> LinearChainCRF:
    return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))


def _forward_backward(
    model: LinearChainCRF, features: np.ndarray, valid_mask: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the log partition function summed over padded sequences, and the expected feature and transition counts."""
    emissions = np.stack(
        [np.zeros(valid_mask.shape), features @ model.weights], axis=-1
    )
    log_potentials = model.transitions + emissions[:, 1:, None, :]
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for step in range(log_potentials.shape[1]):
        forward[:, step + 1] = np.logaddexp.reduce(
            forward[:, step, :, None] + log_potentials[:, step], axis=1
        )
    for step in reversed(range(log_potentials.shape[1])):
        suffix_scores = np.logaddexp.reduce(
            log_potentials[:, step] + backward[:, step + 1, None, :], axis=2
        )
        backward[:, step] = suffix_scores * valid_mask[:, step + 1, None]
    log_partitions = np.logaddexp.reduce(forward[:, 0] + backward[:, 0], axis=1)
    forward -= log_partitions[:, None, None]
    positive_marginals = np.exp((forward + backward)[valid_mask][:, 1])
    pair_marginals = np.exp(
        (forward[:, :-1, :, None] + log_potentials + backward[:, 1:, None, :])[
            valid_mask[:, 1:]
        ]
    )
    return log_partitions.sum(), np.concatenate(
        [positive_marginals @ features[valid_mask], pair_marginals.sum(axis=0).ravel()]
    )


def _minimise(loss_and_gradient, params: np.ndarray) -> np.ndarray:
    """Minimise a strictly convex function using BFGS with a backtracking line search."""
    loss, gradient = loss_and_gradient(params)
    inverse_hessian = identity = np.eye(len(params))
    for _ in range(_MAX_STEPS):
        step = -inverse_hessian @ gradient
        if -step @ gradient <= _TOLERANCE * (1 + abs(loss)):
            return params
        step /= max(1.0, np.linalg.norm(step))
        while (trial := loss_and_gradient(params + step))[
            0
        ] > loss + 1e-4 * step @ gradient:
            step /= 2
        gradient_delta = trial[1] - gradient
        update_matrix = identity - np.outer(step, gradient_delta) / (
            step @ gradient_delta
        )
        inverse_hessian = update_matrix @ inverse_hessian @ update_matrix.T + np.outer(
            step, step
        ) / (step @ gradient_delta)
        params, (loss, gradient) = params + step, trial
    raise RuntimeError(f"The line model did not settle in {_MAX_STEPS} steps")
