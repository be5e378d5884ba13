"""Batched training of many small multinomial logistic regressions within a Spark task.

`pyspark.ml` fits one model with one Spark job per iteration, which does not scale to a model per
monitor and hour. Here Spark distributes the training sets, and each task batches those of similar
shape so that each L-BFGS iteration is a few vectorized operations for the whole batch.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from roadcast.defaults import CLASSES

# A feature matrix with one row per sample, and the corresponding labels.
Samples = tuple[np.ndarray, np.ndarray]

MAX_ITERATIONS = 100
TOLERANCE = 1e-3  # convergence threshold on the expected decrease in mean log loss
_LBFGS_HISTORY_SIZE = 10  # number of correction pairs that L-BFGS stores
_ARMIJO_COEFFICIENT = (
    1e-4  # fraction of the expected decrease required to accept a step
)
_CURVATURE_EPSILON = 1e-30  # curvature at or below this is treated as zero
_COLLINEARITY_TOLERANCE = 1e-9  # cutoff for singular values, relative to the largest
_SAMPLES_PER_BATCH = 8192  # keeps a batch's arrays in the CPU cache


def fit_all(training_sets: Sequence[Samples]) -> list[np.ndarray]:
    """Fit `CLASSES x n_features` weights for each set, without intercept or regularization.

    A set's padding depends on its own size only, so its weights do not depend on the other sets.
    """
    by_shape = defaultdict(list)
    for index, (features, _) in enumerate(training_sets):
        n_samples, n_features = features.shape
        pad_multiple = max(16, 2 ** (n_samples.bit_length() - 3))
        by_shape[n_samples + -n_samples % pad_multiple, n_features].append(index)

    weights = {}
    for (n_padded, _), indexes in by_shape.items():
        batch_size = max(1, _SAMPLES_PER_BATCH // n_padded)
        for start in range(0, len(indexes), batch_size):
            batch = indexes[start : start + batch_size]
            inputs, targets = _pad_and_stack(
                [training_sets[index] for index in batch], n_padded
            )
            weights.update(zip(batch, _fit_batch(inputs, targets)))
    return [weights[index] for index in range(len(training_sets))]


def compute_logits(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the logits, with one row per sample and one column per class.

    Uses `einsum` because matmul could sum identical weight rows in different orders, breaking ties.
    """
    return np.einsum("sf,cf->sc", features, weights)


def total_log_loss(
    weights: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> float:
    """Return the negative log-likelihood of the labels, summed over the samples."""
    logits = compute_logits(weights, features)
    return (
        np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]
    ).sum()


def _pad_and_stack(
    training_sets: Sequence[Samples], n_padded: int
) -> tuple[np.ndarray, np.ndarray]:
    """Stack inputs as `model x feature x sample` and sample weights as `model x class x sample`."""
    n_features = training_sets[0][0].shape[1]
    inputs = np.zeros((len(training_sets), n_features, n_padded))
    targets = np.zeros((len(training_sets), CLASSES, n_padded))
    for model_index, (features, labels) in enumerate(training_sets):
        inputs[model_index, :, : len(labels)] = features.T
        targets[model_index, labels, np.arange(len(labels))] = 1 / len(labels)
    return inputs, targets


def _fit_batch(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit on whitened inputs, and map the weights back to the original feature space."""
    whitening = _compute_whitening_matrices(inputs)
    return _minimize(whitening @ inputs, targets) @ whitening


def _compute_whitening_matrices(inputs: np.ndarray) -> np.ndarray:
    """Return matrices that decorrelate the inputs, as speeds along a road are highly collinear."""
    scale = np.maximum(np.abs(inputs).max(axis=2, keepdims=True), 1.0)
    axes, singular_values, _ = np.linalg.svd(inputs / scale, full_matrices=False)
    singular_values[
        singular_values <= _COLLINEARITY_TOLERANCE * singular_values[:, :1]
    ] = np.inf
    return (axes / scale).transpose(0, 2, 1) * (
        np.sqrt(inputs.shape[2]) / singular_values[:, :, None]
    )


def _minimize(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Run L-BFGS with backtracking line search, dropping models from the batch as they converge."""
    result = np.zeros((len(inputs), CLASSES, inputs.shape[1]))
    active, weights, history = np.arange(len(inputs)), result.copy(), []
    loss, gradient = _loss_and_gradient(weights, inputs, targets)
    step_size = np.ones_like(loss)
    scale = np.ones_like(loss)
    for _ in range(MAX_ITERATIONS):
        direction = _lbfgs_direction(gradient, history, scale)
        expected_decrease = -_batched_dot(direction, gradient)
        update = step_size * direction
        new_loss, new_gradient = _loss_and_gradient(weights + update, inputs, targets)
        grad_diff = new_gradient - gradient
        curvature = _batched_dot(update, grad_diff)
        accepted = (
            new_loss <= loss - _ARMIJO_COEFFICIENT * step_size * expected_decrease
        ) & (curvature > _CURVATURE_EPSILON)
        # A rejected step enters the history with weight zero, and is retried at a smaller size.
        history = [
            *history[1 - _LBFGS_HISTORY_SIZE :],
            (update, grad_diff, accepted / np.maximum(curvature, _CURVATURE_EPSILON)),
        ]
        np.divide(
            curvature, _batched_dot(grad_diff, grad_diff), out=scale, where=accepted
        )
        weights += accepted * update
        gradient += accepted * grad_diff
        loss = np.where(accepted, new_loss, loss)
        step_size = np.where(accepted, 1.0, step_size / 4)
        result[active] = weights

        unconverged = (expected_decrease > TOLERANCE).ravel()
        if not unconverged.any():
            break
        if not unconverged.all():
            active = active[unconverged]
            inputs = inputs[unconverged]
            targets = targets[unconverged]
            weights = weights[unconverged]
            gradient = gradient[unconverged]
            loss = loss[unconverged]
            step_size = step_size[unconverged]
            scale = scale[unconverged]
            history = [tuple(x[unconverged] for x in entry) for entry in history]
    return result


def _loss_and_gradient(
    weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's mean log loss and its gradient.

    Classes without a sample get zero gradient, so their weight rows stay zero and tie exactly.
    """
    logits = weights @ inputs
    logits -= logits.max(axis=1, keepdims=True)
    exp_logits = np.exp(logits)
    normalizer = exp_logits.sum(axis=1, keepdims=True)
    sample_weight = targets.sum(axis=1, keepdims=True)
    loss = _batched_dot(np.log(normalizer), sample_weight) - _batched_dot(
        logits, targets
    )
    gradient = (exp_logits * (sample_weight / normalizer) - targets) @ inputs.transpose(
        0, 2, 1
    )
    return loss, gradient * targets.any(axis=2, keepdims=True)


def _lbfgs_direction(
    gradient: np.ndarray, history: list[tuple], scale: np.ndarray
) -> np.ndarray:
    """Compute the search direction with the two-loop recursion of Liu and Nocedal (1989)."""
    direction, alphas = -gradient, []
    for update, grad_diff, inverse_curvature in reversed(history):
        alphas.append(inverse_curvature * _batched_dot(update, direction))
        direction -= alphas[-1] * grad_diff
    direction *= scale
    for update, grad_diff, inverse_curvature in history:
        direction += (
            alphas.pop() - inverse_curvature * _batched_dot(grad_diff, direction)
        ) * update
    return direction


def _batched_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return one inner product per model, shaped to broadcast against the batch."""
    return left.reshape(len(left), 1, -1) @ right.reshape(len(right), -1, 1)
