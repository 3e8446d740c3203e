"""L-BFGS optimizer over coordinate vectors with a caller-supplied inner product."""

import math
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

MAX_TRIALS = 20
_HISTORY_SIZE = 10
_TOLERANCE = 1e-6

ObjectiveFn = Callable[[np.ndarray], tuple[float, np.ndarray]]
DotProductFn = Callable[[np.ndarray, np.ndarray], float]


class _Trial(NamedTuple):
    step: float
    value: float
    slope: float
    gradient: np.ndarray


def minimize(
    objective: ObjectiveFn, dot: DotProductFn, point: np.ndarray, max_iter: int
) -> np.ndarray:
    """Minimize `objective` from `point`, using at most `MAX_TRIALS` evaluations per iteration."""
    value, gradient = objective(point)
    history = deque(maxlen=_HISTORY_SIZE)

    def evaluate_step(step: float) -> _Trial:
        trial_value, trial_gradient = objective(point + step * direction)
        return _Trial(step, trial_value, dot(trial_gradient, direction), trial_gradient)

    for _ in range(max_iter):
        if dot(gradient, gradient) <= (_TOLERANCE * value) ** 2:
            break
        direction = _lbfgs_direction(gradient, history, dot)
        start = _Trial(0.0, value, dot(gradient, direction), gradient)
        accepted = _line_search(
            evaluate_step, start, 1.0 if history else dot(direction, direction) ** -0.5
        )
        if accepted is None:
            break
        history.append((accepted.step * direction, accepted.gradient - gradient))
        point, value, gradient = (
            point + accepted.step * direction,
            accepted.value,
            accepted.gradient,
        )
    return point


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple], dot: DotProductFn
) -> np.ndarray:
    direction, alphas = -gradient, []
    for delta_x, delta_grad in reversed(history):
        alphas.append(dot(delta_x, direction) / dot(delta_x, delta_grad))
        direction -= alphas[-1] * delta_grad
    if history:
        delta_x, delta_grad = history[-1]
        direction *= dot(delta_x, delta_grad) / dot(delta_grad, delta_grad)
    for delta_x, delta_grad in history:
        direction += (
            alphas.pop() - dot(delta_grad, direction) / dot(delta_x, delta_grad)
        ) * delta_x
    return direction


def _line_search(
    evaluate_step: Callable[[float], _Trial], start: _Trial, step: float
) -> _Trial | None:
    """Return a trial that satisfies the strong Wolfe conditions, or None if the search fails."""
    low, high = start, None
    for _ in range(MAX_TRIALS):
        trial = evaluate_step(step)
        if (
            trial.value > start.value + 1e-4 * step * start.slope
            or trial.value >= low.value
        ):
            high = trial
        elif abs(trial.slope) <= 0.9 * abs(start.slope):
            return trial
        else:
            if trial.slope * (high.step - low.step if high else 1) >= 0:
                high = low
            low = trial
        if high and math.isclose(low.step, high.step):
            break
        step = _cubic_interpolate(*sorted((low, high))) if high else 1.5 * step
    return None


def _cubic_interpolate(left: _Trial, right: _Trial) -> float:
    """Return the minimizer of the cubic through two trials, clamped away from the endpoints."""
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.value - left.value) / width
    d2 = math.sqrt(max(d1**2 - left.slope * right.slope, 0))
    denominator = right.slope - left.slope + 2 * d2
    fraction = (right.slope + d2 - d1) / denominator if denominator else 0.5
    return right.step - width * min(max(fraction, 0.1), 0.9)
