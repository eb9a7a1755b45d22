"""Leading eigenvectors of a symmetric matrix by spectrum slicing.

For any shift s, the pivots of an LDLᵀ factorisation of ``matrix - s * I`` have
the signs of its eigenvalues (Sylvester's law of inertia), so one factorisation
counts the eigenvalues above s.  Such counts cut the spectrum until each wanted
eigenvalue lies alone in an interval.  Rayleigh quotient iteration, which
converges cubically, then finds its vector, and two more counts certify that it
is the one wanted.
"""

from __future__ import annotations

import numpy as np

_EPSILON = float(np.finfo(np.float64).eps)
# Bunch and Kaufman's bound for taking a diagonal entry as the pivot.
_PIVOT_BOUND = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Eigenvalues of a symmetric matrix above ``shift``, from the signs of the
    pivots of its LDLᵀ factorisation with Bunch-Kaufman pivoting."""
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        column = np.abs(rest[1:, 0])
        most = column.max(initial=0.0)
        if most == 0:
            above += int(rest[0, 0] > 0)
            rest = rest[1:, 1:]
            continue
        size = 1
        if abs(rest[0, 0]) < _PIVOT_BOUND * most:
            other = int(column.argmax()) + 1
            widest = np.abs(np.delete(rest[other], other)).max()
            if abs(rest[0, 0]) * widest < _PIVOT_BOUND * most**2:
                single = abs(rest[other, other]) >= _PIVOT_BOUND * widest
                size = 1 if single else 2
                order = np.arange(len(rest))
                order[[size - 1, other]] = order[[other, size - 1]]
                rest = rest[np.ix_(order, order)]
        pivot, below = rest[:size, :size], rest[size:, :size]
        # A two-row pivot is taken only where it has one eigenvalue of each sign.
        above += 1 if size == 2 else int(pivot[0, 0] > 0)
        rest = rest[size:, size:] - below @ np.linalg.solve(pivot, below.T)
    return above


class _Slices:
    """Counts of eigenvalues above the shifts tried so far."""

    def __init__(self, matrix: np.ndarray):
        radius = np.abs(matrix).sum(axis=1).max(initial=0.0)
        self.matrix, self.scale = matrix, float(radius) or 1.0
        self.counts = {-1.01 * self.scale: len(matrix), 1.01 * self.scale: 0}

    def above(self, shift: float) -> int:
        if shift not in self.counts:
            self.counts[shift] = count_above(self.matrix, shift)
        return self.counts[shift]

    def around(self, number: int) -> tuple[float, float]:
        """The tightest known interval that holds eigenvalue ``number``."""
        low = max(s for s, count in self.counts.items() if count >= number)
        return low, min(s for s, count in self.counts.items() if count < number and s > low)

    def narrow(self, low: float, high: float) -> bool:
        """Whether eigenvalues within the interval can't be told apart."""
        return high - low <= 64 * _EPSILON * self.scale


def _solve(matrix: np.ndarray, shift: float, vector: np.ndarray, scale: float) -> np.ndarray:
    identity = np.eye(len(matrix))
    try:
        return np.linalg.solve(matrix - shift * identity, vector)
    except np.linalg.LinAlgError:
        return np.linalg.solve(matrix - (shift + 4 * _EPSILON * scale) * identity, vector)


def _without(vector: np.ndarray, found: list[np.ndarray]) -> np.ndarray:
    """The unit vector of what ``vector`` has at right angles to ``found``."""
    for _ in range(2):
        for other in found:
            vector = vector - (other @ vector) * other
        vector = vector / np.linalg.norm(vector)
    return vector


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as rows,
    each with its largest entry positive.

    Vectors of equal eigenvalues are any orthogonal ones of their space."""
    matrix = np.asarray(matrix, dtype=np.float64)
    slices, values, vectors = _Slices(matrix), [], []
    random = np.random.default_rng(1)
    for number in range(1, min(count, len(matrix)) + 1):
        low, high = slices.around(number)
        while True:
            while slices.above(low) - slices.above(high) > 1 and not slices.narrow(low, high):
                slices.above((low + high) / 2)
                low, high = slices.around(number)
            value, vector = (low + high) / 2, _without(random.standard_normal(len(matrix)), vectors)
            for _ in range(12):
                vector = _without(_solve(matrix, value, vector, slices.scale), vectors)
                step = matrix @ vector
                value = float(vector @ step)
                if np.linalg.norm(step - value * vector) <= 8 * _EPSILON * slices.scale:
                    break
            margin = 32 * _EPSILON * slices.scale
            if slices.above(value - margin) >= number > slices.above(value + margin):
                break
            if slices.narrow(low, high):
                break
            # The iteration went to a neighbour: halve the interval and start again.
            low, high = slices.around(number)
            slices.above((low + high) / 2)
            low, high = slices.around(number)
        values.append(value)
        vectors.append(vector * np.sign(vector[np.abs(vector).argmax()]))
    return np.array(values), np.array(vectors).reshape(len(values), len(matrix))
