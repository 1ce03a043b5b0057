"""Leading eigenpairs of a covariance matrix, computed by spectrum slicing (Parlett, 1980).

By Sylvester's law of inertia, the LDLᵀ factors of V - sI have as many positive pivots as V has
eigenvalues above s. Bisection on that count isolates one eigenvalue, Rayleigh quotient iteration
converges to it cubically, and two more counts verify its rank in the spectrum.
"""

from dataclasses import dataclass

import numpy as np

# Below this fraction of the trace, rounding error leaves an eigenvalue under four accurate digits.
EIGENVALUE_REL_TOLERANCE = 1e-12
_EPSILON = np.finfo(float).eps
_MAX_ITERATIONS = 200


class InertiaCounter:
    """Counts the eigenvalues of a symmetric matrix above a given shift.

    The matrix is first reduced to tridiagonal form by Householder reflections. This preserves its
    eigenvalues and makes each factorization linear-time and stable without pivoting.
    """

    def __init__(self, matrix: np.ndarray):
        matrix = matrix.astype(float)
        self._couplings = [0.0]
        for column in range(len(matrix) - 1):
            reflector = matrix[column + 1 :, column]
            submatrix = matrix[column + 1 :, column + 1 :]
            self._couplings.append(float(reflector @ reflector))
            if self._couplings[-1]:
                reflector[0] += np.copysign(np.sqrt(self._couplings[-1]), reflector[0])
                reflector /= np.linalg.norm(reflector)
                update = submatrix @ reflector
                update -= (reflector @ update) * reflector
                submatrix -= 2 * (
                    np.outer(reflector, update) + np.outer(update, reflector)
                )
        self._diagonal = matrix.diagonal().tolist()

    def above(self, shift: float) -> int:
        """Count the positive pivots in the LDLᵀ factors of the shifted matrix."""
        count, pivot = 0, 1.0
        for entry, coupling in zip(self._diagonal, self._couplings, strict=True):
            pivot = entry - shift - coupling / pivot or -(_EPSILON**2)
            count += pivot > 0
        return count


@dataclass
class _EigenvalueBracket:
    """An interval containing the k-th largest eigenvalue, where k is `number`."""

    inertia: InertiaCounter
    number: int
    low: float = 0.0
    high: float = 2.0

    @property
    def middle(self) -> float:
        return (self.low + self.high) / 2

    def is_isolating(self) -> bool:
        return self.inertia.above(self.low) - self.inertia.above(self.high) == 1

    def halve(self) -> None:
        if self.inertia.above(self.middle) >= self.number:
            self.low = self.middle
        else:
            self.high = self.middle

    def certifies(self, value: float, tolerance: float) -> bool:
        """Return whether the target eigenvalue is within `tolerance` of `value`."""
        return (
            self.inertia.above(value + tolerance)
            < self.number
            <= self.inertia.above(value - tolerance)
        )


def compute_leading_eigenpairs(
    covariance: np.ndarray, max_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `max_pairs` eigenvalues, largest first, and their unit eigenvectors as rows.

    Negligible eigenvalues are omitted. Repeated eigenvalues get orthogonal eigenvectors. Each
    eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    eigenvalues = []
    eigenvectors = np.zeros((0, len(covariance)))
    if (trace := np.trace(covariance)) > 0:
        scaled = covariance / trace
        inertia = InertiaCounter(scaled)
        for k in range(1, min(max_pairs, inertia.above(EIGENVALUE_REL_TOLERANCE)) + 1):
            value, vector = _solve_eigenpair(
                scaled, _EigenvalueBracket(inertia, k), eigenvectors
            )
            eigenvalues.append(value * trace)
            eigenvectors = np.vstack(
                [eigenvectors, vector * np.sign(vector[np.abs(vector).argmax()])]
            )
    return np.array(eigenvalues), eigenvectors


def _solve_eigenpair(
    matrix: np.ndarray, bracket: _EigenvalueBracket, prev_vectors: np.ndarray
) -> tuple[float, np.ndarray]:
    tolerance = 16 * _EPSILON * np.sqrt(len(matrix))
    while not bracket.is_isolating() and bracket.high - bracket.low > tolerance:
        bracket.halve()

    vector = np.random.default_rng(bracket.number).normal(size=len(matrix))
    shift, was_converged = bracket.middle, False
    for _ in range(_MAX_ITERATIONS):
        # Perturb the shift so the system stays nonsingular when the shift is an exact eigenvalue.
        vector = np.linalg.solve(
            matrix - (shift + tolerance) * np.eye(len(matrix)), vector
        )
        for _ in range(2):
            vector -= prev_vectors.T @ (prev_vectors @ vector)
            vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        residual = np.linalg.norm(matrix @ vector - value * vector)
        is_converged = residual <= tolerance and bracket.certifies(value, 2 * tolerance)
        # One extra iteration after convergence leaves only rounding error.
        if is_converged and was_converged:
            return value, vector
        # A quotient outside the bracket is approaching another eigenvalue; fall back to bisection.
        bracket.halve()
        shift = (
            value
            if is_converged or bracket.low < value < bracket.high
            else bracket.middle
        )
        was_converged = is_converged
    raise ArithmeticError(f"Eigenvalue {bracket.number} could not be certified")
