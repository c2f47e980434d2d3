"""Whitening of vectors by a spectrum that is learned from one rank-one update after another."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens.llm.summaries import is_finite_vector, summarise


def add_rank_one(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors of ``basis @ diag(values) @ basis.T`` plus ``vector``'s outer product.

    The new eigenvalues are the roots of the secular equation 1 = sum(z^2 / (root - value)), one
    behind each old value. Directions in which the vector has no part, and all but one of those with an equal value, keep theirs (deflation).
    """
    z = basis.T @ vector
    size = float(z @ z)
    if size == 0:
        return values, basis
    small = 4 * np.finfo(float).eps * (abs(values[-1]) + size)
    basis = basis.copy()
    for i in range(len(values) - 1):  # turn two directions of one value so that the vector lies in the second
        if values[i + 1] - values[i] <= small and z[i]:
            length = np.hypot(z[i], z[i + 1])
            c, s = z[i + 1] / length, z[i] / length
            basis[:, [i, i + 1]] = basis[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0.0, length
    live = np.flatnonzero(np.abs(z) * np.sqrt(size) > small)
    if not len(live):
        return values, basis
    d, w = values[live], z[live] ** 2

    # Each root is sought from the nearer of its two neighbours, as a distance whose order of magnitude is unknown.
    gap = np.append(np.diff(d), w.sum())
    apart = d - d[:, None]
    middle = 1 - (w / (gap[:, None] / 2 - apart)).sum(1)
    high = (middle < 0) & (np.arange(len(d)) < len(d) - 1)
    origin = np.where(high, np.arange(len(d)) + 1, np.arange(len(d)))
    sign = np.where(high, -1.0, 1.0)
    apart = d - d[origin][:, None]
    low, top = np.log(gap) - 90.0, np.log(gap)
    for _ in range(60):
        step = (low + top) / 2
        beyond = (1 - (w / ((sign * np.exp(step))[:, None] - apart)).sum(1)) * sign < 0
        low, top = np.where(beyond, step, low), np.where(beyond, top, step)
    step = sign * np.exp((low + top) / 2)
    behind = step[:, None] - apart  # root i minus value j

    # Parts of the vector for which these roots are exact; they keep the new directions at right angles.
    old = d[:, None] - d
    np.fill_diagonal(old, 1.0)
    share = np.abs(np.prod(behind / old, axis=0))
    turned = (np.sign(z[live]) * np.sqrt(share))[:, None] / behind.T
    turned /= np.linalg.norm(turned, axis=0)
    values = values.copy()
    values[live] = d[origin] + step
    basis[:, live] = basis[:, live] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


@dataclass
class Spectrum:
    """Count and sums of integer vectors, and the eigenvalues and eigenvectors of their scatter about the mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> Spectrum:
        """That of the rows of ``x``, by one update for each row of a triangle with the same scatter."""
        n, dims = x.shape
        sums = x.sum(0)
        centred = (n * x - sums) / n
        values, basis = np.zeros(dims), np.eye(dims)
        for row in np.linalg.qr(centred, mode="r") if n > dims else centred:
            values, basis = add_rank_one(values, basis, row)
        return cls(n, sums, values, basis)

    def merged(self, other: Spectrum) -> Spectrum:
        """That of both sets of vectors: one update for each direction of the other, and one for the distance of the means."""
        if self.n < other.n:
            return other.merged(self)
        values, basis = self.values, self.basis
        n = self.n + other.n
        apart = (self.sums / self.n - other.sums / other.n) * np.sqrt(self.n / n * other.n)
        for row in [*(other.basis * np.sqrt(np.maximum(other.values, 0))).T, apart]:
            values, basis = add_rank_one(values, basis, row)
        return Spectrum(n, self.sums + other.sums, values, basis)


@dataclass
class Whitening:
    """A fitted whitening: components by falling variance, as columns of ``basis``."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    basis: np.ndarray
    trace: float
    scale: int
    shift: int
    identity_error: float = 0.0

    def integers(self, vectors: pa.Array) -> np.ndarray:
        return _integers(vectors, len(self.sums), self.scale, self.shift)

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened vectors; NaN for components without variance."""
        spread = np.where(self.variances > self.trace * 1e-13, self.variances, np.nan)
        return ((self.n * x - self.sums) / self.n) @ (self.basis / np.sqrt(spread))


def _integers(vectors: pa.Array, dims: int, scale: int, shift: int) -> np.ndarray:
    return np.floor(scale * vectors.flatten().to_numpy().reshape(-1, dims)).astype(np.int64) + shift


def _finite(vectors: DataFrame, column: str) -> DataFrame:
    return vectors.where(is_finite_vector(F.col(f"`{column}`")))


def learn_whitening(vectors: DataFrame, components: int = 32, *, scale: int = 64, shift: int = 1_000_000, column: str = "embedding") -> Whitening | None:
    """Fit a whitening to all vectors of ``column``, as integers floor(scale * component) + shift; None if there are none.

    Every partition builds the spectrum of its vectors by rank-one updates, and spectra are merged the same
    way. A second pass projects all vectors, centred by the exact mean, on the merged
    directions and solves that small problem anew (Rayleigh-Ritz), which brings the
    components to double precision. A third one measures the whitened vectors' covariance.
    Null vectors and ones with a null or non-finite component are left out. The others must be of
    one length, else a ValueError names two.
    """
    kept = _finite(vectors, column).select(F.col(f"`{column}`").cast("array<double>").alias("x"))
    lengths = kept.agg(F.min(F.size("x")).alias("a"), F.max(F.size("x")).alias("b")).first()
    if not lengths["b"]:
        return None
    if lengths["a"] != lengths["b"]:
        raise ValueError(f"vectors of {lengths['a']} and of {lengths['b']} components")
    dims = lengths["b"]

    def spectrum(batches: Iterator[pa.RecordBatch]) -> bytes | None:
        found = None
        for batch in batches:
            if batch.num_rows:
                new = Spectrum.of(_integers(batch.column("x"), dims, scale, shift))
                found = found.merged(new) if found else new
        return found and pickle.dumps(found)

    whole = pickle.loads(summarise(kept, spectrum, lambda a, b: pickle.dumps(pickle.loads(a).merged(pickle.loads(b)))))
    rough, _ = np.linalg.qr(whole.basis)

    def scatter(project) -> np.ndarray:
        def of(batches: Iterator[pa.RecordBatch]) -> bytes | None:
            total = 0.0
            for batch in batches:
                y = project(_integers(batch.column("x"), dims, scale, shift))
                total = total + y.T @ y
            return np.asarray(total).tobytes() if np.ndim(total) else None

        found = np.frombuffer(summarise(kept, of, lambda a, b: (np.frombuffer(a) + np.frombuffer(b)).tobytes()))
        return found.reshape(int(len(found) ** 0.5), -1) / whole.n

    small = scatter(lambda x: ((whole.n * x - whole.sums) / whole.n) @ rough)
    variances, turn = np.linalg.eigh(small)
    order = np.argsort(-variances, kind="stable")[:components]
    fitted = Whitening(whole.n, whole.sums, variances[order], rough @ turn[:, order], float(np.trace(small)), scale, shift)
    covariance = scatter(fitted.project)
    if np.isfinite(np.diag(covariance)).any():
        fitted.identity_error = float(np.nanmax(np.abs(covariance - np.eye(len(covariance)))))
    return fitted


def whiten(vectors: DataFrame, fitted: Whitening, *, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``whitened``, one value for each component, and ``deviation``; columns of these names are replaced.

    ``deviation`` is the exact sum of (n * x - S)^2 over all components, n being the number of fitted vectors and S
    their sum, and null where it doesn't fit a long. A component without variance in the fitted vectors gives null.
    Rows whose vector can't be used are left out; repeated ones stay.
    """
    kept = _finite(vectors, column)
    kept = kept.select(*[f"`{c}`" for c in kept.columns if c.lower() not in {"whitened", "deviation"}])
    schema = kept.withColumns({"whitened": F.lit(None).cast("array<double>"), "deviation": F.lit(None).cast("long")}).schema

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = fitted.integers(batch.column(column).cast(pa.list_(pa.float64())))
            y = fitted.project(x)
            apart = fitted.n * x - fitted.sums
            fits = (apart.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            flat = pa.array(y.ravel(), from_pandas=True)  # NaN becomes null
            added = [
                pa.ListArray.from_arrays(np.arange(len(y) + 1, dtype=np.int32) * y.shape[1], flat),
                pa.array((apart**2).sum(1), mask=~fits),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "whitened", "deviation"])

    return kept.mapInArrow(project, schema)
