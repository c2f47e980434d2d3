"""Clusters and whitening of vectors, against plain versions of the same sums."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from renewlens.llm import summaries
from renewlens.llm.centroids import Members, cluster_vectors
from renewlens.llm.whitening import Spectrum, learn_whitening, whiten
from tests.conftest import data_dir


def plain_clusters(rows: list[tuple[int, list[float]]], k: int, dims: int, rounds: int) -> list[tuple]:
    kept = [(i, [math.floor(1024 * c) for c in v]) for i, v in rows if v and len(v) == dims and all(c is not None and math.isfinite(c) for c in v)]
    at = [x for _, x in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), i) for i, c in enumerate(at))

    for _ in range(rounds):
        members = [[] for _ in at]
        for _, x in kept:
            members[nearest(x)[1]].append(x)
        at = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, at)]
    found = [(i, *nearest(x)[::-1]) for i, x in kept]
    total = sum(r[2] for r in found)
    return sorted((i, c, d, sum(r[2] for r in found if r[1] == c), total, at[c]) for i, c, d in found)


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_clusters_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(summaries, "FAN", 2)
    # Vectors made up for the test: ties, repeats, and ones that can't be used.
    rng = np.random.default_rng(5)
    rows = [(i, (rng.integers(-3, 4, 4) / 4).tolist()) for i in range(300)] + [(7, [0.5, 0.5, 0.5, 0.5])] * 40
    rows += [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [math.nan] * 4), (905, [math.inf] * 4)]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(5)
    for k, rounds in ((8, 10), (3, 1), (1, 4), (500, 2)):
        assert rows_of(cluster_vectors(vectors, k, dims=4, rounds=rounds)) == plain_clusters(rows, k, 4, rounds)
    assert cluster_vectors(vectors.where("vec_id > 900"), dims=4).collect() == []
    with pytest.raises(Exception, match="beyond"):
        cluster_vectors(spark.createDataFrame([(1, [1e30] * 4)], "vec_id long, embedding array<double>"), dims=4).collect()


def test_clusters_of_the_sample(spark):
    vectors = spark.read.parquet(f"{data_dir('odd')}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in vectors.collect()]
    assert rows_of(cluster_vectors(vectors)) == plain_clusters(rows, 8, 64, 10)


def test_bounds_hold_over_many_moves():
    rng = np.random.default_rng(9)
    x = rng.integers(-50, 50, (2000, 3))
    at = x[:12].copy()
    members = Members(x)
    members.assign(at)
    for _ in range(30):
        moved = at + rng.integers(-6, 7, at.shape)
        members.follow(at, moved)
        at = moved
        members.assign(at)
        far = ((x[:, None] - at) ** 2).sum(2)
        assert (members.near == far.argmin(1)).all()
        others = np.where(np.arange(12) == members.near[:, None], 1 << 40, far).min(1)
        assert (members.upper**2 >= far.min(1) - 1e-6).all() and (np.maximum(members.lower, 0) ** 2 <= others + 1e-6).all()


@pytest.mark.parametrize("kind", ["plain", "one direction", "repeated", "few"])
def test_spectra_equal_a_direct_decomposition(kind):
    rng = np.random.default_rng(3)
    x = np.floor(64 * rng.normal(size=(6 if kind == "few" else 400, 10))).astype(np.int64) + 1_000_000
    if kind == "one direction":
        x[:, 1:] = x[:, :1]
    if kind == "repeated":
        x[:] = x[0]
    found = Spectrum.of(x[: len(x) // 3]).merged(Spectrum.of(x[len(x) // 3 :]))
    centred = x - x.mean(0)
    scatter = centred.T @ centred
    assert np.allclose(found.basis @ np.diag(found.values) @ found.basis.T, scatter, atol=1e-9 * (1 + np.trace(scatter)))
    assert np.allclose(found.basis.T @ found.basis, np.eye(10), atol=1e-10)


def test_whitened_vectors(spark, monkeypatch):
    monkeypatch.setattr(summaries, "FAN", 2)
    vectors = spark.read.parquet(f"{data_dir('odd')}/embeddings.parquet").withColumn("whitened", F.lit("x")).repartition(5)
    vectors = spark.createDataFrame(vectors.toArrow())
    rows = [r for r in vectors.collect() if r["embedding"] is not None and all(c is not None and math.isfinite(c) for c in r["embedding"])]
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in r["embedding"]] for r in rows])
    centred = x - x.sum(0) / len(x)
    variances, basis = np.linalg.eigh(centred.T @ centred / len(x))
    variances, basis = variances[::-1][:32], basis[:, ::-1][:, :32]

    fitted = learn_whitening(vectors)
    assert fitted.n == len(x) and fitted.identity_error < 1e-9
    assert np.allclose(fitted.variances, variances, rtol=1e-10)
    assert np.allclose(np.abs(np.einsum("ij,ij->j", fitted.basis, basis)), 1, atol=1e-9)
    found = whiten(vectors, fitted).collect()
    signs = np.sign(np.einsum("ij,ij->j", fitted.basis, basis))
    expected = {tuple(r["embedding"]): tuple(v) for r, v in zip(rows, centred @ (basis * signs / np.sqrt(variances)))}
    assert len(found) == len(rows)
    for row in found:
        assert row["whitened"] == pytest.approx(expected[tuple(row["embedding"])], abs=1e-7)
        apart = [len(x) * (math.floor(64 * c) + 1_000_000) - int(s) for c, s in zip(row["embedding"], x.sum(0))]
        assert row["deviation"] == sum(a * a for a in apart)


def test_whitening_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert learn_whitening(spark.createDataFrame([(1, None), (2, [math.nan])], schema)) is None
    flat = spark.createDataFrame([(i, [float(i), 2.0, float(i)]) for i in range(9)], schema)
    fitted = learn_whitening(flat)
    values = np.array([r["whitened"] for r in whiten(flat, fitted).collect()], object)
    assert [v is None for v in values[0]] == [False, True, True] and fitted.identity_error < 1e-9
    with pytest.raises(ValueError, match="of 1 and of 2"):
        learn_whitening(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], schema))
