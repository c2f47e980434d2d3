"""Exact k-means over integer vectors, with bounds that spare most distances."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens.llm.storage import checkpointed
from renewlens.llm.summaries import is_finite_vector, summarise

#: Bounds are rounded; one within this factor of another decides nothing.
SLACK = 1 + 1e-9
#: Largest integer component; squared distances then fit into 64 bits for up to 128 components.
LARGEST = 1 << 27


def _distances(x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to its row of ``at``."""
    apart = x - at
    return np.einsum("ij,ij->i", apart, apart)


class Members:
    """Vectors with their nearest and second-nearest centroid and bounds of their distances.

    ``upper`` is never below the distance to ``near``, ``lower`` never above the distance to any other centroid.
    """

    FIELDS = {"near": np.int32, "second": np.int32, "upper": np.float64, "lower": np.float64}

    def __init__(self, x: np.ndarray, **held: np.ndarray) -> None:
        self.x = x
        n = len(x)
        start = {"near": np.zeros(n), "second": np.ones(n), "upper": np.full(n, np.inf), "lower": np.zeros(n)}
        for name, kind in self.FIELDS.items():
            setattr(self, name, held.get(name, start[name]).astype(kind))

    def follow(self, before: np.ndarray, at: np.ndarray) -> None:
        """Widen the bounds by how far the centroids have moved."""
        moved = np.sqrt(_distances(before, at).astype(float))
        others = np.array([np.delete(moved, i).max(initial=0) for i in range(len(at))])
        self.upper += moved[self.near]
        self.lower -= others[self.near]

    def assign(self, at: np.ndarray) -> None:
        """Find every vector's nearest centroid of ``at``, the smaller number if two are equally near."""
        if len(at) == 1:
            return
        gaps = np.sqrt(((at[:, None] - at) ** 2).sum(2).astype(float))
        np.fill_diagonal(gaps, -1)  # a centroid comes first among its own neighbours
        order = np.argsort(gaps, axis=1, kind="stable")
        clear = np.take_along_axis(gaps, order[:, 1:2], 1)[:, 0] / 2

        todo = np.arange(len(self.x))
        for tightened in (False, True):
            near = self.near[todo]
            if tightened:
                self.upper[todo] = np.sqrt(_distances(self.x[todo], at[near]).astype(float))
            todo = todo[self.upper[todo] * SLACK >= np.maximum(self.lower[todo], clear[near])]
        if not len(todo):
            return

        x, a, b = self.x[todo], self.near[todo], self.second[todo]
        to_a, to_b = _distances(x, at[a]), _distances(x, at[b])
        closer = (to_b < to_a) | ((to_b == to_a) & (b < a))
        a, b = np.where(closer, b, a), np.where(closer, a, b)
        to_a, to_b = np.minimum(to_a, to_b), np.maximum(to_a, to_b)
        centre, radius = a.copy(), np.sqrt(to_a.astype(float))
        left = np.arange(len(todo))
        for place in range(1, len(at)):
            # Neighbours beyond this ball are further than the second nearest; it shrinks with every better one.
            rival = order[centre[left], place]
            inside = gaps[centre[left], rival] <= (radius[left] + np.sqrt(to_b[left].astype(float))) * SLACK
            left, rival = left[inside], rival[inside]
            new = rival != b[left]
            some, rival_new = left[new], rival[new]
            to_rival = _distances(x[some], at[rival_new])
            first = (to_rival < to_a[some]) | ((to_rival == to_a[some]) & (rival_new < a[some]))
            one = some[first]
            b[one], to_b[one], a[one], to_a[one] = a[one], to_a[one], rival_new[first], to_rival[first]
            next_best = ~first & (to_rival < to_b[some])
            two = some[next_best]
            b[two], to_b[two] = rival_new[next_best], to_rival[next_best]
        self.near[todo], self.second[todo] = a, b
        self.upper[todo], self.lower[todo] = np.sqrt(to_a.astype(float)), np.sqrt(to_b.astype(float))

    def sums(self, k: int) -> np.ndarray:
        """For each centroid the number of its vectors, then their sums."""
        rows = [self.x[self.near == i] for i in range(k)]
        return np.array([[len(r), *r.sum(0)] for r in rows], np.int64)


def cluster_vectors(
    vectors: DataFrame, k: int = 8, *, dims: int = 64, scale: int = 1024, rounds: int = 10, seed: int = 3,
    key: str = "vec_id", column: str = "embedding",
) -> DataFrame:
    """(key, cluster, distance, cluster_inertia, inertia, centroid) of every vector with ``dims`` finite components.

    A component becomes the integer floor(scale * component), so results don't depend on the order of
    the rows. The first centroids are the vectors with the smallest SHA-256 of ``seed:key``, all there are if
    fewer than ``k``; equal keys are taken in the order of their vectors. In each round every vector goes to its nearest centroid, ties to the smaller
    number, and centroids move to the floor of their members' mean; one without members stays.
    Distances are squared; inertia sums them over a cluster and over all.

    Rows with another vector (null, of another length, with a null or non-finite component) are left
    out, repeated rows kept, and other columns ignored. An empty table gives an
    empty result. Components beyond 2^27 after scaling raise an error, as distances would not fit a long.

    Between rounds the vectors with their bounds are cached, spilling to disk. A round maps each partition on its own,
    so a lost one is made again from its part of the table.
    """
    kept = vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{column}`").cast("array<double>").alias("x")).where(
        (F.size("x") == dims) & is_finite_vector(F.col("x"))
    )
    first = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")).cast("binary"), 256), "x").limit(k).collect()
    id_type = kept.schema["key"].dataType.simpleString()
    result = f"`{key}` {id_type}, cluster int, distance long"
    if not first:
        return kept.sparkSession.createDataFrame([], f"{result}, cluster_inertia long, inertia long, centroid array<long>")
    at = _integers(np.array([r["x"] for r in first]), scale)
    block_type = f"keys array<{id_type}>, x binary, near binary, second binary, upper binary, lower binary"

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                members = Members(_integers(batch.column("x").flatten().to_numpy().reshape(-1, dims), scale))
                members.assign(at)
                yield _block(pa.ListArray.from_arrays([0, batch.num_rows], batch.column("key")), members)

    blocks = kept.mapInArrow(start, block_type).persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(rounds):
        moved = _means(blocks, at)
        if (moved == at).all():
            break
        before, blocks = blocks, blocks.mapInArrow(_next_round(at, moved), block_type).persist(StorageLevel.MEMORY_AND_DISK)
        at = moved
        blocks.count()
        before.unpersist()

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, held in _held(batches, dims):
            yield pa.RecordBatch.from_arrays(
                [keys.flatten(), pa.array(held.near), pa.array(_distances(held.x, at[held.near]))], [key, "cluster", "distance"]
            )

    found = checkpointed(blocks.mapInArrow(members, result))
    blocks.unpersist()
    inertia = {r["cluster"]: r["d"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    totals = found.sparkSession.createDataFrame(
        [(i, d, sum(inertia.values()), at[i].tolist()) for i, d in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return found.join(F.broadcast(totals), "cluster").select(f"`{key}`", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def _integers(x: np.ndarray, scale: int) -> np.ndarray:
    scaled = np.floor(scale * x)
    if np.abs(scaled).max() > LARGEST:
        raise ValueError(f"a component is beyond {LARGEST} after scaling by {scale}")
    return scaled.astype(np.int64)


def _block(keys: pa.Array, members: Members) -> pa.RecordBatch:
    held = [members.x.astype(np.int32), *(getattr(members, name) for name in Members.FIELDS)]
    return pa.RecordBatch.from_arrays([keys, *(pa.array([h.tobytes()]) for h in held)], ["keys", "x", *Members.FIELDS])


def _held(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.Array, Members]]:
    for batch in batches:
        for i in range(batch.num_rows):
            held = {name: np.frombuffer(batch.column(name)[i].as_py(), kind) for name, kind in Members.FIELDS.items()}
            x = np.frombuffer(batch.column("x")[i].as_py(), np.int32).reshape(-1, dims).astype(np.int64)
            yield batch.column("keys").slice(i, 1), Members(x, **held)


def _next_round(before: np.ndarray, at: np.ndarray):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, members in _held(batches, at.shape[1]):
            members.follow(before, at)
            members.assign(at)
            yield _block(keys, members)

    return step


def _means(blocks: DataFrame, at: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean, or its centroid in ``at`` if it has no vectors."""

    def sums(batches: Iterator[pa.RecordBatch]) -> bytes | None:
        total = sum((members.sums(len(at)) for _, members in _held(batches, at.shape[1])), np.zeros((len(at), at.shape[1] + 1), np.int64))
        return total.tobytes()

    def add(a: bytes, b: bytes) -> bytes:
        return (np.frombuffer(a, np.int64) + np.frombuffer(b, np.int64)).tobytes()

    total = np.frombuffer(summarise(blocks, sums, add), np.int64).reshape(len(at), -1)
    return np.where(total[:, :1] > 0, total[:, 1:] // np.maximum(total[:, :1], 1), at)
