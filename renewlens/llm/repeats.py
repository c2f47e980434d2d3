"""Removal of long strings that occur more than once in a corpus, by sorting suffixes bucket by bucket.

A difference cover is a set of residues so that any two suffixes, moved on by
one common distance under its period, both land on it. The cover sample
therefore settles first which suffixes can stay equal for long; only those are
sorted, one bucket at a time, and no task holds more than one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens.llm.rolling import WindowHashes

#: Residues whose differences are every number below the period, each exactly once.
COVER_PERIOD = 133
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)

BLOCK_BYTES = 4 << 20  # text that is hashed at once

KEYS = "bucket long, part long, keys binary"
ANSWERS = "part long, step int, bucket long, repeated binary, owned binary"


def remove_repeats(docs: DataFrame, length: int = 400, part_bytes: int = 8 << 20, bucket_keys: int = 4 << 20) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts elsewhere in ``docs``.

    Returns ``doc_id, n_bytes, removed, kept``: the text's size in UTF-8, the
    maximal removed runs as (start, end) byte offsets, and the remaining bytes,
    which may be cut inside a character. All copies of a string go, the first
    too; overlapping copies within one text count; no string crosses texts.

    A null text counts as empty. Repeated rows are copies of each other. An empty
    table gives an empty result. Needs ``doc_id`` and ``text``; other columns
    are ignored. Texts are handled in parts of about ``part_bytes``, suffixes in
    buckets of about ``bucket_keys``; both only set how the work is divided.
    """
    if length < 2 * COVER_PERIOD:
        raise ValueError(f"length must be at least {2 * COVER_PERIOD}")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // part_bytes + 1
    bits = max(0, int(size // bucket_keys).bit_length() - 2)
    texts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("part"), "doc_id", "text")
    by_part = texts.groupBy("part")

    def cover(texts: pa.Table) -> pa.Table:
        return _bucketed(texts["part"][0].as_py(), _Part(texts, length).sample, bits)

    def suffixes(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return _bucketed(0, np.zeros(0, np.uint64), bits)
        _, found = _Part(texts, length).candidates(_Answers(answers, 1, bits))
        return _bucketed(texts["part"][0].as_py(), np.concatenate([keys for _, keys in found]), bits)

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        part = _Part(texts, length)
        return part.without_repeats(_Answers(answers, 1, bits), _Answers(answers, 2, bits))

    ids = docs.schema["doc_id"].dataType.simpleString()
    first = by_part.applyInArrow(cover, KEYS).groupBy("bucket").applyInArrow(_sorted_bucket(1), ANSWERS)
    candidates = by_part.cogroup(first.groupBy("part")).applyInArrow(suffixes, KEYS)
    second = candidates.groupBy("bucket").applyInArrow(_sorted_bucket(2), ANSWERS)
    return by_part.cogroup(first.unionByName(second).groupBy("part")).applyInArrow(
        cut, f"doc_id {ids}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )


def _bucketed(part: int, keys: np.ndarray, bits: int) -> pa.Table:
    """One row for each bucket, a range of keys, with the part's distinct keys in it in ascending order."""
    keys = np.unique(keys)
    limits = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else []
    pieces = np.split(keys, np.searchsorted(keys, limits))
    rows = [(b, _packed(piece)) for b, piece in enumerate(pieces) if len(piece)]
    return pa.table(
        {
            "bucket": pa.array([b for b, _ in rows], pa.int64()),
            "part": pa.array([part] * len(rows), pa.int64()),
            "keys": pa.array([k for _, k in rows], pa.binary()),
        }
    )


def _packed(keys: np.ndarray) -> bytes:
    """Gaps between ascending keys, their n-th bytes together: the upper ones are mostly zero and compress away."""
    return np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def _sorted_bucket(step: int):
    """Sort the keys of one bucket and tell each part which of its keys other parts hold too, and which it owns."""

    def answer(rows: pa.Table) -> pa.Table:
        parts = np.asarray(rows["part"])
        held = [_unpacked(k.as_py()) for k in rows["keys"]]
        keys = np.sort(np.concatenate(held))
        shared = keys[1:][keys[1:] == keys[:-1]]
        shared = shared[np.concatenate([[True], shared[1:] != shared[:-1]])] if len(shared) else shared
        taken = np.zeros(len(shared), bool)
        out = []
        for i in np.argsort(parts):
            if not len(shared):
                break
            at = np.minimum(np.searchsorted(shared, held[i]), len(shared) - 1)
            repeated = shared[at] == held[i]
            owned = repeated & ~taken[at]
            taken[at[repeated]] = True
            if repeated.any():
                out.append((int(parts[i]), np.packbits(repeated).tobytes(), np.packbits(owned).tobytes()))
        n, bucket = len(out), rows["bucket"][0].as_py()
        return pa.table(
            {
                "part": pa.array([r[0] for r in out], pa.int64()),
                "step": pa.array([step] * n, pa.int32()),
                "bucket": pa.array([bucket] * n, pa.int64()),
                "repeated": pa.array([r[1] for r in out], pa.binary()),
                "owned": pa.array([r[2] for r in out], pa.binary()),
            }
        )

    return answer


class _Answers:
    """What the buckets of one step said about a part's keys."""

    def __init__(self, rows: pa.Table, step: int, bits: int) -> None:
        self.bits = bits
        self.of = {r["bucket"]: (r["repeated"], r["owned"]) for r in rows.to_pylist() if r["step"] == step}

    def about(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key occurs again anywhere, and whether this part holds it for all others."""
        distinct, place, times = np.unique(keys, return_inverse=True, return_counts=True)
        repeated, owned = np.zeros(len(distinct), bool), np.zeros(len(distinct), bool)
        bucket = (distinct >> np.uint64(64 - self.bits)).astype(np.int64) if self.bits else np.zeros(len(distinct), np.int64)
        for b, (again, own) in self.of.items():
            start, end = np.searchsorted(bucket, [b, b + 1])
            repeated[start:end] = np.unpackbits(np.frombuffer(again, np.uint8), count=end - start)
            owned[start:end] = np.unpackbits(np.frombuffer(own, np.uint8), count=end - start)
        owned |= ~repeated  # nobody else has it
        repeated |= times > 1
        return repeated[place], owned[place]


@dataclass
class _Block:
    """Some texts joined together: their bytes, sizes and starts."""

    data: np.ndarray
    sizes: np.ndarray

    def __post_init__(self) -> None:
        self.starts = np.cumsum(self.sizes) - self.sizes

    def offsets(self) -> np.ndarray:
        """Each byte's offset in its text."""
        return np.arange(len(self.data)) - np.repeat(self.starts, self.sizes)


class _Part:
    """The texts of one part, with the fingerprints that the steps compare."""

    def __init__(self, texts: pa.Table, length: int) -> None:
        self.length = length
        self.ids = texts["doc_id"]
        self.blocks = list(_blocks(texts["text"]))
        self.hashes = [WindowHashes(b.data) for b in self.blocks]
        self.sizes = np.concatenate([b.sizes for b in self.blocks])
        window = length - COVER_PERIOD + 1
        self.cover = [_cover_starts(b, window) for b in self.blocks]
        self.long = np.flatnonzero(self.sizes >= length)
        whole = np.concatenate([_whole_texts(b) for b in self.blocks])[self.long]
        #: Fingerprints of the cover sample's windows, then of the long texts as a whole.
        self.sample = np.concatenate([*(h.at(c, window) for h, c in zip(self.hashes, self.cover)), whole])

    def candidates(self, answers: _Answers) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Which texts have whole copies; for each block, starts of suffixes that may repeat, with fingerprints.

        Of texts that are copies of each other as a whole, one sends its suffixes for all.
        """
        repeated, owned = answers.about(self.sample)
        copied, sends = np.zeros(len(self.sizes), bool), np.zeros(len(self.sizes), bool)
        texts = len(self.sample) - len(self.long)
        copied[self.long] = repeated[texts:]
        first = np.unique(self.sample[texts:], return_index=True)[1]
        sends[self.long[first]] = owned[texts:][first]
        found, at, doc = [], 0, 0
        for block, hashes, starts in zip(self.blocks, self.hashes, self.cover):
            again = starts[repeated[at : at + len(starts)]]
            near = _covered(len(block.data), np.maximum(again - COVER_PERIOD + 1, 0), again + 1)
            room = np.where(sends[doc : doc + len(block.sizes)], block.sizes - self.length, -1)
            chosen = np.flatnonzero(near & (block.offsets() <= np.repeat(room, block.sizes)))
            found.append((chosen, hashes.at(chosen, self.length)))
            at += len(starts)
            doc += len(block.sizes)
        return copied, found

    def without_repeats(self, first: _Answers, second: _Answers) -> pa.Table:
        copied, found = self.candidates(first)
        repeated, _ = second.about(np.concatenate([keys for _, keys in found]))
        removed, kept, at = [], [], 0
        for block, (starts, _) in zip(self.blocks, found):
            again = starts[repeated[at : at + len(starts)]]
            at += len(starts)
            covered = _covered(len(block.data), again, again + self.length)
            for start, size in zip(block.starts.tolist(), block.sizes.tolist()):
                mine = np.ones(size, bool) if copied[len(kept)] else covered[start : start + size]
                edges = np.flatnonzero(np.diff(mine, prepend=False, append=False)).reshape(-1, 2)
                removed.append([{"start": a, "end": b} for a, b in edges.tolist()])
                kept.append(block.data[start : start + size][~mine].tobytes())
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table(
            {
                "doc_id": self.ids,
                "n_bytes": pa.array(self.sizes, pa.int64()),
                "removed": pa.array(removed, spans),
                "kept": pa.array(kept, pa.binary()),
            }
        )


def _blocks(texts: pa.ChunkedArray) -> Iterator[_Block]:
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append((text.as_py() or "").encode())
        size += len(held[-1])
        if size >= BLOCK_BYTES:
            yield _Block(np.frombuffer(b"".join(held), np.uint8), np.array([len(t) for t in held]))
            held, size = [], 0
    if held:
        yield _Block(np.frombuffer(b"".join(held), np.uint8), np.array([len(t) for t in held]))


def _cover_starts(block: _Block, window: int) -> np.ndarray:
    """Starts of the cover sample's windows."""
    in_cover = np.isin(np.arange(COVER_PERIOD), COVER)
    offset = block.offsets()
    return np.flatnonzero(in_cover[offset % COVER_PERIOD] & (offset <= np.repeat(block.sizes - window, block.sizes)))


def _whole_texts(block: _Block) -> np.ndarray:
    bounds = zip(block.starts.tolist(), block.sizes.tolist())
    return np.array([xxhash.xxh3_64_intdigest(block.data[s : s + n]) for s, n in bounds], np.uint64)


def _covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` bytes lie in any of the runs."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0
