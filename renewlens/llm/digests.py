"""Similarity digests: the least probable byte windows of a text in a chain of Bloom filters."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens.llm.rolling import WindowHashes
from renewlens.llm.storage import text_blocks

WINDOW = 64  # bytes of one feature
LEVELS = 1024  # entropy is rounded to so many levels
NEIGHBOURS = 64  # a feature competes with so many others in a row
LEAST_WINS = 16  # and is selected if it is the rarest in so many of these rows
FILTER_BITS = 2048
FILTER_FEATURES = 160  # after so many features the next filter of the chain begins
PROBES = 5


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy of every 64-byte window, as a level from 0 to 1023.

    Moving a window by one byte changes the count of two byte values only, so the
    entropies are a running sum of those changes.
    """
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int16)
    ahead = np.ones(len(data), np.uint8)  # times that a byte occurs in the window it starts
    behind = np.ones(len(data), np.uint8)  # and in the window it ends
    for d in range(1, WINDOW):
        same = (data[d:] == data[:-d]).view(np.uint8)
        ahead[:-d] += same
        behind[d:] += same
    count = np.arange(1, WINDOW + 1)
    part = np.concatenate([[0.0], count / WINDOW * np.log2(WINDOW / count)]) / np.log2(WINDOW)
    part = np.rint(part * (1 << 40)).astype(np.int64)  # whole numbers: equal windows get equal sums anywhere
    gain = np.concatenate([[0], np.diff(part)])  # by going from count - 1 to count
    first = part[np.bincount(data[:WINDOW], minlength=256)].sum()
    # The byte that leaves is counted with the one that enters if both are equal: no change then.
    leaves, enters = data[: n - 1], data[WINDOW:]
    change = np.where(leaves == enters, 0, gain[behind[WINDOW:]] - gain[ahead[: n - 1]])
    entropy = np.concatenate([[first], first + np.cumsum(change)])
    return (entropy * (LEVELS - 1) >> 40).clip(0, LEVELS - 1).astype(np.int16)


BLOCK_BYTES = 1 << 18  # text that is digested at once: array operations over many short texts together cost far less


def _levels(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The joined texts, where each starts, and the levels of each one's own windows."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts = np.cumsum([0, *map(len, texts)])[:-1]
    levels = entropy_levels(data)
    return data, starts, [levels[s : s + max(0, len(t) - WINDOW + 1)] for s, t in zip(starts.tolist(), texts)]


def level_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level by how few windows of the whole corpus have it; 0 is the rarest."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            _, _, levels = _levels([(t or "").encode() for t in block.column("text").to_pylist()])
            total += np.bincount(np.concatenate(levels), minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(total)], ["level", "windows"])

    counts = docs.select("text").mapInArrow(count, "level long, windows long").groupBy("level").agg(F.sum("windows").alias("windows"))
    total = np.zeros(LEVELS, np.int64)
    for row in counts.collect():  # at most one row for each of the 1024 levels
        total[row["level"]] = row["windows"]
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.lexsort((np.arange(LEVELS), total))] = np.arange(LEVELS)
    return ranks


def _selected(ranks: np.ndarray) -> np.ndarray:
    """Starts of the windows that are the rarest, the first if equal, in at least LEAST_WINS rows of neighbours."""
    n = len(ranks)
    if n <= NEIGHBOURS:
        return np.array([int(np.argmin(ranks))])
    key = ranks * np.int64(1 << 40) + np.arange(n)
    padded = np.full(-(-n // NEIGHBOURS) * NEIGHBOURS, np.iinfo(np.int64).max)
    padded[:n] = key
    rows = padded.reshape(-1, NEIGHBOURS)
    from_left = np.minimum.accumulate(rows, axis=1).ravel()
    from_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    last = n - NEIGHBOURS + 1
    least = np.minimum(from_right[:last], from_left[NEIGHBOURS - 1 : NEIGHBOURS - 1 + last]) & ((1 << 40) - 1)
    change = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))  # the winner only moves on
    wins = np.diff(np.append(change, last))
    starts = least[change][wins >= LEAST_WINS]
    return starts if len(starts) else least[change][[int(np.argmax(wins))]]


def digests(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """The chain of filters of each text, a row of 256 bytes each; an empty text has none."""
    data, starts, levels = _levels(texts)
    hashes = WindowHashes(data)
    chains = []
    for text, start, own in zip(texts, starts.tolist(), levels):
        if len(text) < WINDOW:  # the whole text is its only feature
            features = hashes.at(np.array([start]), len(text)) if text else np.zeros(0, np.uint64)
        else:
            features = hashes.at(start + _selected(ranks[own]), WINDOW)
            features = features[np.sort(np.unique(features, return_index=True)[1])]
        row = np.arange(len(features)) // FILTER_FEATURES
        bits = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BITS), bool)
        for probe in range(PROBES):
            bits[row, (features >> np.uint64(11 * probe)).astype(np.int64) % FILTER_BITS] = True
        chains.append(np.packbits(bits, axis=1))
    return chains


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """0 to 1: each filter of the shorter chain against its best match, by bits shared beyond chance."""
    if len(one) == 0 or len(other) == 0:
        return float(len(one) == len(other))
    a, b = (np.unpackbits(x, axis=1).astype(np.float32) for x in sorted((one, other), key=len))
    ones_a, ones_b = a.sum(1)[:, None], b.sum(1)[None, :]
    fewer = np.minimum(ones_a, ones_b)
    chance = ones_a * ones_b / FILTER_BITS
    score = (a @ b.T - chance) / np.maximum(fewer - chance, 1e-9)
    best = np.clip(score, 0.0, 1.0).max(1)
    return float(np.average(best, weights=ones_a[:, 0]))


def as_text(filters: np.ndarray) -> str:
    return base64.b64encode(filters.tobytes()).decode()


def compare_texts(rows: DataFrame, text: str, others: list[str], ranks: np.ndarray) -> DataFrame:
    """Add the digest of each given text column, and how like each of ``others`` is to ``text``.

    New columns are ``<column>_fingerprint`` (base64 of the filters) for every
    column named and ``<column>_likeness``, 0 to 1, for ``others``; the texts
    themselves are left out, all other columns kept. Whole texts count. A null
    text counts as empty; two empty texts are alike (1), an empty and a filled one
    are not (0). ``ranks`` come from ``level_ranks`` of the corpus.
    """
    columns = [text, *others]
    kept = [c for c in rows.columns if c not in columns]
    added = [*(f"{c}_fingerprint" for c in columns), *(f"{c}_likeness" for c in others)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text, BLOCK_BYTES):
            found = []
            rows = [[(t or "").encode() for t in texts] for texts in zip(*(block.column(c).to_pylist() for c in columns))]
            distinct = list(dict.fromkeys(chain.from_iterable(rows)))  # rows may share texts
            chain_of = dict(zip(distinct, digests(distinct, ranks)))
            for texts in rows:
                chains = [chain_of[t] for t in texts]
                found.append((*map(as_text, chains), *(likeness(chains[0], c) for c in chains[1:])))
            new = [pa.array(values) for values in zip(*found)]
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in kept), *new], [*kept, *added])

    rows = rows.select(*kept, *columns)
    kinds = ["string"] * len(columns) + ["double"] * len(others)
    schema = rows.select(*kept, *(F.lit(None).cast(k).alias(n) for n, k in zip(added, kinds))).schema
    return rows.mapInArrow(compare, schema)
