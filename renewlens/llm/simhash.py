"""Near-duplicate documents by 64-bit SimHash, compared around the anchors of a covering code."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens.llm.components import connected_components
from renewlens.llm.storage import checkpointed, text_blocks

#: The binary Golay code: 23 bits, every word within 3 bits of exactly one of its 4096 code words.
GOLAY_GENERATOR = 0b101011100011
GOLAY_BITS = 23
GOLAY_RADIUS = 3


def _shingle_hashes(text: str | None, shingle_words: int) -> list[int]:
    words = (text or "").encode("utf-8").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return []
    line = b" ".join(words)
    if len(words) <= shingle_words:
        return [xxhash.xxh64_intdigest(line, 42)]
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    return [xxhash.xxh64_intdigest(line[a : b - 1], 42) for a, b in zip(starts, ends[shingle_words - 1 :])]


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, simhash``: a bit is set if it is set in over half of the text's shingle hashes.

    Shingles are ``shingle_words`` words joined by a space, A-Z lower-cased, each
    hashed by XXH64 with seed 42 as often as it occurs. A shorter text is one
    shingle; a null text or one without words has the fingerprint 0.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.uint64(1) << np.arange(64, dtype=np.uint64)
        for block in text_blocks(batches, "text"):
            found = []
            for text in block.column("text").to_pylist():
                hashes = np.array(_shingle_hashes(text, shingle_words), dtype="<u8")
                ones = np.zeros(64, np.int64)
                for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
                    ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
                found.append((weights[2 * ones > len(hashes)]).sum(dtype=np.uint64))
            simhash = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(simhash)], ["doc_id", "simhash"])

    ids = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {ids}, simhash long")


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the generator: 0 for code words, 11 bits."""
    rest = words.copy()
    for bit in range(GOLAY_BITS - 1, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0)
    return rest


@cache
def _moves(max_bits: int) -> list[list[tuple[int, int]]]:
    """For each syndrome, what to add to a word to get the anchors reachable after up to ``max_bits`` changes.

    Each entry is (difference to the anchor, fewest changes after which that anchor is the nearest).
    """
    changes = [
        (sum(1 << b for b in bits), n) for n in range(GOLAY_RADIUS + 1) for bits in itertools.combinations(range(GOLAY_BITS), n)
    ]
    masks = np.array([c for c, _ in changes])
    leader = np.zeros(2048, np.int64)
    leader[_syndromes(masks)] = masks
    near = [(c, n) for c, n in changes if n <= max_bits]
    steps = np.array([c for c, _ in near])
    of_steps = _syndromes(steps)
    found = []
    for syndrome in range(2048):
        reached: dict[int, int] = {}
        for move, (_, n) in zip((steps ^ leader[of_steps ^ syndrome]).tolist(), near):
            reached.setdefault(move, n)
        found.append(list(reached.items()))
    return found


def _anchored(prints: DataFrame, max_bits: int) -> DataFrame:
    """(anchor, simhash, home): each fingerprint at its nearest anchor and at all it could share with a partner."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves = _moves(max_bits)
        low = (1 << GOLAY_BITS) - 1
        pairs: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 20_000):
                simhash = batch.column("simhash").slice(start, 20_000).to_numpy(zero_copy_only=False)
                first, second = simhash & low, simhash >> GOLAY_BITS & low
                anchors = []
                for a, b in zip(_syndromes(first).tolist(), _syndromes(second).tolist()):
                    if (a, b) not in pairs:
                        if len(pairs) > 50_000:
                            pairs.clear()
                        pairs[a, b] = np.array(
                            [x | y << GOLAY_BITS for x, n in moves[a] for y, m in moves[b] if n + m <= max_bits]
                        )
                    anchors.append(pairs[a, b])
                times = [len(a) for a in anchors]
                coded = first | second << GOLAY_BITS
                home = np.zeros(sum(times), bool)
                home[np.cumsum([0, *times[:-1]])] = True  # no change at all comes first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(coded, times) ^ np.concatenate(anchors)), pa.array(np.repeat(simhash, times)), pa.array(home)],
                    ["anchor", "simhash", "home"],
                )

    return prints.mapInArrow(spread, "anchor long, simhash long, home boolean")


def close_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(a, b): every pair of distinct ``simhash`` values that differ in 1 to ``max_bits`` bits (3 at most), once.

    The low 46 bits are covered by pairs of Golay code words, the anchors. Each
    fingerprint lives at its nearest anchor and visits the anchors that are
    nearest to any word within ``max_bits`` of it; partners therefore meet at
    the home of one of them, and only there they are compared.
    """
    if not 0 <= max_bits <= GOLAY_RADIUS:
        raise ValueError("max_bits must be 0 to 3")
    # Small rows that become many: a fixed number of partitions keeps them from being merged into a few tasks.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = _anchored(prints.select("simhash").repartition(tasks, "simhash").distinct(), max_bits)
    homes = spread.where("home").select("anchor", F.col("simhash").alias("a"))
    # A fingerprint visits dozens of anchors, which Spark's size estimate does not know: without the hint it may broadcast all visits.
    visits = spread.select("anchor", F.col("simhash").alias("b")).hint("merge")
    return homes.join(visits, "anchor").where(f"a < b AND bit_count(a ^ b) <= {max_bits}").select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, simhash, component_id``: groups of documents linked by fingerprints at most ``max_bits`` apart.

    ``component_id`` is the smallest ``doc_id`` of the group, the document's own if
    it has no partner. Equal fingerprints are reduced to one before any
    comparison, so thousands of copies cost one. Texts without words share the
    fingerprint 0 and so form a group. Rows of a repeated ``doc_id`` all appear;
    null ids sort after all others and only name a group that has no other id.
    Needs ``doc_id`` and ``text``; other columns are ignored.
    """
    prints = checkpointed(fingerprints(docs, shingle_words))
    firsts = checkpointed(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(close_fingerprints(firsts, max_bits))
    named = firsts.join(groups.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn(
        "component", F.coalesce("component", "simhash")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = named.join(smallest, "component").select("simhash", "component_id")
    return prints.join(classes, "simhash").select("doc_id", "simhash", "component_id")
