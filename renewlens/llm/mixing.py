"""Interleaving sources so that every stretch of the corpus follows the target weights."""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewlens.llm.storage import checkpointed

#: Weights become whole numbers that add up to about this, too fine for the rounding to show in any mix.
UNITS = 1 << 60
#: Blocks that the whole corpus is cut into, at most; a larger one has larger blocks.
MOST_BLOCKS = 1_000_000
#: Partitions of an ordered mix, at most.
MOST_PARTITIONS = 100_000


def fair_schedule(
    shares: Mapping[str | None, int], blocks: Mapping[str | None, int] | None = None
) -> Iterator[tuple[str | None, int]]:
    """The proportionate-fair schedule, a (source, n-th block) for each slot, until every source has had its ``blocks``.

    A source with ``a`` of ``q`` shares has its n-th block released at floor(n q / a)
    and due at ceil((n + 1) q / a); each slot takes the released block that is due
    first. Every deadline is met, so after any number of slots a source is less
    than one block from its exact share. Without ``blocks`` each source gets as many as it has shares.
    """
    total = sum(shares.values())
    names = sorted(shares, key=lambda s: (s is None, s or ""))
    share = [shares[s] for s in names]
    wanted = [(blocks or shares)[s] for s in names]
    done = [0] * len(names)
    waiting, ready = [(0, i) for i, a in enumerate(share) if a], []
    short = sum(n > 0 for n in wanted)
    slot = 0
    while short:
        while waiting and waiting[0][0] <= slot:
            i = heappop(waiting)[1]
            heappush(ready, (-(-(done[i] + 1) * total // share[i]), i))
        i = heappop(ready)[1]
        yield names[i], done[i]
        done[i] += 1
        short -= done[i] == wanted[i]
        heappush(waiting, (done[i] * total // share[i], i))
        slot += 1


def whole_shares(weights: Mapping[str | None, float], blocks: Mapping[str | None, int]) -> dict[str | None, int]:
    """The weights as whole numbers, with at least one block in the whole mix for each source.

    Without that least share, a source of a few characters would come so late that all others repeat until then.
    """
    total = sum(weights.values())
    length = max(len(weights), *((blocks[s] - 1) * total / w for s, w in weights.items()))
    return {s: max(1, round(max(w / total, 1 / length) * UNITS)) for s, w in weights.items()}


@dataclass
class Timetable:
    """When a source's blocks come: the first spot of each block that holds rows, its number, and the slot of every emission."""

    first: np.ndarray
    number: np.ndarray
    blocks: int
    slots: np.ndarray

    def of(self, spots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the row at each spot the slots in which it comes, in a row, and how many these are."""
        block = self.number[np.maximum(np.searchsorted(self.first, spots, side="right") - 1, 0)]
        times = (len(self.slots) - 1 - block) // self.blocks + 1
        epoch = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        return self.slots[np.repeat(block, times) + epoch * self.blocks], times


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    columns: list[str] | None = None,
    evenness: float = 0.3,
    block_chars: int = 100_000,
    bucket_chars: int = 4_000_000,
    in_order: bool = False,
    partition_chars: int = 32_000_000,
) -> DataFrame:
    """Order ``docs`` so that sources alternate by weight; adds ``slot``, ``place`` and ``epoch``.

    Each source's rows, shuffled by a hash of their id and number, are cut into blocks
    of ``block_chars`` characters, and blocks take the slots of one fair schedule,
    which keeps every source within a block of its exact weight from the first
    slot to the last. The mix ends when every source has been
    emitted whole; sources that are short for their weight repeat until then,
    counted by ``epoch`` from 0. Sort by ``slot, place`` to read the mix in order, or ask for it ``in_order``:
    rows then lie so within and across partitions of about ``partition_chars`` each.

    ``weights`` maps each source to its target share of the text; sources it
    leaves out get no share and are refused with a ValueError, since rows are never dropped.
    Without it a source weighs its size to the power ``1 - evenness``. A source whose
    weight is worth less than one block of the mix gets one. A corpus of more than a million blocks has larger ones,
    so the schedule, made on the driver and handed to every task, stays small.

    Needs ``doc_id``, ``text`` and ``source`` and keeps ``columns`` of ``docs``, all
    if none are given (leaving out ``text`` spares moving it), except ones named
    like the three new ones, which are replaced. A null source is a source of its own; a null or empty text takes one character; a document
    longer than a block leaves the source's next slots empty. Repeated rows are
    all kept. An empty table gives an empty result.

    Blocks are found from the rows' sizes alone, and a row looks its slots up by its hash, so texts move only
    once, into their order. ``docs`` should be read from storage: if its rows are numbered differently when
    it is read again, they all stay, but blocks may be uneven.
    """
    kept = [c for c in columns or docs.columns if c.lower() not in {"slot", "place", "epoch"}]
    spot = F.xxhash64("doc_id", F.monotonically_increasing_id())
    chars = F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1)).cast("long")
    sizes = checkpointed(docs.select(F.col("source").alias("from"), spot.alias("spot"), chars.alias("chars")))
    held = {r["from"]: r["chars"] for r in sizes.groupBy("from").agg(F.sum("chars").alias("chars")).collect()}
    if weights is None:
        weights = {s: n ** (1 - evenness) for s, n in held.items()}
    if missing := [s for s in held if not weights.get(s, 0) > 0]:
        raise ValueError(f"no weight for source {missing[0]!r}")
    block_chars = max(block_chars, -(-sum(held.values()) // MOST_BLOCKS))
    tables = _timetables(sizes, held, {s: weights[s] for s in held}, block_chars, bucket_chars)

    @F.arrow_udf("array<long>")
    def slots_of(sources: pa.Array, spots: pa.Array) -> pa.Array:
        coded, spots = sources.dictionary_encode(null_encoding="encode"), spots.to_numpy(zero_copy_only=False)
        source, counts = coded.indices.to_numpy(zero_copy_only=False), np.zeros(len(spots), np.int64)
        found = []
        for i, name in enumerate(coded.dictionary.to_pylist()):
            slots, times = tables[name].of(spots[source == i])
            counts[source == i] = times
            found.append(slots)
        # Rows lie source by source; take them back into their own order.
        order = np.argsort(source, kind="stable")
        starts = np.empty(len(spots), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        ends = np.cumsum(counts)
        flat = np.concatenate([*found, np.empty(0, np.int64)])
        picked = flat[np.repeat(starts - ends + counts, counts) + np.arange(counts.sum())]
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(picked))

    row = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    placed = docs.select(row, F.col("source").alias("from"), spot.alias("place"))
    mixed = placed.select("row", "place", F.posexplode(slots_of("from", "place")).alias("epoch", "slot"))
    if in_order and held:
        slots = 1 + max(int(t.slots[-1]) for t in tables.values())
        together = max(1, partition_chars // block_chars, -(-slots // MOST_PARTITIONS))
        part = F.expr(f"int(slot div {together})")
        mixed = mixed.repartitionById(-(-slots // together), part).sortWithinPartitions("slot", "place")
    return mixed.select("row.*", "slot", "place", F.col("epoch").cast("long").alias("epoch"))


def _timetables(
    sizes: DataFrame, held: Mapping[str | None, int], weights: Mapping[str | None, float], block_chars: int, bucket_chars: int
) -> dict[str | None, Timetable]:
    """Each source's timetable. Rows are summed up in ranges of their spots, so no source needs to fit into one task."""
    if not held:
        return {}
    bits = max(1, (max(held.values()) // bucket_chars).bit_length())
    rows = sizes.withColumn("bucket", F.shiftright("spot", 64 - bits))
    before = Window.partitionBy("from").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("from", "bucket").agg(F.sum("chars").alias("held")).select(
        F.col("from").alias("s"), F.col("bucket").alias("k"), F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("from", "bucket").orderBy("spot").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("chars").over(inside), F.lit(0))
    placed = rows.withColumn("offset", offset).join(starts, F.col("from").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("k")))
    firsts = placed.groupBy("from", F.expr(f"(start + offset) div {block_chars}").alias("block")).agg(F.min("spot").alias("spot")).toArrow()

    blocks = {s: -(-n // block_chars) for s, n in held.items()}
    slots = {s: array("q") for s in held}
    for slot, (s, _) in enumerate(fair_schedule(whole_shares(weights, blocks), blocks)):
        slots[s].append(slot)
    source = firsts["from"].combine_chunks().dictionary_encode(null_encoding="encode")
    code = source.indices.to_numpy()
    block, spot = firsts["block"].to_numpy(), firsts["spot"].to_numpy()
    tables = {}
    for i, s in enumerate(source.dictionary.to_pylist()):
        order = np.argsort(spot[code == i])
        tables[s] = Timetable(spot[code == i][order], block[code == i][order], blocks[s], np.array(slots[s], np.int64))
    return tables


def mixed_in_order(docs: DataFrame) -> DataFrame:
    """``mix_sources`` with its rows in the order of the mix, within and across partitions."""
    return mix_sources(docs, in_order=True)
