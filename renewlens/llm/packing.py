"""Packing tokenised documents into training sequences of one length, planned on the histogram of their lengths."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from renewlens.llm.storage import checkpointed, text_blocks

#: Bytes of text encoded together; the more, the fewer words are met twice.
BLOCK = 8 << 20
#: Length classes of which patterns are made, at most; shorter sequences have a class for each length.
CLASSES = 128
#: Letters that the tokenizer's normalisation only makes small, and signs that it cuts from a word before them.
LETTERS = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+"
SIGNS = ".,!?;:%&*$#"


def _take(flat: np.ndarray, sizes: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of runs that lie one after another in ``flat``, those at ``index`` in a row, and where each ends."""
    size = sizes[index]
    ends = np.cumsum(size)
    shift = (np.cumsum(sizes) - sizes)[index] - ends + size
    return flat[np.repeat(shift, size) + np.arange(size.sum())], ends


class WordIds:
    """Token ids of texts by a lower-casing byte-pair tokenizer with word ends, equal to its library's.

    Such a tokenizer never joins what white space separates, nor a word and the
    signs behind it, so each distinct part of a block is encoded once. Plain words go through a faster
    encoder with the same merges; everything else through the library.
    """

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core
        self.library = Tokenizer.from_file(tokenizer)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the vocabulary writes as themselves
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t.content for t in self.library.get_added_tokens_decoder().values()}
        ranks, self.is_end = {}, np.zeros(self.library.get_vocab_size(), bool)
        for token, i in self.library.get_vocab().items():
            if token not in special:
                self.is_end[i] = token.endswith("</w>") and token != "</w>"
                letters = token.removesuffix("</w>") if self.is_end[i] else token
                ranks[bytes(byte[c] for c in letters) + b"\n" * int(self.is_end[i])] = i
        self.plain = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})

    def _plain_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(self.plain.encode_ordinary("".join(f"{w}\n" for w in words)), np.uint32)
        return ids, np.diff(np.flatnonzero(self.is_end[ids]), prepend=-1)

    def _library_ids(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.library.encode_batch_fast(parts, add_special_tokens=False)]
        return np.array([i for part in ids for i in part], np.uint32), np.array([len(i) for i in ids], np.int64)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null is an empty text."""
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        every = words.flatten().dictionary_encode()
        is_plain = pc.match_substring_regex(pc.ascii_rtrim(every.dictionary, characters=SIGNS), f"^{LETTERS}$")
        tail = pc.replace_substring_regex(every.dictionary, f"^{LETTERS}", "")
        head = pc.utf8_lower(pc.ascii_rtrim(every.dictionary, characters=SIGNS))
        heads = pc.if_else(is_plain, head, "a").dictionary_encode()
        tails = pc.if_else(is_plain, tail, every.dictionary).dictionary_encode()
        head_ids, head_sizes = self._plain_ids(heads.dictionary.to_pylist())
        tail_ids, tail_sizes = self._library_ids(tails.dictionary.to_pylist())

        nothing = len(head_sizes) + len(tail_sizes)
        sizes = np.concatenate([head_sizes, tail_sizes, [0]])
        before = np.where(is_plain.to_numpy(zero_copy_only=False), heads.indices.to_numpy(), nothing)
        parts = np.stack([before, len(head_sizes) + tails.indices.to_numpy()], axis=1)
        ids, ends = _take(np.concatenate([head_ids, tail_ids]), sizes, parts[every.indices.to_numpy()].ravel())
        last = 2 * np.cumsum(pc.list_value_length(words).to_numpy())[:-1]
        return np.split(ids, np.append(0, ends)[last]) if len(texts) else []


def cut_pieces(
    docs: DataFrame, tokenizer: str, *, capacity: int = 4096, end: int = 1, key: str = "doc_id", ids: bool = True
) -> DataFrame:
    """(key, piece, start, length, ids_crc32, ids) of every document's tokens, cut where they exceed ``capacity``.

    Each document's ids are followed by the id ``end``; a null or empty text has that one only. ``ids_crc32`` is the checksum of
    the ids as little-endian 32-bit numbers. Without ``ids`` the column is left out. Needs ``key`` and ``text``;
    rows with a null or repeated key are documents of their own, other columns are ignored.
    """
    names = [key, "piece", "start", "length", "ids_crc32", "ids"]
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordIds(tokenizer)
        for block in text_blocks(batches, "text", BLOCK):
            rows, pieces = [], []
            for row, found in enumerate(encode(block.column("text"))):
                found = np.append(found, np.uint32(end))
                for piece, start in enumerate(range(0, len(found), capacity)):
                    held = found[start : start + capacity]
                    pieces.append(held)
                    rows.append((row, piece, start, len(held), zlib.crc32(held.astype("<u4").tobytes())))
            row, *measures = map(np.array, zip(*rows))
            columns = [block.column(key).take(pa.array(row)), pa.array(measures[0], pa.int32()), *map(pa.array, measures[1:])]
            if ids:
                ends = np.cumsum([0, *map(len, pieces)], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.concatenate(pieces).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    return docs.select(f"`{key}`", "text").mapInArrow(cut, schema + (", ids array<int>" if ids else ""))


def length_patterns(classes: int, most: int = 4) -> list[tuple[int, ...]]:
    """All falling rows of 1 to ``most`` whole numbers that add up to ``classes``."""

    def rest(left: int, largest: int, places: int) -> Iterator[tuple[int, ...]]:
        if left <= largest:
            yield (left,)
        if places > 1:
            for size in range(min(largest, left - 1), -(-left // places) - 1, -1):
                yield from ((size, *more) for more in rest(left - size, size, places - 1))

    return list(rest(classes, classes, most))


def least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The non-negative x for which a @ x is nearest to b, by growing the set of columns in use."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * np.abs(a.T @ b).max(initial=0)
    for _ in range(4 * a.shape[0]):
        slope = a.T @ (b - a @ x)
        slope[used] = -np.inf
        best = int(slope.argmax())
        if slope[best] <= tolerance:
            break
        used[best] = True
        while True:
            some = np.flatnonzero(used)
            found = np.linalg.lstsq(a[:, some], b, rcond=None)[0]
            if (found > 0).all():
                break
            falling = found <= 0  # go as far towards the solution as all stay positive
            held = x[some]
            step = (held[falling] / np.maximum(held[falling] - found[falling], 1e-300)).min()
            x[some] = held + step * (found - held)
            used[some[falling & (x[some] <= 1e-9 * (1 + held))]] = False
            x[~used] = 0
        x[:] = 0
        x[some] = found
    return x


class PackingPlan:
    """Groups of equal sequences, each a number of sequences and the lengths of their documents."""

    def __init__(self, histogram: Mapping[int, int], capacity: int = 4096) -> None:
        """Fit patterns of a few lengths to ``histogram``, round, and pack the rest where it fits best.

        Patterns are rows of up to four length classes that fill a sequence. Non-negative
        least squares say how often to use each. Of every class but a pattern's last, the longest
        documents left are taken, and then the longest that still fits. What is left over goes into
        the narrowest gap that holds it, longest first. The work depends on ``capacity``, not on the number of documents.
        """
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, count in histogram.items():
            self.left[length] = count
        self.groups: list[tuple[int, list[int]]] = []
        self._gaps: dict[int, list[tuple[int, list[int]]]] = {}
        self._widths: list[int] = []
        self._close(int(self.left[capacity]), [capacity])
        self.left[capacity] = 0
        width = -(-capacity // CLASSES)
        patterns = length_patterns(capacity // width)
        of_class = np.add.reduceat(np.append(self.left[1:], np.zeros(-capacity % width, np.int64)), np.arange(0, capacity, width))
        counts = np.zeros((len(of_class) + 1, len(patterns)))
        for i, pattern in enumerate(patterns):
            for size in pattern:
                counts[size, i] += 1
        repeats = np.rint(least_squares(counts[1:], of_class.astype(float))).astype(np.int64)
        for i in np.flatnonzero(repeats):
            self._use(patterns[i], int(repeats[i]), width)
        self._pack_rest()

    def _longest(self, low: int, high: int) -> int:
        """The longest length from ``low`` to ``high`` that is left, or 0."""
        some = np.flatnonzero(self.left[low : high + 1])
        return low + int(some[-1]) if len(some) else 0

    def _use(self, pattern: tuple[int, ...], repeats: int, width: int) -> None:
        while repeats:
            lengths: list[int] = []
            for place, size in enumerate(pattern):
                last = place == len(pattern) - 1 and place > 0
                room = self.capacity - sum(lengths)
                length = self._longest(1 if last else (size - 1) * width + 1, room if last else min(size * width, room))
                if not length or self.left[length] <= lengths.count(length):
                    return
                lengths.append(length)
            times = min(repeats, *(int(self.left[n]) // lengths.count(n) for n in lengths))
            for n in lengths:
                self.left[n] -= times
            repeats -= times
            self._close(times, lengths)

    def _close(self, times: int, lengths: list[int]) -> None:
        gap = self.capacity - sum(lengths)
        if not times:
            return
        if gap:
            if gap not in self._gaps:
                insort(self._widths, gap)
            self._gaps.setdefault(gap, []).append((times, lengths))
        else:
            self.groups.append((times, lengths))

    def _pack_rest(self) -> None:
        for length in np.flatnonzero(self.left)[::-1].tolist():
            count = int(self.left[length])
            while count:
                at = bisect_left(self._widths, length)
                if at == len(self._widths):  # no gap is wide enough: new sequences with as many as fit
                    each = min(self.capacity // length, count)
                    self._close(count // each, [length] * each)
                    count %= each
                    continue
                gap = self._widths[at]
                times, lengths = self._gaps[gap].pop()
                if not self._gaps[gap]:
                    del self._gaps[gap], self._widths[at]
                each = min(gap // length, max(1, count // times))
                used = min(times, count // each)
                self._close(times - used, lengths)
                self._close(used, lengths + [length] * each)
                count -= used * each
            self.left[length] = 0
        self.groups += [group for gap in self._widths for group in self._gaps[gap]]

    @property
    def sequences(self) -> int:
        return sum(times for times, _ in self.groups)

    def places(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the n-th document of a length goes: keys (length, first n), and for each its first sequence and offset."""
        given: dict[int, int] = {}
        rows, sequence = [], 0
        for times, lengths in self.groups:
            offset = 0
            for length in lengths:
                rows.append(((length << 48) + given.get(length, 0), sequence, offset))
                given[length] = given.get(length, 0) + times
                offset += length
            sequence += times
        keys, sequences, offsets = np.array(sorted(rows), np.int64).reshape(-1, 3).T
        return keys, sequences, offsets


def pack_pieces(pieces: DataFrame, *, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in as few sequences of ``capacity`` as the plan finds.

    Needs ``length``, from 1 to ``capacity``; columns named like the two new ones are replaced. Sequences are
    numbered from 0 and filled from offset 0 without gaps. An empty table gives an empty result.

    Pieces are stored once with their number among those of equal length in their partition. Only counts by length
    reach the driver, ``capacity`` at most; the plan goes to every task.
    """
    own = [c for c in pieces.columns if c.lower() not in {"sequence_id", "offset"}]
    pieces = pieces.select(*[f"`{c}`" for c in own])
    names = ["_part", "_nth"]
    numbered = pieces.withColumns({n: F.lit(0).cast("long") for n in names}).schema

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            order = np.argsort(lengths, kind="stable")
            found, first, counts = np.unique(lengths[order], return_index=True, return_counts=True)
            nth = np.empty(len(lengths), np.int64)
            nth[order] = np.arange(len(lengths)) - np.repeat(first - seen[found], counts)
            seen[found] += counts
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(nth), part, np.int64)), pa.array(nth)], [*own, *names])

    stored = checkpointed(pieces.mapInArrow(number, numbered))
    counts = stored.groupBy(F.col("_part").alias("p"), F.col("length").alias("l")).agg(F.count("*").alias("held"))
    totals = counts.groupBy("l").agg(F.sum("held").alias("held")).collect()
    keys, sequences, offsets = PackingPlan({r["l"]: r["held"] for r in totals}, capacity).places()
    before = Window.partitionBy("l").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("p", "l", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    ranked = stored.join(starts, (F.col("_part") == F.col("p")) & (F.col("length") == F.col("l"))).select(
        *[f"`{c}`" for c in own], (F.col("_nth") + F.col("before")).alias("_nth")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = (batch.column("length").to_numpy().astype(np.int64) << 48) + batch.column("_nth").to_numpy()
            row = np.searchsorted(keys, key, side="right") - 1
            placed = [pa.array(sequences[row] + key - keys[row]), pa.array(offsets[row])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *placed], [*own, "sequence_id", "offset"])

    schema = pieces.withColumns({n: F.lit(0).cast("long") for n in ("sequence_id", "offset")}).schema
    return ranked.mapInArrow(place, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids, lengths) of every sequence: its token ids in a row and the length of each document in it."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.length").alias("lengths")
    )
