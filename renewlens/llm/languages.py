"""Language of every word, also in texts that switch languages, by a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewlens.llm.rolling import WindowHashes
from renewlens.llm.storage import text_blocks

UNDETERMINED = "und"

#: Rows of the weight table for each kind of feature: three-byte grams, beginnings, ends and whole words.
GRAMS, AFFIXES, LEXICON = 1 << 15, 1 << 13, 1 << 16
TABLE_ROWS = GRAMS + 2 * AFFIXES + LEXICON

BLOCK_BYTES = 1 << 20  # text that is judged at once; the arrays take about a hundred times as much
SCALE_EVERY = 16  # words after which running products are brought back to about 1


def _lower_case_bytes() -> np.ndarray:
    """Lower case of ASCII letters, and 0 for what is no part of a word; letters beyond ASCII are bytes over 127."""
    table = np.zeros(256, np.uint8)
    table[128:] = np.arange(128, 256)
    table[97:123] = table[65:91] = np.arange(97, 123)
    return table


@dataclass
class Words:
    """The words of some texts joined together, and the rows of the weight table that describe each."""

    text: np.ndarray  # of each word: the number of its text
    first: np.ndarray  # whether it begins a text
    grams: np.ndarray  # rows of all words, one word's after another's
    gram_word: np.ndarray  # the word each belongs to
    fixed: np.ndarray  # rows of beginning, end and whole word, three for each word

    @classmethod
    def of(cls, texts: list[str | None]) -> Words:
        encoded = [(t or "").encode() + b" " for t in texts]
        data = _lower_case_bytes()[np.frombuffer(b"".join(encoded), np.uint8)]
        capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
        data[capital] += 0x20  # accented capitals of western languages
        in_word = data > 0
        edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        text = np.searchsorted(np.cumsum([len(t) for t in encoded]), starts, side="right")
        gram_at = np.flatnonzero(in_word[:-2] & in_word[1:-1] & in_word[2:]) if len(data) > 2 else np.zeros(0, np.int64)
        wide = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
        code = (wide[:-3] * 961 + wide[1:-2]) * 31 + wide[2:-1]  # of three bytes
        head = np.where(ends - starts > 2, code[starts], code[starts] + 7)
        tail = np.where(ends - starts > 2, code[np.maximum(ends - 3, 0)], wide[ends - 1])
        whole = WindowHashes(data).at(starts, ends - starts) if len(starts) else np.zeros(0, np.uint64)
        fixed = np.stack(
            [
                GRAMS + head.astype(np.int64) % AFFIXES,
                GRAMS + AFFIXES + tail.astype(np.int64) % AFFIXES,
                GRAMS + 2 * AFFIXES + (whole % np.uint64(LEXICON)).astype(np.int64),
            ],
            axis=1,
        )
        number = np.cumsum(np.bincount(starts, minlength=len(data)))[gram_at] - 1 if len(starts) else gram_at
        return cls(text, np.diff(text, prepend=-1) > 0, code[gram_at].astype(np.int64) % GRAMS, number, fixed)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The sum of each word's weights for every label."""
        columns = np.ascontiguousarray(weights.T)
        total = [
            np.bincount(self.gram_word, column[self.grams], minlength=len(self.text)) + column[self.fixed].sum(1) for column in columns
        ]
        return np.stack(total, axis=1)

    def fitting(self, weights: np.ndarray) -> np.ndarray:
        """Whether over half of what describes a word has occurred in a known language."""
        seen = weights.any(1)
        count = np.bincount(self.gram_word, minlength=len(self.text)) + 3
        return 2 * (np.bincount(self.gram_word, seen[self.grams], minlength=len(self.text)) + seen[self.fixed].sum(1)) > count


def posteriors(scores: np.ndarray, switch: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every label for each word, and the expected number of each pair of labels in a row.

    ``scores`` are the words' own log-weights, ``switch`` those of label pairs; a
    ``first`` word depends on nothing before it. The chain of all words is cut into
    segments that go forward and backward side by side: each segment's transfer
    matrix gives the exact weights at its borders.
    """
    n, labels = scores.shape
    if not n:
        return np.zeros((0, labels)), np.zeros((labels, labels))
    steps = int((n / 16) ** 0.5) + 1
    segments = -(-n // steps)
    own = np.ones((segments * steps, labels))
    own[:n] = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -40.0))
    begins = np.zeros(len(own), bool)
    begins[:n] = first
    own = np.ascontiguousarray(own.reshape(segments, steps, labels).swapaxes(0, 1))
    begins = [np.flatnonzero(b) for b in begins.reshape(segments, steps).T]
    pair = np.exp(switch - switch.max())

    transfer = np.tile(np.eye(labels), (segments, 1))  # the matrices of all segments below each other
    for step in range(steps):
        moved = (transfer @ pair).reshape(segments, labels, labels)
        moved[begins[step]] = transfer.reshape(moved.shape)[begins[step]].sum(2, keepdims=True)
        moved *= own[step][:, None, :]
        if step % SCALE_EVERY == 0:
            moved /= moved.max((1, 2), keepdims=True)
        transfer = moved.reshape(-1, labels)
    transfer = transfer.reshape(segments, labels, labels)
    ahead, behind = np.ones((segments, labels)), np.ones((segments, labels))
    for i in range(1, segments):
        state = ahead[i - 1] @ transfer[i - 1]
        ahead[i] = state / state.sum()
        state = transfer[-i] @ behind[-i]
        behind[-i - 1] = state / state.sum()

    forward, entered = np.empty_like(own), np.empty_like(own)
    state = ahead
    for step in range(steps):
        entered[step] = state
        state = state @ pair
        state[begins[step]] = 1.0
        state *= own[step]
        if step % SCALE_EVERY == 0:
            state /= state.sum(1, keepdims=True)
        forward[step] = state
    backward = np.empty_like(own)
    state = behind
    for step in reversed(range(steps)):
        backward[step] = state
        state = (state * own[step]) @ pair.T
        state[begins[step]] = 1.0
        if step % SCALE_EVERY == 0:
            state /= state.sum(1, keepdims=True)

    def in_order(x: np.ndarray) -> np.ndarray:
        return x.swapaxes(0, 1).reshape(-1, labels)[:n]

    found = in_order(forward * backward)
    found /= found.sum(1, keepdims=True)
    linked = ~first
    before, after = in_order(entered)[linked], in_order(backward * own)[linked]
    norm = (before @ pair * after).sum(1)
    return found, pair * ((before / norm[:, None]).T @ after)


@dataclass
class LanguageModel:
    """Learned weights: of features for each language, and of one language following another."""

    languages: list[str]
    weights: np.ndarray
    switch: np.ndarray

    @classmethod
    def learn(cls, examples: list[tuple[str, str]], rounds: int = 40, seed: int = 1) -> LanguageModel:
        """From (language, excerpt) pairs, which are joined in random order into texts that switch languages."""
        languages = sorted({language for language, _ in examples})
        weights, switch = np.zeros((TABLE_ROWS, len(languages)), np.float32), np.zeros((len(languages),) * 2)
        if not languages:
            return cls(languages, weights, switch)
        examples = sorted(examples)
        examples = [examples[i] for i in np.random.default_rng(seed).permutation(len(examples))]
        words = Words.of([text for _, text in examples])
        label = np.array([languages.index(language) for language, _ in examples])[words.text]
        joined = words.text // 8  # so many excerpts make a text
        first = np.diff(joined, prepend=-1) > 0
        truth = np.eye(len(languages))[label]
        linked = np.flatnonzero(~first)
        pairs = truth[linked - 1].T @ truth[linked]
        seen, seen_pairs = np.full(weights.shape, 1e-2), np.full(switch.shape, 1e-2)
        for _ in range(rounds):
            found, expected = posteriors(words.scores(weights), switch, first)
            error = truth - found
            slope = np.stack(
                [
                    np.bincount(words.grams, e[words.gram_word], minlength=TABLE_ROWS)
                    + np.bincount(words.fixed.ravel(), np.repeat(e, 3), minlength=TABLE_ROWS)
                    for e in error.T
                ],
                axis=1,
            ) - 0.01 * weights
            seen += slope**2
            weights += (0.3 * slope / np.sqrt(seen)).astype(np.float32)
            slope_pairs = pairs - expected
            seen_pairs += slope_pairs**2
            switch += 0.3 * slope_pairs / np.sqrt(seen_pairs)
        return cls(languages, weights, switch)


def learn_languages(docs: DataFrame, per_language: int = 300, excerpt_words: int = 60) -> LanguageModel:
    """Fit a model on a bounded sample of labelled rows.

    Of each non-null ``lang``, up to ``per_language`` documents chosen by a hash of
    ``doc_id`` each give ``excerpt_words`` words in a row, from a hashed place on. Rows
    that share a chosen ``doc_id`` and a language give one excerpt, the first by text.
    """
    order = F.xxhash64("doc_id")
    labelled = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL AND text IS NOT NULL")
    ranked = labelled.select("doc_id", "lang", F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id")).alias("nth"))
    chosen = ranked.where(F.col("nth") <= per_language).select("doc_id").distinct()
    words = F.split("text", r"\s+")
    start = F.pmod(order, F.greatest(F.size("words") - excerpt_words, F.lit(1))) + 1
    rows = (
        labelled.join(F.broadcast(chosen), "doc_id", "semi")  # per_language rows for each language
        .withColumn("words", words)
        .select("doc_id", "lang", F.array_join(F.slice("words", start.cast("int"), F.lit(excerpt_words)), " ").alias("excerpt"))
        .groupBy("doc_id", "lang")
        .agg(F.min("excerpt").alias("excerpt"))
    )
    return LanguageModel.learn([(r["lang"], r["excerpt"]) for r in rows.collect()])


def identify_languages(docs: DataFrame, model: LanguageModel, *, fit: bool = False) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``runs`` to every row of ``docs``, judged by ``text`` alone.

    ``runs`` lists the text's stretches of one language in order, each with its
    number of words. ``lang_pred`` is the language with the largest expected share
    of the words and ``score`` that share, 0 to 1. A text that is null or has no
    letter is ``und`` with score 0, as is every text if the model knows no
    language. With ``fit``, a column of that name has the share of words that look like
    any known language, which stays high where a text switches between them.
    All other columns are kept; ones named like the new ones are replaced.
    """
    new = {"lang_pred", "score", "runs"} | ({"fit"} if fit else set())
    docs = docs.select(*[f"`{c}`" for c in docs.columns if c.lower() not in new])
    names = np.array([*model.languages, UNDETERMINED])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            texts = block.column("text").to_pylist()
            words = Words.of(texts)
            count = np.bincount(words.text, minlength=len(texts))
            if model.languages:
                found, _ = posteriors(words.scores(model.weights), model.switch, words.first)
                share = np.stack([np.bincount(words.text, f, minlength=len(texts)) for f in found.T], axis=1)
                best, score = share.argmax(1), share.max(1) / np.maximum(count, 1)
                label = found.argmax(1)
            else:
                best, score, label = np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(words.text), int)
            letters = pc.fill_null(pc.match_substring_regex(block.column("text"), r"\pL"), False).to_numpy(zero_copy_only=False)
            known = letters & bool(model.languages)
            change = np.flatnonzero(words.first | (np.diff(label, prepend=-1) != 0))
            change = change[known[words.text[change]]]
            runs = pa.StructArray.from_arrays(
                [pa.array(names[label[change]], pa.string()), pa.array(_run_lengths(change, words, known), pa.int64())], ["lang", "words"]
            )
            offsets = np.concatenate([[0], np.cumsum(np.bincount(words.text[change], minlength=len(texts)))])
            added = [
                pa.array(names[np.where(known, best, -1)], pa.string()),
                pa.array(np.where(known, np.minimum(score, 1.0), 0.0)),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
            ]
            if fit:
                fitting = np.bincount(words.text, words.fitting(model.weights), minlength=len(texts)) if model.languages else count * 0.0
                added.append(pa.array(fitting / np.maximum(count, 1)))
            yield pa.RecordBatch.from_arrays([*block.columns, *added], [*block.schema.names, "lang_pred", "score", "runs", "fit"][: len(block.columns) + len(added)])

    schema = docs.withColumns(
        {
            "lang_pred": F.lit(None).cast("string"),
            "score": F.lit(None).cast("double"),
            "runs": F.lit(None).cast("array<struct<lang: string, words: long>>"),
            **({"fit": F.lit(None).cast("double")} if fit else {}),
        }
    ).schema
    return docs.mapInArrow(judge, schema)


def _run_lengths(change: np.ndarray, words: Words, known: np.ndarray) -> np.ndarray:
    """Words from each change of language to the next one or the text's end."""
    ends = np.searchsorted(words.text, words.text[change], side="right")
    following = np.append(change[1:], len(words.text))
    return np.minimum(ends, following) - change
