"""Quality rules whose limits follow the corpus: quantile sketches per language and source."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewlens.llm.storage import checkpointed, text_blocks

#: Characters that mark-up and broken extraction leave in prose.
SYMBOLS = "#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Measures that have an upper limit, each a count per thousand of another, with the least
#: distance a limit keeps from the upper quartile. Texts of a uniform group thus keep some room.
MEASURES = {
    "symbol_rate": ("n_symbols", "word_chars", 20),
    "repeat_rate": ("n_repeat_words", "n_words", 200),
    "dup_line_rate": ("n_dup_lines", "n_words", 20),
    "word_length": ("word_chars", "n_words", 3000),
}


def _counts(text: str | None) -> tuple[int, ...]:
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode("utf-8").split()  # bytes: white space is ASCII only
    n_symbols = sum(map(text.count, SYMBOLS))
    seen: set[str] = set()
    n_dup_lines = 0
    for line in text.split("\n"):
        if line in seen:
            n_dup_lines += bool(line.encode("utf-8").split())
        else:
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    n_repeat = 0
    if len(times) < len(windows):
        covered = 0  # words before this index are counted
        for i, window in enumerate(windows):
            if times[window] > 1:
                n_repeat += i + 3 - max(i, covered)
                covered = i + 3
    return len(words), len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")), n_symbols, n_dup_lines, n_repeat


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the five counts of each whole text; a null text counts nothing."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            rows = [_counts(t) for t in block.column("text").to_pylist()]
            counts = [pa.array(column, pa.int64()) for column in zip(*rows)]
            keys = ["doc_id", "lang", "source"]
            yield pa.RecordBatch.from_arrays([*(block.column(k) for k in keys), *counts], [*keys, *COUNTS])

    docs = docs.select("doc_id", "lang", "source", "text")
    keys = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema.fields[:3])
    return docs.mapInArrow(measure, ", ".join([keys, *(f"{c} long" for c in COUNTS)]))


def adaptive_limits(measured: DataFrame, spread: float = 3.0, least_docs: int = 30) -> DataFrame:
    """``lang, source`` and a limit for each measure: upper quartile plus ``spread`` interquartile ranges.

    Quartiles come from KLL sketches: each task sketches its rows, and the merged
    sketches weigh every row. Groups under ``least_docs`` rows take the limits of
    their language's merged sketch, where single rows no longer set the scale.
    """
    sketches = measured.groupBy("lang", "source").agg(
        F.count("*").alias("docs"), *[F.kll_sketch_agg_bigint(m).alias(m) for m in MEASURES]
    )
    sketches = checkpointed(sketches)
    by_lang = sketches.groupBy("lang").agg(*[F.kll_merge_agg_bigint(m).alias(f"lang_{m}") for m in MEASURES])

    def limit(name: str) -> Column:
        sketch = F.when(F.col("docs") >= least_docs, F.col(name)).otherwise(F.col(f"lang_{name}"))
        low, high = (F.kll_sketch_get_quantile_bigint(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + F.greatest(F.lit(spread) * (high - low), F.lit(MEASURES[name][2]))).alias(f"max_{name}")

    own, shared = sketches.alias("g"), by_lang.alias("l")
    return own.join(shared, F.col("g.lang").eqNullSafe(F.col("l.lang"))).select(
        F.col("g.lang").alias("lang"), "source", *[limit(m) for m in MEASURES]
    )


def judge_quality(docs: DataFrame, spread: float = 3.0, min_words: int = 50) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` for every row of ``docs``.

    Fixed rules fail texts under ``min_words`` words and texts with over half of
    their words in repeated three-word windows. Of the rest, a text is kept if no
    measure passes the limit of its language and source. Those limits are learned
    from the texts that pass the fixed rules, so junk does not stretch them.

    A null language or source is a group of its own. Null and empty texts have no
    words and fail. Repeated rows are each judged. Needs ``doc_id, text, lang,
    source``; other columns are ignored.
    """
    failed = F.expr(f"n_words < {min_words} OR 100 * n_repeat_words > 50 * n_words")
    counts = checkpointed(text_counts(docs).withColumn("base_failed", failed))
    rates = {m: F.expr(f"1000 * {over} div greatest({under}, 1)") for m, (over, under, _) in MEASURES.items()}
    measured = counts.withColumns(rates)
    limits = adaptive_limits(measured.where("NOT base_failed"), spread)
    m, x = measured.alias("m"), limits.alias("x")
    same_group = F.col("m.lang").eqNullSafe(F.col("x.lang")) & F.col("m.source").eqNullSafe(F.col("x.source"))
    within = F.expr(" AND ".join(f"{name} <= max_{name}" for name in MEASURES))
    return m.join(x, same_group, "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept")
    )
