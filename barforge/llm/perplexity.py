"""Quality rules: counts of words, symbols and repetition, and n-gram perplexity bands.

The language model is a modified Kneser-Ney model over characters, one per
language.  Characters fall into 64 classes, so a model has at most 64^4
entries whatever the size of the corpus; Spark counts the n-grams of all
documents, and the fitted probabilities are kept as sorted arrays.  Each
language has its own band of perplexity per word; texts outside are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.llm.store import keep
from barforge.llm.texts import SPACE, find_words, hash_spans, map_texts, runs, text_bytes, windows

ORDER = 4
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
# Distinct n-grams that a task gathers before it passes them on.
GATHERED = 2_000_000
# Texts are judged as if this many average words were added, so short ones need clearer signs.
PRIOR_WORDS = 20
# Half the width of the band around a language's median log-perplexity per word, in spreads of that language.
BAND_SPREADS = 4.5
# Rejected texts that are looked up in a broadcast of their keys up to this many; beyond, by a join that Spark plans by size.
BROADCAST_KEYS = 3_000_000


def _classes() -> np.ndarray:
    """64 character classes by byte: white space 0, letters without case, digits, common marks, the rest by value."""
    out = np.zeros(256, np.int64)
    for k, letter in enumerate(b"abcdefghijklmnopqrstuvwxyz"):
        out[[letter, letter - 32]] = 1 + k
    out[48:58] = 27
    marks = b".,;:'\"!?-()/|*#$%&"
    for byte in range(33, 127):
        if not out[byte]:
            out[byte] = 28 + marks.index(byte) if byte in marks else 46
    out[128:] = 47 + np.arange(128) % 17
    return out


CLASS = _classes()


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The character n-gram that ends at each position, and where each text's begin; spaces in a row count once."""
    kind = CLASS[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    stay = kind > 0
    stay[1:] |= (kind[:-1] > 0) & ~first[1:-1]
    places = np.r_[0, np.cumsum(stay)][offsets]
    count = np.diff(places)
    padded = np.zeros(len(count) * (ORDER - 1) + int(places[-1]), np.int64)
    at = np.arange(int(places[-1])) + np.repeat(np.arange(1, len(count) + 1) * (ORDER - 1), count)
    padded[at] = kind[stay]
    grams = np.zeros(len(at), np.int64)
    for back in range(ORDER - 1, -1, -1):
        grams = grams * 64 + padded[at - back]
    return grams, places


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``(lang, gram, n)`` over all texts of ``docs (lang, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[str, list[np.ndarray]] = {}

        def out() -> Iterator[pa.RecordBatch]:
            for lang, (grams, counts) in gathered.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"])
            gathered.clear()

        for batch in batches:
            for first, last in runs(batch.column(1)):
                grams, places = ngrams(*text_bytes(batch.column(1).slice(first, last - first)))
                langs = np.array(batch.column(0).slice(first, last - first).to_pylist(), object)
                each = np.repeat(np.unique(langs, return_inverse=True)[1], np.diff(places))
                for k, lang in enumerate(np.unique(langs)):
                    new = np.unique(grams[each == k], return_counts=True)
                    old = gathered.get(lang)
                    if old:
                        both, where = np.unique(np.concatenate([old[0], new[0]]), return_inverse=True)
                        new = both, np.bincount(where, np.concatenate([old[1], new[1]])).astype(np.int64)
                    gathered[lang] = list(new)
                if sum(len(x[0]) for x in gathered.values()) > GATHERED:
                    yield from out()
        yield from out()

    source = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Log-probabilities by order, and log-weights of the shorter order by negative order, each by sorted n-gram.

    Orders below the highest count the distinct characters seen before an
    n-gram.  The three discounts of an order come from how many of its
    n-grams were counted once to four times.
    """
    tables = {ORDER: (grams[np.argsort(grams)], counts[np.argsort(grams)])}
    for order in range(ORDER - 1, 0, -1):
        tables[order] = np.unique(tables[order + 1][0] % 64**order, return_counts=True)
    out: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    shorter = np.full(1, 1 / 64)
    for order in range(1, ORDER + 1):
        keys, count = tables[order]
        n = [int((count == k).sum()) for k in range(5)]
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
        discount = np.array([0.0] + [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1), 0.9 * k) if n[k] else 0.5 * k for k in (1, 2, 3)])
        off = discount[np.minimum(count, 3)]
        context, where = np.unique(keys // 64, return_inverse=True)
        total = np.bincount(where, count)
        weight = np.bincount(where, off) / total
        below = shorter[np.searchsorted(tables[order - 1][0], keys % 64 ** (order - 1))] if order > 1 else shorter
        shorter = (count - off) / total[where] + weight[where] * below
        out[order], out[-order] = (keys, np.log(shorter)), (context, np.log(weight))
    return out


def surprise(model: dict[int, tuple[np.ndarray, np.ndarray]], grams: np.ndarray) -> np.ndarray:
    """The negative log-probability of the last character of each n-gram."""
    out, left = np.zeros(len(grams)), np.arange(len(grams))
    for order in range(ORDER, 0, -1):
        key = grams[left] % 64**order
        at, hit = _find(model[order][0], key)
        out[left[hit]] -= model[order][1][at[hit]]
        left, key = left[~hit], key[~hit]
        at, hit = _find(model[-order][0], key // 64)
        out[left[hit]] -= model[-order][1][at[hit]]
    out[left] += np.log(64)
    return out


def _find(keys: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
    return at, keys[at] == key


def fit_models(docs: DataFrame) -> dict[str, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """One Kneser-Ney model for each language of ``docs (lang, text)``."""

    def fit(group: pa.Table) -> pa.Table:
        made = kneser_ney(group["gram"].to_numpy(), group["n"].to_numpy())
        rows = [(group["lang"][0].as_py(), order, keys.tolist(), values.tolist()) for order, (keys, values) in made.items()]
        return pa.table(dict(zip(("lang", "level", "grams", "logs"), map(list, zip(*rows)))))

    fitted = count_ngrams(docs).groupBy("lang").applyInArrow(fit, "lang string, level long, grams array<long>, logs array<double>")
    out: dict[str, dict[int, tuple[np.ndarray, np.ndarray]]] = {}
    for row in fitted.toArrow().to_batches():
        for lang, level, grams, logs in zip(*row.columns):
            out.setdefault(lang.as_py(), {})[level.as_py()] = (grams.values.to_numpy(), logs.values.to_numpy())
    return out


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURES = T.StructType([*(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("log_perplexity", T.DoubleType())])


def _measure(models: dict) -> object:
    symbol = np.isin(np.arange(256), list(SYMBOLS))

    def run(column: pa.Array, part: pa.RecordBatch) -> list:
        data, offsets = text_bytes(column)
        words = find_words(data, offsets)
        n_words = np.diff(words.bounds)
        rows = len(n_words)

        def per_text(flags: np.ndarray) -> np.ndarray:
            return np.diff(np.r_[0, np.cumsum(flags)][offsets])

        chars = per_text(~SPACE[data] & ((data & 0xC0) != 0x80))
        # Lines: each begins at a text's start or after a line feed.
        starts = np.unique(np.r_[offsets[:-1][n_words > 0], np.flatnonzero(data == 10) + 1])
        starts = starts[starts < len(data)]
        ends = np.minimum(np.r_[starts[1:], len(data)], offsets[np.searchsorted(offsets, starts, "right")])
        ends = ends - (data[np.maximum(ends - 1, 0)] == 10)
        spoken = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
        starts, ends = starts[spoken], ends[spoken]
        owner = np.searchsorted(offsets, starts, "right") - 1
        _, first = np.unique(np.stack([owner.astype(np.uint64), hash_spans(data, starts, ends)]), axis=1, return_index=True)
        lines = np.bincount(owner, minlength=rows) - np.bincount(owner[first], minlength=rows)
        # Words in windows that occur again in their text.
        found, at = windows(words, REPEAT_WINDOW)
        row = words.row
        order = np.lexsort((found, row[at]))
        same = (found[order][1:] == found[order][:-1]) & (row[at][order][1:] == row[at][order][:-1])
        again = at[order[np.r_[False, same] | np.r_[same, False]]] if len(order) else at
        cover = np.zeros(len(words.hash) + 1, np.int64)
        cover[again] += 1
        np.subtract.at(cover, again + REPEAT_WINDOW, 1)
        repeated = np.bincount(row[np.cumsum(cover[:-1]) > 0], minlength=rows)

        grams, places = ngrams(data, offsets)
        langs = np.array(part.column("model lang").to_pylist(), object)
        each = np.repeat(np.arange(rows), np.diff(places))
        total = np.zeros(rows)
        for lang in set(langs) & set(models):  # the others have no text
            mine = (langs == lang)[each]
            total += np.bincount(each[mine], surprise(models[lang], grams[mine]), minlength=rows)
        counts = [n_words, chars, per_text(symbol[data]), lines, repeated]
        return [*(x.astype(np.int64) for x in counts), pa.array(total / np.maximum(n_words, 1), mask=n_words == 0)]

    return run


def measure(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The named columns of ``docs (text, lang)`` with counts, log-perplexity and ``base_failed``."""
    source = docs.withColumn("model lang", F.coalesce("lang", F.lit("")))
    shared = docs.sparkSession.sparkContext.broadcast(fit_models(docs))
    measured = map_texts(source, "text", [*columns, "model lang"], _MEASURES, lambda: _measure(shared.value))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumn("base_failed", failed)


def bands(judged: DataFrame) -> DataFrame:
    """Each language's band: ``(model lang, band center, band low, band high)`` of log-perplexity per word."""
    quarters = F.percentile_approx("log_perplexity", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(10_000))
    q = F.col("q")
    spread = F.greatest((q[2] - q[0]) / 1.35, 0.02 * q[1])
    return (
        judged.where("not base_failed").groupBy("model lang").agg(quarters.alias("q"))
        .select("model lang", q[1].alias("band center"), (q[1] - BAND_SPREADS * spread).alias("band low"), (q[1] + BAND_SPREADS * spread).alias("band high"))
    )


def judge(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add counts, ``perplexity`` per word, ``base_failed`` and ``kept`` to columns of ``docs (text, lang)``.

    A text fails the base rules with fewer than 10 words, or when over a
    fifth of its words lie in windows of five words that occur again in it.
    The others are kept if their perplexity lies inside their language's
    band.  Null texts have no words; a null ``lang`` is a language of its
    own.  A column named like a new one is replaced.
    """
    new = {*COUNTS, "log_perplexity", "base_failed", "perplexity", "kept"}
    measured = keep(measure(docs, [c for c in columns if c not in new]))
    weight = F.col("n_words") / (F.col("n_words") + PRIOR_WORDS)
    level = F.col("band center") + weight * (F.col("log_perplexity") - F.col("band center"))
    inside = F.coalesce(level.between(F.col("band low"), F.col("band high")), F.lit(False))
    return (
        measured.join(F.broadcast(bands(measured)), "model lang", "left")
        .withColumn("kept", ~F.col("base_failed") & inside)
        .select(*[c for c in columns if c not in new], *COUNTS, "base_failed", "kept", F.exp("log_perplexity").alias("perplexity"))
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs (text, lang)`` that ``judge`` keeps, with all their columns.

    The verdict depends on text and language alone, so only a key of both
    is stored beside the measures, and no text is written or moved.
    """
    def key() -> Column:
        return F.xxhash64(F.coalesce("lang", F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit("")))

    judged = judge(docs.select("text", "lang", key().alias("text key")), ["text key"])
    rejected = keep(judged.where("not kept").select("text key").distinct())
    few = rejected.count() <= BROADCAST_KEYS
    # The rows travel in one struct, so that their columns may have any name.
    rows = docs.select(F.struct("*").alias("row"), key().alias("text key"))
    return rows.join(F.broadcast(rejected) if few else rejected, "text key", "left_anti").select("row.*")
