"""Fingerprints from closed syncmers, in DataFrame functions only.

A run of five words is an anchor if, of the four word pairs inside it, the
one with the smallest hash is the first or the last.  Whether a run is an
anchor depends on its own words alone, so a passage has the same anchors, at
the same distances, in every text that holds it.  A fingerprint is all
anchors of a text in their order; with their positions, passages that two
texts share can be matched word by word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.llm.store import keep

WORD_GAPS = r"[\x20\x09-\x0D]+"
# Ids per window when every text is paired with the next one; the first text of each window is copied.
IDS_TOGETHER = 8192
# First texts are copied by a broadcast of their ids up to this many, by a shuffled join beyond.
BROADCAST_ROWS = 1_000_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however the optimiser merges projections."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def with_anchors(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the array ``name`` of all anchors of the column ``text``: ``(position, hash)``, in the order of the text.

    A position is the number of words before the anchor.  Texts with words
    but without an anchor have one at position 0, the hash of all their
    words; null texts and texts without words have an empty array.
    """

    def anchor(position: Column, values: Column) -> Column:
        return F.struct(position.alias("position"), F.shiftrightunsigned(values, 32).alias("hash"))

    def of_pairs(pairs: Column) -> Column:
        def chosen(first: Column, at: Column) -> Column:
            second, third, last = (F.get(pairs, at + k) for k in (1, 2, 3))
            edge = last.isNotNull() & (F.least(first, last) <= F.least(second, third))
            return F.when(edge, anchor(at, F.xxhash64(first, third, last)))

        return F.array_compact(F.transform(pairs, chosen))

    def of_words(words: Column) -> Column:
        paired = F.transform(words, lambda w, at: F.xxhash64(w, F.get(words, at + 1)))
        whole = F.array(anchor(F.lit(0), F.xxhash64(words)))
        found = _let(F.slice(paired, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), of_pairs)
        return _let(found, lambda x: F.when((F.size(x) > 0) | (F.size(words) == 0), x).otherwise(whole))

    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), WORD_GAPS), lambda w: w != "")
    return df.withColumn(name, _let(words, of_words))


def anchor_table(docs: DataFrame) -> DataFrame:
    """One row ``(doc_id, position, hash)`` for each anchor of ``docs (doc_id, text)``.

    Joined on ``hash``, the difference of two positions is constant along a
    passage that two texts share.
    """
    return with_anchors(docs.select("doc_id", "text"), "text", "anchors").select("doc_id", F.inline("anchors"))


def fingerprint(anchors: str) -> Column:
    """The hashes of all anchors as a string, eight hexadecimal digits each."""
    return F.array_join(F.transform(f"{anchors}.hash", lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def likeness(a: str, b: str) -> Column:
    """The share of distinct anchors that two texts have in common, from 0 to 1; two texts without words are alike."""
    union = F.size(F.array_union(f"{a}.hash", f"{b}.hash"))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(f"{a}.hash", f"{b}.hash")) / union)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the values of the row with the next greater ``doc_id``, after the last those of the first.

    Rows are windowed by ranges of ids.  The first row of each range is
    copied into the range before, so no window sees more than its range.
    Rows without ``doc_id`` have no next row; rows that share one follow
    each other in the order of their values.
    """
    near = F.floor(F.col("doc_id") / IDS_TOGETHER)
    firsts = docs.where("doc_id is not null").groupBy(near.alias("range")).agg(F.min("doc_id").alias("doc_id"))
    before = F.coalesce(F.lag("range").over(Window.orderBy("range")), F.max("range").over(Window.partitionBy()))
    firsts = keep(firsts.select("doc_id", before.alias("before")))
    side = F.broadcast(firsts) if firsts.count() <= BROADCAST_ROWS else firsts
    # Rows without an id are spread by their text.
    own = F.coalesce(near, -1 - F.lit(1 << 62) - F.pmod(F.xxhash64(*columns), F.lit(4096)))
    places = F.array(F.struct(own.alias("range"), F.lit(False).alias("copy")))
    copy = F.array(F.struct(F.col("before").alias("range"), F.lit(True).alias("copy")))
    placed = docs.join(side, "doc_id", "left").withColumn(
        "place", F.explode(F.when(F.col("before").isNull(), places).otherwise(F.concat(places, copy)))
    )
    # Plain columns, so that all windows share one shuffle.
    placed = placed.select(*docs.columns, F.col("place.range").alias("its range"), F.col("place.copy").alias("copied"))
    order = Window.partitionBy("its range").orderBy("copied", "doc_id", *columns)
    following = {f"next_{c}": F.when(F.col("doc_id").isNotNull(), F.lead(c).over(order)) for c in columns}
    return placed.withColumns(following).where("not copied").drop("its range", "copied")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``docs (doc_id, text)`` and of an edited copy, and how alike they are.

    The edited copy has the last half of the text's characters replaced by
    as many from the beginning of the next document.  Null texts count as
    empty, and other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Only the texts are shuffled; anchors are found afterwards.
    both = with_next(texts, ["text"])
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    both = both.withColumn("edited", edited)
    for text, anchors in (("text", "anchors"), ("next_text", "next_anchors"), ("edited", "edited_anchors")):
        both = with_anchors(both, text, anchors)
    return both.select(
        "doc_id",
        size.cast("long").alias("n_chars"),
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        fingerprint("anchors").alias("fingerprint"),
        fingerprint("edited_anchors").alias("edited_fingerprint"),
        likeness("anchors", "edited_anchors").alias("near_edited"),
        likeness("anchors", "next_anchors").alias("near_next"),
        F.col("anchors.position").alias("positions"),
        F.col("edited_anchors.position").alias("edited_positions"),
    )
