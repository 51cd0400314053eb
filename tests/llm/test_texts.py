"""Text operators against brute-force versions on small rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from barforge.llm import bpe, fingerprints, jobs, mixing, packing, perplexity, pseudonyms, quality_model, shingle_join, token_counts, url_lists

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    draw = random.Random(7)
    words = ["the", "The", "naïve", "cat's", "we'll", "42", "…", "日本", "a", "!!", "of", "tree", "stone"]
    base = [" ".join(draw.choice(words) + str(draw.randrange(40)) for _ in range(n)) for n in (5, 12, 30, 80, 200)]
    near = [re.sub(r"^\S+", "changed", t) for t in base] + [t + " more words" for t in base]
    odd = [None, "", " \n\t ", "one", "one", "x" * 700, "a\n\nb \n b \n", "same words here " * 40, " x  y\r\n"]
    return base + near + base[:2] + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * 3000, t, None if k % 5 == 0 else "en", f"s{k % 3}" if k % 7 else None, "kept") for k, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")


@pytest.fixture(scope="module")
def ranks():
    return jobs.vocabulary()


def test_tokens_match_the_reference_encoder_and_decode(docs, ranks):
    bpe_ranks = bpe.encoder(ranks).ranks
    right = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=bpe_ranks, special_tokens={})
    encoded = bpe.encode(docs, ranks)
    for row in bpe.decode(encoded, ranks, ["text", "ids", "ends"]).collect():
        text = row.text or ""
        assert row.ids == right.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert not text or row.ends[-1] == len(text.encode())


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_near_copies_match_all_pairs(docs, width, percent):
    rows = docs.select("doc_id", "text").collect()
    sets = {}
    for row in rows:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in row.text or ""))
        sets[row.doc_id] = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_copies(docs, width, percent).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in sets}


def test_near_copies_without_ids_are_linked(spark):
    words = [f"word{k}" for k in range(60)]
    near = [" ".join(words), " ".join([*words[:-1], "other"])]
    rows = spark.createDataFrame([(None, near[0]), (None, near[0]), (7, near[1]), (7, "another text with the same id")], "doc_id long, text string")
    got = sorted((r.n_shingles, r.component_id) for r in shingle_join.near_copies(rows).collect())
    assert got == [(3, 7), (57, 7), (57, 7), (57, 7)]


def test_one_near_copy_stays_whatever_the_ids(spark):
    words = [f"word{k}" for k in range(60)]
    one, near, other = " ".join(words), " ".join([*words[:-1], "end"]), "a quite different text that shares its id with a copy"
    unnamed = " ".join(f"more{k}" for k in range(40))
    made = [(1, one, 0), (7, near, 1), (7, other, 2), (None, near, 3), (None, unnamed, 4), (None, unnamed, 4), (3, None, 5), (3, None, 5), (None, "", 6)]
    rows = spark.createDataFrame(made, "doc_id long, text string, stays int")
    got = shingle_join.keep_one(rows)
    assert got.columns == rows.columns
    assert sorted(r.stays for r in got.collect()) == [0, 2, 4, 5, 5, 6]
    assert shingle_join.keep_one(rows.limit(0)).count() == 0


@pytest.mark.parametrize("blocks", [2, 4, 6])
def test_large_clusters_fill_all_their_blocks(spark, blocks):
    keys = spark.range(400).select(F.xxhash64("id").alias("set_key"))
    sizes = keys.groupBy(shingle_join.block_of(F.col("set_key"), F.lit(blocks)).alias("block")).count().collect()
    assert {r.block for r in sizes} == set(range(blocks))
    assert max(r["count"] for r in sizes) < 2 * 400 / blocks


def test_quality_counts_match_plain_counting(docs):
    for row in perplexity.judge(docs, ["doc_id", "text"]).collect():
        words, lines = WORD.findall(row.text or ""), [x for x in (row.text or "").split("\n") if WORD.search(x)]
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_perplexity_band_rejects_too_predictable_texts(spark, sf001):
    # Made-up filler of a few very common words, without repeated runs that the base rules would catch.
    draw = random.Random(1)
    filler = [(-1 - k, " ".join(draw.choices(["the", "of", "and", "to", "a", "in", "is", "that"], k=100)), "en") for k in range(10)]
    docs = jobs.read(spark, sf001, "documents").select("doc_id", "text", "lang")
    judged = perplexity.judge(docs.unionByName(spark.createDataFrame(filler, docs.schema)), ["doc_id"]).where("not base_failed")
    assert [r.kept for r in judged.where("doc_id < 0").collect()] == [False] * 10
    good = judged.join(jobs.read(spark, sf001, "labels").where("quality = 1"), "doc_id")
    assert good.where("kept").count() >= 0.99 * good.count() > 100


def _hashed(*values: str | int) -> int:
    """Spark's ``xxhash64``: each value's hash is the seed of the next."""
    seed = 42
    for x in values:
        seed = xxhash.xxh64_intdigest(x.encode() if isinstance(x, str) else x.to_bytes(8, "little", signed=True), seed)
    return seed - (seed >> 63 << 64)


def _anchors(text: str) -> dict[int, int]:
    """Hash of each run of five words whose smallest pair is the first or the last, by the run's position."""
    words = WORD.findall(text)
    pairs = [_hashed(a, b) for a, b in zip(words, words[1:])]
    runs = {k: pairs[k : k + 4] for k in range(len(pairs) - 3)}
    found = {k: _hashed(r[0], r[2], r[3]) for k, r in runs.items() if min(r) in (r[0], r[3])}
    return {k: (x & (1 << 64) - 1) >> 32 for k, x in (found or ({0: _hashed(*words)} if words else {})).items()}


def test_fingerprints_of_edited_texts(docs):
    rows = docs.orderBy("doc_id").collect()
    texts = [r.text or "" for r in rows]
    got = {r.doc_id: r for r in fingerprints.compare_edited(docs).collect()}
    assert len(got) == len(rows)
    for k, row in enumerate(rows):
        half, after = len(texts[k]) // 2, texts[(k + 1) % len(texts)]
        edited = texts[k][: len(texts[k]) - half] + after[:half]
        assert got[row.doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        made, (own, other, following) = got[row.doc_id], map(_anchors, (texts[k], edited, after))
        assert dict(zip(made.positions, re.findall("........", made.fingerprint))) == {k: f"{x:08x}" for k, x in own.items()}
        for share, theirs in ((made.near_edited, other), (made.near_next, following)):
            a, b = set(own.values()), set(theirs.values())
            assert share == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
    assert len({got[r.doc_id].fingerprint for r in rows if r.text == "one"}) == 1


def test_pseudonyms_keep_format_and_links(spark):
    # Invented personal data.
    values = ["4111111111111111", "4111 1111 1111 1111", "+1 (826) 555-4081", "10.20.30.40", "1980-02-29", "ann.b@mail.example.com"]
    left = ["4111111111111112", "300.1.1.1", "v4.0.", "99/99/2000", None, ""]
    rows = spark.createDataFrame([(k, v and f"see {v}, and {v}") for k, v in enumerate(values + left)], "id int, text string")
    for row in pseudonyms.pseudonymise(rows, "secret").collect():
        if row.id >= len(values):
            assert row.text == (left[row.id - len(values)] and f"see {left[row.id - len(values)]}, and {left[row.id - len(values)]}")
            continue
        one, two = re.fullmatch(r"see (.*), and (.*)", row.text).groups()
        assert one == two != values[row.id]
        if row.id < 5 and row.id != 3:
            assert re.sub(r"\d", "9", one) == re.sub(r"\d", "9", values[row.id])


def test_different_dates_and_names_stay_different(spark):
    # Every day of some years, written day first and month first, and made-up mail names of one letter.
    days = spark.sql("select explode(sequence(date'1896-01-01', date'1905-12-31')) as d union all select explode(sequence(date'2019-01-01', date'2024-12-31'))")
    dates = days.select(F.explode(F.array(*(F.date_format("d", form) for form in ("dd/MM/yyyy", "MM/dd/yyyy", "yyyy-MM-dd", "dd.MM.yyyy")))).alias("text")).distinct()
    names = spark.createDataFrame([(f"{c}@mail.example.com",) for c in "abcdefghijklmnopqrstuvwxyz0123456789"], "text string")
    rows = dates.union(names).withColumn("old", F.col("text"))
    made = pseudonyms.pseudonymise(rows, "secret").collect()
    assert len({r.text for r in made}) == len({r.old for r in made}) == len(made)
    assert all(re.sub("[0-9a-z]", "9", r.text) == re.sub("[0-9a-z]", "9", r.old) for r in made)
    assert sum(r.text == r.old for r in made) < 10
    for row in made:
        if "/" in row.text:
            a, b, year = map(int, row.text.split("/"))
            assert 1 <= min(a, b) <= 12 and max(a, b) <= 31 and 1000 < year < 3000
    with pytest.raises(ValueError):
        pseudonyms.pseudonymise(rows, "")


def test_shared_passages_have_anchors_at_equal_distances(spark):
    draw = random.Random(5)

    def words(n: int) -> list[str]:
        return [f"w{draw.randrange(10**6)}" for _ in range(n)]

    passage = words(60)
    texts = spark.createDataFrame([(1, " ".join([*words(2000), *passage, *words(9)])), (2, " ".join([*words(70), *passage, *words(900)]))], "doc_id long, text string")
    found = fingerprints.anchor_table(texts)
    pairs = found.where("doc_id = 1").alias("a").join(found.where("doc_id = 2").alias("b"), "hash").select(F.expr("a.position - b.position as lag")).collect()
    assert len(pairs) > 10 and {r.lag for r in pairs} == {1930}


def test_packing_loses_no_token(docs, ranks):
    parts: dict[int, list] = {}
    for row in packing.pack(docs, ranks, 64).collect():
        assert len(row.input_ids) == row.cu_seqlens[-1] <= 64 and row.cu_seqlens[0] == 0
        for doc, offset, a, b in zip(row.doc_ids, row.doc_offsets, row.cu_seqlens, row.cu_seqlens[1:]):
            assert row.position_ids[a:b] == list(range(b - a))
            parts.setdefault(doc, []).append((offset, row.input_ids[a:b]))
    for row in bpe.encode(docs, ranks).collect():
        assert [x for _, ids in sorted(parts.get(row.doc_id, [])) for x in ids] == row.ids


def test_schedule_stays_within_one_block():
    shares = mixing.slots({"a": 5, "b": 3, "c": 1, None: 0.001}, 64)
    assert sum(shares.values()) == 64 and min(shares.values()) == 1
    served = Counter()
    for source, block, slot in mixing.schedule(shares):
        assert served[source] == block
        served[source] += 1
        assert all(abs(served[s] - (slot + 1) * n / 64) < 1 for s, n in shares.items())


def test_mixing_keeps_every_row(docs):
    mixed = mixing.mix(docs, {"s0": 2, "s1": 1}, 200)
    assert sorted(mixed.drop("slot", "place").collect(), key=str) == sorted(docs.collect(), key=str)


def test_mixing_keeps_columns_named_like_its_own(docs):
    named = docs.withColumns({c: F.lit(f"own {c}") for c in ("block", "offset", "bucket", "inside", "share", "turn", "time", "number", "row")})
    mixed = mixing.mix(named, {"s0": 2, "s1": 1}, 200)
    assert sorted(mixed.drop("slot", "place").collect(), key=str) == sorted(named.collect(), key=str)


def test_histogram_answers_every_limit(docs, ranks):
    lengths = [r.length for r in token_counts.token_lengths(docs, ranks, []).collect()]
    for row in token_counts.length_histogram(token_counts.token_lengths(docs, ranks, [])).collect():
        assert row.n_documents == lengths.count(row.length)
        assert row.tokens_kept == sum(min(x, row.length) for x in lengths)
        assert row.share_within == pytest.approx(sum(x <= row.length for x in lengths) / len(lengths))


def test_url_lists_are_read_as_of_the_fetch(spark):
    changes = spark.createDataFrame([("bad.example", 10, "spam"), ("bad.example", 20, None), ("x.bad.example", 15, "ads"), (None, 1, "spam")],
                                    "domain string, changed_at int, category string")
    rows = [("http://a.bad.example/p", 9, None), ("http://a.bad.example/p", 10, "spam"), ("https://A.BAD.example:80/", 19, "spam"),
            ("http://bad.example", 20, None), ("http://x.bad.example?q", 30, "ads"), ("http://notbad.example/", 12, None), (None, 12, None), ("http://bad.example", None, None)]
    captures = spark.createDataFrame(rows, "url string, fetched_at int, expected string")
    for row in url_lists.judge(captures, changes).collect():
        assert row.category == row.expected and row.blocked == (row.expected is not None)


def test_quality_model_on_held_out_rows(spark):
    draw = random.Random(3)
    good, bad = ["river", "stone", "walks", "under"], ["click", "win", "cash", "now"]
    rows = [(k, " ".join(draw.choices(good + (bad if k % 2 else good), k=20)), 1 - k % 2) for k in range(400)]
    table = spark.createDataFrame([*rows, (400, None, 0), (401, "", None)], "doc_id long, text string, label int")
    weights = quality_model.fit(table.where("doc_id < 200"))
    scored = quality_model.score(table, weights, ["doc_id", "label"]).where("doc_id >= 200").collect()
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 202
    assert sum((r.score >= 0.5) == r.label for r in scored if r.doc_id < 400) > 190


def test_empty_tables(docs, ranks):
    none = docs.limit(0)
    for made in (bpe.encode(none, ranks), shingle_join.near_copies(none), perplexity.judge(none, ["doc_id"]), fingerprints.compare_edited(none),
                 mixing.mix(none, {}), packing.pack(none, ranks), pseudonyms.pseudonymise(none, "k"),
                 token_counts.length_histogram(token_counts.token_lengths(none, ranks, []))):
        assert made.count() == 0


def test_missing_labels_and_languages_without_text(docs, spark):
    weights = quality_model.fit(docs.withColumn("label", F.lit(None).cast("int")))
    assert {r.score for r in quality_model.score(docs, weights, []).collect()} == {0.5}
    silent = spark.createDataFrame([(1, None, "xx"), (2, "", "xx")], "doc_id long, text string, lang string")
    both = silent.unionByName(docs.select("doc_id", "text", "lang")).withColumn("center", F.lit(1))
    judged = perplexity.judge(both, ["doc_id", "lang", "center"])
    assert judged.columns[-2:] == ["kept", "perplexity"]
    assert judged.where("lang = 'xx' and not kept").count() == 2
