"""The text operators against plain versions on small tables that hold odd rows."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, id int, n int"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(words))


BASE = prose(1, 120)
NEAR = BASE.replace(BASE.split()[60], "changed", 1)
# Invented texts: copies, a near copy, odd white space and characters, a long one, none at all.
TEXTS = [
    (1, BASE), (2, BASE), (3, NEAR), (4, None), (5, ""), (6, "  \n\t "), (7, "one two"), (8, "One  TWO\n"),
    (9, "Straße ÉCOLE don't  x▁y \U0001f600  end.  "), (10, prose(2, 6000)), (11, "same line\nsame line\nother " * 9),
    (12, prose(3, 40)), (12, prose(3, 40)), (None, prose(4, 30)), (13, "<|endoftext|> ΣΑΣ İx\x00z"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i and i % 2 else None, None, 1, 2) for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_pieces_match_the_library(docs, empty):
    import sentencepiece

    from adlens.llm.pieces import encode_decode

    model = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = Counter((r.doc_id, tuple(r.ids), r.decoded) for r in encode_decode(docs, model).collect())
    ids = {t: library.encode(t or "") for _, t in TEXTS}
    assert got == Counter((i, tuple(ids[t]), library.decode(ids[t])) for i, t in TEXTS)
    assert encode_decode(empty, model).count() == 0


def test_packing_places_every_id_once(docs, empty):
    import numpy as np
    from tokenizers import Tokenizer

    from adlens.llm.packing import pack

    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = pack(docs.where("doc_id IS NULL OR doc_id != 12"), path, window=64, end_id=1).collect()
    own, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
        own.setdefault(p.doc_id, []).append(p)
    assert max(sequences.values()) == 64
    for doc_id, text in TEXTS:
        if doc_id == 12:
            continue
        parts = sorted(own[doc_id], key=lambda p: p.start)
        assert [p.start for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        ids = np.concatenate([np.frombuffer(p.tokens, "<u4") for p in parts]).tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert {p.doc_tokens for p in parts} == {len(ids)}
    assert pack(empty, path).count() == 0


def test_fullest_subset_is_the_best():
    from itertools import combinations

    from adlens.llm.packing import fullest_subset

    rng = random.Random(5)
    for _ in range(200):
        items = [rng.randint(1, 40) for _ in range(8)]
        counts, space = Counter(items), rng.randint(0, 120)
        taken = fullest_subset(sorted(counts), counts.__getitem__, space)
        assert all(taken[n] <= counts[n] for n in taken)
        sums = {sum(c) for k in range(9) for c in combinations(items, k)}
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= space)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def test_near_duplicates_match_brute_force(spark, empty):
    from adlens.llm.ngram_join import near_duplicates

    rng = random.Random(7)
    texts = [t for _, t in TEXTS]
    for _ in range(60):  # copies of one text with more and more words changed
        words = BASE.split()
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = prose(rng.random(), 1)
        texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = [(i, t, None, None, 1, 2) for i, t in enumerate(texts)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_duplicates(empty).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    from adlens.llm.graphs import components

    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(50, 60)] + [(7, 7), (3, 2)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 50 for i in [*range(50, 60), 100]}}


def test_quality_counts_match_plain_ones(docs, empty):
    from adlens.llm.quality_rules import judged, signals

    labels = docs.select("doc_id").distinct().selectExpr("doc_id", "1 AS quality")
    rows = judged(signals(docs), labels).collect()
    assert len(rows) == len(TEXTS)
    by_id = dict(TEXTS)
    for r in rows:
        text = by_id[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\r\f\v")]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert r.kept == (not r.base_failed)  # too few labels to prove any cutoff
    assert judged(signals(empty), labels).count() == 0


def test_binomial_bound_is_exact(spark):
    from math import comb

    from pyspark.sql import functions as F

    from adlens.llm.quality_rules import at_most

    cases = [(0, 10), (3, 10), (10, 10), (5, 200)]
    rows = spark.createDataFrame(cases, "x bigint, n bigint").select("x", "n", at_most(F.col("x"), F.col("n"), F.lit(0.05)).alias("p"))
    for r in rows.collect():
        assert r.p == pytest.approx(sum(comb(r.n, k) * 0.05**k * 0.95 ** (r.n - k) for k in range(r.x + 1)))


def test_rules_reject_good_documents_only_for_bad_ones(spark):
    from adlens.llm.quality_rules import judged

    # Invented counts: bad documents are full of symbols, and some good ones have many capitals.
    measured = spark.range(5000).selectExpr(
        "id AS doc_id", "'' AS stratum", "100L AS n_words", "500L AS word_chars", "IF(id % 10 = 0, 100L, 0L) AS n_symbols",
        "0L AS n_dup_lines", "0L AS n_repeat_words", "IF(id % 100 = 1, 200L, 0L) AS n_capitals", "9L AS n_lines",
    )
    labels = spark.range(5000).selectExpr("id AS doc_id", "IF(id % 10 = 0, 0, 1) AS quality")
    assert {r.doc_id for r in judged(measured, labels).where("NOT kept").collect()} == set(range(0, 5000, 10))
    assert judged(measured, labels.where("quality = 1")).where("NOT kept").count() == 0


def test_fingerprints_add_and_remove_paragraphs(spark):
    from pyspark.sql import functions as F

    from adlens.llm.fingerprints import delete, insert, likeness, paragraph_hashes, vector

    of = lambda text: vector(paragraph_hashes(F.lit(text)))
    row = spark.range(1).select(
        (of("a b\nc d\ne f") == of("e f\na b\nc d")).alias("order"),
        (of("a b\nc d") == of("a b")).alias("other"),
        (insert(of("a b\nc d"), of("e f")) == of("a b\nc d\ne f")).alias("inserted"),
        (delete(of("a b\nc d\ne f"), of("c d")) == of("a b\ne f")).alias("deleted"),
        likeness(of("a b\nc d\ne f\ng h"), of("a b\nc d\ne f\nx y")).alias("near"),
        likeness(of("a b\nc d"), of("p q\nr s")).alias("far"),
        likeness(of(None), of("")).alias("empty"),
    ).first()
    assert (row.order, row.other, row.inserted, row.deleted, row.far, row.empty) == (True, False, True, True, 0.0, 1.0)
    assert 0.2 < row.near < 1


def test_likeness_of_very_long_texts(spark):
    from pyspark.sql import functions as F

    from adlens.llm.fingerprints import likeness, paragraph_hashes, vector

    # Invented texts of 20000 lines; each edit changes the last quarter.
    text = lambda start, end, name: F.array_join(F.transform(F.sequence(F.lit(start), F.lit(end)), lambda i: F.concat(name, i.cast("string"))), "\n")
    of = lambda column: vector(paragraph_hashes(F.col(column)))
    own = F.concat_ws("-", F.lit("own"), "id", F.lit(""))
    texts = spark.range(0, 16, 1, 8).select(
        text(1, 20000, own).alias("own"),
        F.concat(text(1, 15000, own), F.lit("\n"), text(1, 5000, F.concat(F.lit("new"), own))).alias("edited"),
        text(1, 20000, F.concat(F.lit("other"), own)).alias("other"),
    )
    vectors = texts.select(of("own").alias("own"), of("edited").alias("edited"), of("other").alias("other"))
    row = vectors.select(F.avg(likeness(F.col("own"), F.col("edited"))).alias("near"), F.avg(likeness(F.col("own"), F.col("other"))).alias("far")).first()
    assert row.near > 0.4
    assert row.far < 0.05


@pytest.mark.parametrize("ranges", [1, 2, 7])
def test_next_row_over_ranges(spark, ranges):
    from adlens.llm.fingerprints import with_next

    keys = random.Random(3).sample(range(1000), 40)
    rows = spark.createDataFrame([(k, f"v{k}") for k in keys], "k bigint, v string").repartition(4)
    order = sorted(keys)
    got = {r.k: r.next for r in with_next(rows, "k", "v", "next", ranges).collect()}
    assert got == {k: f"v{order[(i + 1) % len(order)]}" for i, k in enumerate(order)}


def test_shards_hold_every_row_in_even_numbers(docs, empty):
    from pyspark.sql import functions as F

    from adlens.llm.sharding import shuffled_shards

    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    rows = shuffled_shards(docs, size, "doc_id", shards=4, seed=1, bucket_bytes=5000).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(TEXTS)
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert shuffled_shards(empty, size, "doc_id", shards=4).count() == 0


def test_licence_phrases_and_changed_notices(spark, empty):
    from adlens.llm.licenses import scan_licenses

    texts = {
        1: "Text is CC-BY, all rights reserved. All  Rights\nreserved",
        2: "x lisensed under the apache licence y",  # two letters changed on purpose
        3: "general public, license to all rights",
        4: None,
        5: "allrights reserved generalpublic license",
    }
    rows = spark.createDataFrame([(i, t, None, None, 1, 2) for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: r for r in scan_licenses(rows).collect()}
    assert [(p.first_word, p.label) for p in got[1].phrases] == [(2, "cc-by"), (4, "reserved"), (7, "reserved")]
    assert [(n.label, n.start, n.edits) for n in got[2].notices] == [("apache", 2, 2)]
    assert [p.label for p in got[3].phrases] == ["gpl"] and got[4].n_words == 0 and not got[5].phrases
    assert scan_licenses(empty).count() == 0


def test_archives_round_trip(spark):
    import base64

    from adlens.llm.warc import read_captures, write_archives
    from adlens.session import scratch_path

    # Invented pages: equal payloads, none, an archive's own marks inside a page, a repeated row.
    html = {1: "<p>é</p>", 2: "WARC/1.1\r\n\r\nx", 3: "<p>é</p>", 4: None, 5: "", 6: "<p>é</p>"}
    rows = [(i, f"http://a/{i}\r\nb", h) for i, h in html.items()] + [(2, "http://a/2\r\nb", html[2])]
    path = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3), path)
    got = Counter((r.page_id, r.response.type, r.response.refers_to, r.response.payload_bytes, r.response.payload_digest)
                  for r in read_captures(spark, path).collect())
    first = {3: 1, 6: 1, 5: 4}
    expected = Counter()
    for i, _, h in rows:
        data = (h or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected[i, "revisit" if i in first else "response", first.get(i), len(data), digest] += 1
    assert got == expected
    none = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), none)
    assert read_captures(spark, none).count() == 0


def labelled(spark, good, bad, count):
    """Invented documents with labels: every other one is made by ``bad``."""
    rows = [(i, bad(i) if i % 2 else good(i), None, None, 1, 2) for i in range(count)] + [(count, None, None, None, 1, 2), (count + 1, "", None, None, 1, 2)]
    labels = [(i, int(i % 2 == 0), int(i % 2)) for i in range(count)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def accuracy(scored, labels, label):
    held = scored.join(labels, "doc_id").where("held_out").collect()
    return sum((r.score >= 0.5) == r[label] for r in held) / len(held)


def test_quality_classifier_on_held_out_documents(spark, empty):
    from adlens.llm.quality import quality

    docs, labels = labelled(spark, lambda i: prose(i, 60), lambda i: " ".join(w + "$$$" for w in prose(i, 60).split()), 300)
    scored = quality(docs, labels)
    assert accuracy(scored, labels, "quality") > 0.95
    assert scored.where("score BETWEEN 0 AND 1").count() == docs.count()
    assert {r.score for r in quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality(empty, labels).count() == 0


def test_toxicity_knows_misspelt_words(spark, empty):
    from adlens.llm.toxicity import toxicity

    # Invented insults, each spelt a little differently.
    insult = lambda i: prose(i, 30) + " stupid" + "abcdefgh"[i % 8] + " " + prose(-i, 5)
    docs, labels = labelled(spark, lambda i: prose(i, 35), insult, 400)
    scored = toxicity(docs, labels)
    assert accuracy(scored, labels, "toxic") > 0.9
    assert scored.where("score BETWEEN 0 AND 1").count() == docs.count()
    assert toxicity(empty, labels.limit(0)).count() == 0


def test_toxicity_learns_from_thousands_of_documents(spark):
    from adlens.llm.toxicity import toxicity

    # Invented words of four letters that share no part; every second one is an insult, and half of
    # the documents would show most of them too seldom to learn them.
    word = lambda n: "".join(chr(0x4E00 + 4 * n + k) for k in range(4))
    rows = [(i, word(n), n % 2) for i, n in enumerate(random.Random(5).choices(range(750), k=7500))]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    assert accuracy(toxicity(table.select("doc_id", "text"), table), table.select("doc_id", "toxic"), "toxic") > 0.85
