"""Near copies, near vectors, languages and chats on small made-up tables."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from forumlens.llm.chat_format import conversation_digests, fold_messages, format_conversations, read_segments
from forumlens.llm.language_id import identify_languages, labelled_sample, sampled_texts
from forumlens.llm.near_copies import aligned_similarity, group_near_copies, labelled_shingles, word_numbers
from forumlens.llm.near_vectors import (
    best_corners,
    bucket_numbers,
    group_near_vectors,
    linked_groups,
    rotate,
    shared_buckets,
    vector_buckets,
)


def test_near_copies_are_grouped(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(9999)}" for _ in range(300)]
    edited = [*base[:100], "new", *base[101:]]
    moved = base[150:] + base[:150]
    other = [f"v{rng.randrange(9999)}" for _ in range(300)]
    texts = [" ".join(base), " ".join(edited), " ".join(base).upper() + "!", " ".join(moved), " ".join(other), None, "", "hi", "Hi."]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = {r.doc_id: (r.component_id, r.kept) for r in group_near_copies(docs).collect()}
    assert [got[i][0] for i in range(9)] == [0, 0, 0, 3, 4, 5, 6, 7, 7]
    assert all(kept == (i == component) for i, (component, kept) in got.items())


def test_a_repeated_sentence_leaves_a_near_copy(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words), " ".join([*words, *words[100:112]])]
    a, b = (labelled_shingles(word_numbers(text)) for text in texts)
    assert aligned_similarity(a, b) == 296 / 308
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.component_id for r in group_near_copies(docs).collect()] == [0, 0]


def test_near_copies_among_texts_with_a_common_passage(spark):
    # All share 85 of 100 shingles, which is too few; each pair shares 90.
    passage = [f"w{i}" for i in range(89)]
    texts = [
        " ".join([*passage, *(f"p{pair}x{i}" for i in range(5)), *(f"o{pair}y{side}x{i}" for i in range(10))])
        for pair in range(150) for side in range(2)
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in group_near_copies(docs).collect()}
    assert got == {i: i - i % 2 for i in range(300)}


def test_different_words_are_told_apart():
    numbers = word_numbers(" ".join(f"n{i}" for i in range(100_000)))
    assert len(np.unique(numbers)) == 100_000


def test_similarity_counts_shingles_in_order():
    words = [f"w{i}" for i in range(104)]
    a = labelled_shingles(word_numbers(" ".join(words)))
    b = labelled_shingles(word_numbers(" ".join([*words[:50], "x", *words[51:]])))
    assert aligned_similarity(a, b) == 95 / 105
    swapped = labelled_shingles(word_numbers(" ".join(words[52:] + words[:52])))
    assert aligned_similarity(a, swapped) == 0


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 24))
    rows = np.concatenate([centres + s * rng.normal(size=centres.shape) for s in (0, 0.05, 0.2, 0.4)])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23]
    vectors = [*enumerate(rows.tolist()), *enumerate(odd, len(rows))]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in group_near_vectors(table).collect()}
    assert [got[i].n_links for i in range(len(rows))] == (near.sum(1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(rows), len(vectors)))


def test_near_vectors_of_a_dense_topic_are_linked(spark):
    # Pairs at cosine 0.99 among vectors of one topic, which are at about 0.92.
    rng = np.random.default_rng(6)
    topic = rng.normal(size=32)
    topic /= np.linalg.norm(topic)
    apart = rng.normal(size=(400, 32)) / 32**0.5
    rows = np.concatenate([topic + 0.3 * apart, topic + 0.3 * apart + 0.1 * rng.normal(size=apart.shape) / 32**0.5])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in group_near_vectors(table, 0.98).collect()}
    assert np.mean([got[i] == n - 1 for i, n in enumerate(near.sum(1))]) >= 0.99


def test_shared_buckets_have_a_few_partners(spark):
    rng = np.random.default_rng(7)
    rows = np.repeat(rng.normal(size=(5, 16)), (1, 2, 3, 4, 9), axis=0)
    vectors = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    held, found = {}, {}
    for row in vector_buckets(vectors).collect():
        held.setdefault(row.bucket, set()).add(row.vec_id)
    for row in shared_buckets(vectors).collect():
        found.setdefault(row.bucket, {})[row.vec_id] = row.partner
    assert {bucket: set(ids) for bucket, ids in found.items()} == {b: ids for b, ids in held.items() if len(ids) > 1}
    assert all(sum(ids.values()) == min(len(ids), 3) for ids in found.values())
    assert len({i for ids in found.values() for i, partner in ids.items() if partner and len(ids) == 9}) > 3


def test_groups_of_odd_and_repeated_vectors(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=16).tolist()
    odd = [(None, base), (None, None), (1, None), (1, base), (2, base), (2, base), (3, [-x for x in base]), (4, base[:8]), (5, []), (6, base)]
    table = spark.createDataFrame(odd, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in group_near_vectors(table).collect()}
    # The least embedding of a repeated id counts, and null is not one of them.
    assert got == {
        None: (0, None, True), 1: (2, 1, True), 2: (2, 1, False), 3: (0, 3, True),
        4: (0, 4, True), 5: (0, 5, True), 6: (2, 1, False),
    }
    assert group_near_vectors(table.limit(0)).count() == 0


def test_small_buckets_are_compared_together(spark):
    # In each bucket, vectors 0 and 1 are near, and so are 2 and 3; vectors of other buckets aren't compared.
    rng = np.random.default_rng(9)
    rows = np.repeat(rng.normal(size=(2, 16)), 2, axis=0).tolist()
    ids = [(bucket, 10 * bucket + i, rows[i]) for bucket in range(300) for i in range(4)]
    vectors = spark.createDataFrame([(i, row) for _, i, row in ids], "vec_id long, embedding array<double>")
    sides = [(bucket, i, i, lower, 0, 0) for bucket, i, _ in ids for lower in (True, False)]
    blocks = spark.createDataFrame(sides, "bucket long, id long, group long, lower boolean, low int, high int")
    links = linked_groups(blocks, vectors, 0.9)
    assert {tuple(sorted(link)) for link in links.collect()} == {
        (10 * bucket + i, 10 * bucket + i + 1) for bucket in range(300) for i in (0, 2)
    }
    plan = links._jdf.queryExecution().analyzed().toString()
    assert "FlatMapGroupsInArrow [call" in plan


def test_closest_corners_are_numbered_in_order():
    # A corner is twice its coordinate, plus 1 on the positive side; the first of equal ones wins.
    turned = np.array([[1.0, 0.1, 0.0], [-1.0, -3.0, 0.0], [1.0, 2.0, 0.0]])
    assert best_corners(turned).tolist() == [[1, 2, 0], [2, 5, 2]]


def test_rotation_turns_each_column_alike():
    rng = np.random.default_rng(10)
    hadamard = np.array([[1.0]])
    for _ in range(3):
        hadamard = np.kron([[1, 1], [1, -1]], hadamard)
    vectors, signs = rng.normal(size=(8, 5)), rng.choice([-1.0, 1.0], (2, 8))
    assert np.allclose(rotate(vectors, signs), hadamard @ (signs[1][:, None] * (hadamard @ (signs[0][:, None] * vectors))))


def test_hashing_finds_pairs_at_the_threshold():
    rng = np.random.default_rng(5)
    a = rng.normal(size=(500, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = rng.normal(size=a.shape)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.9 * a + 0.19**0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
    met = [np.isin(x, y).any() for x, y in zip(bucket_numbers(a), bucket_numbers(b))]
    assert np.mean(met) >= 0.98


def test_held_out_languages(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").where("length(text) > 100")
    held_out = F.col("doc_id") % 4 == 0
    found = identify_languages(docs.where(held_out), labelled_sample(docs.where(~held_out)))
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.95


def test_a_sample_has_the_first_texts_by_length_and_hash(spark):
    texts = [None, "", "12 !", "short", "shorter", "x" * 1300, *(f"text {i} " * 30 for i in range(9))]
    rows = [(text, lang) for text in texts for lang in ("en", "fr", None)] + [("seul", "fr"), ("solo", "it")]
    docs = spark.createDataFrame(rows * 3, "text string, lang string")
    hashes = {r.text: r.hash for r in docs.select("text", F.xxhash64("text").alias("hash")).distinct().collect()}
    for most in (4, 12):
        expected = {}
        for lang in ("en", "fr", "it"):
            known = {text for text, label in rows if label == lang and text and any(map(str.isalpha, text))}
            order = sorted(known, key=lambda text: (0 if 200 <= len(text) <= 1200 else len(text), hashes[text]))
            expected[lang] = tuple(order[:most])
        assert dict(labelled_sample(docs, most)) == expected


def test_only_sampled_texts_are_shuffled(spark, small):
    sample = sampled_texts(spark.read.parquet(f"{small}/documents.parquet"))
    picking = sample._jdf.queryExecution().executedPlan().toString().partition("LeftSemi")[2]
    assert "Exchange hashpartitioning" in picking
    assert not re.search(r"hashpartitioning\([^)]*text#", picking)


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([("hello there", "en"), (None, None), ("12 !", "en")], "text string, lang string")
    sample = labelled_sample(docs)
    assert [r.lang_pred for r in identify_languages(docs, sample).collect()] == ["en", "und", "und"]
    assert {r.lang_pred for r in identify_languages(docs, ()).collect()} == {"und"}


# Made-up chat events.
EVENTS = [
    (1, 0, 1, 0, "open", "us\ner", None), (1, 0, 1, 1, "delta", None, "a <|im_end|> \\ <\\| "), (1, 0, 1, 2, "delta", None, "b"),
    (1, 1, 1, 0, "open", "assistant", None), (1, 1, 1, 1, "delta", None, "draft"), (1, 1, 1, 2, "regenerate", None, None),
    (1, 1, 1, 3, "delta", None, "fi"), (1, 1, 1, 4, "delta", None, "nal"), (1, 1, 1, 4, "delta", None, "nal"),
    (1, 2, 1, 0, "open", "user", None), (1, 2, 1, 1, "delta", None, "typo"), (1, 2, 1, 2, "edit", None, "fixed"),
]
SCHEMA = "conv_id long, turn long, message int, seq int, kind string, role string, text string"


def test_events_fold_and_render_reversibly(spark):
    events = spark.createDataFrame(EVENTS, SCHEMA)
    expected = [("us\ner", "a <|im_end|> \\ <\\| b"), ("assistant", "final"), ("user", "fixed")]
    assert [(r.role, r.text) for r in fold_messages(events).orderBy("turn").collect()] == expected
    segments = format_conversations(events)
    assert all(r.segment.count("<|im_end|>") == 1 for r in segments.collect())
    back = read_segments(segments).orderBy("turn").collect()
    assert [(r.role, r.text) for r in back] == expected
    assert [r.loss_text for r in back] == [None, "final", None]
    digest = conversation_digests(segments).first()
    assert (digest.n_turns, digest.loss_chars) == (3, 5)
    assert conversation_digests(format_conversations(events.limit(0))).count() == 0
