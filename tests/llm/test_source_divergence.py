"""Divergences of sources against plain counts of small texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from forumlens.llm import source_divergence
from forumlens.llm.corpus import stored
from forumlens.llm.perfect_hash import SEED, digests, place_terms
from forumlens.llm.shared_tables import share_table
from forumlens.llm.source_divergence import compare_sources, count_terms, frequent_terms, shares, term_shards

LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, at_least, top):
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[A-Za-z\x80-\U0010ffff]+", text or "")]
        held[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    result = []
    for lang in held:
        kept = [term for term, n in held[lang].items() if n >= at_least]

        def share(found):
            total = sum(found[term] for term in kept)
            return {term: 1 + 10**9 * (found[term] + 1) // (total + len(kept)) for term in kept}

        sources = {source: share(found) for (of, source), found in counts.items() if of == lang}
        usual = share(sum((found for (of, _), found in counts.items() if of == lang), Counter()))
        for source, p in sources.items():
            pairs = [
                (-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode())
                for other, q in sources.items()
                if other != source
            ]
            more = [t for t in kept if counts[lang, source][t] and p[t] > usual[t]]
            single = [(-((p[t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in more]
            for part, found in [("pair", sorted(pairs)), ("term", sorted(single)[:top])]:
                result += [(lang, source, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)]
    return sorted(result)


def random_rows(seed, texts):
    chosen = random.Random(seed)
    words = [a + b for a in ["Ba", "ke", "ÉL", "日", "no"] for b in ["", "x", "yz", "oo", "N", "ß"]]
    return [
        (
            chosen.choice(["en", "de", None]),
            chosen.choice(["news", "web", "books", None, ""]),
            " ".join(chosen.choices(words, k=chosen.randrange(40))) + "1, 2",
        )
        for _ in range(texts)
    ]


def test_divergences_equal_plain_counts(spark, monkeypatch):
    rows = random_rows(1, 200)
    # A language without frequent terms, one without terms, a long text, and a repeated row.
    rows += [("fr", "web", "seul"), ("fr", "news", None), ("it", "web", ""), ("en", "web", "oo Ba " * 50_000), rows[0]]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, source string, text string, shard int")
    assert sorted(map(tuple, compare_sources(docs, 3, 5).collect())) == expected(rows, 3, 5)
    # Several passes, and so few slots at a time that counts are handed on early.
    monkeypatch.setattr(source_divergence, "SHARED_TERMS", 30)
    monkeypatch.setattr(source_divergence, "KEPT_SLOTS", 40)
    monkeypatch.setattr(source_divergence, "KEPT_TERMS", 10)
    assert sorted(map(tuple, compare_sources(docs, 3, 5).collect())) == expected(rows, 3, 5)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert compare_sources(docs).count() == 0


def test_shards_hold_all_terms(spark):
    rows = random_rows(2, 100)
    terms = frequent_terms(spark.createDataFrame(rows, "lang string, source string, text string").fillna(""), 2)
    shards = term_shards(terms, shard_terms=5).collect()
    assert len(shards) > 6
    assert sorted((r.lang, t) for r in shards for t in r.terms) == sorted(map(tuple, terms.collect()))


def test_counts_take_one_row_per_source_and_shard(spark):
    rows = [(lang or "", source or "", text) for lang, source, text in random_rows(3, 100)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(4)
    shards = stored(term_shards(frequent_terms(docs, 1), shard_terms=10))
    terms = {(r.lang, r.shard): r.terms for r in shards.collect()}
    counts = count_terms(docs, share_table(shards)).collect()
    assert len(counts) == len({(r.lang, r.source, r.shard) for r in counts})
    assert all(r.n == sum(r.counts) for r in counts)
    found = {(r.lang, r.source, terms[r.lang, r.shard][s]): n for r in counts for s, n in zip(r.slots, r.counts)}
    assert found == Counter(
        (lang, source, term.translate(LOWER))
        for lang, source, text in rows
        for term in re.findall(r"[A-Za-z\x80-\U0010ffff]+", text)
    )


def test_each_term_has_a_slot_of_its_own():
    terms = pa.array([f"term {i}" for i in range(5000)])
    placed = place_terms(terms)
    assert sorted(placed.find(terms)) == list(range(5000))
    assert placed.find(terms, digests(terms, SEED)).tolist() == placed.find(terms).tolist()
    assert placed.terms.take(pa.array(placed.find(terms))).to_pylist() == terms.to_pylist()
    assert set(placed.find(pa.array([f"other {i}" for i in range(5000)]))) == {-1}
    assert len(place_terms(terms[:0]).find(terms[:3])) == 3


def test_shares_of_large_counts():
    counts = np.array([0, 10**16, 5 * 10**16 + 7])
    total = int(counts.sum())
    assert shares(counts, np.int64(total), 3).tolist() == [1 + 10**9 * (int(n) + 1) // (total + 3) for n in counts]
    assert shares(np.array([9]), np.int64(9), 1).tolist() == [10**9 + 1]
