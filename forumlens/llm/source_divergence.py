"""How the sources of each language differ in the terms they use.

A first pass finds the terms that enough documents of a language hold. They are dealt
to shards, each with a minimal perfect hash, which every executor maps into memory. A
second pass over the texts counts these terms for every source, in arrays with one slot
for each term. Shares and divergences are exact whole numbers.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.corpus import read_table, stored
from forumlens.llm.perfect_hash import SEED, TermSlots, digests, place_terms
from forumlens.llm.shared_tables import map_table, share_table
from forumlens.llm.text_spans import LOWER, add_up, adjoining, in_slices, runs, stretches, utf8

MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Shares are in parts of a billion.
DIGITS = 9

# Terms of a shard on average, and of all shards that executors hold at a time.
SHARD_TERMS = 1 << 14
SHARED_TERMS = 10_000_000
# Shards in a file of those that executors hold.
SHARED_ROWS = 100
# Slots that a task keeps before it hands their counts on.
KEPT_SLOTS = 1 << 23
# Terms that a task gathers before it adds up their documents and hands them on.
KEPT_TERMS = 1 << 20

_BYTES = np.arange(256)
_IN_TERM = (_BYTES > 0x7F) | (_BYTES >= ord("A")) & (_BYTES <= ord("Z")) | (_BYTES >= ord("a")) & (_BYTES <= ord("z"))


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All terms of some texts: the row and number of each, and the distinct ones by number."""
    data, bounds = utf8(texts)
    inside = _IN_TERM[data]
    starts, ends = runs(inside, bounds)
    terms = adjoining(LOWER[data[inside]], ends - starts)
    return np.searchsorted(bounds, starts, "right") - 1, *coded(terms)


def coded(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each value of a column, and the distinct values by number."""
    found = column.dictionary_encode()
    return found.indices.to_numpy(zero_copy_only=False).astype(np.int64), found.dictionary


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and how often each occurs."""
    # Asked for counts, NumPy sorts; else it hashes, which takes many times as long here.
    return np.unique(keys, return_counts=True)


def term_documents(pairs: np.ndarray, langs: pa.Array, terms: pa.Array, documents: np.ndarray) -> pa.RecordBatch:
    """Rows of ``lang``, ``term`` and ``documents``; the number of a pair is that of its language, then of its term."""
    lang, term = np.divmod(pairs, max(len(terms), 1))
    columns = [langs.take(pa.array(lang)), terms.take(pa.array(term)), pa.array(documents)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "term", "documents"])


def frequent_terms(docs: DataFrame, at_least: int = MIN_DOCUMENTS) -> DataFrame:
    """The terms that ``at_least`` so many documents of a language hold: ``lang`` and ``term``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.RecordBatch] = []

        def summed() -> pa.RecordBatch:
            found = pa.concat_batches(parts)
            parts.clear()
            (lang, langs), (term, terms) = (coded(found.column(name)) for name in ["lang", "term"])
            pairs, _, sums = add_up(lang * len(terms) + term, found.column("documents").to_numpy())
            return term_documents(pairs, langs, terms, sums)

        for batch in in_slices(batches, "text"):
            rows, codes, terms = text_terms(batch.column("text"))
            lang, langs = coded(batch.column("lang"))
            once, _ = tally(rows * len(terms) + codes)
            pairs, found = tally(lang[once // len(terms)] * len(terms) + once % len(terms))
            parts.append(term_documents(pairs, langs, terms, found))
            if sum(part.num_rows for part in parts) > KEPT_TERMS:
                yield summed()
        if parts:
            yield summed()

    counts = docs.select("lang", "text").mapInArrow(run, "lang string, term string, documents long")
    held = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
    return held.where(F.col("documents") >= at_least).select("lang", "term")


def term_shards(terms: DataFrame, shard_terms: int = SHARD_TERMS) -> DataFrame:
    """Deal the terms of each language to shards and place them by perfect hashes.

    One row per shard: ``lang``, ``shard`` of ``shards``, its ``terms`` in the order of their
    slots, and the ``seed``, ``sizes`` and ``bits`` of the hash.
    """
    schema = "lang string, shard long, shards long, terms array<string>, seed long, sizes array<long>, bits binary"

    def place(group: pa.Table) -> pa.Table:
        placed = place_terms(group["term"].combine_chunks())
        row = {name: group[name][0].as_py() for name in ["lang", "shard", "shards"]}
        made = {"terms": placed.terms.to_pylist(), "seed": placed.seed, "sizes": placed.sizes}
        return pa.Table.from_pylist([row | made | {"bits": placed.words.tobytes()}])

    sizes = terms.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / shard_terms).alias("shards"))
    dealt = terms.join(sizes, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), "shards"))
    # Dealt anew, or the join above would leave all shards of a language in one task.
    return dealt.repartition("lang", "shard").groupBy("lang", "shard").applyInArrow(place, schema)


class Vocabulary:
    """The shared terms of a language, numbered through all of its shards."""

    def __init__(self, files: list[str], lang: str):
        rows = [row for file in files for row in _rows_of(map_table(file), lang)]
        self.numbers = np.array([row["shard"].as_py() for row in rows], np.int64)
        self.shards = rows[0]["shards"].as_py() if rows else 1
        hashes = [[row[name].as_py() for name in ["seed", "sizes", "bits"]] for row in rows]
        self.placed = [TermSlots(row["terms"].values, *placed) for row, placed in zip(rows, hashes)]
        self.ends = np.cumsum([len(placed.terms) for placed in self.placed], dtype=np.int64)
        self.starts = self.ends - [len(placed.terms) for placed in self.placed]
        self.size = int(self.ends[-1]) if rows else 0

    def find(self, terms: pa.Array) -> np.ndarray:
        """The number of each term; -1 for those that aren't there."""
        found = np.full(len(terms), -1)
        digest = digests(terms, SEED)
        shard = digest.view(np.int64) % self.shards
        for number, placed, start in zip(self.numbers, self.placed, self.starts):
            own = np.flatnonzero(shard == number)
            slots = placed.find(terms.take(pa.array(own)), digest[own])
            found[own] = np.where(slots < 0, -1, slots + start)
        return found


def _rows_of(shards: pa.Table, lang: str) -> list[dict[str, pa.Scalar]]:
    own = np.flatnonzero(pc.equal(shards["lang"], lang).to_numpy()).tolist()
    return [{name: shards[name][i] for name in shards.column_names} for i in own]


def slot_counts(lang: str, source: str, shard: int, counts: np.ndarray) -> pa.RecordBatch:
    """A row with the counts of a source in a shard, without the slots that have none."""
    at = np.flatnonzero(counts)
    row = {"lang": [lang], "source": [source], "shard": pa.array([shard], pa.int64())}
    row |= {"slots": [at.astype(np.int32)], "counts": [counts[at]], "n": [counts.sum()]}
    return pa.RecordBatch.from_pydict(row)


def count_terms(docs: DataFrame, files: list[str]) -> DataFrame:
    """How often each source has each shared term.

    One row per source and shard: ``lang``, ``source``, ``shard``, the ``slots`` of the terms
    that occur, their ``counts``, and the sum ``n`` of these.
    """
    schema = "lang string, source string, shard long, slots array<int>, counts array<long>, n long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Vocabulary] = {}
        slots: dict[tuple[str, str], np.ndarray] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in slots.items():
                for shard, start, end in zip(known[lang].numbers, known[lang].starts, known[lang].ends):
                    if counts[start:end].any():
                        yield slot_counts(lang, source, shard, counts[start:end])
            slots.clear()

        for batch in in_slices(batches, "text"):
            rows, codes, terms = text_terms(batch.column("text"))
            lang, langs = coded(batch.column("lang"))
            source, sources = coded(batch.column("source"))
            pairs, found = tally((lang * len(sources) + source)[rows] * len(terms) + codes)
            group, term = np.divmod(pairs, max(len(terms), 1))
            # The terms of a group stand together, and so do the groups of a language.
            for own in stretches(group // max(len(sources), 1)):
                name = langs[int(group[own][0]) // len(sources)].as_py()
                if name not in known:
                    known[name] = Vocabulary(files, name)
                used, which = np.unique(term[own], return_inverse=True)
                slot = known[name].find(terms.take(pa.array(used)))[which]
                there = slot >= 0
                slot, count, of_group = slot[there], found[own][there], group[own][there]
                for part in stretches(of_group):
                    key = name, sources[int(of_group[part][0]) % len(sources)].as_py()
                    if key not in slots:
                        if sum(map(len, slots.values())) + known[name].size > KEPT_SLOTS:
                            yield from counted()
                        slots[key] = np.zeros(known[name].size, np.int64)
                    slots[key][slot[part]] += count[part]
        yield from counted()

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(0, np.int64)
        for batch in batches:
            slots, counts = (batch.column(name).flatten().to_numpy() for name in ["slots", "counts"])
            sums = np.pad(sums, (0, max(0, int(slots.max(initial=-1)) + 1 - len(sums))))
            np.add.at(sums, slots, counts)
        yield slot_counts(*(value.as_py() for value in key), sums)

    counts = docs.select("lang", "source", "text").mapInArrow(run, schema)
    return counts.groupBy("lang", "source", "shard").applyInArrow(add, schema)


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 1) / (total + terms)), digit by digit to stay within 64 bits."""
    rest, whole = counts + 1, total + terms
    share = np.zeros_like(counts)
    for _ in range(DIGITS):
        # The first digit can be 10, when a single term has all counts.
        digit, rest = np.divmod(rest * 10, whole)
        share = share * 10 + digit
    return share + 1


def shard_divergences(groups: pa.Table, counts: pa.Table, top: int) -> pa.Table:
    """What one shard of a language adds to the divergences of its sources.

    ``groups`` has the ``source`` and ``total`` of each, and ``terms`` of the language and
    ``width`` of the shard; ``counts`` has ``source``, ``slots`` and their ``counts``. Returns a
    row per pair of sources and, with a ``slot``, those per source that can be among the ``top``.
    """
    sources = groups["source"].combine_chunks()
    totals, (terms, width) = groups["total"].to_numpy(), (groups[c][0].as_py() for c in ["terms", "width"])
    row = np.repeat(pc.index_in(counts["source"], sources).to_numpy(), pc.list_value_length(counts["slots"]).to_numpy())
    slot, n = (pc.list_flatten(counts[name]).to_numpy() for name in ["slots", "counts"])
    sums = np.zeros((len(sources), len(sources)), np.int64)
    found = [(np.zeros(0, np.int64),) * 3]
    step = max(1, KEPT_SLOTS // 8 // len(sources))
    for start in range(0, width, step):
        dense = np.zeros((len(sources), min(step, width - start)), np.int64)
        now = (slot >= start) & (slot < start + step)
        dense[row[now], slot[now] - start] = n[now]
        share = shares(dense, totals[:, None], terms)
        usual = shares(dense.sum(0), totals.sum(), terms)
        for i, own in enumerate(share):
            sums[i] += ((own - share) ** 2 // share).sum(1)
            more = np.flatnonzero((dense[i] > 0) & (own > usual))
            value = (own[more] - usual[more]) ** 2 // usual[more]
            if len(value) > top:
                # Equal values are told apart later, by their terms.
                least = np.partition(value, -top)[-top]
                more, value = more[value >= least], value[value >= least]
            found.append((np.full(len(more), i), more + start, value))

    first, second = np.nonzero(~np.eye(len(sources), dtype=bool))
    of_source, slots, values = map(np.concatenate, zip(*found))
    pairs = pa.table({
        "source": sources.take(pa.array(first)),
        "item": sources.take(pa.array(second)),
        "slot": pa.nulls(len(first), pa.int64()),
        "value": sums[first, second],
    })
    single = {"source": sources.take(pa.array(of_source)), "item": pa.nulls(len(slots), sources.type)}
    return pa.concat_tables([pairs, pa.table(single | {"slot": slots, "value": values})])


def compare_sources(docs: DataFrame, at_least: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the terms of each source with those of the others of its language.

    Reads ``text``, ``lang`` and ``source``, of which null is empty; other columns are
    ignored and repeated rows count each time. Terms are runs of letters and non-ASCII
    characters, A to Z lower-cased; those in ``at_least`` so many documents of a language
    count. A term's share is p = 1 + floor(10**9 * (count + 1) / (all counts + terms)), and
    p diverges from q by floor((p - q)**2 / q).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has each
    other source of the language with the sum over all terms, part ``term`` the ``top``
    terms that the source has more of than its language. Equal values are ranked by
    item. A task compares all sources of a language for some of its terms. An empty
    table gives no rows.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ["lang", "source", "text"]))
    shards = stored(term_shards(frequent_terms(docs, at_least)))
    sizes = shards.select("lang", "shard", F.size("terms").cast("bigint").alias("width"))
    terms = sizes.groupBy("lang").agg(F.sum("width").alias("terms"))

    # Each wave of shards takes another pass over the texts.
    waves = -(-(terms.agg(F.sum("terms")).first()[0] or 1) // SHARED_TERMS)
    parts = [shards.where(F.col("shard") % waves == wave) for wave in range(waves)]
    counts = stored(reduce(DataFrame.union, [count_terms(docs, share_table(part, SHARED_ROWS)) for part in parts]))

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    groups = groups.join(terms, "lang", "left").join(sizes, "lang", "left").fillna(0, ["total", "terms", "shard", "width"])

    def compare(groups: pa.Table, counts: pa.Table) -> pa.Table:
        found = shard_divergences(groups, counts, top)
        same = {name: pa.repeat(groups[name][0], len(found)) for name in ["lang", "shard"]}
        return pa.table(same | {name: found[name] for name in found.column_names})

    schema = "lang string, shard long, source string, item string, slot long, value long"
    by_shard = [table.groupBy("lang", "shard") for table in (groups, counts)]
    found = stored(by_shard[0].cogroup(by_shard[1]).applyInArrow(compare, schema))

    pairs = found.where("slot is null").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    names = shards.select("lang", "shard", F.posexplode("terms").alias("slot", "item"))
    single = found.where("slot is not null").drop("item").join(names, ["lang", "shard", "slot"])
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(order))
    single = single.withColumn("part", F.lit("term")).withColumn("rank", F.row_number().over(order))
    return pairs.select(columns).union(single.where(F.col("rank") <= top).select(columns))


def document_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the documents differ in their terms."""
    return compare_sources(read_table(spark, data_dir, "documents"))
