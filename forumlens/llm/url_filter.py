"""Judging URLs by a list of blocked and allowed addresses and words.

The list is an array of 64-bit digests in sorted order, mapped into memory on every
executor. A URL is looked up by the ends of its host, then by the beginnings of its
path, by binary search for a batch of URLs at a time. Different keys can have equal
digests, so each hit is confirmed by the key itself.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from forumlens.llm.corpus import read_table
from forumlens.llm.shared_tables import map_table, share_table

ALLOW, BLOCK = "allow", "block"
# Marks a rule for a word anywhere in the host.
WORD = "*"
ADDRESS_RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}
# Words in the names of sites whose pages are no use for training: adult content,
# gambling, advertising and copied software.
BLOCKED_WORDS = [
    "ads", "adserver", "adult", "adultery", "bet", "bets", "betting", "bingo", "camgirls", "casino", "casinos",
    "doubleclick", "escort", "escorts", "gambling", "hentai", "jackpot", "keygen", "lottery", "milf", "nude",
    "nudes", "poker", "popunder", "porn", "porno", "roulette", "sex", "sexcams", "slots", "warez", "xxx",
]

_ADDRESS = re.compile("://([^/?#]*)([^?#]*)")
_WORDS = re.compile("[a-z0-9]+")
_LOWER = {capital: capital + 32 for capital in range(ord("A"), ord("Z") + 1)}
# The seed with which Spark's xxhash64 starts.
_SEED = 42


def url_address(url: str | None) -> tuple[str, str]:
    """The host of a URL, A to Z lower-cased, and its path; both empty without ``://``."""
    found = _ADDRESS.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def url_rules(spark: SparkSession, addresses: dict[str, str], words: Iterable[str] = ()) -> DataFrame:
    """Rules as a table: verdicts of addresses, and words that block a host."""
    rows = [*addresses.items(), *((WORD + word, BLOCK) for word in words)]
    return spark.createDataFrame(rows, "rule string, verdict string")


def rule_keys(rules: DataFrame) -> DataFrame:
    """Everything a URL can be looked up by, in the order of its digest.

    A rule is one key, and its host is another that tells the lengths of the paths
    its rules have. Of equal rules with different verdicts, ``block`` counts.
    """
    host = F.translate(F.substring_index("rule", "/", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = rules.where(F.col("rule") != "").select(
        host.alias("host"), F.expr("substr(rule, length(substring_index(rule, '/', 1)) + 1)").alias("path"), "verdict"
    )
    whole = parts.select(F.concat("host", "path").alias("key"), "verdict", F.lit(None).cast("int").alias("length"))
    hosts = parts.select(F.col("host").alias("key"), F.lit(None).cast("string").alias("verdict"), F.length("path"))
    keys = whole.union(hosts).groupBy("key")
    found = keys.agg(F.max("verdict").alias("verdict"), F.collect_set("length").alias("lengths"))
    return found.withColumn("digest", F.xxhash64("key")).sort("digest")


class DigestArray:
    """Rows of tables with ``key`` and ``digest``, found by their keys.

    Each table must be in the order of its digests.
    """

    def __init__(self, tables: Sequence[pa.Table]):
        self.table = pa.concat_tables(tables)
        self.parts, start = [], 0
        for table in tables:
            if table.num_rows:
                self.parts.append((start, table["digest"].chunk(0).to_numpy(), table["key"].chunk(0)))
                start += table.num_rows

    def find(self, keys: Iterable[str]) -> dict[str, dict]:
        """The row of each key that is there."""
        asked = sorted(set(keys))
        texts = pa.array(asked, pa.string())
        digests = np.fromiter((xxhash.xxh64_intdigest(key, _SEED) for key in asked), np.uint64, len(asked))
        digests = digests.view(np.int64)
        places, rows = [], []
        for start, known, stored in self.parts:
            at = np.searchsorted(known, digests)
            left = np.flatnonzero(at < len(known))
            while len(left := left[known[at[left]] == digests[left]]):
                same = pc.equal(stored.take(pa.array(at[left])), texts.take(pa.array(left))).to_numpy(False)
                places += left[same].tolist()
                rows += (start + at[left[same]]).tolist()
                # Another key may have the same digest, in the next row.
                left = left[~same]
                at[left] += 1
                left = left[at[left] < len(known)]
        return dict(zip([asked[i] for i in places], self.table.take(pa.array(rows, pa.int64())).to_pylist()))


def host_ends(host: str, labels: int) -> list[str]:
    """A host and the domains it belongs to, shortest first, up to ``labels`` labels."""
    parts = host.rsplit(".", labels)
    return [".".join(parts[at:]) for at in reversed(range(len(parts)))][:labels]


def judge_addresses(addresses: Sequence[tuple[str, str]], listed: DigestArray, labels: int) -> list[tuple]:
    """The address rule, the word and the verdict that hold for each host and path."""
    ends = {host: [end for end in host_ends(host, labels) if end[:1] != WORD] for host, _ in addresses}
    words = {host: [WORD + word for word in _WORDS.findall(host)] for host in ends}
    hosts = listed.find(key for found in (ends, words) for keys in found.values() for key in keys)

    fitting = [
        [end + path[:n] for end in ends[host] if end in hosts for n in hosts[end]["lengths"] if n <= len(path)]
        for host, path in addresses
    ]
    rules = listed.find(key for keys in fitting for key in keys)
    judged = []
    for (host, _), keys in zip(addresses, fitting):
        # The longest rule; of equally long ones, that with the longer host, which comes last.
        rule = max((k for k in reversed(keys) if k in rules and rules[k]["verdict"]), key=len, default=None)
        word = next((w[len(WORD) :] for w in words[host] if w in hosts and hosts[w]["verdict"] == BLOCK), None)
        judged.append((rule, word, rules[rule]["verdict"] if rule else BLOCK if word else ALLOW))
    return judged


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Judge the ``url`` of every row.

    ``rules`` has ``rule`` and ``verdict`` (allow or block). A rule like
    ``example.com/de/`` fits its host and all subdomains of it, if the path of the URL
    starts with the path of the rule; the longest rule wins. Without one, a rule like
    ``*casino`` blocks hosts that hold this word, and other URLs are allowed.

    Adds ``host``, ``path``, ``rule``, ``word`` and ``verdict``, in place of columns that
    have these names. A null URL, or one without ``://``, has an empty host and path
    and is allowed. Repeated rows are judged each for itself; an empty table gives no
    rows; without rules all is allowed. Null and empty rules are ignored.
    """
    labels = rules.agg(F.max(F.size(F.split(F.substring_index("rule", "/", 1), "[.]")))).first()[0] or 1
    files = share_table(rule_keys(rules))
    made = ["host", "path", "rule", "word", "verdict"]
    kept = pages.drop(*made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = DigestArray([map_table(file) for file in files])
        for batch in batches:
            addresses = [url_address(url) for url in batch.column("url").to_pylist()]
            judged = judge_addresses(addresses, listed, labels)
            rows = [(*address, *found) for address, found in zip(addresses, judged)]
            columns = [pa.array([row[i] for row in rows], pa.string()) for i in range(len(made))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *made])

    return kept.mapInArrow(run, StructType([*kept.schema, *(StructField(name, StringType()) for name in made)]))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of each page is allowed, and the rule that says so."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = judge_urls(pages, url_rules(spark, ADDRESS_RULES, BLOCKED_WORDS))
    return judged.select("page_id", "host", "path", "rule", "verdict", "word")
