r"""Scanning texts for credentials, and linking the parts of multipart ones.

Some patterns are proof enough by themselves: an assignment to a password or
token, an access key, a long run of hexadecimal digits. Other strings are weak
candidates. An opaque string may be anything, unless an access identifier or a
service endpoint stands close by; a credential needs such complementary parts. So
weak candidates are joined with the other parts of their text by interval, and
reported only when parts that belong together share a scope.

Everything runs as DataFrame expressions. Positions are code points, ends exclusive.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.corpus import read_table
from forumlens.session import cut_lineage

# Strings that are reported wherever they occur, in the order that breaks ties.
ASSIGN = r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
LEAST_SECRET = 8
SPANS = "array<struct<start:int,order:int,kind:string,end:int>>"

# Parts that only count together: who (an identifier), what (an opaque string of
# mixed case with digits), where (an endpoint). A URL may hold all three as
# scheme://user:password@host; there a password of any form counts as opaque. One with
# a slash, which URLs should encode, is still taken for a password if it is long.
PASSWORD = r"(?:[^\s\"'<>/@]+|[A-Za-z0-9+/_-]{24,})"
IDENTIFIER = (
    r"(?<![A-Za-z0-9])(?:AKIA|ASIA)[A-Z0-9]{12,}"
    r"|\b(?i:client_id|user_?name|account_id|login)[\"']?\x20*[:=]\x20*[\"']?[\w.@-]{4,}"
    rf"|(?<=://)[^\s\"'<>/:@]+(?=:{PASSWORD}@)"
)
# The first group of these two is what leads up to the part and isn't in it.
OPAQUE = (
    rf"(://[^\s\"'<>/:@]*+:){PASSWORD}(?=@)"
    r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9A-Z+/_-]*[a-z])(?=[0-9a-z+/_-]*[A-Z])"
    r"[A-Za-z0-9+/_-]{24,}"
)
ENDPOINT = (
    r"\b(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqps?|ftps?)://"
    rf"(?!(?:[^\s\"'<>/:@]*:)?{PASSWORD}@)[^\s\"'<>]{{4,}}"
    rf"|(://(?:[^\s\"'<>/:@]*+:{PASSWORD}|[^\s\"'<>/:@]++)@)[^\s\"'<>]+"
)
# Parts belong together if at most this many code points lie between them. Longer
# than any of these scopes, cells let the interval join meet by equal keys.
SCOPE = 200
CELL = 1024

MASK = "[secret removed]"


def match_spans(
    text: Column, pattern: str, order: int, kind: str, value_group: int = 0, least: int = 0, lead_group: int | None = None
) -> Column:
    """All matches of a pattern as spans, leftmost first and without overlap.

    Splitting at the matches gives the text between them; adding up the lengths
    of both gives each match's place. Matches whose ``value_group`` has fewer than
    ``least`` code points are dropped once the others are placed. A span begins
    after its match's ``lead_group``, if one is given.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("match")
    ))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, step: Column) -> Column:
        begin = state.at + step.gap
        end = begin + step.match
        return F.struct(end.alias("at"), F.array_append(state.spans, F.struct(begin.alias("start"), end.alias("end"))).alias("spans"))

    spans = F.aggregate(steps, start, add, lambda state: state.spans)
    if lead_group is not None:
        leads = F.regexp_extract_all(text, F.lit(pattern), F.lit(lead_group))
        spans = F.zip_with(spans, leads, lambda span, lead: F.struct(
            (span.start + F.coalesce(F.length(lead), F.lit(0))).alias("start"), span.end.alias("end")
        ))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    # The last step is the text after the last match.
    placed = F.zip_with(spans, values, lambda span, value: F.when(F.length(value) >= least, F.struct(
        span.start.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), span.end.alias("end")
    )))
    return F.when(text.rlike(pattern), F.array_compact(placed)).otherwise(F.array().cast(SPANS))


def _link_parts(parts: DataFrame) -> DataFrame:
    """The weak parts of each text that have a complementary part within their scope.

    ``parts`` has ``key``, ``part`` and span columns ``start`` and ``end``. Every
    part is entered in the cells it can reach, so parts meet by equal keys, and as
    parts have a least length, a cell holds a bounded number of them.
    """
    def cells(reach: int) -> Column:
        first = F.floor((F.col("start") - reach) / CELL)
        return F.explode(F.sequence(first, F.floor((F.col("end") + reach) / CELL))).alias("cell")

    weak = parts.where("part != 'endpoint'").select("*", cells(SCOPE))
    others = parts.select(
        "key", F.col("part").alias("other"), F.col("start").alias("other_start"), F.col("end").alias("other_end"), cells(0)
    )
    gap = F.greatest(F.col("other_start") - F.col("end"), F.col("start") - F.col("other_end"))
    belongs = (F.col("part") == "opaque") | (F.col("other") == "opaque")
    return (
        weak.join(others, ["key", "cell"])
        .where((F.col("part") != F.col("other")) & belongs & gap.between(0, SCOPE))
        .select("key", "part", "start", "end")
        .distinct()
    )


def _spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every text: all columns but the text, ``key``, ``base`` and ``spans``.

    ``base`` holds the spans that are proof by themselves and ``spans`` these and
    the linked ones, each sorted by start, then kind; ``key`` is a digest of the
    text. A null or empty text has none, repeated rows have the same ones, an empty
    table stays empty, and columns named like an added one are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lower = F.lower(text)
    worded = F.lit(False)
    for word in KEYWORDS:
        worded = worded | F.contains(lower, F.lit(word))
    # Few texts have a keyword at all, and finding one is cheap.
    assigned = F.when(worded, match_spans(text, ASSIGN, 0, "assign", 1, LEAST_SECRET)).otherwise(F.array().cast(SPANS))
    weak = {"identifier": (IDENTIFIER, None), "opaque": (OPAQUE, 1), "endpoint": (ENDPOINT, 1)}
    scanned = cut_lineage(
        docs.drop("key", "base", "spans", "parts")
        .withColumn("key", F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b")))
        .withColumn("base", F.array_sort(F.concat(
            assigned, match_spans(text, ACCESS, 1, "access"), match_spans(text, HEX, 2, "hex")
        )))
        .withColumn("parts", F.concat(*(
            match_spans(text, pattern, 3 + i, kind, lead_group=lead) for i, (kind, (pattern, lead)) in enumerate(weak.items())
        )))
        .drop("text")
    )
    parts = (
        scanned.where(F.size("parts") > 1)
        .groupBy("key").agg(F.first("parts").alias("parts"))
        .select("key", F.explode("parts").alias("p"))
        .select("key", F.col("p.kind").alias("part"), "p.start", "p.end")
    )
    order = F.when(F.col("part") == "identifier", 3).otherwise(4)
    linked = _link_parts(parts).groupBy("key").agg(
        F.collect_list(F.struct("start", order.alias("order"), F.col("part").alias("kind"), "end")).alias("linked")
    )
    # Where a linked part is also proof by itself, the base span stands for both.
    news = F.filter("linked", lambda s: ~F.exists("base", lambda b: (b.start < s.end) & (s.start < b.end)))
    spans = F.array_sort(F.concat("base", F.coalesce(news, F.array().cast(SPANS))))
    return scanned.drop("parts").join(linked, "key", "left").withColumn("spans", spans).drop("linked")


def mask_spans(text: Column, spans: Column, mask: str = MASK) -> Column:
    """A text with the given sorted spans replaced; overlapping ones count as one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(state: Column, span: Column) -> Column:
        before = F.when(span.start >= state.at, F.concat(F.substring(text, state.at + 1, span.start - state.at), F.lit(mask)))
        return F.struct(
            F.greatest(state.at, span.end).alias("at"),
            F.array_append(state.parts, F.coalesce(before, F.lit(""))).alias("parts"),
        )

    return F.aggregate(spans, start, replace, lambda state: F.concat(
        F.array_join(state.parts, ""), F.substring(text, state.at + 1, F.length(text))
    ))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret found in their texts masked, columns as they were."""
    text = F.coalesce("text", F.lit(""))
    key = F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"))
    found = find_secrets(docs.select("text")).where(F.size("spans") > 0).dropDuplicates(["key"]).select("key", "spans")
    joined = docs.withColumn("key", key).join(found, "key", "left")
    masked = F.when(F.col("spans").isNotNull(), mask_spans(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return joined.withColumn("text", masked).select(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts by kind and the spans as text."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("base", lambda s: s.kind)
    return found.select(
        "doc_id",
        *((F.size("base") - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_spans_text(F.col("base")), 256).alias("base_sha256"),
        _spans_text(F.col("spans")).alias("spans"),
    )
