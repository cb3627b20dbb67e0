"""URL verdicts against a search through all rules."""

import itertools

import pyarrow as pa

from forumlens.llm.url_filter import ADDRESS_RULES, DigestArray, judge_urls, url_address, url_rules

RULES = ADDRESS_RULES | {"b.example.com": "block", "a.b.example.com/x": "allow", "xample.com/de/": "allow"}


def expected(url, rules, words):
    host, path = url_address(url)
    fitting = []
    for rule in rules:
        name, slash, rest = rule.partition("/")
        if ("." + host).endswith("." + name) and path.startswith(slash + rest):
            fitting.append(rule)
    rule = max(fitting, key=len, default=None)
    blocked = any(word in words for word in host.replace(".", "-").split("-"))
    return host, path, rule, rules[rule] if rule else "block" if blocked else "allow"


def test_verdicts_equal_a_search_through_all_rules(spark):
    hosts = ["example.net", "EXAMPLE.com", "a.b.example.com", "b.example.com", "my-casino.org", "casinos.org", "org", "", "É.net"]
    paths = ["", "/", "/en/", "/en", "/de/1/fr/", "/fr/x", "/x", "/en/?a=/de/", "#/en/", "?/en/", "/" + "y" * 5000]
    urls = [f"http://{host}{path}" for host, path in itertools.product(hosts, paths)]
    urls += [None, "", "example.net/en/", "a://b://c", "http://" + "a." * 20_000 + "net/", urls[0]]
    pages = spark.createDataFrame([(i, url, "mine") for i, url in enumerate(urls)], "page_id int, url string, host string")
    found = judge_urls(pages, url_rules(spark, RULES, ["casino"])).orderBy("page_id").collect()
    assert [(r.url, r.host, r.path, r.rule, r.verdict) for r in found] == [
        (url, *expected(url, RULES, {"casino"})) for url in urls
    ]


def test_nothing_to_judge_and_no_rules(spark):
    pages = spark.createDataFrame([("http://example.net/",)], "url string")
    assert judge_urls(pages.limit(0), url_rules(spark, RULES)).count() == 0
    none = spark.createDataFrame([], "rule string, verdict string")
    assert judge_urls(pages, none).first().verdict == "allow"


def test_keys_with_equal_digests_are_told_apart():
    import xxhash

    digest = xxhash.xxh64_intdigest("wanted", 42)
    signed = digest - 2**64 if digest >= 2**63 else digest
    # The digests of the other keys are made up to equal that of the wanted one.
    table = pa.table({"key": ["other", "another", "wanted"], "digest": [signed] * 3})
    assert DigestArray([table[:2], table[2:]]).find(["wanted", "missing"]) == {"wanted": {"key": "wanted", "digest": signed}}
    assert DigestArray([table[:2]]).find(["wanted"]) == {}
