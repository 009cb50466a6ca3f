import random
import re
from collections import Counter

import pyarrow as pa

from tarmac.llm.queries import SPAM_GLOBS, URL_RULES
from tarmac.llm.sharding import interleave_shards
from tarmac.llm.url_filter import GlobAutomaton, UrlRule, judge_urls


def test_automaton_equals_regular_expressions():
    rng = random.Random(6)
    globs = ["".join(rng.choice(["a", "b", "/", ".", "*", "**x", "é"]) for _ in range(rng.randint(1, 9))) for _ in range(80)]
    texts = ["", *("".join(rng.choice("ab/.xé") for _ in range(rng.randint(0, 14))) for _ in range(500))]
    as_regex = lambda g: "".join(".*" if len(p) > 1 and p[0] == "*" else "[^/]*" if p == "*" else re.escape(p) for p in re.findall(r"\*+|[^*]", g))
    expected = [[bool(re.fullmatch(as_regex(g), t, re.S)) for g in globs] for t in texts]
    assert GlobAutomaton(globs).matches(pa.array(texts)).tolist() == expected


def test_longest_rule_decides(spark):
    rules = [UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/")]
    expected = {
        "http://a.com/": ("com/", "allow"), "HTTP://WWW.Example.com/en/x?q": ("www.example.com/en/", "allow"),
        "https://m.example.com/en/": ("example.com/en/", "block"), "https://m.example.com/EN/": ("com/", "allow"),
        "https://badexample.com/en/": ("com/", "allow"), "http://x.org/a.example.com/en/": (None, "allow"),
        "http://a.com": (None, "allow"), "http://a.com?x=/": (None, "allow"), "a.com/": (None, "allow"), None: (None, "allow"),
        "http://pills.org/": (None, "block"), "http://x.org/pills/": (None, "allow"), "http://x.org/" + "y" * 20000: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(expected)], "page_id long, url string, host int")
    got = {r.url: (r["rule"], r.verdict) for r in judge_urls(pages, rules, ["*pills*/**"]).collect()}
    assert got == expected
    assert judge_urls(pages.limit(0), rules).collect() == []


def test_spam_hosts_are_blocked_without_a_path_too(spark):
    # Made-up addresses.
    ends = {"": "block", "/": "block", "?x=1": "block", "#top": "block", "/a/b": "block"}
    expected = {f"https://cheap-pills.example.org{end}": verdict for end, verdict in ends.items()}
    expected |= {"https://example.org": "allow", "https://example.org/pills": "allow", "https://example.org?q=pills": "allow"}
    expected |= {f"https://{host}/a": "allow" for host in ("alphabets.org", "spills.gov.uk", "antispam.org", "x.org/a.pills.b")}
    expected |= {f"https://{host}": "block" for host in ("pills.example.org/a", "best.casino", "best.casino/a", "x.bets-now.org", "casino")}
    pages = spark.createDataFrame([(u,) for u in expected], "url string")
    assert {r.url: r.verdict for r in judge_urls(pages, URL_RULES, SPAM_GLOBS).collect()} == expected


def test_shards_share_the_mixture(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 9}") for i in range(900)] + [(None, None)] * 7 + [(5, "hot")] * 3
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, slot string")
    got = interleave_shards(docs, 7).collect()
    assert Counter((r.doc_id, r.source) for r in got) == Counter(rows)
    sizes = Counter(r.shard for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) == set(range(7))
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())
    hot = Counter(r.shard for r in got if r.source == "hot")
    assert max(hot.values()) - min(hot.values()) <= 2
    assert sorted(map(tuple, interleave_shards(docs, 7).collect()), key=repr) == sorted(map(tuple, got), key=repr)
    assert interleave_shards(docs.limit(0), 7).collect() == []
    assert {r.shard for r in interleave_shards(docs.limit(3), 5).collect()} <= set(range(5))
