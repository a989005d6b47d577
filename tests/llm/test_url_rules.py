"""Interval sweep of URL rules against trying every rule on every address."""

import random

from lexitally.llm.url_rules import judge_urls


def expected(url, rules):
    _, mark, rest = (url or "").partition("://")
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)]) if mark else 0
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut]) if mark else ""
    path = rest[cut:].split("?")[0].split("#")[0] if mark else ""
    fit = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fit)[2:] if fit else (None, "allow")))


def test_random_rules(spark):
    rng = random.Random(2)
    labels = ["a", "b", "com", "a-b", "net", "é"]
    host = lambda n: ".".join(rng.choice(labels) for _ in range(n))
    rules = {(host(rng.randrange(1, 4)), rng.choice(["/", "/en/", "/en", "/fr/x"])): rng.choice(["allow", "block"]) for _ in range(60)}
    rules = [(h, p, v) for (h, p), v in rules.items()]
    urls = [f"http{rng.choice(['', 's'])}://{host(rng.randrange(1, 6))}{rng.choice(['', '/', '/en/1?q=://x', '/fr/x#y', '?a', '/En/'])}" for _ in range(2500)]
    urls += ["http://HOT.Com/en/a"] * 1500 + [None, "", "no address", "://", "x://a..b/", "http://com./en/", "http://x\ny.com/\nz?"]
    df = spark.createDataFrame([(i, u, 0) for i, u in enumerate(urls)], "page_id long, url string, open int")
    judged = judge_urls(df, spark.createDataFrame(rules, "host string, path string, verdict string"))
    got = {r.page_id: tuple(r)[1:] for r in judged.collect()}
    assert got == {i: expected(u, rules) for i, u in enumerate(urls)}


def test_empty_tables(spark):
    df = spark.createDataFrame([(1, "http://a.com/x")], "page_id long, url string")
    rules = spark.createDataFrame([(None, "/", "block"), ("com", "/", "block")], "host string, path string, verdict string")
    assert judge_urls(df.limit(0), rules).count() == 0
    assert [tuple(r) for r in judge_urls(df, rules.limit(0)).collect()] == [(1, "a.com", "/x", None, "allow")]
    assert [tuple(r) for r in judge_urls(df, rules).collect()] == [(1, "a.com", "/x", "com/", "block")]
