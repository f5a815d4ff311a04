"""URL filters against brute force over made-up URLs."""

from __future__ import annotations

import random

from starmart.llm import queries, url_filters


def judge_by_hand(url: str | None) -> tuple:
    """Host, path, site rule or None, and verdict or None."""
    rest = url.partition("://")[2] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, verdict) for verdict, h, p in queries.SITES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, *max(fits)[1:]
    blocked = any(f"-{w}-" in f"-{host.replace('.', '-')}-" for w in queries.BLOCKED_WORDS if "-" not in w)
    return host, path, None, "block" if blocked else "allow"


def test_verdicts_equal_brute_force(spark, tmp_path):
    rng = random.Random(4)
    hosts = ["Example.org", "example.org", "a.example.org", "badexample.org", "org", "x.com", "com", "casino.net",
             "free-bets.example.net", "alphabets.net", "m.Spam-farm.net", "é.net", "exampleXorg", ""]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12", "/en/2", "/fr/x", "/de/", "/De/", "/casino/", "//fr/"]
    urls = [f"{rng.choice(['http', 'HTTPS', ''])}://{rng.choice(hosts)}{rng.choice(paths)}"
            f"{rng.choice(['', '?a=://b/c', '#top', '\\n'])}" for _ in range(600)]
    urls += [None, "", "no scheme", "://", "http://a.com/fr/://x.org/"]
    rows = [(i % 500 or None, u, 1, "x") for i, u in enumerate([*urls, *urls[:9], *["http://x.org/"] * 40])]
    spark.createDataFrame(rows, "page_id long, url string, rank int, token string").write.parquet(
        f"{tmp_path}/pages.parquet")
    got = [tuple(r)[:5] for r in queries.url_verdicts(spark, str(tmp_path)).collect()]
    want = [(r[0], *judge_by_hand(r[1])) for r in rows]
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_rules_without_tokens_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x")], "page_id long, url string")
    anything = url_filters.site_rules(spark, [("block", "a.net", "/")]).selectExpr(
        "rule", "verdict", "'x' AS pattern", "is_site", "array() AS tokens")
    assert [r.verdict for r in url_filters.judged(pages, anything).collect()] == ["block"]
    assert url_filters.judged(pages.limit(0), anything).count() == 0


def test_rules_are_found_by_their_rarest_token(spark):
    pages = spark.createDataFrame([(i, f"http://s{i}.example.org/es/") for i in range(9)] + [(9, "http://example.com/")],
                                  "page_id long, url string")
    rules = url_filters.site_rules(spark, [("block", "example.org", "/es/"), ("allow", "example.com", "/")])
    got = {r.rule: r.token for r in url_filters.indexed_rules(pages, rules, 2).collect()}
    assert got == {"example.org/es/": "es", "example.com/": "com"}
