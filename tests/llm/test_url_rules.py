import random
from collections import Counter

from urbanheat.llm.url_rules import judge_urls

RULES = [("net", "/", "block"), ("a.net", "/x/", "allow"), ("net", "/x/y/", "block"), ("b.a.net", "", "allow"), ("org", "/f", "allow"), ("c.org", "/f", "block"), ("com", "/", "block"), ("com", "/", "allow")]


def judged(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.index(c) for c in "/?#" if c in rest] + [len(rest)])
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:]
        path = path[: min([path.index(c) for c in "?#" if c in path] + [len(path)])]
    fits = [(len(h + p), len(h), a, h + p) for h, p, a in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[3], max(fits)[2]) if fits else (host, path, None, "allow")


def test_equals_brute_force(spark):
    rng = random.Random(5)
    urls = [None, "", "no scheme", "http://", "http://net", "http://NET/?q=://x/", "ftp://a.net/x/#/y", "http://anet/x/", "x\ny://É.net/x"]
    for _ in range(400):
        host = ".".join(rng.choices(["a", "b", "c", "net"], k=rng.randint(0, 3)) + [rng.choice(["net", "org", "com", "de"])])
        urls.append(f"http://{host}" + "/".join(["", *rng.choices(["x", "y", "f", "fx"], k=rng.randint(0, 3))]) + rng.choice(["", "/", "?a", "#b"]))
    urls += urls[:50]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "id int, url string, rule string")
    rules = spark.createDataFrame(RULES + [(None, "/", "block")], "host string, path string, action string")
    got = {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert got == {i: judged(u) for i, u in enumerate(urls)}


def test_one_busy_url_and_no_rules(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    pages = spark.range(3000).selectExpr("'http://a.net/x/1' AS url")
    assert Counter(r["rule"] for r in judge_urls(pages, rules).collect()) == {"a.net/x/": 3000}
    assert {r["verdict"] for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), rules).count() == 0
