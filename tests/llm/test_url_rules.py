from __future__ import annotations

import random
import re

import pyarrow as pa

from tillflow.llm.url_rules import SITE_RULES, GlobSet, judged_urls, site_rule


def _plain_verdict(url):
    """Host, path and longest fitting site rule, found one rule at a time."""
    _, found, rest = (url or "").partition("://")
    host = re.match(r"[^/?#]*", rest)[0] if found else ""
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    best = None
    for rule in SITE_RULES:
        site, slash, start = rule.name.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith(slash + start) and len(rule.name) > len(best.name if best else ""):
            best = rule
    return host, path, best and best.name, best.verdict if best else "allow"


def test_site_rules_equal_one_by_one_matching(spark):
    rng = random.Random(3)
    sites = ["example.com", "www.example.com", "a.www.Example.COM", "wwwexample.com", "com", "x.net", "notnet", "net", "example.com.org", ".com", "ü.com", "example.com:80"]
    paths = ["", "/", "/en/", "/en", "/en/x", "/es/", "/fr/a?b=/en/", "/a.com/en/", "?q=.com/", "#/fr/", "//en/", "/EN/", "/en/\n/es/"]
    urls = [f"{rng.choice(['http', 'https', ''])}://{s}{p}" for s in sites for p in paths]
    urls += [None, "", "example.com/en/", "://", "http:///com/", "http://a.com/" + "en/" * 20_000, "http://" + "a." * 20_000 + "net/es/"]
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls + urls[:9])], "page_id long, url string, host string")
    found = judged_urls(rows, SITE_RULES).collect()
    assert {tuple(r) for r in found} == {(i, *_plain_verdict(u)) for i, u in enumerate(urls + urls[:9])}
    assert judged_urls(rows.limit(0), SITE_RULES).count() == 0
    assert {r["verdict"] for r in judged_urls(rows, [], "block").collect()} == {"block"}


def test_globs_equal_regular_expressions():
    rng = random.Random(4)
    globs = ["".join(rng.choices(["a", "b", "/", "*", "**"], k=rng.randint(0, 9))) for _ in range(60)]
    texts = ["".join(rng.choices("ab/", k=rng.randint(0, 12))) for _ in range(400)]
    found = GlobSet(globs).fits(pa.array(texts, pa.large_string()))
    plain = [re.compile("".join({"*": "[^/]*", "/": "/"}.get(p, ".*" if "**" in p else p) for p in re.findall(r"\*+|.", g))) for g in globs]
    assert found.tolist() == [[bool(p.fullmatch(t)) for p in plain] for t in texts]


def test_the_longest_rule_wins_and_ties_go_to_the_first(spark):
    rules = [site_rule("block", "a.org"), site_rule("allow", "a.org"), site_rule("allow", "a.org", "/x/")]
    rows = spark.createDataFrame([(1, "http://a.org/"), (2, "http://b.a.org/x/y")], "page_id long, url string")
    assert [r["verdict"] for r in judged_urls(rows, rules).orderBy("page_id").collect()] == ["block", "allow"]
