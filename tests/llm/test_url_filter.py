"""The automaton against fnmatch-like matching, and rules by hand."""

import random
import re

from adlens.llm.url_filter import WEB_RULES, GlobAutomaton, UrlRule, filter_urls


def test_automaton_equals_regular_expressions():
    rng = random.Random(2)
    globs = ["", "*", "a", "*a", "a*", "a*b*a"] + ["".join(rng.choices("ab*é", k=rng.randrange(1, 30))) for _ in range(60)]
    texts = ["", "a", "ab"] + ["".join(rng.choices("abéx", weights=(5, 5, 3, 1), k=rng.randrange(40))) for _ in range(400)]
    hits = GlobAutomaton(globs).matches(texts)
    for j, glob in enumerate(globs):
        pattern = re.compile(".*".join(map(re.escape, glob.split("*"))), re.DOTALL)
        assert [bool(pattern.fullmatch(t)) for t in texts] == hits[:, j].tolist(), glob


def _judge(spark, urls, rules=WEB_RULES):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    return [(r["host"], r["path"], r["rule"], r["verdict"]) for r in filter_urls(pages, rules).orderBy("page_id").collect()]


def test_rules(spark):
    assert _judge(spark, [
        "http://A.Example.NET/en/1?x=/de/", "https://a.example.net/de/", "http://net/", "http://net", "http://planet/x",
        "http://x.org/?u=http://a.net/", "http://x.org/.example.com/de/", "https://example.com/de/a#b", "http://b.org/fr/ä", None, "", "x.net/",
        "http://x.net/\n?",
    ]) == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("a.example.net", "/de/", "net/", "block"),
        ("net", "/", "net/", "block"), ("net", "", None, "allow"), ("planet", "/x", None, "allow"),
        ("x.org", "/", None, "allow"), ("x.org", "/.example.com/de/", None, "allow"),
        ("example.com", "/de/a", "example.com/de/", "block"), ("b.org", "/fr/ä", "org/fr/", "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("x.net", "/\n", "net/", "block"),
    ]


def test_no_rules_ties_and_no_rows(spark):
    assert _judge(spark, ["http://a.b/"], ()) == [("a.b", "/", None, "allow")]
    assert _judge(spark, ["http://a.b/"], [UrlRule("block", "b", "/"), UrlRule("allow", "b", "/")])[0][3] == "block"
    assert _judge(spark, []) == []
