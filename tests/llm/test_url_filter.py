import random

from pyspark.sql import functions as F

from shopmarts.llm.url_filter import Rule, judged_urls

RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumns({"host": F.lit(1), "score": F.lit("x"), "row": F.lit(None).cast("int")})


def test_parts_and_longest_rules(spark):
    cases = {
        "http://Example.COM/en/x?q#f": ("example.com", "/en/x", "example.com/en/", "block"),
        "https://m.example.com/EN/": ("m.example.com", "/EN/", "com/", "allow"),
        "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "//x.com": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None),
        "http://x.com": ("x.com", "", None, None), "http://x.com?a=/en/": ("x.com", "", None, None),
        "http://xcom/": ("xcom", "/", None, None), "http://a.net/es/1": ("a.net", "/es/1", "net/es/", "block"),
        "ftp://É.com/a://b/\n": ("É.com", "/a://b/\n", "com/", "allow"), "x://com/" + "p" * 70_000: ("com", "/" + "p" * 70_000, "com/", "allow"),
    }
    got = {r.page_id: r for r in judged_urls(pages(spark, list(cases)), RULES).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        r = got[i]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_urls_without_a_rule_follow_their_likeness(spark):
    rng = random.Random(2)
    good, bad = (lambda: "".join(rng.choice(["garden", "river", "stone"]) for _ in range(2))), (lambda: "".join(rng.choice(["casino", "xxwin", "bets"]) for _ in range(2)))
    rules = [Rule("allow", "good"), Rule("block", "bad")]
    urls = [f"http://{good()}{i}.good/a" for i in range(300)] + [f"http://{bad()}{i}.bad/a" for i in range(300)]
    urls += [f"http://{good()}.org/a" for _ in range(100)] + [f"http://{bad()}.org/a" for _ in range(100)]
    got = judged_urls(pages(spark, [*urls, urls[-1]]), rules).where("rule IS NULL").collect()
    assert len(got) == 201
    assert sum((r.verdict == "allow") == (r.page_id < 700) for r in got) >= 190


def test_without_rules_or_rows(spark):
    assert [r.verdict for r in judged_urls(pages(spark, ["http://a.b/c"]), []).collect()] == ["allow"]
    assert judged_urls(pages(spark, []), RULES).count() == 0
