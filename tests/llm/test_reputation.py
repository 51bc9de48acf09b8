from pyspark.sql import functions as F

from tablelab.llm.hosts import public_suffix, registered_domain, with_host_columns
from tablelab.llm.reputation import Rule, host_reputations, judge_pages

PAGES = "page_id bigint, url string, host string, verdict int"
RULES = [Rule("org", "/", "allow"), Rule("a.org", "/bad/", "block"), Rule("com", "/x", "block")]


def test_rules(spark):
    urls = {
        "http://A.ORG/bad/1": ("a.org", "/bad/1", "a.org/bad/", "block"),
        "https://www.a.org/bad/?q": ("www.a.org", "/bad/", "a.org/bad/", "block"),
        "http://ba.org/bad/1": ("ba.org", "/bad/1", "org/", "allow"),
        "http://a.org/Bad/1#x": ("a.org", "/Bad/1", "org/", "allow"),
        "http://a.org?u=http://b.com/x": ("a.org", "", None, "allow"),
        "x://É.com/xy://z": ("É.com", "/xy://z", "com/x", "block"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h", 1) for i, u in enumerate(urls)] * 2, PAGES)
    got = judge_pages(pages, RULES).collect()
    assert len(got) == 2 * len(urls)
    assert {tuple(r) for r in got} == {(i, *v) for i, v in enumerate(urls.values())}
    assert judge_pages(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge_pages(pages, []).collect()} == {"allow"}


def test_domains(spark):
    hosts = {"www.shop.example.co.uk": ("co.uk", "example.co.uk"), "u@a.b.com:80": ("com", "b.com"), "xco.uk": ("uk", "xco.uk"),
             "localhost": ("localhost", "localhost"), "": ("", "")}
    frame = spark.createDataFrame([(h,) for h in hosts], "h string")
    got = {r[0]: (r[1], r[2]) for r in frame.select("h", public_suffix(F.col("h")), registered_domain(F.col("h"))).collect()}
    assert got == hosts


def test_reputation_spreads_to_siblings(spark):
    rows = [(f"s{i}.spam.com", True) for i in range(30) for _ in range(20)]
    rows += [(f"s{i}.fine.com", i == 3) for i in range(30) for _ in range(20)]
    rows += [("new.spam.com", None), ("new.fine.com", None), ("once.fine.com", True), ("", True), (None, True)]
    found = {r.host: r for r in host_reputations(spark.createDataFrame(rows, "host string, blocked boolean")).collect()}
    assert len(found) == 63
    assert found["new.spam.com"].share > 0.8 > 0.2 > found["new.fine.com"].share
    assert found["s1.spam.com"].bound > 0.5 > found["s1.fine.com"].bound
    assert found["s3.fine.com"].bound > 0.5 and found["once.fine.com"].bound < 0.5


def test_verdict_by_host(spark):
    pages = [(i, f"http://h{i % 5}.com/{'x' if i % 10 < 5 else 'y'}{i}", "h", 1) for i in range(400)]
    pages += [(1000 + i, f"http://h{i % 5}.net/x", "h", 1) for i in range(400)]
    rules = [Rule("com", "/x", "block"), Rule("net", "/", "allow")]
    frame = spark.createDataFrame(pages, PAGES)
    for size in (0, 1 << 20):  # joined, then broadcast
        got = judge_pages(frame, rules, broadcast_bytes=size)
        assert {tuple(r) for r in got.filter("page_id < 1000").groupBy("rule", "verdict").count().collect()} == \
            {("com/x", "block", 200), (None, "block", 200)}
        assert got.filter("page_id >= 1000 and verdict = 'allow'").count() == 400


def test_join_keeps_all_rows(spark):
    rows = spark.range(1000).selectExpr("id", "if(id < 900, 'hot', 'h' || id) host")
    table = spark.createDataFrame([("hot", "y"), ("h950", "z")], "host string, by string")
    for size in (0, 1 << 20):
        assert with_host_columns(rows, table, ["id"], size).groupBy("by").count().orderBy("by").collect() == \
            [(None, 99), ("y", 900), ("z", 1)]
