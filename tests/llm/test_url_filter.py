from pyspark.sql import functions as F

from starlens.llm import url_filter
from starlens.llm.url_filter import DigestArray, host_and_path, judge, pack, page_verdicts

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/de/": "block"}


def plain_verdict(url, rules, words):
    """The rules applied one by one to one address."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut], rest[cut:]
    path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
    rule = max(fits, key=len, default=None)
    spam = any(w in "".join(c if c.isalnum() and c.isascii() else " " for c in host).split() for w in words)
    return host, path, rule, rules[rule] if rule else "block" if spam else "allow"


def test_verdicts_match_rules_applied_one_by_one(spark):
    urls = [
        None, "", "no scheme", "http://", "http://example.org", "http://example.org/", "https://EXAMPLE.org/es/a?b=/x#y",
        "https://m.example.org/en/17", "https://m.example.org/en/27", "https://badexample.org/es/1", "http://a.com/de/x",
        "http://a.com/de", "http://free-bets.com/en", "http://freebets.com/en", "x://y://z/w", "http://org/a", "http://É.com/de/é",
        "http://a.com?x=http://b.org/", "http://a.com/de/\n/x", "http://casino.com/de/1", "http://..org/",
    ]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    host, path = host_and_path(F.col("url"))
    found = judge(spark, host, path, RULES, ["casino", "bets"])
    got = {r.page_id: r for r in rows.select("page_id", host.alias("h"), path.alias("p"), found.alias("f")).collect()}
    for i, url in enumerate(urls):
        assert (got[i].h, got[i].p, got[i].f.rule, got[i].f.verdict) == plain_verdict(url, RULES, ["casino", "bets"]), url


def test_equal_digests_are_told_apart_by_their_strings(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda s: len(s))
    (tmp_path / "list").write_bytes(pack(["ab", "cd", "abc"]))
    assert DigestArray(str(tmp_path / "list")).holds(["cd", "xy", "abc", "", "ab"]).tolist() == [True, False, True, False, True]


def test_every_page_keeps_its_row(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet")
    got = {r.page_id: r for r in page_verdicts(spark, sf0001).collect()}
    assert len(got) == pages.count()
    for page in pages.select("page_id", "url").collect():
        assert tuple(got[page.page_id])[1:] == plain_verdict(page.url, url_filter.RULES, url_filter.HOST_WORDS)
