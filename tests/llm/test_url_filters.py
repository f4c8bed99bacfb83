"""URL verdicts against trying every rule on every URL."""

import re

from hearth.llm import queries, url_filters


def test_every_rule_on_every_url(spark):
    hosts = ["example.com", "WWW.Example.com", "badexample.com", "a.b.net", "net", "example.org", "casino-win.org", ""]
    paths = ["", "/", "/en/1", "/EN/1", "/english", "/es/x?y=/fr/", "#/en/", "/my/free%20money", "/Poker.html", "/pokers"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "example.com/en/", "a://b://example.com/en/", "é://x.net/es/\nü"]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls * 2)], "page_id int, url string, host string, word string")
    rules = [url_filters.site_rule(s, a) for s, a in queries.SITE_RULES.items()]
    rules += [url_filters.site_rule("org/engl", "block"), url_filters.site_rule("example.org/my", "allow")]
    rules += [url_filters.word_rule(w, "block") for w in queries.SPAM_WORDS]
    rules.append(url_filters.Rule("no word", "^[^/]*/$", [], "check", 2))
    found = {r.page_id: r for r in url_filters.judge_urls(pages, url_filters.rule_table(spark, rules)).collect()}
    assert len(found) == len(urls) * 2
    for i, url in enumerate(urls * 2):
        host, path = "", ""
        if url and "://" in url:
            rest = re.split("[?#]", url.split("://", 1)[1])[0]
            host, slash, path = rest.partition("/")
            host, path = host.lower(), slash + path
        fits = [r for r in rules if re.search(r.pattern, host + path)]
        best = max(fits, key=lambda r: (r.rank, len(r.name)), default=None)
        row = found[i]
        assert (row.host, row.path) == (host, path)
        assert (row.name, row.action) == ((best.name, best.action) if best else (None, "allow")), url


def test_verdicts_of_pages(spark, tmp_path):
    urls = ["http://www.example.com/en/1", "http://m.example.com/en/1", "http://m.example.com/de", "http://x.net/es/", "http://poker.org/", "http://x.org/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = queries.url_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [(r.rule, r.verdict, r.spam_words) for r in rows] == [
        ("www.example.com/en/", "allow", None),
        ("example.com/en/", "block", None),
        ("com/", "allow", None),
        ("net/es/", "block", None),
        (None, "block", "poker"),
        (None, "allow", None),
    ]
    empty = spark.read.parquet(f"{tmp_path}/pages.parquet").limit(0)
    assert url_filters.judge_urls(empty, url_filters.rule_table(spark, [])).count() == 0
