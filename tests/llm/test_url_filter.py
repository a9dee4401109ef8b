from quoteledger.llm.url_filter import filter_urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
PAGES = "page_id long, url string, host string, verdict string"


def judged(spark, urls, labels=(), **settings):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], PAGES)
    return sorted(filter_urls(pages, spark.createDataFrame([*labels], "page_id long, bad boolean"), RULES, **settings).collect())


def test_longest_rule_decides(spark):
    cases = {
        "https://A.Example.ORG/es/5?x=1#y": ("a.example.org", "/es/5", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/en/12": ("notexample.org", "/en/12", "org/", "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://com/fr/a": ("com", "/fr/a", "com/fr/", "allow"),
        "http://x.com/FR/a": ("x.com", "/FR/a", None, "allow"),
        "http://x.org": ("x.org", "", None, "allow"),
        "http://x.org?u=http://y.com/de/": ("x.org", "", None, "allow"),
        "x.org/a": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "a://É.org/\n/b#": ("É.org", "/\n/b", "org/", "allow"),
    }
    assert [tuple(r)[1:] for r in judged(spark, cases)] == [*cases.values()]


def test_mined_combinations_block_other_pages(spark):
    urls = [f"http://{'cheap' if i % 2 else 'fine'}.shop{i % 5}.net/{'pills' if i % 4 < 2 else 'books'}/{i}" for i in range(200)]
    labels = [(i, i % 4 == 1) for i in range(120)]  # bad only where "cheap" and "pills" meet
    rows = judged(spark, urls, [*labels, (None, True), (3, None)], min_support=0.02, min_confidence=0.9)
    assert [r["verdict"] for r in rows] == ["block" if i % 4 == 1 else "allow" for i in range(200)]


def test_pages_that_share_an_id_are_judged_by_their_own_urls(spark):
    urls = [(i, f"http://x.net/{'pills' if i % 4 == 1 else 'books'}/{i}") for i in range(100)]
    pages = spark.createDataFrame([*urls, (500, "http://y.net/pills"), (500, "http://y.net/tea"), (None, "http://y.net/pills")], "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 4 == 1) for i in range(100)], "page_id long, bad boolean")
    rows = filter_urls(pages, labels, RULES, min_support=0.02).where("host = 'y.net'").collect()
    assert sorted((r["path"], r["verdict"]) for r in rows) == [("/pills", "block"), ("/pills", "block"), ("/tea", "allow")]


def test_late_words_of_long_urls_are_mined(spark):
    slug = "-".join(f"word{chr(97 + i)}" for i in range(25))  # the same on every page
    urls = [f"http://x.net/{slug}/{'cheap' if i % 2 else 'fine'}/{'pills' if i % 4 < 2 else 'books'}" for i in range(200)]
    labels = [(i, i % 4 == 1) for i in range(120)]
    rows = judged(spark, [*urls, "http://y.net/cheap-pills"], labels, min_support=0.02, min_confidence=0.9)
    assert [r["verdict"] for r in rows] == ["block" if i % 4 == 1 else "allow" for i in range(200)] + ["block"]


def test_words_always_met_together_each_count(spark):
    urls = [f"http://x.net/{'casino-royal-bonus' if i % 4 == 1 else 'news'}/{i}" for i in range(100)]
    rows = judged(spark, [*urls, "http://y.net/bonus", "http://y.net/royal/a", "http://y.net/a"], [(i, i % 4 == 1) for i in range(100)], min_support=0.02)
    assert [r["verdict"] for r in rows[100:]] == ["block", "block", "allow"]


def test_rules_are_found_whatever_the_share_of_bad_pages(spark):
    urls = [f"http://x.net/{'books' if i % 10 < 3 else 'pills'}/{i}" for i in range(200)]
    rows = judged(spark, urls, [(i, i % 10 >= 3) for i in range(150)], min_support=0.02)
    assert [r["verdict"] for r in rows] == ["allow" if i % 10 < 3 else "block" for i in range(200)]
    labels = [(i, i % 10 in (3, 4, 5, 6, 7)) for i in range(150)]  # half of all pages, five in seven with "pills"
    assert [r["verdict"] for r in judged(spark, urls, labels, min_support=0.02)] == [r["verdict"] for r in rows]


def test_no_pages(spark):
    assert judged(spark, []) == []
