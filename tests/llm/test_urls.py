from pyspark.sql import functions as F

from eventide.llm import url_filter

RULES = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}


def test_parts_and_rules(spark):
    urls = [None, "", "no scheme.org/", "http://A.Example.ORG/es/Éa?q#f", "http://example.org/ES/", "x://myorg/", "x://a.org?q/",
            "x://b.com/de/://c", "://org/", "x://"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).orderBy("page_id")
    assert [(r.host, r.path, r.rule) for r in rows.collect()] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.example.org", "/es/Éa", "example.org/es/"),
        ("example.org", "/ES/", "org/"), ("myorg", "/", None), ("a.org", "", None), ("b.com", "/de/://c", "com/de/"),
        ("org", "/", "org/"), ("", "", None)]


def test_models_tell_unseen_addresses_apart(spark):
    good = [f"http://garden{i}.org/flowers/{i}" for i in range(300)]
    bad = [f"http://casino{i}.com/de/win{i}" for i in range(300)]
    new = [f"http://garden{i}.net/flowers/{i}" for i in range(40)] + [f"http://casino{i}.net/xx/win{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(good + bad + new)), "page_id long, url string").withColumn("gram", F.lit("clash"))
    found = {r.page_id: r for r in url_filter.judge_urls(pages, RULES).collect()}
    right = [found[600 + i].verdict == ("allow" if i < 40 else "block") for i in range(80)]
    assert sum(right) >= 76
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0
    assert url_filter.judge_urls(pages.limit(1).unionByName(pages.limit(1)), RULES).count() == 2
