"""Rules mined from pages that show rated documents, on pages that the tests make up."""

from rxflow.llm import url_filters


def test_mined_rules_judge_what_no_written_rule_covers(spark):
    story = "{0} tells in nine words what happened near town {1}"
    texts = [(k, f"short line\n{story.format('bad' if k < 30 else 'good', k)}", "clash") for k in range(60)]
    documents = spark.createDataFrame([*texts, (60, None, ""), (None, "", "")], "doc_id bigint, text string, url string")
    ratings = spark.createDataFrame([*((k, k >= 30) for k in range(60)), (60, None), (None, True)], "doc_id bigint, good boolean")
    page = "<nav>short line</nav><p class='x'>{0}</p>"
    hosts = ["trash.example.org", "fine.example.org"]
    rows = [(k, f"https://{hosts[k // 30]}/{k}", page.format(texts[k][1].split("\n")[1].replace(" ", "  ")), "") for k in range(60)]
    rows += [(60, "https://trash.example.org/new", None, ""), (61, "https://fine.example.org/new", "", ""), (62, None, rows[0][2], "")]
    rows += [(63, "https://other.example.org/", "<p>unknown", ""), (64, "http://x.net/fr/", "", ""), rows[0]]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, key string")

    labelled = url_filters.label_pages(pages, documents, ratings)
    assert {r["url"]: r["verdict"] for r in labelled.collect()} == {rows[k][1]: "block" if k < 30 else "allow" for k in range(60)}
    mined = url_filters.mine_rules(labelled)
    found = url_filters.judge_urls(pages, "page_id", url_filters.WRITTEN_RULES, mined).collect()
    assert len(found) == len(rows)
    blocked = {r["page_id"]: r["rule"] for r in found if r["verdict"] == "block"}
    assert blocked == {**dict.fromkeys([*range(30), 60]), 64: "net/fr/"}

    assert url_filters.mine_rules(url_filters.label_pages(pages, documents, ratings.limit(0))) == []
    assert url_filters.judge_urls(pages.limit(0), "page_id", url_filters.WRITTEN_RULES).count() == 0


def test_written_rules_equal_a_plain_version(spark):
    hosts = ["com", "example.com", "www.Example.com", "a.www.example.com", "notexample.com", "net", "x.net", "com.org", ""]
    urls = [f"{scheme}{host}{rest}" for scheme in ("http://", "") for host in hosts for rest in ("", "/", "/en/a", "/en", "/es/?q=/fr/", "/fr/#x", "?/en/")]

    def judge(url):
        rest = url.partition("://")[2]
        host = min((rest.split(c)[0] for c in "/?#"), key=len)
        path = min((rest[len(host):].split(c)[0] for c in "?#"), key=len)
        host = host.lower()
        fitting = [r for r in url_filters.WRITTEN_RULES if f".{host}".endswith(f".{r[1]}") and path.startswith(r[2])]
        verdict, name, start = max(fitting, key=lambda r: len(r[1] + r[2]), default=("allow", None, None))
        return host, path, name and name + start, verdict

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = url_filters.judge_urls(pages, "page_id", url_filters.WRITTEN_RULES).collect()
    assert {r["page_id"]: tuple(r)[1:] for r in found} == {k: judge(url) for k, url in enumerate(urls)}
