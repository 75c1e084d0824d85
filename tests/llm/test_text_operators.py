"""Text operators on small tables that the tests make up, against plain Python and library versions."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from rxflow.llm import byte_pairs, decontamination, html_text, language_id, quality_classifier, quality_rules
from rxflow.llm import repeated_passages, sharding, url_filters

TEXT = "doc_id bigint, text string, source string, words string"


def documents(spark, texts):
    """Documents with null, empty and repeated texts as given, and a column whose name operators use inside."""
    return spark.createDataFrame([(k, t, "host", "clash") for k, t in enumerate(texts)], TEXT)


def test_encoding_equals_tiktoken():
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY_FILE)
    ranks = byte_pairs.read_ranks(path)
    own = byte_pairs.Encoder(ranks)
    other = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(0)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\x85", "'s", "'", "ab", "é", "9", "²", "_", ".", "漢", "🙂", "\x00", "\r"]
    texts = ["", "ab" * 3000, "a" * 5000, *("".join(draw.choices(parts, k=draw.randint(1, 14))) for _ in range(400))]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_shards_are_even_and_stay_put():
    names = [f"s{k}" for k in range(10)]
    table, fewer = sharding.fill_table(names, 1009), sharding.fill_table(names[:-1], 1009)
    sizes = [table.count(n) for n in names]
    assert max(sizes) - min(sizes) <= 1
    assert sum(a != b for a, b in zip(table, fewer, strict=True) if a != "s9") < 0.15 * len(table)
    with pytest.raises(ValueError, match="prime"):
        sharding.fill_table(names, 1000)


def test_benchmark_passages(spark):
    passage = " ".join(f"w{k}" for k in range(12))
    docs = documents(spark, [None, "", f"x {passage.upper()}! y", "w0 w1 w2", "tiny ITEM here tiny item", passage[:-3]])
    items = spark.createDataFrame([("a", passage), ("b", "tiny item"), ("c", None), ("d", passage)], "item_id string, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontamination.report_contamination(docs, items).collect()}
    assert found == {
        0: (0, 0, []), 1: (0, 0, []), 2: (14, 12, ["a", "d"]), 3: (3, 0, []), 4: (5, 4, ["b"]), 5: (11, 11, ["a", "d"])
    }
    assert decontamination.report_contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_recurring_lines_reject_depleted_documents(spark):
    menu = "home news about contact imprint login search help cookies terms privacy careers"
    letters = "abcdefghijklmnopqrst"  # digits would make the lines alike
    own = [" ".join(letters[k // 20] + letters[k % 20] + c for c in letters) for k in range(40)]
    docs = documents(spark, [*(f"{menu} {k}\n{t}" for k, t in enumerate(own)), f"{menu} 77\nshort", None, "a b c d e " * 9])
    found = {r["doc_id"]: r for r in quality_rules.judge_documents(docs).collect()}
    assert all(found[k]["kept"] and found[k]["n_recurring_words"] == 13 for k in range(40))
    assert not found[40]["kept"] and not found[40]["base_failed"]
    assert found[41]["base_failed"] and found[42]["base_failed"] and found[42]["n_repeat_words"] == 45


def test_lines_recur_on_large_hosts_as_on_small_ones(spark):
    menu = "home news about contact imprint login search help cookies terms"
    letters = "abcdefghijklmnopqrst"  # digits would make the lines alike
    own = [" ".join(letters[k // 20] + letters[k % 20] + c for c in letters) for k in range(300)]
    docs = documents(spark, [*(f"{menu}\n{t}" for t in own[:25]), *own[25:], *own[-1:] * 300])
    found = quality_rules.judge_documents(docs).where("n_recurring_words > 0").select("doc_id", "n_recurring_words").collect()
    assert {(r["doc_id"], r["n_recurring_words"]) for r in found} == {(k, 10) for k in range(25)}


def test_recurring_lines_are_removed_from_texts(spark):
    letters = "abcdefghijklmnopqrstuvwxy"
    own = [f"  story {a}\n\ntold by {a}\n" for a in letters]
    rows = [(k, f"Home  News {k}\n{text}", None, "clash") for k, text in enumerate(own)]
    rows += [(25, "home news 7", None, ""), (26, None, None, ""), (27, "", None, ""), (28, "Home News 1\nx", "other", ""), rows[3]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, line string")
    left = quality_rules.remove_recurring_lines(docs)
    assert left.columns == docs.columns
    want = [(k, text) for k, text in enumerate(own)] + [(25, ""), (26, None), (27, ""), (28, "Home News 1\nx"), (3, own[3])]
    assert sorted((r["doc_id"], r["text"]) for r in left.collect()) == sorted(want)
    assert quality_rules.remove_recurring_lines(docs.limit(0)).count() == 0


def test_repeated_passages_go_but_the_first(spark):
    passage = " ".join(f"p{k}" for k in range(15))
    texts = [None, "", f"one {passage} two", f"three\n{passage}  four five", passage, " ".join(passage.split()[:12])]
    left = {r["doc_id"]: (r["text"], r["n_removed"]) for r in repeated_passages.remove_repeats(documents(spark, texts)).collect()}
    assert left[0] == (None, 0) and left[1] == ("", 0) and left[2] == (texts[2], 0) and left[5] == (texts[5], 0)
    assert left[3][0].split() == ["three", "four", "five"] and left[3][1] == 15 and left[4] == ("", 15)


@pytest.mark.parametrize("limit", ["COMMON", "QUOTED"])
def test_what_many_documents_share_is_not_searched_in_one_place(spark, monkeypatch, limit):
    locate = repeated_passages.locate

    def locate_few(pieces, ids):
        assert len(pieces) <= 10
        return locate(pieces, ids)

    monkeypatch.setattr(repeated_passages, "locate", locate_few)
    monkeypatch.setattr(repeated_passages, limit, 10)
    words = lambda name, n: [f"{name}{k}" for k in range(n)]
    passage, copied, pair = words("p", 30), words("c", 40), words("r", 20)
    texts = [[*words(f"a{k}x", 9), *passage[k % 3 :], *words(f"b{k}x", 9)] for k in range(40)]
    texts += [copied] * 40 + [words("s", 12)] * 40 + [[*pair, "one"], ["two", *pair], copied[5:25]]
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        windows = [tuple(text[at : at + repeated_passages.WINDOW]) for at in range(len(text) - repeated_passages.WINDOW + 1)]
        gone = {at + i for at, w in enumerate(windows) if w in seen for i in range(repeated_passages.WINDOW)}
        seen.update(windows)
        expected[k] = (" ".join(w for i, w in enumerate(text) if i not in gone), len(gone))
    left = repeated_passages.remove_repeats(documents(spark, [" ".join(t) for t in texts])).collect()
    assert {r["doc_id"]: (" ".join(r["text"].split()), r["n_removed"]) for r in left} == expected


def test_page_text_without_template_and_comments(spark):
    page = (
        "<html><head><title>t</title></head><body><div><a>Home {0}</a><a>News</a></div><article><h1>A&amp;B {0}</h1>"
        "<p>one{0}<b>two<p>three{0}<script>x</script><section class='user-comments'>no</section></article><form>no</form></body>"
    )
    rows = [(k, f"http://h.example/{k}", page.format(k), "clash") for k in range(6)] + [(6, None, None, ""), (7, "", "<p>plain &lt;text", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, template string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert found == {**{k: f"A&B {k} one{k}two three{k}" for k in range(6)}, 6: "", 7: "plain <text"}


def test_blocks_that_recur_on_a_host_are_no_text(spark):
    plain = "<body><div><a>Home</a> <a>News</a></div><div><p>story {0}</p><p>more {0}</p></div><div>All rights reserved</div></body>"
    article = "<body><article><p>report {0}</p><div class='x1'>Read our other reports</div><table><tr><td>{0}<td>yes</table></article></body>"
    copied = "<body><article><p>the same report</p><p>stored many times</p></article><div>{0}</div></body>"
    rows = [(10 * n + k, f"http://h{n}.example/{k}", page.format(k)) for n, page in enumerate([plain, article, copied]) for k in range(6)]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {
        **{k: f"story {k} more {k}" for k in range(6)},
        **{10 + k: f"report {k} {k} yes" for k in range(6)},
        **{20 + k: "the same report stored many times" for k in range(6)},
    }


def test_urls_by_written_and_mined_rules(spark):
    urls = ["http://WWW.Example.com/en/1", "http://a.example.com/en/1", "http://x.net/fr/", "http://x.net/de/", "http://com", None, "no url"]
    rows = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls)], "page_id bigint, url string, host string")
    found = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_filters.judge_urls(rows, "page_id", url_filters.WRITTEN_RULES).collect()}
    assert found == {
        0: ("www.example.com", "www.example.com/en/", "allow"), 1: ("a.example.com", "example.com/en/", "block"),
        2: ("x.net", "net/fr/", "block"), 3: ("x.net", None, "allow"), 4: ("com", None, "allow"), 5: ("", None, "allow"), 6: ("", None, "allow"),
    }


def test_grades_and_languages_on_held_out_documents(spark, sf_medium):
    docs, labels = spark.read.parquet(f"{sf_medium}/documents.parquet"), spark.read.parquet(f"{sf_medium}/labels.parquet")
    ratings = quality_classifier.document_ratings(labels)
    model = quality_classifier.grade_documents(docs, ratings.where("doc_id % 4 > 0"), top=2)
    tested = model.join(ratings.where("doc_id % 4 = 0"), "doc_id").select("grade", (F.element_at("reaches", -1) >= 0.5).alias("kept"))
    assert tested.where("grade = 2").agg(F.avg(F.col("kept").cast("int"))).first()[0] > 0.9
    languages = language_id.document_languages(spark, sf_medium).where("held_out").join(docs, "doc_id")
    assert languages.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9
    none = language_id.identify(documents(spark, [None, "", "12 !"]), language_id.ByteNetwork.untrained(["en"]))
    assert [r["lang_pred"] for r in none.collect()] == ["und"] * 3


def test_digest_of_an_empty_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY_FILE)
    rows = byte_pairs.token_digests(documents(spark, [None, ""]), path).collect()
    assert [(r["n_tokens"], r["decoded_sha256"]) for r in rows] == [(0, hashlib.sha256(b"").hexdigest())] * 2


def test_main_text_keeps_prose_and_survives_odd_pages(spark):
    """Made-up pages: an article's own words stay however often they recur, and a plain menu goes."""
    menu = "<div class=x1><div>Home</div><div>Our shops</div></div>"
    pages = [f"{menu}<article><h1>News</h1><p>Read well.</p><p>Story {k} ends.</p></article>" for k in range(12)]
    plain = [f"{menu}<div>Tale {k} of the sea</div>" for k in range(12)]
    odd = ["<div>" * 3000 + "deep" + "</div>" * 3000, "a<![foo[x]]>b", None, ""]
    rows = [(k, f"http://h{k >= 12}.org/{k}", h, "clash") for k, h in enumerate(pages + plain + odd)]
    frame = spark.createDataFrame(rows, "page_id int, url string, html string, host string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(frame).collect()}
    assert [found[k] for k in range(12)] == [f"News Read well. Story {k} ends." for k in range(12)]
    assert [found[k] for k in range(12, 24)] == [f"Tale {k} of the sea" for k in range(12)]
    assert [found[k] for k in range(24, 28)] == ["deep", "ab", "", ""]
    assert html_text.extract_text(frame.limit(0)).count() == 0


def test_grades_without_ratings(spark):
    docs = documents(spark, ["some words", None, " "])
    ratings = spark.createDataFrame([(1, None)], "doc_id bigint, grade int")
    found = {r["doc_id"]: round(r["expected_grade"], 6) for r in quality_classifier.grade_documents(docs, ratings, top=2).collect()}
    assert found == {0: 2, 1: 0, 2: 0}
