"""Judging URLs by written rules, and by rules mined from URLs whose pages show rated texts.

A written rule names a host and a path, so it covers only what somebody has thought of. For other URLs, pages are
labelled by the rated documents whose paragraphs they show, and Spark's FP-growth finds combinations of URL tokens
that go with a verdict. Those with enough support and confidence judge the remaining URLs. They are found through an
inverted index: each rule is listed under its rarest token, so a URL is compared only with the rules listed under its
own tokens.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rxflow.llm.corpus import LOWER, UPPER, materialise, read_table, small_side
from rxflow.llm.quality_classifier import document_ratings

ALLOW, BLOCK = "allow", "block"

# Verdict, host and path of the written rules.
WRITTEN_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]

# A URL has at most seven tokens, so the combinations with this support are few, however many URLs there are.
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.9
# A combination also needs so many labelled pages, however few there are.
MIN_PAGES = 20

# Shorter paragraphs stand in unrelated texts.
MIN_PARAGRAPH_WORDS = 8
# Pages are labelled by about this many rated documents, chosen by the hash of their ids.
MAX_RATED = 20_000
MAX_BROADCAST_PARAGRAPHS = 1_000_000


def after_scheme(url: Column) -> Column:
    """What follows the first `://`; empty if there is none."""
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """The host with A-Z in lower case; empty for null and for URLs without a scheme."""
    return F.translate(F.regexp_extract(after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty like the host."""
    return F.regexp_extract(after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def written_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule (struct of `rule` and `verdict`) whose host is `host` or above it and whose path starts `path`."""
    fitting = [
        F.when(
            ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(start)),
            F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*fitting)


def url_tokens(host: Column, path: Column, url: Column) -> Column:
    """Domains of one to three labels, the first host label and directory, the file type, and whether there is a query."""
    suffixes = [F.concat(F.lit(f"domain{k}="), F.substring_index(host, ".", -k)) for k in (1, 2, 3)]
    directory, kind = F.regexp_extract(path, "^/([^/]+)/", 1), F.regexp_extract(path, r"\.(\w{1,5})$", 1)
    return F.array_distinct(
        F.array_compact(
            F.array(
                *suffixes,
                F.concat(F.lit("first="), F.substring_index(host, ".", 1)),
                F.when(directory != "", F.concat(F.lit("directory="), directory)),
                F.when(kind != "", F.concat(F.lit("type="), kind)),
                F.when(F.contains(url, F.lit("?")), F.lit("query")),
            )
        )
    )


def paragraph_keys(pieces: Column) -> Column:
    """Hashes of the distinct `pieces` of text that are long enough, whatever white space they have."""
    words = F.transform(pieces, lambda piece: F.array_remove(F.split(piece, r"\s+"), ""))
    return F.array_distinct(F.transform(F.filter(words, lambda w: F.size(w) >= MIN_PARAGRAPH_WORDS), lambda w: F.xxhash64(w)))


def label_pages(pages: DataFrame, documents: DataFrame, ratings: DataFrame, max_rated: int = MAX_RATED) -> DataFrame:
    """`url` and `verdict` of those `pages` (url, html) that show paragraphs of rated `documents` (doc_id, text).

    `ratings` has doc_id and `good`, a boolean; rows with a null in either are ignored. A page is allowed if its
    paragraphs come from good documents at least half the time. Pages with the same URL count as one.
    """
    ratings = ratings.select("doc_id", F.col("good").cast("int").alias("good")).dropna()
    share = min(1.0, max_rated / max(1, ratings.count()))
    chosen = ratings.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rated = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    paragraphs = rated.select("good", F.explode(paragraph_keys(F.split("text", "\n"))).alias("key"))
    known = materialise(paragraphs.groupBy("key").agg(F.avg("good").alias("good")))
    shown = pages.select("url", F.explode(paragraph_keys(F.split("html", "<[^>]*>"))).alias("key"))
    found = shown.join(small_side(known, MAX_BROADCAST_PARAGRAPHS), "key").where("url is not null")
    return found.groupBy("url").agg(F.when(F.avg("good") >= 0.5, ALLOW).otherwise(BLOCK).alias("verdict"))


@dataclass(frozen=True)
class MinedRule:
    tokens: frozenset[str]
    verdict: str
    confidence: float


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> list[MinedRule]:
    """Rules from `labelled` (url, verdict), without those that a more general rule makes superfluous."""
    tokens = url_tokens(url_host(F.col("url")), url_path(F.col("url")), F.col("url"))
    items = F.array_append(tokens, F.concat(F.lit("verdict="), F.col("verdict")))
    baskets = materialise(labelled.where(url_host(F.col("url")) != "").select(items.alias("items")))
    pages = baskets.count()
    if pages < MIN_PAGES:
        return []
    support = max(min_support, MIN_PAGES / pages)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit("verdict="))).collect()
    found.sort(key=lambda r: (len(r["antecedent"]), -r["confidence"], sorted(r["antecedent"])))
    kept: dict[frozenset[str], MinedRule] = {}
    for r in found:
        tokens, verdict = frozenset(r["antecedent"]), r["consequent"][0].removeprefix("verdict=")
        if not any(k.tokens <= tokens and k.verdict == verdict and k.confidence >= r["confidence"] for k in kept.values()):
            kept[tokens] = MinedRule(tokens, verdict, r["confidence"])
    return list(kept.values())


class RuleIndex:
    """Mined rules by their rarest token."""

    def __init__(self, rules: list[MinedRule]) -> None:
        uses = Counter(t for rule in rules for t in rule.tokens)
        self.rules: dict[str, list[MinedRule]] = defaultdict(list)
        for rule in rules:
            self.rules[min(rule.tokens, key=lambda t: (uses[t], t))].append(rule)

    def judge(self, tokens: set[str]) -> str | None:
        """Verdict of the surest rule whose tokens the URL has; of equals the most specific, then the first by name."""
        fitting = [r for t in tokens for r in self.rules.get(t, ()) if r.tokens <= tokens]
        best = max(fitting, key=lambda r: (r.confidence, len(r.tokens), r.verdict, sorted(r.tokens)), default=None)
        return best and best.verdict


def judge_urls(rows: DataFrame, key: str, rules: list[tuple[str, str, str]], mined_rules: Sequence[MinedRule] = ()) -> DataFrame:
    """`key`, `host`, `path`, `rule` and `verdict` of every row of `rows` (key, url).

    `rule` is the written rule that decides, else null; then mined rules decide, and where none fits the URL is
    allowed, as are null and malformed ones. Repeated rows are all kept, and further columns left out.
    """
    parts = rows.select(F.col(key), "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.select(
        key,
        "host",
        "path",
        written_rule(F.col("host"), F.col("path"), rules).alias("written"),
        F.when(F.col("host") != "", url_tokens(F.col("host"), F.col("path"), F.col("url"))).alias("tokens"),
    )
    index = RuleIndex(list(mined_rules))

    @arrow_udf("string")
    def mined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens in batches:
            yield pa.array([index.judge(set(t)) if t else None for t in tokens.to_pylist()], pa.string())

    verdict = F.coalesce(F.col("written.verdict"), mined("tokens"), F.lit(ALLOW))
    return judged.select(key, "host", "path", F.col("written.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every crawled page by the written rules and those mined from the rated documents."""
    pages, documents, labels = (read_table(spark, folder, name) for name in ("pages", "documents", "labels"))
    ratings = document_ratings(labels).select("doc_id", (F.col("grade") == 2).alias("good"))
    return judge_urls(pages, "page_id", WRITTEN_RULES, mine_rules(label_pages(pages, documents, ratings)))
