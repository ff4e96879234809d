"""URL filters: host and path rules first, then a weighted vocabulary.

An Aho-Corasick automaton finds all vocabulary terms of a URL in one pass. A term counts
only between boundaries (no letter or digit next to it), and once however often it
occurs. Strict terms weigh as much as the limit, so one is enough to block; soft terms
need company. Null URLs and URLs without `://` have an empty host and path, fit no rule
and are judged by the vocabulary like any other text (null: allowed).
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.llm.common import table

BLOCK_WEIGHT = 1.0

#: Terms that block by themselves: gambling, adult, pharmacy spam, piracy.
STRICT_TERMS = (
    "casino casinos porn porno xxx hentai escort escorts viagra cialis spam warez torrent torrents "
    "jackpot roulette blackjack camgirls nudes payday keygen phishing malware"
).split()

#: Terms that are suspect in pairs: each adds half of the limit.
SOFT_TERMS = (
    "ad ads adserver affiliate banner bet bets betting bonus cheap click clicks coupon crack deal deals "
    "discount doorway farm free gamble hot loan loans lottery pill pills poker popup pharmacy prize "
    "promo replica sex sexy slots sponsored track tracker tracking win winner"
).split()

VOCABULARY = dict.fromkeys(SOFT_TERMS, BLOCK_WEIGHT / 2) | dict.fromkeys(STRICT_TERMS, BLOCK_WEIGHT)

#: (verdict, host/path) rules of the standard filter.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits the host or a parent domain and starts the path."""
    out = F
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{rest}")
        out = out.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
    return out if rules else F.lit(None).cast("struct<rule:string,verdict:string>")


def term_weight(vocabulary: dict[str, float]) -> Column:
    """A function of a URL column: the summed weight of the distinct terms in it."""

    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = ahocorasick.Automaton()
        for term, weight in vocabulary.items():
            terms.add_word(term, (term, weight))
        if vocabulary:
            terms.make_automaton()

        def of(url: str | None) -> float:
            text = (url or "").lower()
            found = {}
            for end, (term, weight) in terms.iter(text) if vocabulary and text else ():
                start = end + 1 - len(term)
                if not text[start - 1 : start].isalnum() and not text[end + 1 : end + 2].isalnum():
                    found[term] = weight
            return sum(found.values())

        for urls in batches:
            yield urls.map(of).astype("float64")

    return weigh


def filter_urls(
    pages: DataFrame,
    rules: tuple[tuple[str, str], ...] = RULES,
    vocabulary: dict[str, float] = VOCABULARY,
    limit: float = BLOCK_WEIGHT,
) -> DataFrame:
    """One row per page: page_id, host, path, the rule that decides (or null), verdict, term weight."""
    parts = pages.select(
        "page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    judged = parts.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "term_weight", term_weight(vocabulary)(F.col("url"))
    )
    by_terms = F.when(F.col("term_weight") >= limit, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce(F.col("fit.verdict"), by_terms).alias("verdict"), "term_weight",
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_urls(table(spark, data_dir, "pages"))
