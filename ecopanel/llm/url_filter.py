"""URL filter: host and path rules first, then a weighted vocabulary of suspect terms."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Terms that condemn a URL alone, and terms of which several different ones are needed.
STRICT_TERMS = (
    "adult", "casino", "escort", "hentai", "jackpot", "malware", "phishing", "pills", "poker",
    "porn", "roulette", "sex", "spam", "torrent", "viagra", "warez", "xxx",
)
SOFT_TERMS = (
    "ads", "bet", "bets", "bonus", "cheap", "click", "coupon", "deal", "discount", "farm", "free",
    "loan", "miracle", "offer", "prize", "promo", "replica", "track", "win",
)

# (host, path, verdict): the rule holds for the host and its subdomains below the path.
Rule = tuple[str, str, str]


def _vocabulary_counts(strict: Sequence[str], soft: Sequence[str]):
    """A vectorised function: URL to (strict hits, different soft terms)."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for weight, terms in (("soft", soft), ("strict", strict)):
            for term in terms:
                automaton.add_word(term.lower(), (term.lower(), weight))
        automaton.make_automaton()

        def hits(url: str | None) -> tuple[int, int]:
            if not url:
                return 0, 0
            low = url.lower()
            n_strict, seen = 0, set()
            for end, (term, weight) in automaton.iter(low):
                start = end - len(term)
                if (start >= 0 and low[start].isalnum()) or low[end + 1 : end + 2].isalnum():
                    continue  # inside a longer word
                if weight == "strict":
                    n_strict += 1
                else:
                    seen.add(term)
            return n_strict, len(seen)

        for urls in batches:
            found = [hits(url) for url in urls]
            yield pd.DataFrame(found, columns=["n_strict", "n_soft"]).astype("int32")

    return F.pandas_udf(count, "n_strict int, n_soft int")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    max_soft: int = 1,
) -> DataFrame:
    """Judge the url of every row of ``pages`` (columns page_id and url).

    Returns page_id, host (after the first ``://``, A-Z lower-cased), path, rule (host and
    path of the longest rule that fits, else null), verdict (allow or block), n_strict and
    n_soft.  Without a fitting rule a URL is blocked for any strict term or for more than
    ``max_soft`` different soft terms.  Terms count only as whole words: the characters
    beside them are neither letters nor digits.

    A null URL, or one without ``://``, has an empty host and path; terms still count in
    it.  Repeated rows are judged one by one, and other columns are ignored.
    """
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    counts = _vocabulary_counts(tuple(strict), tuple(soft))
    judged = pages.select("page_id", "url", rest.alias("rest")).select(
        "page_id",
        F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), upper, lower).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"),
        counts("url").alias("found"),
    )
    rule = verdict = F.lit(None).cast("string")
    for host, path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith(
            "path", F.lit(path)
        )
        rule = F.when(fits, F.lit(host + path)).otherwise(rule)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    blocked = (F.col("found.n_strict") > 0) | (F.col("found.n_soft") > max_soft)
    return judged.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        F.coalesce(verdict, F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        "found.n_strict",
        "found.n_soft",
    )
