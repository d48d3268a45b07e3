"""URL filters whose rules are found by their rarest literal token.

Running every pattern on every address costs rules times addresses. Here each
rule is filed under one literal token that any matching address must hold,
the one that the fewest addresses have. An address looks up its own tokens
and runs only the regular expressions it finds there.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import small_table

TOKEN = re.compile("[a-z0-9]+")
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class UrlRule:
    """One pattern with the literal tokens that every match contains.

    ``pattern`` is searched in ``host + path + rest``, the address after its
    ``://`` with a lower-case host. ``site`` rules outrank the others, and
    longer names outrank shorter ones.
    """

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    site: bool = False


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for ``host/path``: that host and its subdomains, paths with that start."""
    host, slash, path = site.partition("/")
    whole = TOKEN.findall(host) + TOKEN.findall(path[: path.rfind("/") + 1].translate(ASCII_LOWER))
    return UrlRule(site, rf"\A(?:[^/?#]*\.)?{re.escape(host + slash + path)}", tuple(whole), verdict, True)


def token_rule(name: str, pattern: str, tokens: str, verdict: str = "block") -> UrlRule:
    """A general pattern with its literal tokens given as text."""
    return UrlRule(name, pattern, tuple(tokens.split()), verdict)


# Addresses that seldom lead to prose worth keeping.
PAGE_RULES = [
    token_rule("paged listing", r"[?&]page=\d+", "page"),
    token_rule("login page", r"/login(?:[/?#.]|\Z)", "login"),
    token_rule("shopping cart", r"/cart(?:[/?#.]|\Z)", "cart"),
    token_rule("search results", r"/search(?:[/?#.]|\Z)", "search"),
    token_rule("session id", r"[?&;]sessionid=", "sessionid"),
    token_rule("feed", r"/feed/?(?:[?#]|\Z)", "feed"),
    token_rule("casino", r"(?:\A|[./-])casino(?:[./?#-]|\Z)", "casino"),
    token_rule("adult site", r"(?:\A|[./-])porn(?:[./?#-]|\Z)", "porn"),
]


def judge_urls(
    pages: DataFrame, rules: list[UrlRule], url: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """``pages`` with a new column ``judged``: host, path, rule and verdict.

    An input column of that name is replaced.

    ``rule`` names the site rule that decided and is NULL where none fits;
    ``reason`` names the general pattern that decided then. Addresses that no
    rule fits get ``otherwise``. NULL and texts without ``://`` have an empty
    host and path and are blocked, since nothing can be fetched from them.
    """
    index = rarest_token_index(pages.select(F.col(url).alias("url")), rules)

    @F.pandas_udf("host string, path string, rule string, reason string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        filed = {token: [(r, re.compile(r.pattern)) for r in found] for token, found in index.items()}
        for urls in batches:
            yield pd.DataFrame(
                [_judge(u, filed, otherwise) for u in urls],
                columns=["host", "path", "rule", "reason", "verdict"],
            )

    return pages.withColumn("judged", judge(F.col(url)))


def split_url(url: str | None) -> tuple[str, str, str]:
    """Host (A-Z in lower case), path, and the rest from ``?`` or ``#`` on."""
    before, mark, after = (url or "").partition("://")
    if not mark:
        return "", "", ""
    host = re.match(r"[^/?#]*", after)[0]
    path = re.match(r"[^?#]*", after[len(host) :])[0]
    return host.translate(ASCII_LOWER), path, after[len(host) + len(path) :]


def _judge(url: str | None, filed: dict, otherwise: str) -> tuple:
    host, path, rest = split_url(url)
    if not host and not path:
        return host, path, None, "no address", "block"
    address = host + path + rest
    tokens = {"", *TOKEN.findall(address.translate(ASCII_LOWER))}
    fits = [r for t in tokens for r, pattern in filed.get(t, ()) if pattern.search(address)]
    if not fits:
        return host, path, None, None, otherwise
    best = max(fits, key=lambda r: (r.site, len(r.name), r.name))
    return host, path, *((best.name, None) if best.site else (None, best.name)), best.verdict


def rarest_token_index(urls: DataFrame, rules: list[UrlRule]) -> dict[str, list[UrlRule]]:
    """Rules by the token of theirs that the fewest addresses hold.

    Only tokens that occur in rules are counted, over all addresses. Rules
    without a literal token are filed under the empty token, which every
    address has.
    """
    literals = sorted({t for r in rules for t in r.tokens})
    found = {}
    if literals:
        tokens = F.array_distinct(F.regexp_extract_all(F.lower("url"), F.lit("([a-z0-9]+)"), 1))
        counts = (
            urls.select(F.explode(tokens).alias("token"))
            .join(small_table(urls.sparkSession, [(t,) for t in literals], "token string"), "token")
            .groupBy("token")
            .count()
        )
        found = {r["token"]: r["count"] for r in counts.collect()}
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (found.get(t, 0), t), default="")].append(rule)
    return dict(index)
