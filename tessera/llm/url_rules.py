"""Allow and block rules for page addresses, looked up by their rarest token.

A rule list can hold many thousand patterns. Each is filed under the one of its
literal tokens that is rarest among the addresses at hand, so an address brings
up the few rules that share such a token with it, and only their regular
expressions run.

Rule lists are text files in the notation of common filter lists, one rule a line:

=================  ==========================================================
``/login^``        blocks addresses that contain ``/login`` and then a separator
``*``              any characters
``^``              a separator: none of letters, digits, ``_-.%``; or the end
``|x`` and ``x|``  ``x`` at the start (the host) and at the end of the address
``||x``            ``x`` at the start of the host or of one of its parent domains
``@@``             before a rule: an exception, which allows what others block
``!`` and ``[``    begin comments and headings
=================  ==========================================================
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import count
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

TOKEN = r"[0-9A-Za-z]+"
# Tokens that any match must hold whole: no letter, digit or wildcard touches them.
WHOLE_TOKEN = re.compile(r"(?<![0-9A-Za-z*])[0-9A-Za-z]+(?=[^0-9A-Za-z*])")
SEPARATOR = r"(?:[^\w.%-]|\Z)"
PARENT_DOMAIN = r"(?:[^/?#]*\.)?"
# Marks of rules about parts of a page, and about requests that a page makes.
ABOUT_CONTENT = re.compile(r"#[@?$%]*#|\$[a-z~][\w~=,|.-]*$")
COMMON_RULES = Path(__file__).with_name("common_url_rules.txt")
ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class SiteRule:
    """Holds for a host with all its subdomains, and paths that begin with the given one.

    ``site`` is host and path in one, such as ``example.org/en/``.
    """

    verdict: str
    site: str

    def expression(self) -> re.Pattern:
        return re.compile(PARENT_DOMAIN + re.escape(self.site))

    def tokens(self) -> list[str]:
        return [token.lower() for token in WHOLE_TOKEN.findall(self.site)]


@dataclass(frozen=True)
class PatternRule:
    """Holds for addresses that the pattern fits, in the notation above, A-Z in either case.

    Addresses begin with their host: the scheme is left out.
    """

    verdict: str
    pattern: str

    def _parts(self) -> tuple[str, str, str]:
        """The anchor at the start, the pattern itself, and the anchor at the end."""
        inner = self.pattern.lstrip("|")
        start = self.pattern[: len(self.pattern) - len(inner)][:2]
        return start, inner.rstrip("|"), "|" if inner.endswith("|") else ""

    def expression(self) -> re.Pattern:
        start, inner, end = self._parts()
        signs = {"*": ".*", "^": SEPARATOR}
        fitting = "".join(signs.get(part) or re.escape(part) for part in re.split(r"([*^])", inner))
        before = {"": ".*", "|": "", "||": PARENT_DOMAIN}[start]
        return re.compile(before + fitting + (r"\Z" if end else ""), re.DOTALL | re.IGNORECASE | re.ASCII)

    def tokens(self) -> list[str]:
        start, inner, end = self._parts()
        # An anchor bounds a token as a sign would; an open end lets it go on.
        bounded = ("|" if start else "*") + inner + (end or "*")
        return [token.lower() for token in WHOLE_TOKEN.findall(bounded)]


Rules = tuple[SiteRule | PatternRule, ...]


def parse_rules(lines: Iterable[str]) -> Rules:
    """The rules of a filter list; equal ones count once.

    Blank lines and comments are skipped, and so are rules that do not judge a
    page by its address: those that hide parts of a page (``##``), and those
    with options on who requests it (``$third-party``).
    """
    rules = {}
    for line in map(str.strip, lines):
        if line and line[0] not in "![" and not ABOUT_CONTENT.search(line):
            verdict, pattern = (ALLOW, line[2:]) if line.startswith("@@") else (BLOCK, line)
            if pattern.strip("|*"):
                rules[PatternRule(verdict, pattern)] = None
    return tuple(rules)


def common_rules() -> Rules:
    """Advertising, logins, shops, searches and downloads, which hold no text worth reading."""
    return parse_rules(COMMON_RULES.read_text("utf-8").splitlines())


class RuleIndex:
    """Finds the rules that hold for an address. ``counts``: how often each token occurs."""

    def __init__(self, rules: Rules, counts: dict[str, int]) -> None:
        self.by_token = defaultdict(list)
        for rule in rules:
            rarest = min(rule.tokens(), key=lambda token: (counts.get(token, 0), token), default=None)
            self.by_token[rarest].append((rule.expression(), rule))
        self.always = self.by_token.pop(None, [])
        self.tokens = re.compile(TOKEN).findall

    def judge(self, address: str) -> tuple[str | None, str]:
        """The site rule that decides, if any, and the verdict.

        The longest site rule wins, the first of equally long ones. Without one,
        an allowing pattern wins over a blocking one, and what no rule touches
        is allowed.
        """
        by_token = self.by_token
        tokens = {token.lower() for token in self.tokens(address)}
        fitting = [
            rule
            for rules in (self.always, *(by_token[token] for token in tokens if token in by_token))
            for expression, rule in rules
            if expression.match(address)
        ]
        sites = [rule for rule in fitting if isinstance(rule, SiteRule)]
        if sites:
            longest = min(sites, key=lambda rule: (-len(rule.site), rule.site))
            return longest.site, longest.verdict
        verdicts = {rule.verdict for rule in fitting}
        return None, BLOCK if verdicts == {BLOCK} else ALLOW


def split_url(url: str | None) -> tuple[str, str, str]:
    """Host (A-Z in lower case), path, and the rest; all empty without ``://``."""
    _, found, address = (url or "").partition("://")
    if not found:
        return "", "", ""
    host = re.match("[^/?#]*", address)[0]
    path = re.match("[^?#]*", address[len(host) :])[0]
    lowered = re.sub("[A-Z]+", lambda part: part[0].lower(), host)
    return lowered, path, address[len(host) + len(path) :]


@lru_cache(maxsize=1)
def _index(rules: Rules, counts: tuple[tuple[str, int], ...]) -> RuleIndex:
    return RuleIndex(rules, dict(counts))


def judge_urls(pages: DataFrame, rules: Rules) -> DataFrame:
    """``pages`` with host, path, rule and verdict, replacing columns of those names.

    The rules go to every task, so their list has to fit there. Token counts
    come from all urls, but only of tokens that occur in rules. A url that is null or has no ``://`` has an empty host and path and is allowed
    unless a rule without tokens blocks it.
    """
    known = sorted({token for rule in rules for token in rule.tokens()})
    found = F.explode(F.regexp_extract_all("url", F.lit(f"({TOKEN})")))
    tokens = pages.select(found.alias("found")).select(F.lower("found").alias("token"))
    counted = tokens.where(F.col("token").isin(known)).groupBy("token").count().collect()
    counts = tuple(sorted((row.token, row["count"]) for row in counted))
    names = ["host", "path", "rule", "verdict"]

    @F.arrow_udf(StructType([StructField(name, StringType()) for name in names]))
    def judged(urls: pa.Array) -> pa.Array:
        index, found = _index(rules, counts), []
        for url in urls.to_pylist():
            host, path, rest = split_url(url)
            found.append((host, path, *index.judge(host + path + rest)))
        columns = zip(*found, strict=True) if found else [[]] * len(names)
        return pa.StructArray.from_arrays([pa.array(column, pa.string()) for column in columns], names)

    taken = {name.lower() for name in pages.columns}
    passing = next(name for name in map("judged_{}".format, count()) if name not in taken)
    new = {name: F.col(f"{passing}.{name}") for name in names}
    return pages.withColumn(passing, judged("url")).withColumns(new).drop(passing)
