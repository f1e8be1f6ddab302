"""Judging web addresses by rules for hosts and a weighted vocabulary."""

from __future__ import annotations

from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One of these in an address rejects it.
STRICT = "porn xxx casino casinos poker viagra cialis escort escorts hentai gambling betting jackpot warez spam phishing malware".split()
#: Several different ones reject it.
SOFT = "free bet bets win bonus cheap pills loan loans dating adult sexy girls crack keygen torrent download cash prize deal deals farm hot replica".split()
SOFT_NEEDED = 2

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


class Rule(NamedTuple):
    """A verdict for a host, all its subdomains, and paths that start with `path`."""

    host: str
    path: str
    verdict: str


def parts_of(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path; both empty without `://`."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    ends = [rest.find(c) for c in "/?#"]
    cut = min((e for e in ends if e >= 0), default=len(rest))
    path = rest[cut:]
    tail = min((e for e in (path.find(c) for c in "?#") if e >= 0), default=len(path))
    return rest[:cut].translate(ASCII_LOWER), path[:tail]


class Judge:
    """Rules first, the longest that fits; otherwise the vocabulary decides."""

    def __init__(self, rules: list[Rule], strict: list[str], soft: list[str], needed: int):
        self.rules: dict[str, list[Rule]] = {}
        for rule in sorted(rules, key=lambda r: -len(r.host + r.path)):
            self.rules.setdefault(rule.host, []).append(rule)
        self.needed, self.terms = needed, ahocorasick.Automaton()
        for term in soft:
            self.terms.add_word(term, (term, 1))
        for term in strict:
            self.terms.add_word(term, (term, needed))
        if len(self.terms):
            self.terms.make_automaton()

    def rule(self, host: str, path: str) -> Rule | None:
        names = host.split(".")
        fits = [
            next((r for r in self.rules.get(".".join(names[i:]), ()) if path.startswith(r.path)), None)
            for i in range(len(names))
        ]
        return max((r for r in fits if r), key=lambda r: len(r.host + r.path), default=None)

    def weight(self, url: str) -> int:
        """Total weight of the different terms that stand between non-letters."""
        url, found = url.translate(ASCII_LOWER), {}
        for last, (term, weight) in self.terms.iter(url) if len(self.terms) else ():
            before, after = url[last - len(term) : last - len(term) + 1] if last >= len(term) else "", url[last + 1 : last + 2]
            if not before.isalpha() and not after.isalpha():
                found[term] = weight
        return sum(found.values())

    def __call__(self, url: str | None) -> tuple[str, str, str | None, str]:
        host, path = parts_of(url)
        if rule := self.rule(host, path):
            return host, path, rule.host + rule.path, rule.verdict
        return host, path, None, "block" if self.weight(url or "") >= self.needed else "allow"


def judged(
    pages: DataFrame, rules: list[Rule], url_col: str = "url",
    strict: list[str] = STRICT, soft: list[str] = SOFT, needed: int = SOFT_NEEDED,
) -> DataFrame:
    """Add the struct `judged` (host, path, rule, verdict) for every address.

    The longest rule that fits decides; `rule` is NULL where none does and
    the vocabulary decides instead. A NULL address, and one without `://`,
    has an empty host and path and fits no rule; what text it has is still
    searched. Other columns and repeated rows stay as they are.
    """

    def judge_all(urls: pa.Array) -> pa.Array:
        judge = Judge(rules, strict, soft, needed)
        rows = [judge(url.as_py()) for url in urls]
        columns = zip(*rows, strict=True) if rows else ((), (), (), ())
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], names=["host", "path", "rule", "verdict"])

    kind = "host string, path string, rule string, verdict string"
    return pages.withColumn("judged", F.arrow_udf(judge_all, kind)(F.col(url_col)))
