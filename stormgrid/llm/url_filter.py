"""Allow and block rules for page addresses, looked up by their rarest literal token.

A rule names a host and the start of a path.  It becomes a regular expression and is filed under
that one of its literal tokens which the fewest addresses hold.  An address fetches only the rules
filed under its own tokens, and only those expressions run.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RULES = 200_000
TOKEN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Rule(NamedTuple):
    """What to do with addresses of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        """Matches the host and path of an address, written one after the other."""
        return rf"(?:[^/]*\.)?{re.escape(self.host)}{re.escape(self.path)}"

    @property
    def tokens(self) -> list[str]:
        """Tokens that every fitting address holds; the path's last one may go on in the address."""
        whole = re.findall(TOKEN, self.name)
        return whole if not self.path or not re.fullmatch(TOKEN, self.path[-1]) else whole[:-1]


def address_parts(url: str = "url") -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty for null or without ``://``."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def file_rules(rules: Iterable[Rule], frequency: dict[str, int]) -> dict[str, list[tuple[re.Pattern, Rule]]]:
    """File each rule under its token with the lowest frequency; rules without one under ``""``."""
    filed: dict[str, list[tuple[re.Pattern, Rule]]] = {}
    for rule in rules:
        token = min(rule.tokens, key=lambda t: (frequency.get(t, 0), t), default="")
        filed.setdefault(token, []).append((re.compile(rule.pattern, re.DOTALL), rule))
    return filed


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every page.

    The longest fitting rule decides; of equally long ones, a block rule before an allow rule.  Pages
    without a fitting rule get ``default`` and a null rule.  Rows with null or repeated keys are
    judged like any other.  The rules travel to every task, so there may be at most ``MAX_RULES``.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit the index")
    host, path = address_parts()
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    wanted = sorted({t for rule in rules for t in rule.tokens})
    held = F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(f"({TOKEN})"), 1))
    counts = parts.select(F.explode(F.array_intersect(held, F.lit(wanted))).alias("token")).groupBy("token").count() if wanted else None
    index = file_rules(rules, dict(counts.collect()) if wanted else {})

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for address in batch["host"] + batch["path"]:
                near = [entry for token in {"", *re.findall(TOKEN, address)} for entry in index.get(token, ())]
                fits = [rule for pattern, rule in near if pattern.match(address)]
                found.append(max(fits, key=lambda r: (len(r.name), r.verdict), default=None))
            batch["rule"] = [r and r.name for r in found]
            batch["verdict"] = [r.verdict if r else default for r in found]
            yield batch

    key = pages.schema["page_id"].dataType.simpleString()
    return parts.mapInPandas(judge, f"page_id {key}, host string, path string, rule string, verdict string")
