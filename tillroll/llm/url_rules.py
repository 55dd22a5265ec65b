"""Allow and block lists for URLs, looked up in a trie.

The trie leads over the labels of the host from the last one on, so a rule for
a host is met on the way to all its subdomains, and then over the segments of
the path.  The longest rule that fits decides.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlTrie:
    """Rules such as ``("block", "example.org/en/")`` by host and path.

    A path without a slash at its end also covers longer names: ``/en/1`` fits
    ``/en/12``.  Of a rule that is listed twice, the block entry counts.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root: dict = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            if not host or not slash or verdict not in ("allow", "block"):
                raise ValueError(f"not a rule: {verdict} {rule}")
            node = self.root
            for label in reversed(host.translate(str.maketrans(UPPER, LOWER)).split(".")):
                node = node.setdefault(("host", label), {})
            *segments, rest = path.split("/")
            for segment in segments:
                node = node.setdefault(("path", segment), {})
            starts = node.setdefault("starts", {})
            if starts.get(rest, ("", ""))[1] != "block":
                starts[rest] = (rule, verdict)

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits and its verdict."""
        best: tuple[str | None, str | None] = (None, None)
        if not path.startswith("/"):
            return best
        segments = path[1:].split("/")
        node = self.root
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            at = node
            for segment in segments:
                for rest, found in at.get("starts", {}).items():
                    if segment.startswith(rest) and len(found[0]) >= len(best[0] or ""):
                        best = found
                at = at.get(("path", segment))
                if at is None:
                    break
        return best


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty without a ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, parts, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    URLs that no rule fits, null and malformed ones among them, get the verdict
    ``otherwise`` and no rule.  Earlier columns of these names are replaced.
    The trie holds the given rules only and is broadcast.
    """
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([trie.value.find(h, p) for h, p in zip(hosts, paths)],
                            columns=["rule", "verdict"], dtype=object)

    host, path = url_parts(F.col(url))
    return (pages.withColumns({"host": host, "path": path}).withColumn("_found", judge("host", "path"))
            .withColumns({"rule": F.col("_found.rule"),
                          "verdict": F.coalesce("_found.verdict", F.lit(otherwise))}).drop("_found"))
