"""Allow and block rules for URLs, looked up in a trie.

The trie's first levels are host labels from the right (``com``, ``example``,
``www``), the next ones path segments, so one walk along a URL meets every
rule that fits it, and the last one met is the longest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import in_arrow, read_table

ALLOW, BLOCK = "allow", "block"

# Rules of the crawl: (verdict, host, path prefix).
CRAWL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

# Every task receives the whole trie; this many rules take a few hundred MB.
MAX_RULES = 500_000


@dataclass
class Node:
    hosts: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    # Rules that end inside the next path segment: their last characters and verdict.
    ends: dict[str, tuple[str, str]] = field(default_factory=dict)


class RuleTrie:
    """Finds the longest rule that fits a host and path.

    A rule fits its host and all subdomains, where the path starts with the
    rule's path.  A longer host wins over a longer path; of two equal rules
    with different verdicts, block wins.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root = Node()
        for count, (verdict, host, path) in enumerate(rules, 1):
            if count > MAX_RULES:
                raise ValueError(f"more than {MAX_RULES} URL rules")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.hosts.setdefault(label, Node())
            *whole, last = path.split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, Node())
            if node.ends.get(last, ("", ALLOW))[1] != BLOCK:
                node.ends[last] = (host.lower() + path, verdict)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The rule's text and verdict, or None."""
        found, node = None, self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.hosts.get(label)
            if node is None:
                break
            found = self._along(node, segments) or found
        return found

    @staticmethod
    def _along(node: Node, segments: list[str]) -> tuple[str, str] | None:
        found = None
        for segment in segments:
            if node.ends:
                fits = [end for end in node.ends if segment.startswith(end)]
                found = node.ends[max(fits, key=len)] if fits else found
            node = node.segments.get(segment)
            if node is None:
                break
        return found


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased, port and user included) and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"), slash + path


def judge_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str, str]] = CRAWL_RULES,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """One row per input row: ``id_column``, ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    URLs that no rule fits get the default verdict and a null rule; so do null
    URLs and those without ``://``, whose host and path are empty.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            parts = [split_url(url) for url in batch.column(1).to_pylist()]
            found = [trie.value.find(*part) or (None, default) for part in parts]
            yield {
                id_column: batch.column(0),
                "host": [host for host, _ in parts],
                "path": [path for _, path in parts],
                "rule": [rule for rule, _ in found],
                "verdict": [verdict for _, verdict in found],
            }

    source = pages.select(F.col(id_column).cast("long"), F.col(url_column).cast("string"))
    return in_arrow(source, f"{id_column} long, host string, path string, rule string, verdict string", rows)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl rules' verdict on every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
