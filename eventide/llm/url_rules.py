"""Allow and block rules for URLs, looked up in a trie over reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A list of rules is sent to every worker; longer ones are refused.
MOST_RULES = 2_000_000


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A to Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_trie(rules: dict[str, str]) -> dict:
    """A trie of ``rules``, from ``host/path`` to a verdict.

    Labels of the host lead down from the last to the first; from any of them, whole segments of the path do. What a rule
    has after its last ``/`` is kept as an ending of its node, since a path need only start with it.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MOST_RULES} can be sent to every worker")
    root: dict = {"labels": {}}
    for rule, verdict in rules.items():
        host, _, path = rule.partition("/")
        node = root
        for label in reversed(host.lower().split(".")) if host else ():
            node = node["labels"].setdefault(label, {"labels": {}})
        *segments, ending = path.split("/")
        node = node.setdefault("path", {"segments": {}, "endings": {}})
        for segment in segments:
            node = node["segments"].setdefault(segment, {"segments": {}, "endings": {}})
        node["endings"][ending] = (rule, verdict)
    return root


def _on_path(node: dict, segments: list[str]) -> tuple[str, str] | None:
    """The longest rule below ``node`` with which the path starts."""
    found = None
    for i, segment in enumerate(segments):
        fits = [e for e in node["endings"] if segment.startswith(e)]
        if fits:
            found = node["endings"][max(fits, key=len)]
        # The last segment has no ``/`` after it and so leads no further.
        if i == len(segments) - 1 or segment not in node["segments"]:
            break
        node = node["segments"][segment]
    return found


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The rule and verdict for a URL: of the fitting rules, the one with most host labels, then the longest path."""
    if not path.startswith("/"):
        return None
    segments, node, found = path[1:].split("/"), trie, None
    for label in (None, *reversed(host.split("."))):
        if label is not None:
            node = node["labels"].get(label)
            if node is None:
                break
        if "path" in node:
            found = _on_path(node["path"], segments) or found
    return found


def with_verdicts(pages: DataFrame, rules: dict[str, str], *, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, from its column ``url``.

    ``rules`` maps ``host/path`` to a verdict. A rule fits its host and all subdomains if the URL's path starts with the
    rule's. A URL that no rule fits gets ``default`` and no rule; one without ``://`` has an empty host and path.
    """
    new = ("host", "path", "rule", "verdict")
    sent = pages.sparkSession.sparkContext.broadcast(rule_trie(rules))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = (c.to_pylist() for c in batch.columns[-2:])
            found = [longest_match(sent.value, h, p) or (None, default) for h, p in zip(hosts, paths)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.string())],
                names=[*others, *new])

    others = [c for c in pages.columns if c not in new]
    url = F.col("url").cast("string")
    rows = pages.select(*others, host_of(url).alias("host"), path_of(url).alias("path"))
    text = F.lit(None).cast("string")
    schema = pages.select(*others, *[text.alias(c) for c in new]).schema
    return rows.mapInArrow(judge, schema)
