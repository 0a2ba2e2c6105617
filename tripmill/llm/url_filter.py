"""Allow or block URLs using a trie over reversed host labels and path segments.

A rule has a ``verdict`` (``allow`` or ``block``), a ``host`` and a ``path``. It matches its host and all subdomains
when its path is a prefix of the URL's path. The longest match takes precedence: longest host first, then longest
path. If the same host and path have both verdicts, ``block`` takes precedence.

A URL's host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased, and its path
runs from there up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.frames import materialise
from tripmill.llm.corpus import lower_ascii, null_to_empty
from tripmill.storage import unique_name

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
MAX_TRIE_RULES = 500_000
MAX_TRIE_BYTES = 32 * 1024 * 1024
MATCH_TYPE = "struct<rule:string,verdict:string>"

# Each trie node is a dict. A key's first character marks its type: host labels and complete path segments map to
# child nodes, while the last segment of a rule's path, matched as a prefix, maps to the rule and its verdict.
LABEL, SEGMENT, ENDING = ".", "/", "*"
SUFFIX_LENGTHS_KEY = ""


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """Build a trie from distinct ``(host, path, verdict)`` rules."""
    root: dict = {}
    for host, path, verdict in rules:
        *segments, last_segment = path.split("/")
        node = root
        for key in [
            *(LABEL + label for label in reversed(host.split("."))),
            *(SEGMENT + name for name in segments),
        ]:
            node = node.setdefault(key, {})
        node[ENDING + last_segment] = (host + path, verdict)
        node[SUFFIX_LENGTHS_KEY] = sorted(
            {*node.get(SUFFIX_LENGTHS_KEY, ()), len(last_segment)}
        )
    return root


def find_longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """Return the longest matching rule and its verdict. Rules are visited shortest first, so the last match is kept."""
    best_match = None
    host_node = trie
    segments = path.split("/")
    for label in reversed(host.split(".")):
        node = host_node = host_node.get(LABEL + label)
        if host_node is None:
            break
        for segment in segments:
            for length in node.get(SUFFIX_LENGTHS_KEY, ()):
                best_match = node.get(ENDING + segment[:length], best_match)
            node = node.get(SEGMENT + segment)
            if node is None:
                break
    return best_match


def _match_by_trie(located: DataFrame, rules: DataFrame, name: str) -> DataFrame:
    trie = located.sparkSession.sparkContext.broadcast(build_trie(rules.collect()))

    def match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = [
            find_longest_match(trie.value, *pair)
            for pair in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        ]
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    return located.withColumn(name, F.arrow_udf(match, MATCH_TYPE)("host", "path"))


def _match_by_join(located: DataFrame, rules: DataFrame, name: str) -> DataFrame:
    """Match rule sets too large to broadcast by exploding each URL into its candidate trie nodes and joining on them."""
    num_labels = F.size(F.split("host", r"\."))
    num_segments = F.size(F.split("path", "/"))
    max_labels, max_segments = rules.agg(F.max(num_labels), F.max(num_segments)).first()
    rule_nodes = rules.withColumn("depth", num_segments - 1).selectExpr(
        "host AS suffix",
        "depth",
        "substring_index(path, '/', depth) AS folder",
        "path AS prefix",
        "verdict",
    )
    candidates = (
        located.select("host", "path")
        .distinct()
        .withColumn(
            "labels",
            F.explode(F.sequence(F.lit(1), F.least(num_labels, F.lit(max_labels)))),
        )
        .withColumn(
            "depth",
            F.explode(
                F.sequence(F.lit(0), F.least(num_segments, F.lit(max_segments)) - 1)
            ),
        )
        .selectExpr(
            "*",
            "substring_index(host, '.', -labels) AS suffix",
            "substring_index(path, '/', depth) AS folder",
        )
    )
    match = F.struct(F.concat("suffix", "prefix").alias("rule"), "verdict")
    best_matches = (
        candidates.join(materialise(rule_nodes), ["suffix", "depth", "folder"])
        .filter(F.startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(F.max_by(match, F.struct("labels", F.length("prefix"))).alias(name))
    )
    return located.join(materialise(best_matches), ["host", "path"], "left").select(
        located["*"], name
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = ALLOW,
    max_trie_rules: int = MAX_TRIE_RULES,
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` (host and path; null if none matches) and ``verdict``.

    No rows are dropped. A rule with a null path matches every path, a rule without a host is ignored, and an invalid
    verdict raises ``ValueError``. Pages are not shuffled as long as the rules are small enough for a broadcast trie.
    """
    host = lower_ascii(F.col("host")).alias("host")
    path = null_to_empty("path").alias("path")
    cleaned_rules = rules.select(host, path, "verdict").filter(F.col("host") != "")
    is_invalid = ~null_to_empty("verdict").isin(ALLOW, BLOCK)
    size_expr = F.coalesce(F.sum(F.octet_length(F.concat("host", "path"))), F.lit(0))
    rule_count, rule_bytes, invalid_count = cleaned_rules.agg(
        F.count("*"), size_expr, F.count_if(is_invalid)
    ).first()
    if invalid_count or default not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict must be '{ALLOW}' or '{BLOCK}'")
    is_blocked = F.bool_or(F.col("verdict") == BLOCK)
    deduped_rules = cleaned_rules.groupBy("host", "path").agg(
        F.when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict")
    )

    url_parts = [
        F.regexp_extract(null_to_empty(url_col), HOST_AND_PATH, group)
        for group in (1, 2)
    ]
    parsed_pages = pages.withColumns(
        {"host": lower_ascii(url_parts[0]), "path": url_parts[1]}
    )
    match_rules = (
        _match_by_trie
        if rule_count <= max_trie_rules and rule_bytes <= MAX_TRIE_BYTES
        else _match_by_join
    )
    match_col = unique_name("match")
    result_cols = {
        "rule": F.col(match_col)["rule"],
        "verdict": F.coalesce(F.col(match_col)["verdict"], F.lit(default)),
    }
    return (
        match_rules(parsed_pages, deduped_rules, match_col)
        .withColumns(result_cols)
        .drop(match_col)
    )
