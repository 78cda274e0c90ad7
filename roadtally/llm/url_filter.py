"""URL allowlist and blocklist filtering, using a trie over reversed host labels and path segments."""

from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm.frames import null_safe_join, unique_column_name
from roadtally.llm.urls import url_host, url_path
from roadtally.llm.words import ascii_lower
from roadtally.sources.workspace import stage_to_parquet

ALLOW, BLOCK = "allow", "block"
# Approximate memory used by one trie node in a Python worker, excluding its label.
_NODE_BYTES = 200


@dataclass(frozen=True)
class RuleTrie:
    """A trie of URL rules, keyed by reversed host labels followed by path segments.

    Nodes are integer IDs and all edges share one flat dictionary, which is compact and can be pickled at any depth.
    A rule's last path segment may be a prefix of the URL's segment, so it is stored separately with its length.
    """

    edges: dict[tuple[int, str], int] = field(default_factory=dict)
    endings: dict[tuple[int, str], tuple[str, str]] = field(default_factory=dict)
    lengths: dict[int, tuple[int, ...]] = field(default_factory=dict)

    def add(self, host: str, path: str, verdict: str) -> None:
        """Insert a rule, replacing any existing rule for the same host and path."""
        *directories, last_segment = path.split("/")
        node = 0
        for label in (
            *_reversed_host_labels(host),
            *(f"{directory}/" for directory in directories),
        ):
            node = self.edges.setdefault((node, label), len(self.edges) + 1)
        self.endings[node, last_segment] = (host + path, verdict)
        self.lengths[node] = tuple(
            sorted({*self.lengths.get(node, ()), len(last_segment)}, reverse=True)
        )

    def longest_match(self, host: str, path: str) -> tuple[str, str] | None:
        """Return (rule, verdict) for the match with the longest host, then the longest path, or None."""
        segments = path.split("/")
        for host_node in reversed(self._walk(0, _reversed_host_labels(host))):
            path_nodes = self._walk(
                host_node, (f"{directory}/" for directory in segments[:-1])
            )
            for node, segment in reversed(
                list(zip(path_nodes, segments, strict=False))
            ):
                for length in self.lengths.get(node, ()):
                    if rule := self.endings.get((node, segment[:length])):
                        return rule
        return None

    def _walk(self, node: int, labels: Iterable[str]) -> list[int]:
        nodes = [node]
        for label in labels:
            if (nodes[-1], label) not in self.edges:
                break
            nodes.append(self.edges[nodes[-1], label])
        return nodes


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    trie_bytes: int = 128 << 20,
) -> DataFrame:
    """Match each row's `url` against `rules` (rule, verdict) and add host, path, rule and verdict columns.

    A rule is a host and a path prefix, such as `example.org/en/1`. It matches URLs on that host or its subdomains
    whose path starts with the prefix; a rule without a host matches all hosts. The longest host takes precedence,
    then the longest path, then block over allow. If no rule matches, rule is null and verdict is `default`.

    The trie is broadcast if its estimated size is at most `trie_bytes`. Larger rule sets fall back to
    a join on host, with the same result.

    A null URL, or one without `://`, has an empty host and path. Null rules are ignored, and a verdict
    other than allow or block raises ValueError. Duplicate rows and other columns are preserved, but existing
    columns with the four output names are replaced. Empty input gives an empty result.
    """
    rules = _parse_rules(rules)
    node_count = F.size(F.split(F.concat("rule_host", "rule_path"), "[./]")) + 2
    estimated_bytes, invalid_count = rules.agg(
        F.sum(
            node_count * _NODE_BYTES
            + 2 * F.octet_length(F.concat("rule_host", "rule_path"))
        ),
        F.count_if(~F.col("known")),
    ).first()
    if invalid_count or default not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict must be {ALLOW} or {BLOCK}")
    match_col = unique_column_name("match", pages.columns)
    url_parts = {"host": url_host("url"), "path": url_path("url")}
    parsed_pages = pages.drop(*url_parts, "rule", "verdict").withColumns(url_parts)
    matcher = _match_by_trie if (estimated_bytes or 0) <= trie_bytes else _match_by_join
    verdict = F.coalesce(F.col(match_col)["verdict"], F.lit(default))
    return (
        matcher(parsed_pages, rules, match_col)
        .withColumns({"rule": F.col(match_col)["rule"], "verdict": verdict})
        .drop(match_col)
    )


def _parse_rules(rules: DataFrame) -> DataFrame:
    """Parse and deduplicate rules by host and path. "block" sorts after "allow", so `max` gives it precedence."""
    host = F.substring_index("rule", "/", 1)
    return stage_to_parquet(
        rules.filter(F.col("rule").isNotNull())
        .groupBy(
            ascii_lower(host).alias("rule_host"),
            F.substr("rule", F.length(host) + 1).alias("rule_path"),
        )
        .agg(
            F.max("verdict").alias("verdict"),
            F.every(F.col("verdict").isin(ALLOW, BLOCK).eqNullSafe(True)).alias(
                "known"
            ),
        )
    )


def _match_by_trie(placed: DataFrame, rules: DataFrame, name: str) -> DataFrame:
    trie = RuleTrie()
    for rule in rules.drop("known").collect():
        trie.add(*rule)
    # Broadcast plain dictionaries, because executors unpickle the broadcast without this package.
    trie_broadcast = placed.sparkSession.sparkContext.broadcast(vars(trie))

    @F.arrow_udf("struct<rule string, verdict string>")
    def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = map(
            RuleTrie(**trie_broadcast.value).longest_match,
            hosts.to_pylist(),
            paths.to_pylist(),
        )
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    return placed.withColumn(
        name, longest_match(F.make_valid_utf8("host"), F.make_valid_utf8("path"))
    )


def _match_by_join(placed: DataFrame, rules: DataFrame, name: str) -> DataFrame:
    """Match rules by joining on host suffix and path prefix, trying only the prefix lengths that suffix's rules use."""
    label_count = F.size(F.split("host", r"\."))
    suffixes = F.array_distinct(
        F.transform(
            F.sequence(F.lit(0), label_count), lambda count: _host_suffix("host", count)
        )
    )
    prefix_lengths = rules.select(
        "rule_host", F.length("rule_path").alias("length")
    ).distinct()
    candidate = F.struct(
        F.length("rule_host"),
        "length",
        F.concat("rule_host", "rule_path").alias("rule"),
        "verdict",
    )
    best_matches = stage_to_parquet(
        placed.select("host", "path")
        .distinct()
        .withColumn("rule_host", F.explode(suffixes))
        .join(prefix_lengths, "rule_host")
        .filter(F.col("length") <= F.length("path"))
        .withColumn("rule_path", F.left("path", "length"))
        .join(rules, ["rule_host", "rule_path"])
        .groupBy("host", "path")
        .agg(F.max(candidate).alias(name))
    )
    return null_safe_join(placed, best_matches, ["host", "path"], "left")


def _host_suffix(host_col: str, label_count: Column) -> Column:
    return F.call_function("substring_index", F.col(host_col), F.lit("."), -label_count)


def _reversed_host_labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []
