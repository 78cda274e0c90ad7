"""Tests for the URL rule trie and its join fallback for large rule lists, against a brute-force reference."""

import random
import re

import pytest

from roadtally.llm.url_filter import apply_url_rules
from tests.building import make_df
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.corpus import with_conflicting_columns

RULES_SCHEMA = "rule STRING, verdict STRING"


def brute_force_verdict(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    candidates = [(-1, -1, "block", None)]
    for rule, verdict in rules:
        domain, prefix = re.fullmatch("([^/]*)(.*)", rule).groups()
        domain = domain.encode().lower().decode()
        if (not domain or f".{host}".endswith(f".{domain}")) and path.startswith(
            prefix
        ):
            candidates.append((len(domain), len(prefix), verdict, domain + prefix))
    *_, verdict, rule = max(candidates)
    return url, host, path, rule, verdict


@pytest.mark.parametrize("trie_bytes", [1 << 20, 0])
def test_applies_longest_matching_rule(spark, trie_bytes):
    def random_address(part_limit):
        host = ".".join(
            rng.choices(
                ["a", "b", "ab", "A", "É", ""],
                [5, 5, 2, 1, 1, 1],
                k=rng.randrange(part_limit),
            )
        )
        return host + "".join(
            f"/{part}"
            for part in rng.choices(
                ["x", "xy", "X", "", "é"], k=rng.randrange(part_limit)
            )
        )

    rng = random.Random(3)
    rules = [
        (rule, rng.choice(["allow", "block"]))
        for rule in (random_address(4) for _ in range(150))
        if len(rule) > 2
    ]
    urls = [
        f"https://{random_address(6)}{rng.choice(['', '?/x', '#/x'])}"
        for _ in range(2000)
    ] + [None, "", "a.b/x", None]
    pages = with_conflicting_columns(
        make_df(spark, zip(urls), "url STRING")
    ).withColumnRenamed("tile", "a.b")
    result = apply_url_rules(
        pages,
        make_df(spark, [*rules, (None, None)], RULES_SCHEMA),
        default="block",
        trie_bytes=trie_bytes,
    )
    expected = [brute_force_verdict(url, rules) for url in urls]
    assert len({row[3] for row in expected}) > 40
    assert_rows_equal(result.select("url", "host", "path", "rule", "verdict"), expected)
    assert result.columns == [
        *pages.drop("host").columns,
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert ("Join" in get_physical_plan(result)) == (trie_bytes == 0)


def test_empty_rules_allow_all_and_invalid_verdict_raises(spark):
    pages = make_df(spark, [("http://a.example/" + "x/" * 50_000,)], "url STRING")
    assert_rows_equal(
        apply_url_rules(pages, make_df(spark, [], RULES_SCHEMA)).select(
            "rule", "verdict"
        ),
        [(None, "allow")],
    )
    with pytest.raises(ValueError, match="allow or block"):
        apply_url_rules(pages, make_df(spark, [("example/", "Block")], RULES_SCHEMA))
