from itertools import product

import pytest

from sensorlens.llm.jobs import URL_RULES
from sensorlens.llm.url_filter import filter_urls
from sensorlens.session import create_small_df
from tests.llm.corpus import plan_uses_python, with_conflicting_columns
from tests.rows import collect_sorted_tuples

# All URLs in this module are synthetic.


def judged(spark, rows, rules=URL_RULES, **options):
    pages_df = with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string")
    )
    return filter_urls(
        pages_df,
        create_small_df(spark, rules, "verdict string, host string, path string"),
        **options,
    )


@pytest.mark.parametrize("options", [{}, {"prefix_bytes": 1}, {"broadcast_bytes": 0}])
def test_longest_matching_rule_wins_despite_hash_prefix_collisions(spark, options):
    rules = [
        *URL_RULES,
        ("block", "a.org", "/e"),
        ("allow", "org", ""),
        ("block", "x.www.example.com", "/en/a/"),
    ]
    rules += [("block", f"site{i}.test", "/") for i in range(600)]
    hosts = [
        "com",
        "example.com",
        "badexample.com",
        "x.www.example.com",
        "www.example.com",
        "a.b.net",
        "a.org",
        "xnet",
    ]
    urls = list(
        product(
            [*hosts, "example.com:80", ".com", "com.", ""],
            ["", "/", "/en", "/en/", "/en/a/b", "/es/", "/EN/"],
        )
    )
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            (h + p, v)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append(
            (
                page_id,
                host,
                path,
                *max(
                    matching_rules,
                    key=lambda rule: len(rule[0]),
                    default=(None, "allow"),
                ),
            )
        )
    result_df = judged(
        spark,
        enumerate(f"https://{host}{path}?to=/fr/" for host, path in urls),
        rules,
        **options,
    )
    assert collect_sorted_tuples(result_df) == expected and not plan_uses_python(
        result_df
    )


def test_edge_case_urls(spark):
    deep_host = "a." * 50_000 + "net"
    deep_path = "/fr" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, "example.com/en/"),
        (4, "x://É.NET/es/#a://b"),
        (4, "x://É.NET/es/"),
        (5, "a://b?c/d"),
    ]
    assert collect_sorted_tuples(
        judged(spark, [*rows, (None, f"http://{deep_host}{deep_path}")])
    ) == [
        (None, deep_host, deep_path, "net/fr/", "block"),
        *((page_id, "", "", None, "allow") for page_id in (1, 2, 3)),
        *[(4, "É.net", "/es/", "net/es/", "block")] * 2,
        (5, "b", "", None, "allow"),
    ]


def test_every_duplicate_row_gets_a_verdict(spark):
    result_df = judged(spark, [(1, "h://a.net/es/")] * 20_001 + [(None, None)] * 10_000)
    assert collect_sorted_tuples(result_df.groupBy("page_id", "verdict").count()) == [
        (None, "allow", 10_000),
        (1, "block", 20_001),
    ]


def test_block_takes_precedence_among_equal_length_rules(spark):
    rules = [
        ("allow", "A.com", "/"),
        ("block", "com", "/b/"),
        ("allow", "org", None),
        ("block", "org", ""),
    ]
    result_df = judged(
        spark, enumerate(["h://a.com/b/", "h://a.com/c/", "h://org"]), rules
    )
    assert collect_sorted_tuples(result_df, "page_id", "rule", "verdict") == [
        (0, "com/b/", "block"),
        (1, "a.com/", "allow"),
        (2, "org", "block"),
    ]


def test_empty_inputs_and_invalid_rules(spark):
    assert collect_sorted_tuples(judged(spark, [])) == []
    assert collect_sorted_tuples(
        judged(spark, [(1, "h://a/")], [], default="block")
    ) == [(1, "a", "/", None, "block")]
    for rule in [("maybe", "com", "/"), ("block", None, "/"), ("block", "com", "en")]:
        with pytest.raises(ValueError, match="not a usable rule"):
            judged(spark, [], [rule])
