import random

from mastgrid.llm.queries import URL_RULES
from mastgrid.llm.url_filter import compute_alias_classes, filter_urls
from mastgrid.scratch import workspace
from tests.llm.corpus import connected_components, table, collect_sorted

PAGES_SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "host string, path string, verdict string"


def make_canonical_html(target):
    return f'<html><head><link href="{target}" REL="canonical"></head>'


def test_applies_longest_matching_rule_for_host_or_parent_domain(spark):
    cases = [
        (
            "HTTP://WWW.Example.NET/en/A?q=/de/#x",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net?next=/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "http://É.example.com/de/\n://x",
            "É.example.com",
            "/de/\n://x",
            "example.com/de/",
            "block",
        ),
        ("x\n://a.org/fr/#/", "a.org", "/fr/", "org/fr/", "allow"),
        ("http://ab.org/fr/", "ab.org", "/fr/", "org/fr/", "allow"),
        ("http://ab.org/es/", "ab.org", "/es/", "ab.org/", "block"),
        ("file:///etc", "", "/etc", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    page_ids = [*range(len(cases)), None, None]
    cases += [cases[1]] * 2
    pages_df = table(
        spark,
        [(page_id, case[0], None, "h", 0) for page_id, case in zip(page_ids, cases)],
        f"{PAGES_SCHEMA}, host string, rule int",
    )
    rules_df = table(
        spark,
        [
            *URL_RULES,
            *URL_RULES,
            ("AB.org", "/", "block"),
            (None, "/", "block"),
            ("org", None, "block"),
        ],
        RULES_SCHEMA,
    )
    assert collect_sorted(filter_urls(pages_df, rules_df).drop("alias_class")) == [
        (page_id, *case[1:]) for page_id, case in zip(page_ids, cases)
    ]


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    cases = [
        (
            "http://a.com/1",
            "x" * 2_000_000 + make_canonical_html("https://BAD.net/x#top"),
            "block",
        ),
        ("https://a.com/2", "<META content='0; URL=/1' http-equiv=refresh>", "block"),
        ("http://a.com/deep/er/3", make_canonical_html("../.././2"), "block"),
        ("http://a.com/deep/er/3?a=1&b=2", make_canonical_html("3"), "block"),
        ("http://b.com", make_canonical_html("//a.com/deep/er/3?a=1&amp;b=2"), "block"),
        ("http://b.com?page=2", None, "allow"),
        (
            "http://c.com/",
            f"<!-- {make_canonical_html('http://bad.net/x')} --><script>{make_canonical_html('//bad.net/x')}</script>",
            "allow",
        ),
        ("http://c.com/mail", make_canonical_html("mailto:bad.net/x"), "allow"),
        ("http://moved.com/", None, "block"),
        ("http://d.com/", make_canonical_html("http://other.net/"), "allow"),
        ("http://other.net/", make_canonical_html("http://good.org/fr/"), "block"),
        ("http://good.org/fr/", make_canonical_html(""), "allow"),
        (None, make_canonical_html("http://bad.net/x"), "allow"),
        ("http://home.com", make_canonical_html("https://bad.net"), "block"),
        ("https://home.com/", None, "block"),
        (
            "http://e.com/",
            "<link rel=canonical> takes href=//bad.net/x as its target",
            "allow",
        ),
    ]
    redirects = [
        ("http://old.net/", "http://hop.com/"),
        ("http://hop.com/", "//moved.com/"),
        (None, "/"),
        ("http://c.com/", None),
    ]
    pages_df = table(
        spark,
        [(page_id, *case[:2]) for page_id, case in enumerate(cases)],
        PAGES_SCHEMA,
    )
    actual = collect_sorted(
        filter_urls(
            pages_df,
            table(spark, URL_RULES, RULES_SCHEMA),
            table(spark, redirects, "url string, location string"),
        )
    )
    assert [row[4] for row in actual] == [case[2] for case in cases]
    assert [row[5] for row in actual[:6]] == ["a.com/1"] * 5 + [None]


def test_alias_classes_match_connected_components_for_chains_stars_and_cycles(spark):
    nodes = [f"n{i}" for i in range(400)]
    random.Random(0).shuffle(nodes)
    edges = [
        *zip(nodes[:200], nodes[1:201]),
        *((node, nodes[201]) for node in nodes[202:390]),
    ]
    edges += zip(nodes[390:], [*nodes[391:], nodes[390]])
    with workspace(spark) as store:
        classes_df = compute_alias_classes(
            table(
                spark, [*edges, ("self", "self"), ("n1", None)], "a string, b string"
            ),
            store,
        )
        assert dict(classes_df.collect()) == connected_components(nodes, edges)
