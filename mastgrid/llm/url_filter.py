"""URL filtering that propagates blocks to a page's aliases through redirects and canonical links.

Rules apply directly to the URLs they match. Redirects and canonical links group URLs into alias classes, the
connected components of the link graph. A URL that matches no rule is blocked if its class contains a blocked URL
and no explicitly allowed one. Only DataFrame operations are used; no Python runs on the executors.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from mastgrid.operators.skew import skew_join
from mastgrid.scratch import Materializer, stored, workspace

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"(?s)^.*?://([^/?#]*)([^?#]*)([^#]*)"
_CANONICAL_TAG_PATTERN = (
    r"""(?i)<link\s[^<>]*?(?<![\w-])rel\s*=\s*["']?canonical(?=["'\s/>])[^<>]*"""
)
_REFRESH_TAG_PATTERN = (
    r"""(?i)<meta\s[^<>]*?(?<![\w-])http-equiv\s*=\s*["']?refresh(?=["'\s/>])[^<>]*"""
)
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_META_REFRESH_URL_PATTERN = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""

# Browsers do not parse comments or scripts as markup. If unclosed, they extend to the end of the page.
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matching ``rule``, ``verdict`` and ``alias_class``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its host and all
    subdomains by path prefix. The longest rule takes precedence, and ties resolve to allow. Links come from the
    canonical and refresh tags in ``html``, and from ``redirects`` with ``url`` and ``location``, such as a crawl's
    3xx responses. They may pass through URLs that are not in ``pages``. ``alias_class`` is the smallest address in a
    linked page's class. Addresses ignore the scheme and fragment, and a bare host is equivalent to its root path.

    A URL that is null or lacks ``://`` has an empty host and path, has no links and is allowed. Rules containing a
    null are ignored. Duplicate rows are preserved, and extra columns are ignored.
    """
    with workspace(pages.sparkSession) as materialize:
        parsed = materialize(
            pages.select(
                "page_id",
                *_parse_url_columns(col("url")),
                _extract_link_targets().alias("targets"),
            )
        )
        references = parsed.select(
            "address", "host", "path", explode("targets").alias("target")
        )
        if redirects is not None:
            references = references.union(
                redirects.select(*_parse_url_columns(col("url")), "location")
            )
        links = references.where("host != ''").select(
            col("address").alias("a"), _resolve_target_url().alias("b")
        )

        members = compute_alias_classes(links, materialize).select(
            *_parse_url_columns(expr("'://' || node")), "alias_class"
        )
        members = materialize(
            _with_matching_rule(materialize(members), rules, materialize)
        )
        # "allow" sorts before "block", so taking the minimum verdict gives an explicit allow precedence.
        class_verdicts = members.groupBy("alias_class").agg(
            F.min("verdict").alias("inherited")
        )
        inherited_verdicts = skew_join(members, class_verdicts, ["alias_class"]).select(
            "address", "alias_class", "inherited"
        )
        return stored(
            skew_join(
                materialize(
                    _with_matching_rule(parsed.drop("targets"), rules, materialize)
                ),
                inherited_verdicts,
                ["address"],
                "left",
            )
            .withColumn("verdict", coalesce("verdict", "inherited", lit(ALLOW)))
            .select("page_id", "host", "path", "rule", "verdict", "alias_class")
        )


def compute_alias_classes(links: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``node`` linked to another by an edge ``a``, ``b`` to ``alias_class``, its component's smallest node.

    Each round draws a new pseudo-random order and contracts every node into the first among itself and its
    neighbours. This shrinks any graph by a constant factor, so even a long chain takes a logarithmic number of rounds.
    """
    symmetric_edges = inline(expr("array(struct(a, b), struct(b AS a, a AS b))"))
    merge_history = []
    while not (
        edges := materialize(links.where("a != b").select(symmetric_edges).distinct())
    ).isEmpty():
        node_rank, neighbour_rank = (
            struct(
                xxhash64(lit(len(merge_history)), endpoint).alias("draw"),
                col(endpoint).alias("into"),
            )
            for endpoint in "ab"
        )
        merges = materialize(
            edges.groupBy("a").agg(
                F.min(least(node_rank, neighbour_rank))["into"].alias("into")
            )
        )
        merge_history.append(merges)
        partially_relabelled = materialize(
            skew_join(edges.where("a < b"), merges, ["a"]).selectExpr(
                "b AS a", "into AS b"
            )
        )
        links = skew_join(partially_relabelled, merges, ["a"]).selectExpr(
            "into AS a", "b"
        )

    roots = edges.selectExpr("a AS into", "b AS root")
    for merges in reversed(merge_history):
        roots = materialize(
            skew_join(merges, roots, ["into"], "left").selectExpr(
                "a AS into", "nvl(root, into) AS root"
            )
        )
    component_labels = roots.groupBy("root").agg(F.min("into").alias("alias_class"))
    return skew_join(roots, component_labels, ["root"]).selectExpr(
        "into AS node", "alias_class"
    )


def _parse_url_columns(url: Column) -> list[Column]:
    """Parse a URL into ``address`` (host, path and query), ``host`` and ``path`` columns."""
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    host = _lower_ascii(host)
    address = concat(
        host, when((path == "") & (host != ""), "/").otherwise(path), query
    )
    return [address.alias("address"), host.alias("host"), path.alias("path")]


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_link_targets() -> Column:
    """Extract the unresolved targets of the first canonical link and the first refresh tag in ``html``."""
    markup = regexp_replace("html", _COMMENT_OR_SCRIPT_PATTERN, "")
    targets = [
        replace(
            regexp_extract(regexp_extract(markup, tag_pattern, 0), url_pattern, 1),
            lit("&amp;"),
            lit("&"),
        )
        for tag_pattern, url_pattern in (
            (_CANONICAL_TAG_PATTERN, _HREF_PATTERN),
            (_REFRESH_TAG_PATTERN, _META_REFRESH_URL_PATTERN),
        )
    ]
    has_tag = col("html").rlike(r"<(?i:(?:link|meta)\s[^<>]*(?:canonical|refresh))")
    return when(has_tag, array_remove(array(*targets), ""))


def _resolve_target_url() -> Column:
    """Resolve ``target`` to an address relative to the page's ``host`` and ``path``, or null if it has none."""
    target, host = substring_index("target", "#", 1), col("host")
    base_dir = regexp_replace(col("path"), r"/?[^/]*\z", "")
    absolute_target = regexp_extract(
        target, r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(.*)", 1
    )
    address = (
        when(
            absolute_target.rlike("^[^/?]"),
            _parse_url_columns(concat(lit("://"), absolute_target))[0],
        )
        .when(target.rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:|//|\z)"), None)
        .when(target.startswith("/"), concat(host, target))
        .when(target.startswith("?"), concat(host, "path", target))
        .otherwise(concat(host, base_dir, lit("/"), target))
    )
    return transform(array(address), _remove_dot_segments)[0]


def _remove_dot_segments(address: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    host_and_path = regexp_replace(
        substring_index(address, "?", 1), r"(/\.\.?)\z", "$1/"
    )
    segments = aggregate(
        split(host_and_path, "/"), array().cast("array<string>"), apply_segment
    )
    return concat(array_join(segments, "/"), regexp_extract(address, r"(?s)\?.*", 0))


def _with_matching_rule(
    urls: DataFrame, rules: DataFrame, materialize: Materializer
) -> DataFrame:
    """Add the best matching ``rule`` and its ``verdict``, or nulls, to materialized ``host`` and ``path`` rows."""
    valid_rules = rules.where(
        col("verdict").isin(ALLOW, BLOCK) & col("path").isNotNull()
    ).select(_lower_ascii("host").alias("domain"), "path", "verdict")
    host_suffixes = expr(
        "transform(split(host, '[.]'), (label, number) -> substring_index(host, '.', -number - 1))"
    )
    candidate = expr(
        "struct(-length(domain || path) AS shortness, verdict, domain || path AS rule, path AS prefix)"
    )
    candidates_by_host = (
        urls.select("host")
        .where("host != ''")
        .distinct()
        .withColumn("domain", explode(host_suffixes))
        .join(valid_rules, "domain")
        .groupBy("host")
        .agg(collect_set(candidate).alias("candidates"))
    )
    best_match = expr(
        "array_min(filter(candidates, candidate -> startswith(path, candidate.prefix)))"
    )
    matched = skew_join(
        urls, materialize(candidates_by_host), ["host"], "left"
    ).withColumn("winner", best_match)
    return matched.select(*urls.columns, "winner.rule", "winner.verdict")
