"""URL filtering by explicit rules, falling back to a tree of path templates learned per host.

The tree is built level by level from counts per normalized path (`shape`) rather than from raw
pages. This limits skew: a host's task load depends on its distinct shapes, not its page count.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.layout import store

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

# Keywords that indicate gambling, pharmacy, adult and advertising URLs.
SPAM_WORDS = (
    "ads adserver bets betting casino cialis escort jackpot payday pills poker porn slots viagra "
    "xxx"
).split()

# (pattern, placeholder) pairs for variable path components such as ids, applied in this order.
_VARIABLE_PATTERNS = (
    (r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}", "{id}"),
    (
        r"(?<!\p{Alnum})(?=[0-9]*+[a-fA-F])(?=[a-fA-F]*+[0-9])\p{XDigit}{8,}+(?!\p{Alnum})",
        "{id}",
    ),
    (r"[0-9]+", "{n}"),
)
_PURITY_BANDS = 20
_NODE_KEY = ["host", "template"]


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and classifying path templates.

    Segments with fewer than `min_pages` pages become wildcards. Sibling branches merge unless their
    bad-page rates differ by at least `critical_z` standard errors. A template's rate is smoothed
    towards its parent's, and a host's towards `prior`, with a pseudocount of `smoothing`. `levels`
    is the maximum depth; the last level treats the rest of the path as a single segment.
    """

    min_pages: int = 5
    critical_z: float = 1.96
    smoothing: float = 4.0
    prior: float = 0.5
    reject_purity: float = 0.8
    levels: int = 6


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host after the first `://`, up to `/`, `?` or `#`, or ""."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path without the query string or fragment, or "" if there is no path."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule's `name` and `verdict`, or null. Ties resolve to `BLOCK`."""
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<name string, verdict string>"))


def seed_label(
    url: Column, rules: Sequence[UrlRule], spam_words: Sequence[str] = SPAM_WORDS
) -> Column:
    """Derive a weak `is_bad` label from a matching rule, else true for a spam word, else null."""
    host, path = url_host(url), url_path(url)
    url_words = F.split(F.lower(F.concat(host, path)), "[^a-z]+")
    is_spam = F.arrays_overlap(url_words, F.lit(list(spam_words)).cast("array<string>"))
    return F.coalesce(
        match_longest_rule(host, path, rules).verdict == BLOCK, F.when(is_spam, True)
    )


def learn_templates(
    pages: DataFrame, is_bad: Column, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Build a template tree per host from every page's `url`; `is_bad` is null if unlabelled.

    Returns one row per `host` and path `shape` with its `template`, the template's smoothed
    bad-page rate (`purity`) and a `rejected` flag. Templates with no labelled pages of their own
    are never rejected. Input rows are not deduplicated before counting.
    """
    url = F.col("url")
    labelled = pages.select(
        url_host(url).alias("host"),
        _normalize_path(url_path(url)).alias("shape"),
        is_bad.alias("is_bad"),
    )
    shapes = labelled.groupBy("host", "shape").agg(
        F.count("*").alias("pages"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    segments = F.split(F.substr("shape", F.lit(2)), "/", settings.levels)
    shapes = store(shapes.withColumn("segments", segments), "path-shapes")
    depth = shapes.agg(F.max(F.size("segments"))).first()[0] or 1

    host_counts = shapes.groupBy("host").agg(*_sum_columns("labelled", "bad"))
    roots = host_counts.select(
        "host", _smoothed_bad_rate(F.lit(settings.prior), settings).alias("purity")
    )
    shapes = shapes.join(roots, "host").withColumn("template", F.lit(""))
    leaves = None
    for level in range(depth):
        shapes = store(_grow_level(shapes, level, settings), "template-level")
        level_leaves = shapes.filter(F.size("segments") == level + 1)
        leaves = level_leaves if leaves is None else leaves.unionByName(level_leaves)
        shapes = shapes.filter(F.size("segments") > level + 1).drop("rejected")
    return leaves.select("host", "shape", "template", "purity", "rejected")


def with_url_verdict(
    pages: DataFrame, templates: DataFrame, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `template` and `purity` for each page's `url`.

    The longest matching rule takes precedence; otherwise a page is blocked if its template is
    rejected. Shapes not seen by `learn_templates` have no template and are allowed. Null URLs and
    URLs without `://` have an empty host and path. Duplicate rows and other columns are preserved;
    existing columns with these six names are replaced.
    """
    added_columns = ("host", "path", "rule", "verdict", "template", "purity")
    url = F.col("url")
    parsed = pages.drop(*added_columns).select(
        F.struct("*").alias("row"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    joined = parsed.withColumn("shape", _normalize_path(F.col("path")))
    joined = joined.join(templates, ["host", "shape"], "left")
    rule = match_longest_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(
        rule.verdict, F.when(F.col("rejected"), BLOCK).otherwise(ALLOW)
    )
    return joined.withColumns({"rule": rule["name"], "verdict": verdict}).select(
        "row.*", *added_columns
    )


def _normalize_path(path: Column) -> Column:
    for pattern, placeholder in _VARIABLE_PATTERNS:
        path = F.regexp_replace(path, pattern, placeholder)
    return path


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _smoothed_bad_rate(prior: Column, settings: TreeSettings) -> Column:
    return (F.col("bad") + settings.smoothing * prior) / (
        F.col("labelled") + settings.smoothing
    )


def _grow_level(shapes: DataFrame, level: int, settings: TreeSettings) -> DataFrame:
    """Assign each shape to a child of its current node based on its next path segment."""
    shapes = shapes.withColumn("segment", F.col("segments")[level])
    branches = shapes.groupBy(*_NODE_KEY, "segment").agg(
        *_sum_columns("pages", "labelled", "bad")
    )
    # Wildcard (-2) and unlabelled (-1) branches get sentinel bands that never merge with others.
    band = (
        F.when(F.col("pages") < settings.min_pages, -2)
        .when(F.col("labelled") == 0, -1)
        .otherwise(F.floor(_PURITY_BANDS * F.col("bad") / F.col("labelled")))
    )
    branches = store(branches.withColumn("band", band), "branches")
    children = _merge_bands(branches, settings.critical_z)
    child_lookup = branches.select(*_NODE_KEY, "segment", "band").join(
        children, [*_NODE_KEY, "band"]
    )

    counts = F.struct("pages", "labelled", "bad").alias("counts")
    assigned = shapes.select(
        *_NODE_KEY, "segment", "shape", "segments", "purity", counts
    )
    assigned = assigned.join(child_lookup, [*_NODE_KEY, "segment"])
    purity = _smoothed_bad_rate(F.col("purity"), settings)
    return assigned.select(
        "host",
        "shape",
        "segments",
        "counts.*",
        F.concat("template", F.lit("/"), "child").alias("template"),
        purity.alias("purity"),
        ((purity >= settings.reject_purity) & (F.col("labelled") > 0)).alias(
            "rejected"
        ),
    )


def _merge_bands(branches: DataFrame, critical_z: float) -> DataFrame:
    """Merge each node's purity bands into children; return the child name and label counts per band.

    Adjacent bands merge unless a two-proportion z-test finds a significant difference. The number
    of bands per node is bounded regardless of branch count, so window partitions stay small.
    """
    bands = branches.groupBy(*_NODE_KEY, "band").agg(
        F.min("segment").alias("first"),
        F.count("*").alias("members"),
        *_sum_columns("labelled", "bad"),
    )
    band_window = Window.partitionBy(*_NODE_KEY).orderBy("band")
    count = F.col("labelled").cast("double")
    bad = F.col("bad").cast("double")
    prev_count = F.lag(count).over(band_window)
    prev_bad = F.lag(bad).over(band_window)
    pooled_rate = F.try_divide(bad + prev_bad, count + prev_count)
    z_squared = F.try_divide(
        (bad * prev_count - prev_bad * count) ** 2,
        pooled_rate * (1 - pooled_rate) * count * prev_count * (count + prev_count),
    )
    should_merge = (F.lag("band").over(band_window) >= 0) & (z_squared < critical_z**2)
    bands = bands.withColumn("starts_child", F.when(should_merge, 0).otherwise(1))
    bands = bands.withColumn("number", F.sum("starts_child").over(band_window))

    child_window = Window.partitionBy(*_NODE_KEY, "number")
    first_segment = F.min("first").over(child_window)
    n_branches = F.sum("members").over(child_window)
    child_name = (
        F.when(F.col("band") == -2, WILDCARD)
        .when(n_branches == 1, first_segment)
        .otherwise(F.format_string("{%s|+%d}", first_segment, n_branches - 1))
    )
    totals = [
        F.sum(column).over(child_window).alias(column) for column in ("labelled", "bad")
    ]
    return bands.select(*_NODE_KEY, "band", child_name.alias("child"), *totals)
