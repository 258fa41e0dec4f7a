"""Filtering URLs by hand-written rules and by the labelled purity of their path templates.

Pages that one script of a site generates tend to be good or bad together. For each host the paths
form a tree, in which variable segments become wildcards and branches that the labels cannot tell
apart are merged. A few labelled pages then speak for all others of their template. Everything here
uses built-in functions only.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.llm.frames import Summary, count_by_key
from casemill.plans.checkpoints import checkpoint_as_table, checkpoint_with_metrics

ALLOW, BLOCK = "allow", "block"

# Words that advertising, gambling, pharmacy and adult spam commonly has in its addresses.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = r"(?<![0-9a-zA-Z])(?=[a-fA-F-]*[0-9])[0-9a-fA-F][0-9a-fA-F-]{15,}"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")
_HAS_MORE_SEGMENTS_SQL = "depth < size(shape)"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and its subdomains, on the paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateSettings:
    """How templates are formed and judged.

    A branch keeps its name if it has `min_urls` and its share of bad labels is `min_z` standard
    errors away from its siblings' median, at any depth. Past `named_depth`, the rest of a path that
    is alone in its branch is written `**`, which changes no purity. A template's share of bad
    labels is smoothed by `strength` imaginary labels at its host's share, and that by as many at
    the share of all hosts. It is rejected if the result reaches `max_purity`.
    """

    min_urls: int = 5
    min_z: float = 3.0
    named_depth: int = 6
    strength: float = 4.0
    max_purity: float = 0.7


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first `://` up to `/`, `?` or `#`, A-Z lowered, and the path after that."""
    host, path = (
        F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, part), F.lit(""))
        for part in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def find_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """A struct of the longest `rule` that fits and its `verdict`, or null. A block wins a tie."""
    fitting = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK)
        )
    ]
    return F.coalesce(*fitting, F.lit(None)).cast("struct<rule string, verdict string>")


def has_spam_word(url: Column | str, words: Sequence[str] = SPAM_WORDS) -> Column:
    """A weak label for crawls that nobody has reviewed. Templates outvote its stray hits."""
    return F.arrays_overlap(F.split(F.lower(url), "[^a-z]+"), F.lit(list(words)))


def _shape(path: Column) -> Column:
    """The segments of a path, with `{id}` for hexadecimal identifiers and `{n}` for numbers."""
    masked = F.regexp_replace(
        F.regexp_replace(path, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return F.array_remove(F.split(masked, "/"), "")


def _hash_key(*parts: Column | str) -> Column:
    return F.unhex(F.md5(F.concat_ws("/", *parts)))


def _with_group_totals(
    rows: DataFrame, group: Column, prefix: str, **more: Column
) -> DataFrame:
    """Add the sums of the counts over each `group`, as a window would if groups were bounded."""
    keyed = rows.withColumn("group", group)
    totals = count_by_key(
        keyed, "group", **{f"{prefix}_{n}": F.sum(n) for n in _COUNT_COLUMNS}, **more
    )
    return Summary.of(totals, "group").joined_to(keyed, "key").drop("group", "n_rows")


def _extend_templates(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Extend each shape's `template` by its segment at `depth`, or by `*` if that is merged."""
    segment = F.get("shape", F.col("depth"))
    deep = shapes.where(segment.isNotNull()).withColumn(
        "branch", _hash_key("host", "template", segment)
    )
    branches = deep.groupBy(F.col("branch").alias("key"), "host", "template").agg(
        F.count("*").alias("n_shapes"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    )
    # The median share is the yardstick, since one unlike sibling would move the mean.
    share = F.round(F.try_divide("n_bad", "n_labelled"), 4)
    typical = F.percentile(share, 0.5, F.col("n_labelled"))
    pooled = F.try_divide("all_n_bad", "all_n_labelled")
    error = F.sqrt(F.col("n_labelled") * pooled * (1 - pooled))
    differs = F.expr("abs(n_bad - n_labelled * typical)") > settings.min_z * error
    stands = (F.col("n_urls") >= settings.min_urls) & (
        differs | F.expr("n_urls = all_n_urls")
    )
    decided = _with_group_totals(
        branches, _hash_key("host", "template"), "all", typical=typical
    ).select(
        F.col("key").alias("branch"),
        F.col("n_shapes").alias("n_rows"),
        stands.alias("stands"),
    )
    extended = F.concat(
        "template", F.lit("/"), F.when(F.col("stands"), segment).otherwise("*")
    )
    deeper = (
        Summary.of(decided, "branch")
        .joined_to(deep, "key")
        .withColumn("template", extended)
    )
    deeper = deeper.withColumn("depth", F.col("depth") + 1)
    return checkpoint_as_table(
        deeper.select(shapes.columns).union(shapes.where(segment.isNull()))
    )


def _extend_to_next_branch(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Extend each `template` at once by all segments up to the next at which it could split.

    Until then there is a single branch, or none with `min_urls`, so the labels have no say.
    """
    deep = shapes.where(_HAS_MORE_SEGMENTS_SQL).withColumn(
        "node", _hash_key("host", "template")
    )
    ahead = "posexplode(slice(shape, depth + 1, size(shape))) AS (place, segment)"
    could_stand = F.max("n_urls") >= settings.min_urls
    runs = (
        deep.selectExpr("node", "n_urls", ahead)
        .groupBy("node", "place", "segment")
        .agg(F.count("*").alias("n_rows"), F.sum("n_urls").alias("n_urls"))
        .groupBy("node", "place")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (could_stand & (F.count("*") > 1)).alias("forks"),
            F.when(could_stand, F.max("segment")).otherwise("*").alias("name"),
        )
        .groupBy("node")
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.expr(
                "coalesce(min(place) FILTER (WHERE forks), max(place) + 1) AS n_plain"
            ),
            F.expr("sort_array(collect_list(struct(place, name))).name AS names"),
        )
        .selectExpr("node", "n_rows", "slice(names, 1, n_plain) AS names")
    )
    names = F.expr("if(n_rows = 1, array('**'), slice(names, 1, size(shape) - depth))")
    skipped = (
        Summary.of(runs, "node")
        .joined_to(deep, "key")
        .withColumns(
            {
                "template": F.concat_ws("/", "template", names),
                "depth": F.expr("depth + size(names)"),
            }
        )
    )
    finished = shapes.where(f"NOT {_HAS_MORE_SEGMENTS_SQL}")
    return checkpoint_as_table(skipped.select(shapes.columns).union(finished))


def _build_templates(urls: DataFrame, settings: TemplateSettings) -> DataFrame:
    """For each `key` of a host and shape its `n_rows`, its `template` and that one's `purity`."""
    shapes = urls.groupBy("key", "host", "shape").agg(
        F.count("*").alias("n_urls"),
        F.count("is_bad").alias("n_labelled"),
        F.count_if("is_bad").alias("n_bad"),
    )
    shapes, measured = checkpoint_with_metrics(
        shapes.withColumns({"template": F.lit(""), "depth": F.lit(0)}),
        checkpoint_as_table,
        depth=F.max(F.size("shape")),
        bad_share=F.sum("n_bad") / (F.sum("n_labelled") + settings.strength),
    )
    depth = measured["depth"] or 0
    for _ in range(min(depth, settings.named_depth)):
        shapes = _extend_templates(shapes, settings)
    if depth > settings.named_depth:
        while (
            not (shapes := _extend_to_next_branch(shapes, settings))
            .where(_HAS_MORE_SEGMENTS_SQL)
            .isEmpty()
        ):
            shapes = _extend_templates(shapes, settings)

    def smoothed(prefix: str, prior: Column) -> Column:
        n_bad = F.col(f"{prefix}_n_bad")
        n_labelled = F.col(f"{prefix}_n_labelled")
        return (n_bad + settings.strength * prior) / (n_labelled + settings.strength)

    shapes = _with_group_totals(shapes, _hash_key("host", "template"), "leaf")
    shapes = _with_group_totals(checkpoint_as_table(shapes), F.col("host"), "host")
    return shapes.select(
        "key",
        F.col("n_urls").alias("n_rows"),
        F.expr("if(template = '', '/', template) AS template"),
        smoothed("leaf", smoothed("host", F.lit(measured["bad_share"] or 0.0))).alias(
            "purity"
        ),
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """A row per row of `pages`: `page_id`, `host`, `path`, `rule`, `verdict`, `template`, `purity`.

    The verdict is that of the fitting rule, and else that of the template. `is_bad` is a page's
    label, or null if it has none; a rule's verdict replaces it, so rules also teach the templates.

    A null `url`, or one without `://`, has an empty host and path. Repeated rows are each counted
    and judged, a null `page_id` stays null, and without any label all templates are allowed.
    """
    host, path = extract_host_and_path(F.col("url"))
    urls = checkpoint_as_table(
        pages.select(
            "page_id", host.alias("host"), path.alias("path"), is_bad.alias("is_bad")
        )
        .withColumn("fit", find_matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("is_bad", F.coalesce(F.col("fit.verdict") == BLOCK, "is_bad"))
        .withColumn("shape", _shape(F.col("path")))
        .withColumn("key", _hash_key("host", "shape"))
    )
    judged = Summary.of(_build_templates(urls, settings), "key").joined_to(
        urls, "page_id"
    )
    by_template = F.when(F.col("purity") >= settings.max_purity, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("fit.verdict", by_template).alias("verdict")
    return judged.select(
        "page_id", "host", "path", "fit.rule", verdict, "template", "purity"
    )
