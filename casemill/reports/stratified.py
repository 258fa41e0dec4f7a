"""Counts by ancestry and sex with subtotals, using small-cell or complementary suppression.

Masking a small cell is not enough when totals are published, or when one phenotype's cohort is a
subset of another's: differencing reveals the cell, or the small difference between the cohorts.

`disclosure_safe_counts` prevents both attacks. Ancestries are ranked once by eligible population,
and each phenotype publishes only the top N. N is its *depth*, set separately for counts of both
sexes combined and counts by sex. Depth 0 publishes only the total over all ancestries and depth -1
publishes nothing. Every phenotype's suppressed ancestries are therefore a tail of the same ranking,
and totals reveal only the size of a tail. A depth is safe for a group if every published cell and
the tail contain at least 20 of its members. It must be safe for both a phenotype's cases and its
controls. When disjoint groups are subsets of another group, such as subtypes of a parent phenotype,
the minimum of all their depths must also be safe for the remainder after subtracting the subsets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemill.functions.bitsets import BLOCK_SIZE
from casemill.functions.masking import MIN_PUBLISHED_COUNT
from casemill.functions.reshaping import stack
from casemill.kernels.nesting import GROUPS_PER_SLOT, company, remainder_limits
from casemill.operators.cohorts import aggregate_per_person
from casemill.operators.counts import mask_small_counts, status_counts
from casemill.operators.people import FEMALE, MALE
from casemill.operators.study import Study
from casemill.plans.checkpoints import checkpoint
from casemill.plans.parallel import bind_kernel, get_shuffle_partitions

ALL = "ALL"
HIDDEN = "hidden"

_SEXES = {"female": FEMALE, "male": MALE}

# Groups whose sizes can be derived from a phenotype's rows, mapped to the statuses they include.
_GROUPS = {
    "cases": ("case",),
    "controls": ("control",),
    "labelled": ("case", "control"),
}


def _with_subtotals(cells: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate each slot's counts by ancestry and sex, by each separately, and overall."""
    levels = [
        ["slot", "ancestry", "sex_at_birth"],
        ["slot", "ancestry"],
        ["slot", "sex_at_birth"],
    ]
    level = F.expr(
        "array('ancestry_sex', 'ancestry', 'sex', 'total')[int(grouping_id())]"
    )
    sums = (F.sum(name).alias(name) for name in ("n_cases", "n_controls"))
    grouped = cells.groupingSets([*levels, ["slot"]], *levels[0])
    grouped = grouped.agg(level.alias("stratum_level"), *sums, *aggregates)
    return grouped.fillna(ALL, levels[0][1:]).selectExpr(
        "stratum_level", "* EXCEPT (stratum_level)"
    )


def stratified_counts(study: Study) -> DataFrame:
    """Count cases and controls at all four levels, masking each count under 20 independently."""
    cells = status_counts(study.cohorts(), "ancestry", "sex_at_birth")
    return study.panel.named(mask_small_counts(_with_subtotals(cells)))


def _rank_ancestries(cells: DataFrame) -> DataFrame:
    """Return one row per slot and ancestry, with its `rank` and each group's counts by sex."""

    def count_by_sex(group: str) -> Column:
        count_sql = " + ".join(f"n_{status}s" for status in _GROUPS[group])
        sums = (
            f"sum(if(sex_at_birth = '{s}', {count_sql}, 0)) AS {k}"
            for k, s in _SEXES.items()
        )
        return F.expr(f"struct({', '.join(sums)}) AS {group}")

    counts = cells.groupBy("slot", "ancestry").agg(
        F.sum("n_people").alias("n"), *map(count_by_sex, _GROUPS)
    )
    rank_window = Window.partitionBy("slot").orderBy(F.desc("n"), "ancestry")
    return counts.withColumn("rank", F.row_number().over(rank_window)).drop("n")


def _max_safe_depths(sizes: DataFrame, *keys: str) -> DataFrame:
    """Compute each group's maximum safe `depth` and `sex_depth` from its `size` at each rank."""
    tail_window = Window.partitionBy(*keys).orderBy(F.desc("rank"))
    tail = F.struct(
        *(F.sum(f"size.{sex}").over(tail_window).alias(sex) for sex in _SEXES)
    )

    def build_depth_expr(count_template: str) -> Column:
        cell_count, tail_count = (
            count_template.format(name) for name in ("size", "tail")
        )
        first_small = f"min(rank) FILTER (WHERE {cell_count} < {MIN_PUBLISHED_COUNT})"
        last_safe_tail = f"count_if({tail_count} >= {MIN_PUBLISHED_COUNT})"
        return F.expr(
            f"nvl2({first_small}, least({first_small}, {last_safe_tail}) - 1, count(*))"
        )

    return (
        sizes.withColumn("tail", tail)
        .groupBy(*keys)
        .agg(
            build_depth_expr("{0}.female + {0}.male").alias("depth"),
            build_depth_expr("least({0}.female, {0}.male)").alias("sex_depth"),
            F.expr("sum(size.female + size.male) AS n"),
        )
    )


def _safe_depths_per_slot(ranked_counts: DataFrame) -> DataFrame:
    """Return each slot's case and control counts and the depths that are safe for both."""
    by_status = stack([("true", "cases"), ("false", "controls")], "is_case", "size")
    return (
        _max_safe_depths(
            ranked_counts.selectExpr("slot", "rank", by_status), "slot", "is_case"
        )
        .groupBy("slot")
        .agg(
            F.min("depth").alias("depth"),
            F.min("sex_depth").alias("sex_depth"),
            F.expr("sum(if(is_case, n, 0)) AS n_cases"),
            F.expr("sum(if(is_case, 0, n)) AS n_controls"),
        )
    )


def _build_group_containment(
    labels: DataFrame, ranked_counts: DataFrame, base_depths: DataFrame, n_blocks: int
) -> DataFrame:
    """Return each group (`part`) with its supersets (`wholes`), overlaps (`ever`) and counts."""
    n_words = GROUPS_PER_SLOT * n_blocks
    set_bits = f"filter(sequence(0, {BLOCK_SIZE - 1}), bit -> getbit(always, bit) = 1)"
    superset_ids = (
        f"transform({set_bits}, bit -> place % {n_words} * {BLOCK_SIZE} + bit)"
    )
    containment = (
        aggregate_per_person(labels)
        .mapInArrow(
            bind_kernel(company, n_blocks=n_blocks),
            "place long, always long, ever long",
        )
        .groupBy("place")
        .agg(F.bit_and("always").alias("always"), F.bit_or("ever").alias("ever"))
        .groupBy(F.expr(f"place DIV {n_words}").alias("part"))
        .agg(
            F.expr("sort_array(collect_list(struct(place, ever))).ever AS ever"),
            F.expr(f"flatten(collect_list({superset_ids})) AS wholes"),
        )
    )
    group_offset = f"(slot DIV {BLOCK_SIZE} * {GROUPS_PER_SLOT} + kind) * {BLOCK_SIZE}"
    sorted_sizes = (
        "sort_array(collect_list(struct(rank, array(size.female, size.male) AS sexes)))"
    )
    sizes = (
        ranked_counts.selectExpr(
            "slot", "rank", f"posexplode(array({', '.join(_GROUPS)})) AS (kind, size)"
        )
        .groupBy("slot", F.expr(f"{group_offset} + slot % {BLOCK_SIZE}").alias("part"))
        .agg(F.expr(f"flatten({sorted_sizes}.sexes) AS sizes"))
    )
    return checkpoint(containment.join(sizes, "part").join(base_depths, "slot"))


def _constrain_depths(
    base_depths: DataFrame, groups: DataFrame, previous_depths: DataFrame
) -> DataFrame:
    """Reduce each slot's `base_depths` as needed so that no group's remainder is too small.

    Each group is searched independently, using only its subsets and their `previous_depths`.
    """
    search_kernel = bind_kernel(remainder_limits, least=MIN_PUBLISHED_COUNT)
    limits = (
        groups.join(
            previous_depths.selectExpr("slot", "array(depth, sex_depth) AS conceded"),
            "slot",
        )
        .selectExpr("* EXCEPT (wholes)", "explode(wholes) AS whole")
        .repartition(get_shuffle_partitions(base_depths.sparkSession), "whole")
        .groupBy("whole")
        .applyInArrow(search_kernel, "slot long, depth long, sex_depth long")
    )
    return (
        limits.union(base_depths.select(*limits.columns))
        .groupBy("slot")
        .agg(
            F.min("depth").alias("depth"),
            F.expr("min(least(depth, sex_depth)) AS sex_depth"),
        )
    )


def disclosure_safe_counts(study: Study) -> DataFrame:
    """Return the rows of `stratified_counts`, suppressed so that no count under 20 can be derived.

    Every stratum of the eligible population has a row, and all suppressed rows use the same marker,
    so neither a missing row nor a marker reveals a small count. Subset and disjointness relations
    are inferred from the data. Sums of partially overlapping groups are not protected.
    """
    labels = study.kept_labels("ancestry", "sex_at_birth")
    ranked_counts = checkpoint(
        _rank_ancestries(status_counts(labels, "ancestry", "sex_at_birth"))
    )
    base_depths = checkpoint(
        _safe_depths_per_slot(ranked_counts).join(study.panel.names(), "slot")
    )
    groups = _build_group_containment(
        labels, ranked_counts, base_depths, study.panel.n_blocks
    )
    # Run two passes: groups are searched independently, so the first pass can over-suppress to
    # protect phenotypes that end up suppressed anyway.
    depths = _constrain_depths(
        base_depths,
        groups,
        checkpoint(_constrain_depths(base_depths, groups, base_depths)),
    )
    by_sex = stack(
        [
            (f"'{sex}'", f"cases.{key}", f"controls.{key}")
            for key, sex in _SEXES.items()
        ],
        "sex_at_birth",
        "n_cases",
        "n_controls",
    )
    rank = F.expr("if(grouping(ancestry) = 1, 0, max(rank)) AS rank")
    report = _with_subtotals(
        ranked_counts.selectExpr("slot", "ancestry", "rank", by_sex), rank
    )
    is_published = f"rank <= if(sex_at_birth = '{ALL}', depth, sex_depth)"
    return study.panel.named(
        report.join(depths, "slot").selectExpr(
            "slot",
            "stratum_level",
            "ancestry",
            "sex_at_birth",
            f"if({is_published}, string(n_cases), '{HIDDEN}') AS ncases",
            f"if({is_published}, string(n_controls), '{HIDDEN}') AS ncontrols",
        )
    )
