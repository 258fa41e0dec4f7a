"""Sample a corpus to match target token shares along several dimensions at once.

Reweighting by source alone shifts the language distribution, and vice versa. Iterative proportional
fitting (raking) scales the token weights to each margin in turn until all targets are met, with
minimal change to the corpus distribution. Documents are then sampled at their cell's rate.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.llm.frames import Summary, count_by_key, to_nested_literal, uniform
from casemill.plans.broadcasts import materialize_with_size
from casemill.plans.checkpoints import checkpoint_as_table, checkpoint_with_metrics
from casemill.plans.skew import salted_left_join

log = logging.getLogger(__name__)

UNKNOWN = "unknown"

_MAX_ITERATIONS = 1000
# Cap the scaling factor, which would otherwise grow without bound for an infeasible target.
_MAX_FACTOR = 1e12
_DEVIATION_WARNING_THRESHOLD = 1e-4


@dataclass(frozen=True)
class Margin:
    """A mixture dimension and the target token share for each of its values.

    `shares` are relative weights, and omitted values get zero. If `shares` is None, the observed
    shares are raised to the power `smoothing`: 1 preserves them and 0 makes them uniform.
    """

    values: Column
    shares: Mapping[str, float] | None = None
    smoothing: float = 1.0

    def __post_init__(self):
        if min((self.shares or {}).values(), default=0) < 0:
            raise ValueError("Shares cannot be negative")


def rake(
    n_tokens: np.ndarray,
    margins: Sequence[tuple[np.ndarray, np.ndarray]],
    max_rate: float,
) -> tuple[np.ndarray, float]:
    """Return per-cell sampling rates and the maximum deviation as a share of all target tokens.

    Each margin pairs the cells' category codes with the target token count per category. A cell's
    rate is the product of one factor per margin, capped at `max_rate`. Other cells compensate for
    capped ones.
    """
    factors, rates = np.ones(len(n_tokens)), np.zeros(len(n_tokens))

    def compute_marginal_totals(codes: np.ndarray) -> np.ndarray:
        return np.bincount(codes, n_tokens * np.minimum(factors, max_rate))

    for _ in range(_MAX_ITERATIONS):
        for codes, targets in margins:
            totals = compute_marginal_totals(codes)
            factors *= np.divide(
                targets, totals, out=np.zeros(len(totals)), where=totals > 0
            )[codes]
            np.minimum(factors, _MAX_FACTOR, out=factors)
        previous_rates = rates
        rates = np.minimum(factors, max_rate)
        if np.allclose(previous_rates, rates, rtol=1e-10, atol=0):
            break
    return rates, max(
        abs(compute_marginal_totals(c) - t).max(initial=0) / (t.sum() or 1)
        for c, t in margins
    )


def _rake_on_driver(
    cells: DataFrame, margins: Mapping[str, Margin], budget: float, max_rate: float
) -> tuple[DataFrame, float]:
    table = cells.toArrow().sort_by([(name, "ascending") for name in margins])
    n_tokens = table["n_tokens"].to_numpy().astype(float)
    encoded_margins = []
    for name, margin in margins.items():
        categories, codes = np.unique(table[name].to_numpy(), return_inverse=True)
        if margin.shares is None:
            targets = np.bincount(codes, n_tokens) ** margin.smoothing
        else:
            targets = np.array(
                [margin.shares.get(category, 0.0) for category in categories]
            )
        encoded_margins.append(
            (codes, targets / (targets.sum() or 1) * budget * n_tokens.sum())
        )
    rates, max_deviation = rake(n_tokens, encoded_margins, max_rate)
    return (
        cells.sparkSession.createDataFrame(table.append_column("rate", [rates])),
        max_deviation,
    )


def _rake_distributed(
    cells: DataFrame, margins: Mapping[str, Margin], budget: float, max_rate: float
) -> tuple[DataFrame, float]:
    """Run each `rake` step as an aggregation and a join when `cells` is too large to collect."""
    rate = F.least("factor", F.lit(max_rate))
    cells = cells.withColumn("factor", F.lit(1.0))
    for _ in range(_MAX_ITERATIONS):
        cells = cells.withColumn("earlier", rate)
        deviations = []
        for name, margin in margins.items():
            if margin.shares is None:
                target = F.sum("n_tokens") ** margin.smoothing
            else:
                shares = to_nested_literal(dict(margin.shares), "map<string, double>")
                target = F.coalesce(shares[F.col(name)], F.lit(0.0))
            totals = count_by_key(
                cells,
                name,
                target=target,
                own=F.sum("n_tokens"),
                got=F.sum(rate * cells.n_tokens),
            )
            tokens_per_share = F.try_divide(budget * F.sum("own"), F.sum("target"))
            totals = Summary.of(
                totals, name, unit=tokens_per_share, n_wanted=budget * F.sum("own")
            )
            target_tokens = F.col("target") * (totals.measured["unit"] or 0.0)
            new_factor = F.col("factor") * F.coalesce(
                F.try_divide(target_tokens, "got"), F.lit(0.0)
            )
            joined = totals.joined_to(cells, "n_tokens")
            joined, metrics = checkpoint_with_metrics(
                joined.withColumn("factor", F.least(new_factor, F.lit(_MAX_FACTOR))),
                checkpoint_as_table,
                miss=F.max(F.abs(target_tokens - F.col("got"))),
                n_moved=F.count_if(
                    F.abs(rate - F.col("earlier")) > _DEVIATION_WARNING_THRESHOLD * rate
                ),
            )
            cells = joined.select(cells.columns)
            deviations.append(
                (metrics["miss"] or 0) / (totals.measured["n_wanted"] or 1)
            )
        if not metrics["n_moved"]:
            break
    return cells.select(*margins, "n_tokens", rate.alias("rate")), max(deviations)


class Mixture:
    """Sampling rates for the `cells` (strata) formed by grouping `docs` by `margins`.

    The mixture contains `budget` times the corpus's token count, and no document is sampled more
    than `max_rate` times on average. Null margin values become `unknown`, and null or negative
    token counts become 0. The share of a value with no tokens is redistributed to the others.
    Infeasible targets are approximated and log a warning. Empty input produces no cells.
    """

    def __init__(
        self,
        docs: DataFrame,
        n_tokens: Column,
        margins: Mapping[str, Margin],
        budget: float,
        max_rate: float = 1.0,
    ):
        self._values = {
            name: F.coalesce(margin.values.cast("string"), F.lit(UNKNOWN)).alias(name)
            for name, margin in margins.items()
        }
        token_counts = docs.select(
            *self._values.values(), F.greatest(n_tokens, F.lit(0)).alias("_n")
        )
        totals = token_counts.groupBy(*margins).agg(F.sum("_n").alias("n_tokens"))
        totals = materialize_with_size(totals.where("n_tokens > 0"))
        rake_fn = _rake_on_driver if totals.is_small else _rake_distributed
        self.cells, max_deviation = rake_fn(totals.rows, margins, budget, max_rate)
        if max_deviation > _DEVIATION_WARNING_THRESHOLD:
            log.warning(
                "The corpus cannot meet the targets: one is off by %.2f %%",
                100 * max_deviation,
            )

    def sample(
        self, docs: DataFrame, seed: int = 0, rate_column: str | None = None
    ) -> DataFrame:
        """Sample `docs`, keeping all columns and optionally adding the rate as `rate_column`.

        Each row is emitted floor(rate) times, plus once more with probability equal to the rate's
        fractional part. For a given seed, the random draw depends only on `doc_id`, so rows with
        the same id (including null) share it. Cells with no tokens have rate 0. If the cells are
        small enough to broadcast, `docs` is not shuffled.
        """
        rates = self.cells.select(
            F.to_json(F.struct(*self._values)).alias("cell"), "rate"
        )
        keyed_docs = docs.select(
            F.struct("*").alias("row"),
            F.to_json(F.struct(*self._values.values())).alias("cell"),
            uniform("doc_id", F.lit(seed)).alias("draw"),
        )
        docs_with_rates = salted_left_join(keyed_docs, rates, "cell", F.col("draw"))
        row = (
            F.col("row").withField(rate_column, F.col("rate"))
            if rate_column
            else F.col("row")
        )
        n_copies = F.floor(F.col("rate") + F.col("draw")).cast("int")
        return docs_with_rates.select(F.inline(F.array_repeat(row, n_copies)))
