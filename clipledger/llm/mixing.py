"""Sample a corpus to target token shares across several attributes, using iterative proportional fitting.

Documents with the same value for every attribute (e.g. source, language and topic) form a cell. Cell
weights are raked: rescaled to match each attribute's targets in turn until all are met (Deming and
Stephan, 1940). A cell's weight, capped at 1, is the sampling probability of its documents. The
implementation uses only DataFrame functions.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipledger.functions.values import as_column
from clipledger.llm.documents import drop_null_ids, deterministic_uniform
from clipledger.plans.joins import spread_join, union_all
from clipledger.plans.scratch import materialize, materialize_with_metric, release

# Up to this measured cell count, raking runs in a single task without shuffles. The result is the same either way.
SINGLE_TASK_CELLS = 100_000
SWEEPS_PER_PASS = 6

# Cap the weights, which would otherwise grow unbounded for a level that cannot reach its target.
MAX_WEIGHT = 1e12

# Raking has stalled when a pass reduces the error by less than this fraction.
MIN_IMPROVEMENT = 1e-3


class MissedTargets(UserWarning):
    """The mixture does not meet its target shares. Use a warnings filter to turn this into an error."""


@dataclass(frozen=True)
class Margin:
    """A document attribute and the target token shares of its levels.

    If ``weights`` is given, shares are proportional to it, normalized over the levels present; unlisted
    levels get zero. Otherwise they are proportional to each level's token count raised to ``1 / temperature``:
    1 preserves the corpus distribution and higher values flatten it. Null is treated as a regular level.
    """

    level: Column | str
    weights: Mapping[str | None, float] | None = None
    temperature: float = 1.0

    def wish(self, level: Column, token_count: Column) -> Column:
        """Return the unnormalized target weight of a level with the given token count."""
        if self.weights is None:
            return F.pow(token_count, 1 / self.temperature)
        weight_cases = [
            F.when(level.eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        ]
        return F.coalesce(*weight_cases, F.lit(0.0))


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, as a token count that needs no tokenizer."""
    return F.regexp_count(text, F.lit(r"\S+")).cast("long")


def _cell(margins: Mapping[str, Margin]) -> Column:
    levels = [
        as_column(margin.level).cast("string").alias(name)
        for name, margin in margins.items()
    ]
    return F.struct(*levels).alias("cell")


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling probabilities and how closely they meet their targets."""

    margins: Mapping[str, Margin]
    cells: DataFrame  # cell (struct of levels), tokens, probability
    shares: DataFrame  # margin, level, tokens, target_tokens, expected_tokens, target_share, reached_share
    error: float  # maximum relative error of any level's expected tokens against its target

    def draw(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Add ``probability`` and ``selected`` columns, replacing any existing columns with those names.

        The random draw depends only on ``doc_id`` and the seed, so duplicate rows get the same result.
        Documents in a cell that was not calibrated have probability 0.
        """
        return self._drawn(documents.drop("probability", "selected"), seed).select(
            "document.*", "probability", "selected"
        )

    def sample(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Return the documents that ``draw`` selects, with their columns unchanged."""
        return self._drawn(documents, seed).where("selected").select("document.*")

    def _drawn(self, documents: DataFrame, seed: int) -> DataFrame:
        keyed_docs = drop_null_ids(documents).select(
            "doc_id", F.struct("*").alias("document"), _cell(self.margins)
        )
        weighted_docs = spread_join(
            keyed_docs, self.cells.select("cell", "probability"), "cell", "left"
        ).fillna(0, "probability")
        return weighted_docs.withColumn(
            "selected",
            deterministic_uniform("mixing", seed, "doc_id") < F.col("probability"),
        )


class _MarginalTotals:
    """Sums a value over all cells that share a level and adds it to each as the ``total`` column."""

    def __init__(self, cell_count: int):
        self.in_one_task = cell_count <= SINGLE_TASK_CELLS
        self.stored: list[DataFrame] = []

    def start(self, cells: DataFrame) -> DataFrame:
        """Start a pass from a materialized DataFrame and release its upstream intermediates."""
        release(*self.stored)
        self.stored = [cells]
        return cells.coalesce(1) if self.in_one_task else cells

    def add(self, cells: DataFrame, level: Column, value: Column) -> DataFrame:
        if self.in_one_task:
            return cells.withColumn(
                "total", F.sum(value).over(Window.partitionBy(level))
            )
        keyed_cells = materialize(
            cells.drop("total").withColumn("level", F.struct(level.alias("value")))
        )
        self.stored.append(keyed_cells)
        return spread_join(
            keyed_cells,
            keyed_cells.groupBy("level").agg(F.sum(value).alias("total")),
            "level",
        ).drop("level")


def calibrate(
    documents: DataFrame,
    margins: Mapping[str, Margin],
    token_count: Column | str,
    token_share: float,
    tolerance: float = 1e-3,
    max_sweeps: int = 600,
) -> Mixture:
    """Fit sampling probabilities that keep ``token_share`` of all tokens, in the shares set by ``margins``.

    Raking converges when every level's expected token count is within a relative ``tolerance`` of its target.
    If it stalls or reaches ``max_sweeps`` first, it emits a ``MissedTargets`` warning naming the worst level.
    This happens when margins conflict (the last one takes precedence) or when a level has fewer tokens than
    its target (the whole level is kept, since documents are never oversampled).
    Null token counts are treated as 0, and empty documents are sampled like the rest of their cell.
    """
    if not margins or max_sweeps < 1 or not 0 < token_share <= 1:
        raise ValueError(
            "give at least one margin, one sweep and a token share above 0 and up to 1"
        )
    token_sum = F.coalesce(F.sum(token_count), F.lit(0)).alias("tokens")
    cell_tokens, (cell_count, total_tokens) = materialize_with_metric(
        drop_null_ids(documents).groupBy(_cell(margins)).agg(token_sum),
        F.struct(F.count("*"), F.sum("tokens")),
    )
    totals = _MarginalTotals(cell_count)
    token_budget = token_share * (total_tokens or 0)
    cells = totals.start(cell_tokens).withColumn("weight", F.lit(float(token_share)))
    levels = [F.col("cell")[name] for name in margins]

    for i, (level, margin) in enumerate(zip(levels, margins.values())):
        cells = totals.add(cells, level, F.col("tokens")).withColumns(
            {
                "wish": margin.wish(level, F.col("total")),
                "part": F.try_divide("tokens", "total"),
            }
        )
        cells = totals.add(cells, F.lit(0), F.col("wish") * F.col("part"))
        cells = cells.withColumn(
            f"target_{i}", F.try_divide("wish", "total") * token_budget
        )

    probability = F.least("weight", F.lit(1.0))
    error = inf
    for completed_sweeps in range(0, max_sweeps, SWEEPS_PER_PASS):
        for _ in range(min(SWEEPS_PER_PASS, max_sweeps - completed_sweeps)):
            for i, level in enumerate(levels):
                scale_factor = F.coalesce(
                    F.try_divide(f"target_{i}", "total"), F.lit(1.0)
                )
                cells = totals.add(cells, level, probability * F.col("tokens"))
                cells = cells.withColumn(
                    "weight", F.least(F.col("weight") * scale_factor, F.lit(MAX_WEIGHT))
                )
        cells = cells.withColumn("error", F.lit(0.0))
        for i, level in enumerate(levels):
            cells = totals.add(cells, level, probability * F.col("tokens"))
            cells = cells.withColumn(
                "error", F.greatest("error", _relative_error("total", f"target_{i}"))
            )
        previous_error, (checkpoint, error) = error, materialize_with_metric(
            cells, F.coalesce(F.max("error"), F.lit(0.0))
        )
        cells = totals.start(checkpoint)
        if error <= tolerance or error > (1 - MIN_IMPROVEMENT) * previous_error:
            break

    cells = cells.withColumn("probability", probability)
    shares = _summarize_shares(cells, list(margins), token_budget)
    if error > tolerance:
        worst = shares.orderBy(
            F.desc(_relative_error("expected_tokens", "target_tokens")),
            "margin",
            "level",
        ).first()
        detail = f"gets {worst.expected_tokens:,.0f} tokens instead of {worst.target_tokens:,.0f}"
        warnings.warn(
            f"the mixture misses its targets: {worst.margin} {worst.level!r} {detail}",
            MissedTargets,
            2,
        )
    return Mixture(
        margins, cells.select("cell", "tokens", "probability"), shares, error
    )


def _relative_error(reached: str, target: str) -> Column:
    return F.abs(F.try_divide(reached, target) - 1)


def _summarize_shares(
    cells: DataFrame, margin_names: list[str], token_budget: float
) -> DataFrame:
    """Return corpus, target and expected token counts per margin and level, plus the last two as shares."""
    expected_tokens = F.sum(F.col("probability") * F.col("tokens")).alias(
        "expected_tokens"
    )
    margin_summaries = (
        cells.groupBy(
            F.lit(name).alias("margin"), F.col("cell")[name].alias("level")
        ).agg(
            F.sum("tokens").alias("tokens"),
            F.max(f"target_{i}").alias("target_tokens"),
            expected_tokens,
        )
        for i, name in enumerate(margin_names)
    )
    target_share = F.try_divide("target_tokens", F.lit(token_budget))
    reached_share = F.try_divide("expected_tokens", cells.agg(expected_tokens).scalar())
    return union_all(*margin_summaries).withColumns(
        {"target_share": target_share, "reached_share": reached_share}
    )
