"""Sample a corpus to target token shares using iterative proportional fitting (raking). DataFrame functions only.

Documents are aggregated into cells, one per combination of values such as source, language and topic. Raking
then rescales the cell weights for each marginal in turn until all targets are met. A cell's weight, capped at 1,
is the sampling probability of each of its documents. The documents are never shuffled as long as the cell
table is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    try_divide,
    when,
)

from tillhouse.llm.frames import (
    Workspace,
    as_column,
    bind,
    materialise,
    deterministic_uniform,
    unwrap_rows,
    workspace,
    wrap_rows,
)
from tillhouse.operators.lookup import (
    find_hot_key_hashes_from_counts,
    find_hot_key_hashes,
    join_lookup,
)

# Rake up to this many cells in a single partition to avoid a shuffle per step. The calculation is the same.
CELLS_PER_TASK = 200_000
_SWEEPS_PER_JOB = 4
# Cap the weights, which would otherwise grow without bound for cells that are already fully sampled.
_MAX_WEIGHT = 1e6

# Lowercase keywords used to infer a topic for corpora without topic labels.
TOPIC_KEYWORDS = {
    "legal": ("licens", "copyright", "rights reserved"),
    "technical": ("password", "api_key", "function"),
    "contact": ("@", "phone"),
    "commerce": ("$", "price"),
}


@dataclass(frozen=True, eq=False)
class Marginal:
    """Target distribution of sampled tokens over the ``value`` column.

    ``shares`` sets the targets explicitly, on any scale. Unlisted values get a share of 0, and the share of a
    value with no tokens is redistributed. Without ``shares``, each share is proportional to the value's token
    count raised to ``exponent``: 1 preserves the corpus distribution and 0 makes it uniform. Null is treated
    as a regular value.
    """

    value: Column | str
    shares: Mapping[object, float] | None = None
    exponent: float = 1.0

    def __post_init__(self):
        if self.shares is not None and not all(
            share >= 0 for share in self.shares.values()
        ):
            raise ValueError("shares must not be negative")

    def appeal(self, value: Column, tokens: Column) -> Column:
        """Return the unnormalised target share for a value with the given token count."""
        if self.shares is None:
            return F.pow(tokens, self.exponent)
        share_cases = (
            when(value.eqNullSafe(lit(name)), float(share))
            for name, share in self.shares.items()
        )
        return coalesce(*share_cases, lit(0.0))


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(as_column(text), lit(r"\S+")), lit(0)).cast("long")


def infer_topic(
    text: Column | str, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a case-insensitive substring match, or ``general`` for no match or null text."""

    def match_topic(lowered: Column) -> Column:
        matches = (
            when(array_max(array(*map(lowered.contains, terms))), topic)
            for topic, terms in keywords.items()
        )
        return coalesce(*matches, lit("general"))

    return bind(lower(as_column(text)), match_topic)


class _RakingState:
    """Holds the cell table during raking and computes its marginal totals."""

    def __init__(self, work: Workspace, cells: DataFrame, keys: list[str]):
        self._work, self._keys = work, keys
        cells, cell_count = work.counted(cells)
        self._is_small = cell_count <= CELLS_PER_TASK
        self.cells = self._arranged(cells)

    def _arranged(self, cells: DataFrame) -> DataFrame:
        return cells.coalesce(1) if self._is_small else cells

    def _with_total(self, key: str, amount: Column) -> DataFrame:
        if self._is_small:
            return self.cells.withColumn(
                "total", F.sum(amount).over(Window.partitionBy(key))
            )
        cells = self._work.table(self.cells.drop("total"))
        totals = self._work.table(cells.groupBy(key).agg(F.sum(amount).alias("total")))
        return join_lookup(
            cells,
            totals,
            [key],
            hot=find_hot_key_hashes(cells, [key]),
            nulls_match=True,
        )

    def set_targets(self, marginals: Sequence[Marginal], fraction: float) -> None:
        """Add each marginal's target token count to every cell and initialise the weights."""
        tokens = col("tokens")
        total = col("total")
        share_sums = []
        for key, marginal in zip(self._keys, marginals):
            raw_share = when(total > 0, marginal.appeal(col(key), total)).otherwise(0.0)
            columns = {
                f"{key}_target": raw_share,
                f"{key}_part": raw_share * try_divide(tokens, total),
            }
            self.cells = self._with_total(key, tokens).withColumns(columns)
            share_sums.append(F.sum(f"{key}_part"))
        total_tokens, *share_totals = self.cells.agg(F.sum(tokens), *share_sums).first()
        targets = (
            (
                col(f"{key}_target")
                * (fraction * total_tokens / share_total if share_total else 0.0)
            ).alias(f"{key}_target")
            for key, share_total in zip(self._keys, share_totals)
        )
        self.cells = self.cells.select(
            *self._keys, "documents", tokens, *targets, lit(fraction).alias("weight")
        )

    def sweep(self, num_sweeps: int) -> float:
        """Run ``num_sweeps`` passes over the marginals and return the largest probability change in the last pass."""
        weight, total = col("weight"), col("total")
        probability = least(weight, lit(1.0))
        for _ in range(num_sweeps):
            self.cells = self.cells.withColumn("before", probability)
            for key in self._keys:
                scaled_weight = when(
                    total > 0, weight * col(f"{key}_target") / total
                ).otherwise(0.0)
                cells_with_total = self._with_total(key, col("tokens") * probability)
                self.cells = cells_with_total.withColumn(
                    "weight", least(scaled_weight, lit(_MAX_WEIGHT))
                )
        self.cells = self._arranged(
            self._work.table(self.cells.withColumn("probability", probability))
        )
        return (
            self.cells.agg(F.max(F.abs(probability - col("before")))).first()[0] or 0.0
        )


def _cell_values(marginals: Sequence[Marginal]) -> dict[str, Column]:
    return {
        f"value_{index}": as_column(marginal.value)
        for index, marginal in enumerate(marginals)
    }


def rake(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    tokens: Column | str,
    fraction: float,
    *,
    tolerance: float = 1e-4,
    max_sweeps: int = 48,
) -> DataFrame:
    """Fit a sampling probability for each cell.

    Returns one row per cell: ``value_0``, ``value_1`` and so on, ``documents``, ``tokens`` and ``probability``.

    The sample targets ``fraction`` of all tokens. Sampling is without replacement, so a value with fewer tokens
    than its target is not upsampled. When targets conflict, the later marginal takes precedence. Null and
    negative token counts are treated as 0, and a value with no tokens gets probability 0. Raking stops when a
    sweep changes every probability by less than ``tolerance``, or after ``max_sweeps``.
    """
    if not marginals or not 0 < fraction <= 1 or max_sweeps < 1:
        raise ValueError(
            "give at least one marginal, one sweep, and a fraction above 0 and up to 1"
        )
    values = _cell_values(marginals)
    cells = docs.groupBy(*(value.alias(key) for key, value in values.items())).agg(
        count("*").alias("documents"),
        F.sum(greatest(as_column(tokens).cast("long"), lit(0))).alias("tokens"),
    )
    with workspace(docs.sparkSession, "raking") as work:
        state = _RakingState(work, cells, list(values))
        state.set_targets(marginals, float(fraction))
        for completed_sweeps in range(0, max_sweeps, _SWEEPS_PER_JOB):
            if (
                state.sweep(min(_SWEEPS_PER_JOB, max_sweeps - completed_sweeps))
                < tolerance
            ):
                break
        # Round off floating-point differences caused by summation order.
        probability = F.round("probability", 12).alias("probability")
        return materialise(
            state.cells.select(*values, "documents", "tokens", probability), "raking"
        )


def draw_sample(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    cells: DataFrame,
    *,
    identity: Sequence[Column | str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Sample documents using the ``cells`` returned by ``rake``, adding or replacing ``probability``.

    Sampling uses a hash of ``seed`` and ``identity``, so it is deterministic across runs and retries. Rows with
    the same identity, including null, get the same pseudorandom value.
    """
    values = _cell_values(marginals)
    draw = deterministic_uniform(lit(seed), *identity).alias("draw")
    rows = wrap_rows(docs, draw, *(value.alias(key) for key, value in values.items()))
    keys = list(values)
    rows = join_lookup(
        rows,
        cells,
        keys,
        "inner",
        hot=find_hot_key_hashes_from_counts(cells, keys, "documents"),
        nulls_match=True,
    )
    return unwrap_rows(
        rows.filter(col("draw") < col("probability")), {"probability": "probability"}
    )


def mix(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    tokens: Column | str,
    fraction: float,
    *,
    identity: Sequence[Column | str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Fit probabilities with ``rake`` and sample with ``draw_sample``. Empty input returns an empty sample."""
    return draw_sample(
        docs,
        marginals,
        rake(docs, marginals, tokens, fraction),
        identity=identity,
        seed=seed,
    )
