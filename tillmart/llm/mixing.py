"""Mix sources to target weights by entropy balancing, using built-in Spark functions.

Among all capped sampling rates that meet every source's target word count, the ones closest in relative entropy to
sampling each document once are ``min(cap, exp(tilt * size))``, with one tilt parameter per source
(Hainmueller, "Entropy balancing for causal effects", 2012). The tilts are found by minimising a convex dual with
Newton's method, and the rates are then rounded to integer copy counts. Long documents affect the word count most, so
they are the first to be upsampled or dropped. Sources are never collected to the driver, so their number is unbounded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    desc,
    exp,
    explode,
    first,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    ln,
    log2,
    min_by,
    regexp_count,
    shiftrightunsigned,
    signum,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillmart.llm.words import WORD_PATTERN
from tillmart.operators.ranking import top_k_per_group
from tillmart.operators.running import before, with_running_aggregates
from tillmart.scratch import ScratchDirectory

# Enough steps to narrow any bracket to double precision. Convergence typically takes three or four.
_BRACKET_PARTS, _MOST_NEWTON_STEPS = 8, 25
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class MixPlan:
    """Per-source sampling parameters that determine each document's copy count independently of other documents."""

    sources: DataFrame
    most_copies: int

    def assign(self, sized_documents: DataFrame) -> DataFrame:
        """Add or replace ``source_size``, ``target``, ``rate`` and ``copies`` on the output of ``with_size``.

        Documents with no words get zero copies. Documents whose source is not in the plan get nulls.
        """
        joined = sized_documents.select(
            struct("*").alias("row"), *_sampled_columns()
        ).join(self.sources, "key", "left")
        rate = _sampling_rate(col("tilt"), self.most_copies)
        has_extra_copy = coalesce(
            _sampling_priority(rate) <= col("last_priority"), lit(False)
        )
        row = (
            col("row")
            .withField("source_size", col("source_size"))
            .withField("target", col("target"))
        )
        row = row.withField("rate", rate).withField(
            "copies", floor(rate) + has_extra_copy.cast("long")
        )
        return joined.select(row.alias("row")).select("row.*")


def with_size(documents: DataFrame) -> DataFrame:
    """Add or replace ``size``, the word count of the full ``text`` (0 if null)."""
    return documents.withColumn(
        "size", coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    )


def replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row the number of times given by its ``copies`` column."""
    return df.select(inline(array_repeat(struct("*"), col("copies").cast("int"))))


def cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, with sources in code point order, null last."""
    sources = documents.select("source").distinct()
    indexed_sources = with_running_aggregates(
        sources, [], [isnull("source"), col("source")], place=before(F.sum, lit(1))
    )
    weights = lit([float(weight) for weight in pattern])
    return indexed_sources.select(
        "source", weights[col("place") % len(pattern)].alias("weight")
    )


def plan_mix(
    sized_documents: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    most_copies: int = 2,
) -> MixPlan:
    """Plan a mix with ``share`` times the input word count, from rows of ``doc_id``, ``source`` and ``size``.

    ``weights`` has ``source`` and ``weight`` columns. Weights are summed per source, and sources with no weight are not
    sampled. Each target is capped at ``most_copies`` times the source's size, and the excess is redistributed by
    weight. Each source's sample is deterministic and within half a document of its target.

    A null source is treated as a regular source, and a null size as 0. Rows with the same id (including null), source
    and size are rounded as one document and get the same copy count. Other columns are ignored, and empty input
    returns an empty plan.
    """
    scratch = ScratchDirectory(sized_documents.sparkSession, "mixing")
    documents = scratch.keep(sized_documents.select(*_sampled_columns()))
    # A source with n words has at most sqrt(2n) distinct sizes, so the histogram is small even for the largest source.
    histogram = scratch.keep(documents.groupBy("key", "size").count())
    sources = _allocate_targets(histogram, weights, share, most_copies, scratch)
    sources = _solve_tilts(histogram, sources, most_copies, scratch)
    return MixPlan(
        _with_priority_cutoff(documents, histogram, sources, most_copies, scratch),
        most_copies,
    )


def _sampled_columns() -> list[Column]:
    """Return the document columns used for sampling. Wrapping the source in a struct makes the join key null-safe."""
    size = coalesce("size", lit(0)).cast("long")
    draw = (shiftrightunsigned(xxhash64("doc_id", size), 12) + 0.5) / 2.0**52
    return [struct("source").alias("key"), size.alias("size"), draw.alias("draw")]


def _sampling_rate(tilt: Column, max_copies: int) -> Column:
    exponent = tilt * col("size")
    return (
        when(col("size") == 0, 0.0)
        .when(exponent >= math.log(max_copies), float(max_copies))
        .otherwise(exp(exponent))
    )


def _sampling_priority(rate: Column) -> Column:
    """Return the Pareto sampling priority. Selecting the lowest values gives each document an extra copy with
    probability close to the fractional part of its rate."""
    fraction = rate - floor(rate)
    draw = col("draw")
    return when(fraction > 0, ln(draw / (1 - draw)) - ln(fraction / (1 - fraction)))


def _allocate_targets(
    histogram: DataFrame,
    weights: DataFrame,
    share: float,
    max_copies: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until no more sources reach their cap."""
    nonzero_size = when(col("size") > 0, col("size"))
    size_bounds = F.min(nonzero_size).alias("shortest"), F.max(nonzero_size).alias(
        "longest"
    )
    source_stats = histogram.groupBy("key").agg(
        F.sum(col("size") * col("count")).alias("source_size"), *size_bounds
    )
    weights = weights.groupBy(struct("source").alias("key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = scratch.keep(
        source_stats.join(weights, "key", "left").fillna(0, "weight")
    )

    max_words = max_copies * col("source_size")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = max_words <= level * weight
        remaining_words = share * F.sum("source_size") - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        (next_level,) = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", least(max_words.cast("double"), level * weight)
            )
        level = next_level


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_copies: int, scratch: ScratchDirectory
) -> DataFrame:
    """Solve for each source's tilt using safeguarded Newton iterations on the dual.

    Sources are disjoint, so the Hessian is diagonal. The gradient is a source's expected word count minus its target.
    The cap makes the gradient non-smooth, which can cause large overshoots, so each iteration also narrows a bracket
    around the root and takes the next step from the best point evaluated.
    """
    target, size, count, tilt, low, high = map(
        col, ["target", "size", "count", "tilt", "low", "high"]
    )
    is_empty = target <= 0
    is_capped = target >= max_copies * col("source_size")
    # Initial bracket: the solutions if every document had the minimum size, or the maximum size.
    bounds = [
        ln(try_divide(target, "source_size")) / col(name)
        for name in ("shortest", "longest")
    ]
    source_columns = ["key", "source_size", "target"]
    state = sources.select(
        *source_columns,
        least(*bounds).alias("low"),
        greatest(*bounds).alias("high"),
        when(is_empty, -math.inf).when(is_capped, math.inf).alias("tilt"),
        (~is_empty & ~is_capped).alias("open"),
    )

    bracket_ratio = coalesce(try_divide(high, low), lit(1.0))
    grid_points = (
        low * bracket_ratio ** (i / _BRACKET_PARTS) for i in range(1, _BRACKET_PARTS)
    )
    candidate_tilts = array_distinct(
        array_compact(array(when(tilt.between(low, high), tilt), *grid_points))
    )
    rate = _sampling_rate(tilt, max_copies)
    gradient = col("gradient")
    is_unconverged = F.abs(gradient) > _TOLERANCE * target
    next_tilt = when(
        is_unconverged, tilt - try_divide(gradient, "curvature")
    ).otherwise(tilt)
    step_result = struct(next_tilt.alias("tilt"), is_unconverged.alias("open"))

    for _ in range(_MOST_NEWTON_STEPS):
        candidates = (
            state.filter("open")
            .withColumn("tilt", explode(candidate_tilts))
            .join(histogram, "key")
        )
        derivatives = candidates.groupBy(*source_columns, low, high, tilt).agg(
            (F.sum(rate * size * count) - target).alias("gradient"),
            F.sum(when(rate < max_copies, rate * size * size * count)).alias(
                "curvature"
            ),
        )
        next_state = derivatives.groupBy(*source_columns).agg(
            F.max(when(gradient < 0, tilt).otherwise(low)).alias("low"),
            F.min(when(gradient > 0, tilt).otherwise(high)).alias("high"),
            min_by(step_result, struct(F.abs(gradient), tilt)).alias("outcome"),
        )
        next_state = next_state.select(*source_columns, low, high, "outcome.*").union(
            state.filter("NOT open")
        )
        state, num_unconverged = scratch.keep_counting(next_state, col("open"))
        if not num_unconverged:
            return state.select(*source_columns, "tilt")
    raise ArithmeticError(f"The rates of {num_unconverged} sources did not converge")


def _with_priority_cutoff(
    documents: DataFrame,
    histogram: DataFrame,
    sources: DataFrame,
    max_copies: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Add the ``last_priority`` cutoff. Documents get an extra copy in priority order as long as that brings the
    source closer to its target."""
    rate = _sampling_rate(col("tilt"), max_copies)
    guaranteed_words = F.sum(floor(rate) * col("size") * col("count"))
    deficits = (
        histogram.join(sources, "key")
        .groupBy("key")
        .agg((first("target") - guaranteed_words).alias("wanted"))
    )

    # The cutoff is near 0, where the priority buckets are narrowest. Only the bucket containing it is sorted.
    priority = col("priority")
    candidates = (
        documents.join(sources, "key")
        .select("key", "size", _sampling_priority(rate).alias("priority"))
        .dropna()
    )
    candidates = candidates.withColumn(
        "band", (signum(priority) * log2(1 + F.abs(priority) * 2**20)).cast("int")
    )
    buckets = candidates.groupBy("key", "band").agg(
        F.sum("size").alias("words"), F.max(priority).alias("priority")
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_words = col("wanted") - coalesce(
        F.sum("words").over(preceding_window), lit(0)
    )
    bucket_deficits = buckets.join(deficits, "key").withColumns(
        {"left": remaining_words, "passed": F.max(priority).over(preceding_window)}
    )
    cutoff_buckets = scratch.keep(
        top_k_per_group(bucket_deficits.filter("left > 0"), ["key"], [desc("band")], 1)
    )

    cutoff_candidates = candidates.join(
        cutoff_buckets.select("key", "band", "left"), ["key", "band"]
    )
    cutoff_candidates = cutoff_candidates.groupBy("key", "left", priority).agg(
        F.sum("size").alias("words")
    )
    running_totals = with_running_aggregates(
        cutoff_candidates, ["key"], [priority], earlier=before(F.sum, col("words"))
    )
    selected = (
        running_totals.filter("earlier + words / 2 < left")
        .select("key", priority)
        .union(cutoff_buckets.select("key", "passed"))
    )
    cutoffs = selected.groupBy("key").agg(F.max(priority).alias("last_priority"))
    return scratch.keep(sources.join(cutoffs, "key", "left"))
