"""Mix data sources using weights that vary over the course of training.

A schedule assigns each ``source`` its ``weights``: two or more non-negative values, evenly spaced from the start
to the end of training and linearly interpolated. Their integral determines the source's share of the token
budget, and their cumulative integral determines how many of its tokens should be consumed at any point. Each
source's documents are concatenated in a seeded order, and each is positioned where its middle token is scheduled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwell.llm.documents import pack, unpack, word_count
from meterwell.operators.joins import join_null_safe
from meterwell.operators.ordering import with_position
from meterwell.scratch import checkpoint, checkpoint_with_metrics
from meterwell.session import shuffle_partitions


def build_diverging_schedule(
    docs: DataFrame, mean_weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Build a schedule in which sources start at the same weight and diverge, each averaging its assigned mean.

    ``mean_weights`` are assigned round-robin to the sources, sorted by code point with nulls last.
    """
    sources = with_position(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    mean_weight = F.lit([float(weight) for weight in mean_weights])[
        (F.col("position") - 1) % len(mean_weights)
    ]
    start_weight = F.lit(2.0 * min(mean_weights))
    return sources.select(
        "source", F.array(start_weight, 2 * mean_weight - start_weight).alias("weights")
    )


def mix_sources(
    docs: DataFrame,
    schedule: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: int = 3,
    *,
    size: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
    keep_unused: bool = False,
    seed: int = 42,
) -> DataFrame:
    """Build the training stream: one row per sampled document and epoch, range-sorted by ``position`` (0 to 1).

    The budget is ``budget_fraction`` times the total document size, measured in words unless ``size`` is given.
    A source's ``target`` is capped at ``max_epochs`` times its ``source_size``, and the excess is redistributed to
    the other sources by weight. Documents are never split, so a source misses its target by at most half a document.
    The output includes those columns, plus ``size`` and the zero-based ``epoch``.

    Null is treated as a regular source. Unscheduled sources and documents of size 0, such as null texts, are
    excluded; with ``keep_unused``, unused documents are appended once with a null position. Each source is ordered
    by a hash of the ``identity`` columns, so reruns are deterministic. Duplicate rows count as separate documents.
    Ties in ``position`` are broken by source, nulls first. The only extra cost of a long text is its word count.
    """
    # Split each source into hash-range blocks so that even the largest source is distributed across all tasks.
    block_bits = (4 * shuffle_partitions(docs.sparkSession)).bit_length()
    sort_hash = F.xxhash64(F.lit(seed), *identity)
    sized_docs = pack(
        docs,
        size=F.greatest(
            (word_count("text") if size is None else size).cast("long"), F.lit(0)
        ),
        draw=sort_hash,
        block=F.struct(
            "source", F.shiftright(sort_hash, 64 - block_bits).alias("number")
        ),
    )
    blocks = _plan_blocks(sized_docs, schedule, budget_fraction, max_epochs)
    block_window = (
        Window.partitionBy("block")
        .orderBy("draw", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = (
        F.col("before_block") + F.sum("size").over(block_window) - F.col("size") / 2
    )
    with_midpoints = sized_docs.join(blocks, "block").withColumn("middle", midpoint)

    is_sampled = (F.col("size") > 0) & (F.col("middle") <= F.col("target"))
    last_epoch = F.floor(
        (F.col("target") - F.col("middle")) / F.col("source_size")
    ).cast("int")
    epochs = F.when(is_sampled, F.sequence(F.lit(0), last_epoch))
    samples = with_midpoints.withColumn(
        "epoch", F.explode_outer(epochs) if keep_unused else F.explode(epochs)
    )
    target_fraction = F.try_divide(
        F.col("epoch") * F.col("source_size") + F.col("middle"), F.col("target")
    )
    stream = _with_position(samples, target_fraction).orderBy(
        F.asc_nulls_last("position"), "block", "draw"
    )
    return unpack(
        stream,
        **{
            name: F.col(name)
            for name in ("size", "source_size", "target", "epoch", "position")
        },
    )


def _plan_blocks(
    sized_docs: DataFrame, schedule: DataFrame, budget_fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each block's offset within its source, along with the source's size, target and demand curve."""
    blocks = checkpoint(
        sized_docs.groupBy("block").agg(F.sum("size").alias("size"))
    ).select("*", "block.source")
    source_sizes = blocks.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, metrics = checkpoint_with_metrics(
        join_null_safe(
            source_sizes, _with_cumulative_demand(schedule), ["source"], "left"
        ),
        size=F.zeroifnull(F.sum("source_size")),
    )
    weight = F.zeroifnull(F.element_at("demand", -1))
    limit = F.col("source_size") * float(max_epochs)
    tokens_per_weight = _solve_tokens_per_weight(
        sources, weight, limit, budget_fraction * metrics["size"]
    )
    block_offset = F.sum("size").over(
        Window.partitionBy("source").orderBy("block.number")
    ) - F.col("size")
    block_plan = join_null_safe(
        blocks.select("block", "source", block_offset.alias("before_block")),
        sources.withColumn("target", F.least(weight * tokens_per_weight, limit)),
        ["source"],
    )
    return block_plan.drop("source")


def _with_cumulative_demand(schedule: DataFrame) -> DataFrame:
    """Validate the schedule and add ``demand``, the cumulative integral of the weights at each step."""
    weights = F.col("weights")
    num_steps = F.size(weights) - 1
    areas = F.zip_with(
        F.slice(weights, 1, num_steps),
        F.slice(weights, 2, num_steps),
        lambda a, b: (a + b) / 2 / num_steps,
    )
    demand = F.aggregate(
        areas,
        F.lit([0.0]),
        lambda acc, area: F.array_append(acc, F.element_at(acc, -1) + area),
    )
    is_valid = (num_steps > 0) & F.forall(
        weights, lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    weights_if_unique = F.when(F.count("*") == 1, F.min(weights.cast("array<double>")))
    source_weights, invalid_counts = checkpoint_with_metrics(
        schedule.groupBy("source").agg(weights_if_unique.alias("weights")),
        sources=F.count_if(~is_valid.eqNullSafe(True)),
    )
    if invalid_counts["sources"]:
        raise ValueError(
            "A schedule needs one row per source, with two or more finite weights that are not negative"
        )
    return source_weights.select("source", weights, demand.alias("demand"))


def _solve_tokens_per_weight(
    sources: DataFrame, weight: Column, limit: Column, budget: float
) -> float:
    """Find the tokens per unit of weight that use up the budget, capping each source at its limit (water-filling)."""
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight >= limit
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, limit)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_estimate = (
            (budget - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_estimate <= tokens_per_weight:
            return tokens_per_weight
        tokens_per_weight = next_estimate


def _with_position(samples: DataFrame, target_fraction: Column) -> DataFrame:
    """Add the ``position`` at which a source's piecewise quadratic demand reaches ``target_fraction`` of its total."""
    target_demand = F.col("goal")
    step = F.col("step")
    weights = F.col("weights")
    num_steps = F.size(weights) - 1
    w0 = F.get(weights, step)
    w1 = F.get(weights, step + 1)
    area = (target_demand - F.get("demand", step)) * num_steps
    step_fraction = F.try_divide(
        2 * area, w0 + F.sqrt(F.greatest(w0 * w0 + 2 * (w1 - w0) * area, F.lit(0.0)))
    )
    return (
        samples.withColumn(
            "goal",
            F.when(target_fraction > 1, 1.0).otherwise(target_fraction)
            * F.element_at("demand", -1),
        )
        .withColumn(
            "step",
            F.size(F.filter("demand", lambda demand: demand < target_demand)) - 1,
        )
        .withColumn("position", (step + step_fraction) / num_steps)
    )
