"""Bootstrap bands around the straight line through every series in a table, in built-in functions only.

Each draw is a hash of the seed, the series and the draw's number, so the bands are the same whatever the order
and partitioning of the rows, and also when a task is run again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.functions.numeric import is_finite
from meterwell.operators.regression import linear_fit_aggregates
from meterwell.operators.series import Series
from meterwell.session import shuffle_partitions


def bootstrap_trend_bands(
    df: DataFrame,
    series: Series,
    resamples: int = 1000,
    seed: int = 0,
    confidence: float = 0.95,
) -> DataFrame:
    """Each point with the least-squares line of its series there, ``fitted``, between ``ci_lower`` and ``ci_upper``.

    ``series.time`` is a number. A resample draws as many points as the series has, with replacement; the bounds are
    quantiles of the resamples' lines. Resamples and series with a single time have no line and are left out, as are
    points that are not finite. ``df`` is read twice.
    """
    if resamples < 1 or not 0 < confidence < 1:
        raise ValueError(
            "Bands need at least one resample, and a confidence between 0 and 1"
        )
    tail = (1 - confidence) / 2
    # The work is bound by CPU, not bytes, so a fixed count keeps adaptive execution from merging the tasks.
    gathered = (
        df.filter(is_finite(series.time) & is_finite(series.value))
        .select(
            F.struct(*series.keys).alias("_keys"),
            F.struct(series.time, series.value).alias("_point"),
        )
        .repartition(2 * shuffle_partitions(df.sparkSession), "_keys")
        .groupBy("_keys")
        .agg(F.sort_array(F.collect_list("_point")).alias("_points"))
    )

    def offset(point: Column) -> Column:
        return (point[series.time] - F.get("_points", 0)[series.time]).cast("double")

    # Resample 0 is the series itself.
    resample = F.col("_resample")
    draw = F.col("_draw")
    point = F.col("_point")
    drawn = F.pmod(F.xxhash64("_series", resample, draw), F.size("_points")).cast("int")
    line = F.struct("slope", "intercept")
    lines = (
        gathered.withColumn("_series", F.xxhash64(F.lit(seed), "_keys"))
        .withColumn("_resample", F.explode(F.sequence(F.lit(0), F.lit(resamples))))
        .withColumn("_draw", F.explode(F.sequence(F.lit(0), F.size("_points") - 1)))
        .withColumn(
            "_point", F.get("_points", F.when(resample == 0, draw).otherwise(drawn))
        )
        .select(
            "_keys",
            resample,
            offset(point).alias("_x"),
            point[series.value].alias("_y"),
        )
        .groupBy("_keys", resample)
        .agg(*linear_fit_aggregates("_y", "_x"))
        .filter(F.isnotnull("slope"))
        .groupBy("_keys")
        .agg(
            F.collect_list(F.when(resample == 0, line))[0].alias("_line"),
            F.collect_list(F.when(resample > 0, line)).alias("_lines"),
        )
    )

    def height(of_line: Column) -> Column:
        return of_line["intercept"] + of_line["slope"] * F.col("_x")

    return (
        gathered.join(lines.hint("merge"), "_keys")
        .withColumn("_point", F.explode("_points"))
        .withColumn("_x", offset(point))
        .withColumn("_heights", F.sort_array(F.transform("_lines", height)))
        .select(
            "_keys.*",
            "_point.*",
            height(F.col("_line")).alias("fitted"),
            _quantile(F.col("_heights"), tail).alias("ci_lower"),
            _quantile(F.col("_heights"), 1 - tail).alias("ci_upper"),
        )
    )


def _quantile(ordered: Column, share: float) -> Column:
    place = share * (F.size(ordered) - 1)
    below, above = (
        F.get(ordered, rounded(place).cast("int")) for rounded in (F.floor, F.ceil)
    )
    return below + (above - below) * (place - F.floor(place))
