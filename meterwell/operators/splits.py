"""Train/test splits and cross-validation folds."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.functions.numeric import ColumnOrName, as_column
from meterwell.operators.ordering import with_position
from meterwell.operators.partitioning import estimate_row_count


def split_by_time(time_col: ColumnOrName, ranges: Mapping[str, tuple]) -> Column:
    """Return the name of the first inclusive range that contains the row's time, or null if none does."""
    return F.coalesce(
        *(
            F.when(as_column(time_col).between(*bounds), name)
            for name, bounds in ranges.items()
        )
    )


def split_ordered(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    train_fraction: Fraction,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``position``, ``split`` and ``train_rows``, assigning each group's first rows to train and the rest to test.

    The number of training rows is ``train_fraction`` of the group's row count, rounded down.
    """
    train_rows = _integer_divide(
        F.col("group_rows") * train_fraction.numerator,
        F.lit(train_fraction.denominator),
    )
    return (
        with_position(df, order_by, keys, estimate_row_count(df))
        .withColumn("train_rows", train_rows)
        .withColumn(
            "split",
            F.when(F.col("position") <= F.col("train_rows"), "train").otherwise("test"),
        )
        .drop("group_rows")
    )


def split_random(
    df: DataFrame,
    id_cols: Sequence[str],
    test_fraction: Fraction,
    seed: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``split``, holding out ``test_fraction`` of each group, rounded up to a whole row.

    Rows are sampled by a seeded hash of ``id_cols``, so the split is deterministic regardless of
    row order, partitioning or task retries.
    """
    hash_order = [F.xxhash64(F.lit(seed), *keys, *id_cols), *id_cols]
    return split_ordered(df, hash_order, 1 - test_fraction, keys).drop(
        "position", "train_rows"
    )


def with_expanding_folds(split_df: DataFrame, n_folds: int) -> DataFrame:
    """Add ``validation_fold`` and ``train_folds`` to the result of :func:`split_ordered`.

    The last training rows form ``n_folds`` blocks of equal size. Fold k validates on block k and trains on all
    earlier rows, so a row is in the training set of the last ``train_folds`` folds and need not be duplicated per fold.
    """
    block_size = _integer_divide(F.col("train_rows"), F.lit(n_folds + 1))
    blocks_after = _integer_divide(
        F.col("train_rows") - F.col("position"), F.nullif(block_size, F.lit(0))
    )
    is_train = F.col("split") == "train"
    train_folds = (
        F.when(is_train, F.least(blocks_after, F.lit(n_folds))).otherwise(0).cast("int")
    )
    return split_df.withColumns(
        {
            "validation_fold": F.when(
                is_train & (train_folds < n_folds), n_folds - train_folds
            ),
            "train_folds": train_folds,
        }
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
