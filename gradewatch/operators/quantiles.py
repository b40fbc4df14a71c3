"""Exact and approximate quantiles of many columns at once.

Spark's exact ``percentile`` collects all distinct values of a group in the memory of one task. Here
only small groups are collected. Large groups are narrowed first: values are counted in buckets, and
only the buckets that contain a target rank are subdivided, until each is small or holds a single
distinct value. Such a contiguous range of sorted values is called a *bracket*.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewatch.functions.numeric import all_finite, to_double_array, round_to_bits
from gradewatch.operators.joins import lookup_join
from gradewatch.operators.ordering import find_large_groups
from gradewatch.session import materialize, get_max_values_per_task

# Significant bits that values are rounded to in each bucketing pass; a double has 53. No pass splits
# a bucket into more than about a million sub-buckets, regardless of the row count.
_BUCKET_BITS = (9, 24, 39, 53)

# Inputs with more files than this are assumed to be large, which avoids a count.
_SMALL_FILE_COUNT = 32

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_SKETCH_ACCURACY = 5000


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the finite values of ``columns`` to ``by``, zero-based ``column_no`` and ``value``."""
    unpivoted = df.select(
        *by, F.posexplode(to_double_array(columns)).alias("column_no", "value")
    )
    return unpivoted.filter(all_finite(["value"]))


def approximate_quantiles(column: Column | str, num_bins: int) -> Column:
    """Return an aggregate of the ``num_bins - 1`` observed values that split a column near-evenly."""
    return F.percentile_approx(
        column, [k / num_bins for k in range(1, num_bins)], _SKETCH_ACCURACY
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    num_bins: int,
    *,
    by: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Compute exact quantiles of the finite values of each column, per group.

    Returns ``by``, ``column_no`` and ``quantiles``: ``num_bins + 1`` values from the minimum to the
    maximum. Quantile k lies at position k * (n - 1) / num_bins of the n sorted values and is
    interpolated linearly. A column without finite values produces no row. Pass ``row_count`` if it
    is already known to avoid a count.
    """

    def rank_values_sql(rounding_offset: int) -> str:
        ranks = f"transform(sequence(0, {num_bins}), k -> (k * (n - 1) + {rounding_offset}) div {num_bins})"
        bracket_ranks = (
            f"filter({ranks}, place -> place >= start AND place < start + size)"
        )
        values = f"transform({bracket_ranks}, place -> sorted[int(least(place - start, size(sorted) - 1))])"
        return f"sort_array(flatten(collect_list({values})))"

    brackets = reduce(
        DataFrame.unionByName, _iter_rank_brackets(df, columns, num_bins, by, row_count)
    )
    bounds = brackets.groupBy(*by, "column_no", "n").agg(
        F.expr(f"{rank_values_sql(0)} AS lows"),
        F.expr(f"{rank_values_sql(num_bins - 1)} AS highs"),
    )
    # Dividing last keeps quantiles of integers exact; the fallback form avoids overflow.
    remainder = f"(k * (n - 1) % {num_bins})"
    interpolated = f"""if(highs[k] - low < 1e300D,
                     low + (highs[k] - low) * {remainder} / {num_bins},
                     low / {num_bins} * ({num_bins} - {remainder}) + highs[k] / {num_bins} * {remainder})"""
    quantiles = F.expr(f"transform(lows, (low, k) -> {interpolated}) AS quantiles")
    return bounds.select(*by, "column_no", quantiles)


def _iter_rank_brackets(
    df: DataFrame,
    columns: Sequence[str],
    num_bins: int,
    by: Sequence[str],
    row_count: int | None,
) -> Iterator[DataFrame]:
    """Yield DataFrames of brackets that together cover every target rank.

    A bracket covers ``size`` of the group's ``n`` values, beginning at rank ``start``. They are
    listed in ``sorted``, which may hold just one value if they are all equal.
    """
    keys = [*by, "column_no"]
    max_values = get_max_values_per_task(df.sparkSession)
    small_df, large_df = df, None
    if by:
        large_groups = materialize(find_large_groups(df, by, max_values))
        if not large_groups.isEmpty():
            small_df, large_df = (
                lookup_join(df, large_groups, by, how)
                for how in ("left_anti", "left_semi")
            )
    elif (
        len(df.inputFiles()) > _SMALL_FILE_COUNT
        or (row_count or df.count()) > max_values
    ):
        small_df, large_df = None, df

    if small_df is not None:
        collected = _collect_sorted_values(
            unpivot_finite_values(small_df, columns, by), keys
        )
        yield collected.selectExpr("*", "0L AS start", "size AS n")
    if large_df is not None:
        yield from _refine_brackets(
            unpivot_finite_values(large_df, columns, by), keys, num_bins, max_values
        )


def _collect_sorted_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    sorted_values = F.sort_array(F.collect_list("value")).alias("sorted")
    return values.groupBy(*keys).agg(F.count("*").alias("size"), sorted_values)


def _refine_brackets(
    values: DataFrame, keys: list[str], num_bins: int, max_values: int
) -> Iterator[DataFrame]:
    values = values.selectExpr("*", "0L AS below", "CAST(NULL AS BIGINT) AS n")
    for bits in _BUCKET_BITS:
        bucketed = values.withColumn("bucket", round_to_bits("value", bits))
        buckets = bucketed.groupBy(*keys, "below", "n", "bucket").agg(
            F.expr("count(*) AS size"),
            F.expr("array(min(value)) AS sorted"),
            F.expr("min(value) < max(value) AS mixed"),
        )
        target_buckets = materialize(_filter_quantile_buckets(buckets, keys, num_bins))
        yield target_buckets.filter("NOT mixed").select(
            *keys, "n", "start", "size", "sorted"
        )

        join_keys = [*keys, "below", "bucket"]
        mixed_buckets = target_buckets.filter("mixed")
        candidates = lookup_join(
            bucketed.drop("n"),
            mixed_buckets.select(*join_keys, "n", "start"),
            join_keys,
        )
        if mixed_buckets.filter(f"size > {max_values}").isEmpty():
            yield _collect_sorted_values(candidates, [*keys, "n", "start"])
            return
        values = candidates.select(*keys, "value", "n", F.col("start").alias("below"))


def _filter_quantile_buckets(
    buckets: DataFrame, keys: Sequence[str], num_bins: int
) -> DataFrame:
    """Keep the buckets that contain a rank less than one away from a quantile position.

    ``below`` is the number of values that precede the parent bracket. ``n`` is null while that
    bracket is the whole group.
    """
    bracket_window = Window.partitionBy(*keys, "below")
    running_window = bracket_window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = buckets.withColumns(
        {
            "n": F.coalesce("n", F.sum("size").over(bracket_window)),
            "start": F.expr("below - size") + F.sum("size").over(running_window),
        }
    )
    first_quantile = f"(start - 1) * {num_bins} div greatest(n - 1, 1) + 1"
    last_quantile = f"((start + size) * {num_bins} - 1) div greatest(n - 1, 1)"
    return with_offsets.filter(f"start = 0 OR {first_quantile} <= {last_quantile}")
