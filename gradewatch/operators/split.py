"""Train, validation and test splits of exact sizes.

Each row's key is hashed with the seed. Within each stratum, the lowest hashes are assigned to test
and the next to validation. Instead of sorting a stratum, the hashes are counted in buckets, and
only the two buckets that contain a split boundary are sorted. The rows themselves are never
shuffled, and the result is independent of their order and partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewatch.functions import sql
from gradewatch.functions.hashing import fingerprint
from gradewatch.functions.numeric import total
from gradewatch.functions.rules import label_index
from gradewatch.operators.joins import null_safe_join, lookup_join
from gradewatch.operators.ordering import with_row_number
from gradewatch.schema import TEST, TRAIN, VALIDATION
from gradewatch.session import TASK_ROWS, materialize, get_size_limit
from gradewatch.settings import SplitSettings

# With more buckets than this allows, partial aggregation would no longer shrink the shuffle.
_MAX_BUCKET_BITS = 17


def split_by_id(key: str) -> Column:
    """Assign a fixed 70/15/15 split by integer key, so records keep their split as data grows."""
    bucket = f"pmod({sql.quoted(key)}, 20)"
    return F.expr(
        f"if({bucket} < 14, '{TRAIN}', if({bucket} < 17, '{VALIDATION}', '{TEST}'))"
    )


def split_sizes(row_count: int, settings: SplitSettings) -> dict[str, int]:
    """Return the row count per split. Held-out sizes round half to even; train gets the rest."""
    validation = round(Fraction(str(settings.validation_ratio)) * row_count)
    test = round(Fraction(str(settings.test_ratio)) * row_count)
    sizes = {TRAIN: row_count - validation - test, VALIDATION: validation, TEST: test}
    if min(sizes.values()) <= 0:
        raise ValueError(f"{row_count} rows would leave a split empty: {sizes}")
    return sizes


@dataclass(frozen=True)
class SplitResult:
    """Rows with a ``split_name``, and the expected size of each split."""

    rows: DataFrame
    sizes: Mapping[str, int]

    def summarize(self, written_df: DataFrame, label_column: str) -> DataFrame:
        """Return the ``split_summary`` of the written rows after validating the split sizes."""
        summary = materialize(split_summary(written_df, label_column))
        self.check(dict(summary.select("split_name", "row_count").collect()))
        return summary

    def check(self, actual: Mapping[str, int]) -> None:
        """Raise ``ValueError`` if the actual sizes differ from the expected sizes."""
        if actual != self.sizes:
            raise ValueError(f"expected splits of {self.sizes} rows, found {actual}")


@dataclass(frozen=True)
class Strata:
    """The classes whose proportions a stratified split preserves. Supports any cardinality.

    ``sizes`` holds each class as ``_stratum``, its ``rows``, and a tie-breaking ``precedence``.
    """

    column: Column
    sizes: DataFrame
    class_count: int
    row_count: int
    largest: int

    @classmethod
    def of(cls, df: DataFrame, column: str, order: Sequence[str] = ()) -> "Strata":
        """Build strata from a column. Break ties by ``order``, then ascending with nulls last."""
        counts = df.groupBy(F.col(column).alias("_stratum")).agg(
            F.count("*").alias("rows")
        )
        order_keys = (
            [F.coalesce(label_index("_stratum", order), F.lit(len(order)))]
            if order
            else []
        )
        precedence = F.struct(*order_keys, F.isnull("_stratum"), "_stratum")
        sizes = materialize(counts.withColumn("precedence", precedence))
        stats = sizes.agg(F.count("*"), total(F.col("rows")), F.max("rows")).first()
        return cls(F.col(column), sizes, *stats)

    @classmethod
    def single(cls, row_count: int) -> "Strata":
        """Build a single stratum of all rows, for an unstratified split."""
        columns = "0 AS _stratum", f"{row_count}L AS rows", "0 AS precedence"
        sizes = SparkSession.active().range(1, numPartitions=1).selectExpr(*columns)
        return cls(F.lit(0), sizes, 1, row_count, row_count)

    @property
    def are_few(self) -> bool:
        """Whether a table with one or two rows per class fits in a single task."""
        return self.class_count <= get_size_limit(self.sizes.sparkSession, TASK_ROWS)

    def attach(
        self, df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        """Join ``df`` to a lookup with one or two rows per class, broadcasting it if small."""
        if self.are_few:
            return null_safe_join(df, F.broadcast(lookup_df), keys, how)
        return lookup_join(df, materialize(lookup_df), keys, how)

    def ends(self, test_size: int, validation_size: int) -> DataFrame:
        """Return the ranks at which the test and validation splits end in each class."""
        with_test = self._apportion(self.sizes, test_size, self.row_count, "test_end")
        remaining = with_test.withColumn("rows", F.expr("rows - test_end"))
        allocated = self._apportion(
            remaining, validation_size, self.row_count - test_size, "drawn"
        )
        return allocated.selectExpr(
            "_stratum", "test_end", "test_end + drawn AS validation_end"
        )

    def _apportion(
        self, classes: DataFrame, split_size: int, total_rows: int, output_column: str
    ) -> DataFrame:
        """Allocate ``split_size`` of ``total_rows`` across classes by the largest remainder method."""
        numerator = (
            f"CAST(rows AS DECIMAL(19, 0)) * CAST({split_size} AS DECIMAL(18, 0))"
        )
        quotas = classes.selectExpr(
            "*",
            f"{numerator} div {total_rows}L AS sure",
            f"bigint({numerator} % {total_rows}L) AS remainder",
        )
        order = F.desc("remainder"), "precedence"
        if self.are_few:
            ranked = quotas.withColumn(
                "place", F.row_number().over(Window.orderBy(*order))
            )
            allocated = F.sum("sure").over(Window.partitionBy())
        else:
            ranked = with_row_number(quotas, order, name="place")
            allocated = F.lit(ranked.agg(F.sum("sure")).first()[0])
        extra_row = (F.col("place") <= split_size - allocated).cast("long")
        return ranked.select(
            *classes.columns, (F.col("sure") + extra_row).alias(output_column)
        )


def exact_split(
    df: DataFrame, key: Sequence[str], strata: Strata, settings: SplitSettings
) -> SplitResult:
    """Assign each row to a split. ``key`` must be unique; see ``number_duplicates``.

    Test rows are allocated across the strata first, then validation rows from the remainder.
    """
    sizes = split_sizes(strata.row_count, settings)
    hashed = df.withColumns(
        {"_stratum": strata.column, "_draw": fingerprint(key, settings.seed)}
    )
    cutoffs = materialize(
        _find_split_cutoffs(hashed, strata.ends(sizes[TEST], sizes[VALIDATION]), strata)
    )
    split_name = F.expr(f"""CASE WHEN _draw <= _last_test THEN '{TEST}'
                 WHEN _draw <= _last_validation THEN '{VALIDATION}'
                 ELSE '{TRAIN}' END AS split_name""")
    with_cutoffs = strata.attach(hashed, cutoffs, ["_stratum"], "left")
    return SplitResult(with_cutoffs.select(*df.columns, split_name), sizes)


def _find_split_cutoffs(
    hashed: DataFrame, end_ranks: DataFrame, strata: Strata
) -> DataFrame:
    """Return the hashes at the test and validation end ranks of each stratum; null at rank 0."""
    if strata.largest <= get_size_limit(hashed.sparkSession, TASK_ROWS):
        bucketed = hashed.selectExpr("_stratum", "_draw", "0L AS bucket")
        boundary_buckets = end_ranks.selectExpr("*", "0L AS bucket", "0L AS before")
    else:
        # Use about sqrt(n) buckets so that both sorts below stay small.
        bits = min((strata.largest.bit_length() + 1) // 2, _MAX_BUCKET_BITS)
        bucket = f"shiftright(_draw.high, {64 - bits}) AS bucket"
        bucketed = hashed.selectExpr("_stratum", "_draw", bucket)
        sizes = bucketed.groupBy("_stratum", "bucket").agg(F.count("*").alias("size"))
        running_total = F.sum("size").over(
            Window.partitionBy("_stratum").orderBy("bucket")
        )
        with_offsets = sizes.withColumn("before", running_total - F.col("size"))
        boundary_buckets = strata.attach(
            with_offsets, end_ranks, ["_stratum"], "inner"
        ).filter(
            "test_end - before BETWEEN 1 AND size OR validation_end - before BETWEEN 1 AND size"
        )
    bucket_window = Window.partitionBy("_stratum", "bucket").orderBy("_draw")
    return (
        strata.attach(bucketed, boundary_buckets, ["_stratum", "bucket"], "inner")
        .withColumn("place", F.col("before") + F.row_number().over(bucket_window))
        .filter("place IN (test_end, validation_end)")
        .groupBy("_stratum")
        .agg(
            F.expr("max(if(place = test_end, _draw, NULL)) AS _last_test"),
            F.expr("max(_draw) AS _last_validation"),
        )
    )


def number_duplicates(df: DataFrame, output_column: str = "copy_no") -> DataFrame:
    """Number duplicate rows from 0, so that all columns together form a unique key.

    Duplicates are counted and regenerated rather than numbered with a window. Heavily duplicated
    rows are regenerated in chunks across multiple tasks.
    """
    chunk_size = get_size_limit(df.sparkSession, TASK_ROWS)
    columns = [sql.quoted(column) for column in df.columns]
    counts = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    small_groups = counts.filter(f"_copies <= {chunk_size}").selectExpr(
        "*", "0L AS _first"
    )
    skewed_chunks = (
        counts.filter(f"_copies > {chunk_size}")
        .selectExpr("*", f"explode(sequence(0L, _copies - 1, {chunk_size}L)) AS _first")
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_first", *columns
        )
    )
    index_sql = f"explode(sequence(_first, least(_first + {chunk_size}, _copies) - 1))"
    return small_groups.unionByName(skewed_chunks).selectExpr(
        *columns, f"{index_sql} AS {sql.quoted(output_column)}"
    )


def split_summary(df: DataFrame, label_column: str) -> DataFrame:
    """Return the ``row_count`` and ``class_distribution`` (rows per class) of each split."""
    class_counts = df.groupBy("split_name", F.col(label_column).alias("label")).agg(
        F.count("*").alias("row_count")
    )
    return class_counts.groupBy("split_name").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr(
            "sort_array(collect_list(struct(label, row_count))) AS class_distribution"
        ),
    )
