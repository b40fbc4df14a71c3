"""Check quantiles, row numbers and lookups against brute force on small- and large-data paths."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from gradewatch.functions.numeric import round_to_bits
from gradewatch.operators.joins import lookup_join
from gradewatch.operators.ordering import with_row_number
from gradewatch.operators.quantiles import exact_quantiles
from gradewatch.session import configured, create_small_df
from tests.odd_tables import INF, NAN


@pytest.fixture(params=["small", "huge"])
def either_route(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


def _compute_quantiles(values: list, interval_count: int) -> list[float]:
    sorted_values = sorted(
        Fraction(value) for value in values if value is not None and abs(value) < INF
    )
    quantiles = []
    for k in range(interval_count + 1):
        index, remainder = divmod(k * (len(sorted_values) - 1), interval_count)
        low = sorted_values[index]
        high = sorted_values[index + (remainder > 0)]
        quantiles.append(float(low + (high - low) * remainder / interval_count))
    return quantiles


def _make_edge_case_row(rng) -> dict:
    return {
        "plain": rng.gauss(0, 1),
        "tied": float(rng.choice([0, 0, 0, 1, 2, 30])),
        "constant": 0.1,
        "narrow": 1e9 + rng.random() / 1000,
        "wide": rng.choice([-1, 1]) * 10.0 ** rng.randrange(-320, 309),
        "dirty": rng.choice(
            [None, NAN, INF, -INF, -0.0, 0.0, rng.random(), rng.random()]
        ),
    }


@pytest.mark.parametrize("by", [[], ["group"]])
def test_quantiles_are_exact(spark, rng, either_route, by):
    groups = [0] * 300 + [None] * 40 + [1] * 11 + [2] * 2 + [3]
    rows = [{"group": group, **_make_edge_case_row(rng)} for group in groups]
    columns = list(rows[0])[1:]
    df = create_small_df(
        spark, rows, ", ".join(["group int", *[f"{c} double" for c in columns]])
    )
    results = exact_quantiles(df, columns, 10, by=by).collect()
    assert len(results) >= (25 if by else 6)
    for result in results:
        group_rows = [row for row in rows if not by or row["group"] == result.group]
        expected = _compute_quantiles(
            [row[columns[result.column_no]] for row in group_rows], 10
        )
        assert result.quantiles == pytest.approx(expected, rel=1e-13, abs=0)


def test_round_to_bits_preserves_order(spark, rng):
    values = [
        rng.uniform(-1.79, 1.79) * 10.0 ** rng.choice([-320, 0, 200, 308])
        for _ in range(4000)
    ]
    df = create_small_df(spark, [{"x": value} for value in sorted(values)], "x double")
    buckets = [row[0] for row in df.select(round_to_bits("x", 9)).collect()]
    assert buckets == sorted(buckets)
    assert len(set(buckets)) < len(set(values))


@pytest.mark.parametrize("by", [[], ["group"]])
def test_row_numbers_are_consecutive(spark, rng, either_route, by):
    rows = [
        {"group": rng.choice([0, 0, 0, 1, None]), "x": x}
        for x in rng.sample(range(900), 300)
    ]
    df = create_small_df(spark, rows, "group int, x int")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_rows = with_row_number(
            df, [F.desc("x")], by=by, name="place"
        ).collect()
    assert len(numbered_rows) == len(rows)
    for row in numbered_rows:
        group_values = [
            other["x"] for other in rows if not by or other["group"] == row.group
        ]
        assert row.place == sum(x >= row.x for x in group_values)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_is_null_safe_and_preserves_duplicates(spark, either_route, how):
    keys = [1] * 200 + [None] * 50 + [2] * 40 + [3, 4]
    names = {1: "one", None: "none", 3: "three", 9: "unused"}
    left_df = create_small_df(spark, [{"key": key} for key in keys], "key int")
    lookup_df = create_small_df(
        spark, [{"key": k, "name": v} for k, v in names.items()], "key int, name string"
    )
    expected = {
        "inner": [(key, names[key]) for key in keys if key in names],
        "left": [(key, names.get(key)) for key in keys],
        "left_semi": [(key,) for key in keys if key in names],
        "left_anti": [(key,) for key in keys if key not in names],
    }
    joined_rows = lookup_join(left_df, lookup_df, ["key"], how).collect()
    assert Counter(map(tuple, joined_rows)) == Counter(expected[how])


@pytest.mark.parametrize("frequency", [None, "uses"])
@pytest.mark.parametrize(
    ("partitions", "value"), [(64, "0"), (1, "id")], ids=["equal", "gathered"]
)
def test_lookup_join_distributes_hot_key_across_partitions(
    spark, as_if_huge, partitions, value, frequency
):
    skewed_df = spark.range(0, 6400, 1, partitions).selectExpr(
        "0L AS key", f"{value} AS value"
    )
    lookup_df = spark.range(5).selectExpr("id AS key", "if(id = 0, 6400, 1) AS uses")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with configured(spark, shuffle_join_conf):
        joined_df = lookup_join(
            skewed_df.checkpoint(), lookup_df, ["key"], frequency=frequency
        )
        rows_per_partition = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id()).collect()
        )
    assert rows_per_partition.total() == 6400
    assert max(rows_per_partition.values()) < 6400 / 3
