"""Test Hilbert curve invariants, shard balance and data skipping."""

import random
import zlib
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, input_file_name, length

from tests.llm import corpus
from tests.support import get_data_dir, create_df, rows
from watchfloor.llm.queries import curve_shards
from watchfloor.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_ranges,
    write_shards,
)
from watchfloor.session import sql_settings

POINTS_SCHEMA = "doc_id long, x double, y string, size long"


def assert_balanced_and_contiguous(assignments, num_shards):
    counts = Counter(shard for shard, _ in assignments)
    sizes = [counts[shard] for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)]
)
def test_hilbert_curve_is_bijective_with_unit_steps_and_contiguous_subcubes(
    spark, dimensions, bits
):
    axis_names = [f"axis{i}" for i in range(dimensions)]
    grid_df = create_df(
        spark,
        ", ".join(f"{name} int" for name in axis_names),
        product(range(2**bits), repeat=dimensions),
    )
    curve = rows(
        grid_df.select(
            hilbert_index([col(name) for name in axis_names], bits), *axis_names
        )
    )
    assert [index for index, *_ in curve] == list(range(2 ** (bits * dimensions)))
    assert all(
        sum(abs(a - b) for a, b in zip(previous[1:], current[1:])) == 1
        for previous, current in zip(curve, curve[1:])
    )
    subcubes = {
        (index >> dimensions, *(coord >> 1 for coord in point))
        for index, *point in curve
    }
    assert len(subcubes) == len(curve) >> dimensions


def recursive_hilbert_curve(bits):
    """Return the cells of a square grid in Hilbert order by joining four sub-curves, reflecting the first and last."""
    if not bits:
        return [(0, 0)]
    half = 2 ** (bits - 1)
    subcurve = recursive_hilbert_curve(bits - 1)
    upper_half = [(x + shift, y + half) for shift in (0, half) for x, y in subcurve]
    return [
        *((y, x) for x, y in subcurve),
        *upper_half,
        *((2 * half - 1 - y, half - 1 - x) for x, y in subcurve),
    ]


def test_curve_indices_and_shard_assignments_match_brute_force(spark):
    rng = random.Random(4)
    curve = recursive_hilbert_curve(3)
    points = [
        (n, round(rng.lognormvariate(0, 1), 1), rng.choice([None, *"aaabcdefgh"]), 1)
        for n in range(203)
    ]

    def get_quantile_bin(point, axis):
        value = point[axis]
        values = [other[axis] for other in points]
        if value is None:
            return 0
        num_lower = sum(other is None or other < value for other in values)
        return (2 * num_lower + values.count(value)) * 4 // len(points)

    sorted_points = corpus.sort_nulls_first(
        (
            curve.index((get_quantile_bin(row, 1), get_quantile_bin(row, 2))),
            *row[1:3],
            row[0],
        )
        for row in points
    )
    shard_ids = [i * 7 // len(points) for i in range(len(points))]
    expected = [
        (row[3], row[0], shard_ids[n], n - shard_ids.index(shard_ids[n]))
        for n, row in enumerate(sorted_points)
    ]
    sharded_df = assign_shards(
        create_df(spark, POINTS_SCHEMA, points), ["x", "y"], shards=7, bits=3
    )
    assert rows(sharded_df, "doc_id", "curve_index", "shard", "slot") == sorted(
        expected
    )


def test_filter_on_either_dimension_skips_most_shards(spark, tmp_path):
    rng = random.Random(1)
    points = [
        (i, rng.lognormvariate(0, 3), f"site{rng.randrange(900):03}", 1)
        for i in range(4_001)
    ]
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharded_df = assign_shards(
            create_df(spark, POINTS_SCHEMA, points), ["x", "y"], shards=16
        )
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(stored_df, "doc_id", "x", "y", "size") == points
    assert_balanced_and_contiguous(rows(stored_df, "shard", "slot"), 16)
    indices = [index for *_, index in rows(stored_df, "shard", "slot", "curve_index")]
    assert indices == sorted(indices)
    ranges_df = shard_ranges(stored_df, ["x", "y"])
    assert ranges_df.filter("2.5 BETWEEN x_min AND x_max").count() <= 6
    assert ranges_df.filter("'site100' BETWEEN y_min AND y_max").count() <= 6


@pytest.mark.parametrize("count", [0, 1, 5, 100])
def test_handles_nulls_ties_duplicates_and_fewer_rows_than_shards(spark, count):
    points = (
        [
            (None, None, None, None),
            (1, 1.0, None, 1),
            (1, 1.0, None, 1),
            (2, float("nan"), None, 0),
        ]
        * 25
    )[:count]
    sharded_df = assign_shards(
        create_df(spark, POINTS_SCHEMA, points), ["x", "y", col("size") + 1], shards=7
    )
    assert sharded_df.count() == count
    assert_balanced_and_contiguous(rows(sharded_df, "shard", "slot"), 7)


def test_shards_are_balanced_by_weight(spark):
    rng = random.Random(2)
    points = [
        (i, 0.0, rng.choice("aaab"), int(rng.paretovariate(2) * 100))
        for i in range(2_000)
    ]
    sharded_df = assign_shards(
        create_df(spark, POINTS_SCHEMA, points),
        ["y", "size"],
        shards=8,
        weight=col("size"),
    )
    shard_stats = rows(
        sharded_df.groupBy("shard").agg(
            F.sum("size"), F.count("*"), F.max("slot"), count_distinct("slot")
        )
    )
    sizes = [point[-1] for point in points]
    assert [shard for shard, *_ in shard_stats] == list(range(8))
    for _, weight, count, max_slot, num_slots in shard_stats:
        assert (
            abs(weight - sum(sizes) / 8) <= max(sizes)
            and count == num_slots == max_slot + 1
        )


def test_byte_weighted_sort_balances_tasks_without_changing_results(spark):
    points = [
        (n, None, "ab"[n % 2] if n % 7 else None, 1_000 if n < 80 else 1)
        for n in range(800)
    ]
    docs = create_df(spark, POINTS_SCHEMA, points)
    sharded_df = assign_shards(docs, ["y", "size"], row_bytes=col("size"))
    assert rows(sharded_df) == rows(assign_shards(docs, ["y", "size"]))
    bytes_per_file = [
        size
        for _, size in rows(
            sharded_df.withColumn("file", input_file_name()).groupBy("file").sum("size")
        )
    ]
    assert (
        len(bytes_per_file) == 8 and max(bytes_per_file) - min(bytes_per_file) <= 2_000
    )


@pytest.mark.parametrize("in_equal_bytes", [False, True])
def test_skewed_sort_key_is_split_across_tasks(spark, in_equal_bytes):
    points = [(7, None, "a", 1)] * 400 + [(i, None, "ab"[i % 2], 1) for i in range(400)]
    row_bytes = col("size") if in_equal_bytes else None
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharded_df = assign_shards(
            create_df(spark, POINTS_SCHEMA, points), ["y"], row_bytes=row_bytes
        )
    assert (
        max(count for _, count in rows(sharded_df.groupBy(input_file_name()).count()))
        <= 150
    )
    assert_balanced_and_contiguous(rows(sharded_df, "shard", "slot"), 16)
    sort_keys = [row[2:] for row in rows(sharded_df, "shard", "slot", "y", "doc_id")]
    assert sort_keys == sorted((y, doc_id) for doc_id, _, y, _ in points)


def test_handles_conflicting_columns(spark):
    docs = corpus.with_conflicting_columns(
        corpus.create_texts_df(spark, corpus.edge_case_texts(0)),
        "Shard",
        "number",
        "order_0",
    )
    corpus.assert_conflicting_columns_preserved(
        assign_shards(docs, ["weight", length("text")]), "number", "order_0"
    )


def test_report_is_independent_of_partitioning(spark):
    report = rows(curve_shards(spark, get_data_dir("sf0.01")))
    encoded = [(doc_id, text.encode()) for doc_id, text in corpus.load_test_texts()]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows") for doc_id, data in encoded
    ]
    assert [row[:4] for row in report] == sorted(expected)
    assert_balanced_and_contiguous([row[4:6] for row in report], 16)
    with sql_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"},
    ):
        assert rows(curve_shards(spark, get_data_dir("sf0.01"))) == report
