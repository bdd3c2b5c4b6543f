"""Tests that compare the generic operators with brute-force results on generated data."""

import random
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from realyield.operators import distributions
from realyield.operators.calendar import Calendar
from realyield.operators.components import connected_components
from realyield.operators.correlation import correlation_matrices, unit_vectors
from realyield.operators.neighbours import (
    BLOCKS_PER_CELL,
    nearest_neighbours,
    split_oversized_cells,
)
from realyield.operators.packing import pack_daily_means, unpack_daily_means
from realyield.operators.panel import Panel
from realyield.operators.ranking import number_rows
from realyield.operators.series import cumulative_product, series_window
from realyield.operators.substrings import join_containing
from tests.support import assert_same_rows, day, rows

fast_settings = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def nth_day(offset):
    return day("2024-01-20") + timedelta(offset)


@fast_settings
@given(
    series=st.dictionaries(
        st.sampled_from("abc"),
        st.dictionaries(st.integers(0, 45), st.floats(1, 9), min_size=1),
        min_size=1,
    ),
    days=st.integers(0, 30),
)
def test_panel_forward_fills_each_series(spark, series, days):
    data = [
        ("fund", name, nth_day(n), level)
        for name, levels in series.items()
        for n, level in levels.items()
    ]
    df = spark.createDataFrame(
        data, "kind string, instrument string, panel_date date, level double"
    )
    panel = Panel(
        df, Calendar.shared(df, ["kind", "instrument"], "panel_date")
    ).trailing(days)

    all_offsets = {n for levels in series.values() for n in levels}
    offsets = sorted(
        n
        for n in all_offsets
        if n >= max(*map(min, series.values()), max(all_offsets) - days)
    )
    curves = {
        name: [levels[max(m for m in levels if m <= n)] for n in offsets]
        for name, levels in series.items()
    }

    assert dict(rows(panel.curves(), "instrument", "levels")) == curves
    endpoints = rows(panel.endpoints(), "instrument", "first_level", "last_level")
    assert endpoints == sorted(
        (name, curve[0], curve[-1]) for name, curve in curves.items()
    )
    assert_same_rows(
        rows(panel.rebased().levels(), "instrument", "panel_date", "level"),
        [
            (name, nth_day(n), x / curve[0] * 100)
            for name, curve in curves.items()
            for n, x in zip(offsets, curve)
        ],
    )


def test_packed_daily_means_are_correctly_rounded_regardless_of_row_order(spark):
    rng = random.Random(0)
    offsets = [*range(0, 40, 3), -30_000]
    keys = [
        (kind, name, nth_day(n))
        for kind in ("fund", "fx")
        for name in "ab"
        for n in offsets
    ]
    unscaled_levels = {
        key: [rng.randrange(1, 10**12) for _ in range(rng.choice([1, 3, 500]))]
        for key in keys
    }
    data = [
        (*key, Decimal(value) / 10**6)
        for key, values in unscaled_levels.items()
        for value in values
    ]
    rng.shuffle(data)
    prices = spark.createDataFrame(
        data, "kind string, instrument string, panel_date date, level decimal(18,6)"
    )
    means = [
        (*key, sum(values) / (len(values) * 10**6))
        for key, values in unscaled_levels.items()
    ]
    assert rows(unpack_daily_means(pack_daily_means(prices))) == sorted(means)


def test_calendar_date_selection():
    calendar = Calendar(
        tuple(map(day, ["2024-01-05", "2024-01-30", "2024-03-01", "2024-03-02"]))
    )
    assert calendar.month_closes().dates == (day("2024-01-30"), day("2024-03-02"))
    assert calendar.trailing(32).first == day("2024-01-30")
    assert calendar.trailing(31).first == day("2024-03-01")
    assert not Calendar.daily(day("2024-03-02"), day("2024-03-01"))


def test_cumulative_product_continues_after_null_factor(spark):
    factors = spark.createDataFrame(
        list(enumerate([2.0, None, -3.0, 0.0, 5.0])), "n int, factor double"
    )
    product = cumulative_product(F.col("factor"), series_window([], "n"))
    assert [value for _, value in rows(factors.select("n", product))] == [
        2,
        None,
        -6,
        0,
        0,
    ]


@fast_settings
@given(
    texts=st.sets(st.text("ab%😀", max_size=14), min_size=12),
    others=st.sets(st.text("ab%😀", max_size=4), min_size=8),
)
def test_substring_join_finds_all_pattern_occurrences(spark, texts, others):
    patterns = others | {text[1:] for text in texts} | {text + "a" for text in texts}
    matches_df = join_containing(
        spark.createDataFrame([(text,) for text in [*texts, None]], "text string"),
        "text",
        spark.createDataFrame(
            [(pattern,) for pattern in [*patterns, None]], "pattern string"
        ),
    )
    expected = [
        (t, p)
        for t in texts
        for p in patterns
        if p
        for pos in range(len(t))
        if t.startswith(p, pos)
    ]
    assert rows(matches_df, "text", "pattern") == sorted(expected)


@pytest.mark.parametrize("rows_per_task", [10, 10_000])
def test_row_numbers_are_independent_of_group_splitting(spark, rows_per_task):
    rng = random.Random(0)
    data = [
        (rng.choice([3, 3, rng.randrange(30)]), value)
        for value in rng.sample(range(10_000), 900)
    ]
    numbered = number_rows(
        spark.createDataFrame(data, "key int, value int"),
        ["key"],
        ["value"],
        rows_per_task,
    )
    assert rows(numbered) == sorted(
        (key, value, sum(k == key and v <= value for k, v in data))
        for key, value in data
    )


@pytest.mark.parametrize("edges_per_task", [0, 100, 10_000])
def test_connected_components_of_chain_star_and_pair_graphs(spark, edges_per_task):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(301, 400)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    labels = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_task
    )
    components = dict(
        rows(labels.groupBy("component").agg(F.sort_array(F.collect_list("node"))))
    )
    assert sorted(components.values()) == [
        list(range(200)),
        list(range(300, 400)),
        [500, 501],
    ]
    assert all(component_id in nodes for component_id, nodes in components.items())


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(0)
    return {
        "normal": rng.normal(size=64),
        "heavy tails": rng.standard_cauchy(64),
        "mostly zero": np.r_[np.zeros(60), -1, 1, 2, 6],
        "on the edges": np.arange(64) % 8 / 10,
        "constant": np.full(64, 0.1),
    }


@pytest.fixture(scope="module")
def daily(spark, values):
    data = [
        (name, n, float(x))
        for name, series in values.items()
        for n, x in enumerate(series)
    ]
    return spark.createDataFrame(data, "name string, n int, x double")


def test_box_plots_match_numpy(daily, values):
    expected = []
    for name, x in values.items():
        q1, median, q3 = np.quantile(x, [0.25, 0.5, 0.75])
        inliers = x[(x >= q1 - 1.5 * (q3 - q1)) & (x <= q3 + 1.5 * (q3 - q1))]
        expected.append(
            (
                name,
                q1,
                median,
                q3,
                min(inliers.min(), q1),
                max(inliers.max(), q3),
                len(x) - len(inliers),
            )
        )
    assert_same_rows(
        rows(
            distributions.box_plot(
                distributions.samples(daily, ["name"], "x"), ["name"]
            )
        ),
        expected,
    )


@pytest.mark.parametrize("bins", [None, 7])
def test_histogram_counts_values_within_bin_edges(daily, values, bins):
    histogram = distributions.histogram(
        distributions.samples(daily, ["name"], "x"), ["name"], bins
    ).collect()
    for row in histogram:
        x = values[row["name"]]
        is_last = row.bin_no == row.n_bins - 1
        assert row["count"] == np.sum(
            (x >= row.bin_low) & ((x < row.bin_high) | is_last & (x == row.bin_high))
        )
    assert sum(row["count"] for row in histogram) == 64 * len(values)
    assert [row.n_bins for row in histogram if row["name"] == "constant"] == [1]


def test_kernel_density_spans_sample_range_and_integrates_to_nearly_one(daily, values):
    curves = distributions.kernel_density(
        distributions.samples(daily, ["name"], "x"), ["name"], "x"
    ).toPandas()
    assert set(curves["name"]) == set(values) - {"constant"}
    normal = curves[curves["name"] == "normal"].sort_values("point_no")
    assert (normal.x.iloc[0], normal.x.iloc[-1]) == (
        values["normal"].min(),
        values["normal"].max(),
    )
    assert 0.9 < np.trapezoid(normal.density, normal.x) < 1


def test_correlation_matrices_are_independent_of_block_size(spark, daily, values):
    groups = {1: list(values), 2: ["normal", "heavy tails"], 3: ["constant"]}
    slots = [
        (group, slot, len(names), name)
        for group, names in groups.items()
        for slot, name in enumerate(names)
    ]
    members = (
        spark.createDataFrame(slots, "list int, slot int, n_slots int, name string")
        .join(unit_vectors(daily, ["name"], "n", "x"), "name")
        .withColumnRenamed("name", "series")
    )
    expected = [
        (
            group,
            a,
            b,
            None if "constant" in (a, b) else np.corrcoef(values[a], values[b])[0, 1],
        )
        for group, names in groups.items()
        for a in names
        for b in names
    ]
    actual = rows(correlation_matrices(members, "list"))
    assert_same_rows(actual, expected)
    assert rows(correlation_matrices(members, "list", block_size=2)) == actual


def collect_neighbours(spark, matrix, **options):
    data = [(str(n), row) for n, row in enumerate(matrix.tolist())]
    vectors = spark.createDataFrame(data, "id string, vector array<double>")
    return [
        (int(query_id), int(neighbour_id), similarity)
        for query_id, neighbour_id, similarity in rows(
            nearest_neighbours(vectors, **options)
        )
    ]


def test_nearest_neighbours_are_near_optimal_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 60))
    matrix = (
        1
        + 0.5 * centroids[rng.integers(40, size=1500)]
        + 0.3 * rng.normal(size=(1500, 60))
    )
    matrix[:500] = matrix[0]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = matrix @ matrix.T - 9 * np.eye(len(matrix))

    neighbours = collect_neighbours(spark, matrix, block_size=100)
    assert sorted(query_id for query_id, _, _ in neighbours) == list(range(len(matrix)))
    assert all(
        similarity == pytest.approx(similarities[query_id, neighbour_id])
        for query_id, neighbour_id, similarity in neighbours
    )
    assert (
        np.mean(
            [
                similarity >= similarities[query_id].max() - 0.02
                for query_id, _, similarity in neighbours
            ]
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    "count, expected", [(0, []), (1, []), (2, [(0, 1, -1.0), (1, 0, -1.0)])]
)
def test_nearest_neighbours_with_at_most_two_vectors(spark, count, expected):
    assert (
        collect_neighbours(spark, np.array([[1.0, 0.0], [-1.0, 0.0]])[:count])
        == expected
    )


def test_vector_in_singleton_block_and_cell_gets_a_neighbour(spark):
    assert [
        query_id
        for query_id, _, _ in sorted(
            collect_neighbours(spark, np.eye(17), probes=1, block_size=1)
        )
    ] == list(range(17))


def test_low_pivot_limit_still_bounds_cell_size_and_preserves_accuracy(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(150, 12)).repeat(4, axis=0) + 0.15 * rng.normal(
        size=(600, 12)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    data = [(str(n), vector, False, 0) for n, vector in enumerate(matrix.tolist())]
    single_cell_df = spark.createDataFrame(
        data, "id string, vector array<double>, seeks boolean, cell long"
    )
    sizes = [
        size
        for _, size in rows(
            split_oversized_cells(single_cell_df, 10, 6).groupBy("cell").count()
        )
    ]
    assert sum(sizes) == 600 and max(sizes) <= 10 * BLOCKS_PER_CELL

    max_similarities = (matrix @ matrix.T - 9 * np.eye(600)).max(axis=1)
    neighbours = collect_neighbours(
        spark, matrix, block_size=10, max_pivots=6, probes=3
    )
    assert (
        np.mean(
            [
                similarity >= max_similarities[query_id] - 0.02
                for query_id, _, similarity in neighbours
            ]
        )
        >= 0.95
    )
