"""Brute-force checks for the keyed operators on skewed data with ties, duplicates and nulls."""

import random
from statistics import median_low

import pytest
from pyspark.sql.functions import asc_nulls_first, col, count, desc, desc_nulls_last

from furrow.operators import joins, ranking, reshape, revisions, rollups, series, totals
from furrow.operators.correlation import compute_pairwise_correlations
from tests.support import assert_same_rows, create_df

SCHEMA = "grp string, step int, v int"
_rng = random.Random(7)
ROWS = [
    (
        _rng.choice(["hot", "hot", "hot", "a", "b", "", None]),
        _rng.choice([1, 2, 3, None]),
        _rng.choice([0, 0, 5, -3, 16_384, 70_000, -(2**31), 2**31 - 1, None]),
    )
    for _ in range(200)
] + [("blank", 1, None)]


@pytest.fixture
def rows(spark):
    return create_df(spark, SCHEMA, ROWS).repartition(5)


def get_group_values(group):
    return [v for g, _, v in ROWS if g == group and v is not None]


def expected_rank(group, value):
    return 1 + sum(value is None or other > value for other in get_group_values(group))


def test_latest_per_key_returns_entire_latest_row(spark):
    reports = [("a", 1, 10), ("a", 2, None), ("a", 2, None), (None, 5, 7), (None, 4, 8)]
    latest = revisions.latest_per_key(
        create_df(spark, SCHEMA, reports), ["grp"], "step"
    )
    assert_same_rows(latest.collect(), [("a", 2, None), (None, 5, 7)])


def test_dedupe_keeps_rows_intact_and_is_order_independent(spark):
    duplicates = [("a", None, 5), ("a", 5, None)]
    results = [
        revisions.dedupe(
            create_df(spark, SCHEMA, permutation).coalesce(1), ["grp"]
        ).collect()
        for permutation in (duplicates, duplicates[::-1])
    ]
    assert (
        results[0] == results[1]
        and len(results[0]) == 1
        and tuple(results[0][0]) in duplicates
    )


def test_dedupe_on_all_columns_is_distinct(rows):
    assert_same_rows(revisions.dedupe(rows, rows.columns).collect(), set(ROWS))


def test_lookup_keeps_unmatched_rows(spark):
    codes = create_df(spark, "code int, name string", [(1, "one")])
    lines = create_df(spark, "seller int", [(1,), (2,), (None,)])
    joined = joins.lookup(lines, codes, {"seller": "code"}, {"seller_name": "name"})
    assert_same_rows(joined.collect(), [(1, "one"), (2, None), (None, None)])


@pytest.mark.parametrize("bucket_width", [1, 2**14, 1e12])
def test_rank_within_for_any_bucket_width(rows, bucket_width):
    ranked = ranking.rank_within(rows, ["grp"], "v", "rank", bucket_width)
    assert_same_rows(
        ranked.collect(), [(g, s, v, expected_rank(g, v)) for g, s, v in ROWS]
    )


def test_compute_value_ranks_and_shares(rows):
    def expected_share(group, value):
        return None if value is None else value / sum(get_group_values(group)) * 100

    summary = ranking.compute_value_ranks_and_shares(
        rows, ["grp"], "v", "rank", "share", places=12
    )
    ranked = joins.join_summary(rows, summary, ["grp", "v"])
    assert_same_rows(
        ranked.collect(),
        [(g, s, v, expected_rank(g, v), expected_share(g, v)) for g, s, v in ROWS],
    )


@pytest.mark.parametrize("bucket_width", [1, 2**10, 1e12])
def test_group_medians_for_any_bucket_width(rows, bucket_width):
    expected = []
    for group, step in {row[:2] for row in ROWS if row[2] is not None}:
        values = [v for g, s, v in ROWS if (g, s) == (group, step) and v is not None]
        median = median_low(values)
        expected.append(
            (group, step, len(values), median, sum(v >= median for v in values))
        )
    medians = ranking.compute_group_medians(rows, ["grp", "step"], "v", bucket_width)
    assert_same_rows(medians.collect(), expected)


def test_top_k_per_group_with_and_without_ties(spark):
    scores = create_df(
        spark, SCHEMA, [("a", 1, 9), ("a", 2, 7), ("a", 3, 7), ("b", 4, 1)]
    )
    without_ties = ranking.top_k_per_group(scores, ["grp"], [desc("v"), "step"], 2)
    with_ties = ranking.top_k_per_group(scores, ["grp"], [desc("v")], 2, keep_ties=True)
    assert dict(without_ties.select("step", "position").collect()) == {1: 1, 2: 2, 4: 1}
    assert dict(with_ties.select("step", "position").collect()) == {
        1: 1,
        2: 2,
        3: 2,
        4: 1,
    }


def test_top_k_in_latest_period_excludes_earlier_periods(spark):
    scores = create_df(
        spark, SCHEMA, [("a", 1, 99), ("b", 2, 5), ("c", 2, 6), ("d", None, 70)]
    )
    top_k = ranking.top_k_in_latest_period(scores, "step", [desc("v")], 3)
    assert_same_rows(top_k.collect(), [("c", 2, 6, 1), ("b", 2, 5, 2)])


def test_flag_top_n_breaks_ties_by_name(spark):
    volumes = create_df(
        spark, SCHEMA, [("c", 1, 4), ("c", 2, 4), ("b", 1, 5), ("a", 1, 5)]
    )
    flagged = ranking.flag_top_n(volumes, volumes, "grp", "v", 2, "leads")
    assert dict(flagged.select("grp", "leads").collect()) == {
        "a": True,
        "b": False,
        "c": True,
    }


def test_with_row_number_across_range_partitions(rows, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered = ranking.with_row_number(
        rows, ["grp", desc_nulls_last("v"), "step"]
    ).collect()
    ordered = sorted(
        ROWS,
        key=lambda r: (r[0] is not None, r[0], r[2] is None, -(r[2] or 0), r[1] or 0),
    )
    assert sorted(map(tuple, numbered)) == [
        (i, *row) for i, row in enumerate(ordered, start=1)
    ]


def test_group_totals_treat_null_as_a_group(rows):
    result = totals.with_group_totals(rows, ["grp"], {"n": count("v")})
    assert_same_rows(
        result.collect(), [(*row, len(get_group_values(row[0]))) for row in ROWS]
    )


def test_group_totals_without_keys_add_grand_total(rows):
    result = totals.with_group_totals(rows, [], {"n": count("*")})
    assert_same_rows(result.collect(), [(*row, len(ROWS)) for row in ROWS])


def test_running_total_is_equal_for_tied_rows(rows):
    def expected_total(group, step):
        values = [
            v
            for g, s, v in ROWS
            if g == group and (s or 0) <= (step or 0) and v is not None
        ]
        return float(sum(values)) if values else None

    order = {"step": asc_nulls_first("step")}
    result = totals.with_running_total(rows, ["grp"], order, "v", "total")
    assert_same_rows(
        result.collect(), [(g, s, v, expected_total(g, s)) for g, s, v in ROWS]
    )


def test_approx_median_of_large_group_is_within_error_bound(spark):
    size = 400_000
    values = spark.range(0, size, 1, 16).select((col("id") * 7919 % size).alias("v"))
    median = totals.with_median(values, [], "v", "median").first().median
    assert abs(median + 1 - size / 2) <= 1 + size / totals.MEDIAN_ACCURACY


def test_fill_missing_periods_with_per_group_and_fixed_ranges(spark):
    sparse = create_df(spark, SCHEMA, [("a", 2, 20), ("a", 4, 40), ("b", 3, 30)])
    filled = [("a", 2, 20), ("a", 3, None), ("a", 4, 40), ("b", 3, 30)]
    assert_same_rows(
        series.fill_missing_periods(sparse, ["grp"], "step").collect(), filled
    )
    padding = [("a", 1, None), ("b", 1, None), ("b", 2, None), ("b", 4, None)]
    assert_same_rows(
        series.fill_missing_periods(sparse, ["grp"], "step", 1, 4).collect(),
        filled + padding,
    )


def test_filter_latest_periods(rows):
    recent = series.filter_latest_periods(rows, "step", n=2)
    assert_same_rows(recent.collect(), [row for row in ROWS if row[1] in (2, 3)])


def test_unpivot_pivot_round_trip(spark):
    wide = [("a", 1, None), ("b", 3, 4)]
    segments = {"first one": "step", "second.one": "v"}
    long = reshape.unpivot_segments(
        create_df(spark, SCHEMA, wide), ["grp"], segments, "name", "n"
    )
    columns = {column: label for label, column in segments.items()}
    assert long.count() == 4
    assert_same_rows(
        reshape.pivot_entities(long, ["grp"], "name", "n", columns).collect(), wide
    )


def test_rollup_levels_sum_to_same_total(rows):
    levels = {"all": [], "step": ["step"], "group": ["grp"], "both": ["grp", "step"]}
    measures = rollups.aggregate_by_level(rows, levels, {"n": count("*")}).collect()
    for level in levels:
        assert sum(row.n for row in measures if row.level == level) == len(ROWS)
    assert {row.grp for row in measures if row.level == "group"} == {
        row[0] for row in ROWS
    }
    assert {row.grp for row in measures if row.level == "step"} == {None}


def test_aggregate_by_level_rejects_duplicate_grouping_sets(rows):
    with pytest.raises(ValueError, match="same dimensions"):
        rollups.aggregate_by_level(
            rows, {"a": ["grp", "step"], "b": ["step", "grp"]}, {}
        )


def test_pairwise_correlations_count_only_non_null_pairs(spark):
    points = create_df(
        spark, SCHEMA, [("a", 1, 3), ("a", 2, 1), ("a", 3, None), ("b", None, 1)]
    )
    pairs = compute_pairwise_correlations(points, ["grp"], [("step", "v")], places=3)
    assert_same_rows(
        pairs.collect(), [("a", "step", "v", 2, -1.0), ("b", "step", "v", 0, None)]
    )
