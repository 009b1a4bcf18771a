"""Tests comparing the sequence, connected component, fuzzy matching and basket operators with brute force."""

import datetime as dt
import itertools
import random
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lanebook.operators import baskets, components, sequences
from lanebook.operators.similar_names import nearest_names, similar_names
from lanebook.scratch import materialize
from tests.support import get_query_plan, make_sale, table, values, parse_naive_datetime

KEYS = ["hot"] * 12 + [None] * 6 + ["a", "b"]


@pytest.fixture(
    params=[10_000, 60, 0], ids=["no key cut", "large keys cut", "all keys cut"]
)
def any_key_size(request, monkeypatch):
    monkeypatch.setattr(sequences, "LARGE_KEY_ROWS", request.param)


def make_df(spark, rows, schema):
    column_names = [column.split()[0] for column in schema.split(", ")]
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), column_names), schema
    )


def moment(rng):
    return parse_naive_datetime("1969-12-25") + dt.timedelta(
        hours=6 * rng.randrange(60)
    )


@pytest.mark.usefixtures("any_key_size")
def test_find_runs(spark):
    rng = random.Random(1)
    points = [
        (rng.choice(KEYS), rng.randrange(200), rng.choice("xxxxxxxxy"), 2)
        for _ in range(500)
    ]
    points += [("steady", position, "x", 2) for position in range(150)]
    expected = set()
    for key in {*KEYS, "steady"}:
        sorted_points = sorted(
            (position, value)
            for point_key, position, value, _ in points
            if point_key == key
        )
        runs = [
            (value, [p for p, _ in run])
            for value, run in itertools.groupby(sorted_points, lambda point: point[1])
        ]
        padded = [(None, [None]), *runs, (None, [None])]
        for run_no, (prev_run, (value, positions), next_run) in enumerate(
            zip(padded, runs, padded[2:]), 1
        ):
            expected.add(
                (
                    key,
                    run_no,
                    value,
                    positions[0],
                    positions[-1],
                    len(positions),
                    2 * len(positions),
                    prev_run[0],
                    next_run[1][0],
                )
            )

    points_df = make_df(spark, points, "key string, at long, state string, amount long")
    assert Counter(
        values(
            sequences.find_runs(
                points_df, ["key"], F.col("at"), F.col("state"), ["amount"]
            )
        )
    ) == Counter(expected)


@pytest.mark.usefixtures("any_key_size")
def test_as_of_join(spark):
    rng = random.Random(2)
    events = [(rng.choice(KEYS), moment(rng), rng.randrange(50)) for _ in range(150)]
    probes = [(rng.choice([*KEYS, "without events"]), moment(rng)) for _ in range(200)]

    def get_latest_value(key, as_of):
        return max(
            (
                (ts, value)
                for event_key, ts, value in events
                if event_key == key and ts <= as_of
            ),
            default=[None],
        )[-1]

    joined_df = sequences.as_of_join(
        make_df(spark, probes, "key string, time timestamp_ntz"),
        make_df(spark, events, "key string, time timestamp_ntz, value long"),
        ["key"],
    )
    assert Counter(values(joined_df)) == Counter(
        (*probe, get_latest_value(*probe)) for probe in probes
    )


@pytest.mark.usefixtures("any_key_size")
def test_sum_between(spark):
    rng = random.Random(3)
    events = [
        (rng.choice(KEYS), moment(rng), rng.choice([1, 5, -2, None]))
        for _ in range(300)
    ]
    ranges = {
        (rng.choice([*KEYS, "without events"]), moment(rng), moment(rng))
        for _ in range(120)
    }

    def sum_in_range(key, start, end):
        return sum(
            value or 0
            for event_key, ts, value in events
            if event_key == key and start < ts <= end
        )

    sums_df = sequences.sum_between(
        make_df(
            spark, ranges, "key string, after timestamp_ntz, through timestamp_ntz"
        ),
        make_df(spark, events, "key string, time timestamp_ntz, value long"),
        ["key"],
        F.col("after"),
        F.col("through"),
    )
    assert Counter(values(sums_df)) == Counter(
        (*interval, sum_in_range(*interval)) for interval in ranges
    )


def test_sum_between_dates_does_not_broadcast_keys(spark):
    rng = random.Random(5)
    dates = [dt.date(2026, 5, day) for day in range(1, 31)]
    events = [
        (rng.choice([*KEYS, "other"]), rng.choice(dates), rng.choice([5, -2, None]))
        for _ in range(300)
    ]
    ranges = {
        (rng.choice([*KEYS, "without events"]), *rng.choices(dates, k=2))
        for _ in range(120)
    }

    def sum_in_range(key, start, end):
        return sum(
            value or 0
            for event_key, date, value in events
            if event_key == key and start < date <= end
        )

    sums_df = sequences.sum_between_dates(
        materialize(make_df(spark, ranges, "key string, after date, through date")),
        make_df(spark, events, "key string, time date, value long"),
        ["key"],
        F.col("after"),
        F.col("through"),
    )
    assert Counter(map(tuple, sums_df.collect())) == Counter(
        (*interval, sum_in_range(*interval)) for interval in ranges
    )
    assert "Broadcast" not in get_query_plan(sums_df)


def test_connected_components_converge_quickly_on_long_chains_and_large_stars(
    spark, monkeypatch
):
    shuffled = random.Random(4).sample(range(1000, 1300), 300)
    chains = [list(range(300)), shuffled]
    links = [
        (member, f"{a}-{b}")
        for chain in chains
        for a, b in itertools.pairwise(chain)
        for member in (a, b)
    ]
    links += [(member, "shared by many") for member in range(2000, 4000)] + [
        (5000, "alone"),
        (5000, "alone"),
    ]
    iterations = []
    original_representatives = components._representatives
    monkeypatch.setattr(
        components,
        "_representatives",
        lambda edges, seed: iterations.append(seed)
        or original_representatives(edges, seed),
    )

    groups_df = components.group_linked_members(
        make_df(spark, links, "member long, link string")
    )
    expected_groups = [*chains, range(2000, 4000)]
    assert values(groups_df) == sorted(
        (member, min(group), len(group))
        for group in expected_groups
        for member in group
    )
    assert len(iterations) < 20


@pytest.mark.parametrize("names_per_task", [256, 2])
def test_similar_names_returns_exactly_the_pairs_within_edit_distance(
    spark, monkeypatch, names_per_task
):
    monkeypatch.setattr(
        "lanebook.operators.similar_names.NAMES_PER_TASK", names_per_task
    )

    @cache
    def levenshtein(a, b):
        if not a or not b:
            return len(a + b)
        return min(
            levenshtein(a[1:], b) + 1,
            levenshtein(a, b[1:]) + 1,
            levenshtein(a[1:], b[1:]) + (a[0] != b[0]),
        )

    rng = random.Random(5)
    query_names, candidate_names = (
        {
            (rng.choice("MN"), "".join(rng.choices("aAbē🌶", k=rng.randrange(12))))
            for _ in range(250)
        }
        for _ in range(2)
    )
    input_dfs = [
        make_df(spark, names, "machine string, name string")
        for names in (query_names, candidate_names)
    ]
    expected_pairs = sorted(
        (machine, name, candidate, levenshtein(name.lower(), candidate.lower()))
        for (machine, name), (candidate_machine, candidate) in itertools.product(
            query_names, candidate_names
        )
        if machine == candidate_machine
        and levenshtein(name.lower(), candidate.lower()) <= 3
    )
    assert (
        values(similar_names(*input_dfs, "machine", "name", max_edits=3).distinct())
        == expected_pairs
    )
    expected_nearest = [
        min(pairs, key=lambda pair: pair[3])
        for _, pairs in itertools.groupby(expected_pairs, lambda pair: pair[:2])
    ]
    assert (
        values(nearest_names(*input_dfs, "machine", "name", max_edits=3))
        == expected_nearest
    )


def test_new_visit_starts_when_gap_exceeds_two_minutes(spark):
    times = [
        "01 23:59:00",
        "02 00:01:00",
        "02 00:03:00",
        "02 00:05:00.5",
        "02 00:05:01",
    ]
    book_df = table(
        spark,
        "order_book",
        [make_sale(f"2026-05-{time}", product=time) for time in times],
    )
    visits = values(
        baskets.build_visit_baskets(book_df), "product_name", "visit.visit_no"
    )
    assert [visit_no for _, visit_no in visits] == [0, 0, 0, 1, 1]


def test_pair_counts_are_exact_with_skewed_basket_sizes(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PRODUCTS_PER_TASK", 7)
    rng = random.Random(6)
    catalogue = [f"p{number:03d}" for number in range(300)]
    visits = [
        catalogue,
        catalogue[:30],
        *[rng.sample(catalogue[20:50] + ["x", "y"], 3) for _ in range(50)],
    ]
    visits += [["x", "z"], ["x", "z"], ["x", "z", "only once"], *visits[-5:]]
    rows = [
        make_sale("2026-05-01 10:00:00", f"M{index}", name)
        for index, visit in enumerate(visits)
        for name in visit
    ]

    pair_counts = Counter(
        pair for visit in visits for pair in itertools.combinations(sorted(visit), 2)
    )
    pairs_df = baskets.products_bought_together(table(spark, "order_book", rows))
    assert values(pairs_df.drop("lift")) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )
