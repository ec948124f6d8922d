"""Compare the generic operators with brute-force results on inputs with hot keys, ties, duplicates and nulls."""

import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from pricetrail.operators import (
    checks,
    graph,
    intervals,
    ordering,
    series,
    similarity,
    skew,
    versioning,
)
from pricetrail.operators.allocation import allocate_by_priority
from tests.builders import day, make_df
from tests.comparison import rows

pytestmark = pytest.mark.usefixtures("many_slices")

VERSIONS_SCHEMA = (
    "key string, version_n bigint, price int, valid_from date, valid_to date"
)


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


@pytest.fixture
def measurements(rng) -> list[tuple]:
    """Return skewed (id, group, value) rows: about half are in one group and about half of the values are 0."""
    groups = ["hot", "hot", "hot", "a", "b", None]
    return [
        (n, rng.choice(groups), rng.choice([0, rng.randint(-50, 50)]))
        for n in range(400)
    ] + [(400, "one", 3)]


@pytest.fixture
def tangled_versions(rng) -> list[tuple]:
    """Return open-ended, empty, inverted, duplicate and overlapping intervals with sparse version numbers."""
    versions = []
    for _ in range(120):
        start = rng.randint(1, 200)
        end = rng.choice(
            [None, *(day(start + length) for length in (-20, 0, 1, 3, 16, 40))]
        )
        version_n = rng.choice([start, start, -start, start * 1000])
        versions += [
            (rng.choice("aaabc"), version_n, rng.choice([1, 2, None]), day(start), end)
        ] * rng.choice([1, 1, 3])
    return versions


def covers(version: tuple, key: str, date) -> bool:
    return (
        version[0] == key
        and version[3] <= date
        and (version[4] is None or date < version[4])
    )


def test_number_rows(spark, measurements):
    df = make_df(spark, "id int, grp string, value int", measurements)
    sorted_rows = sorted(measurements, key=lambda row: (-row[2], row[0]))
    numbered = ordering.number_rows(df, [desc("value"), "id"])
    assert rows(numbered, "row_no", "id") == [
        (row_no, row[0]) for row_no, row in enumerate(sorted_rows, start=1)
    ]
    assert ordering.number_rows(df.filter("id < 0"), ["id"]).count() == 0


@pytest.mark.parametrize("groups", [[], ["grp"]])
def test_rank_rows(spark, measurements, groups):
    df = make_df(spark, "id int, grp string, value int", measurements)
    ranked = ordering.rank_rows(df, col("value"), "rank", groups, "size")
    expected = []
    for row_id, group, value in measurements:
        group_values = [row[2] for row in measurements if not groups or row[1] == group]
        expected.append(
            (
                row_id,
                1 + sum(other < value for other in group_values),
                len(group_values),
            )
        )
    assert rows(ranked, "id", "rank", "size") == expected


def test_order_statistics(spark, measurements):
    measurements += [
        (500, "pair", 1),
        (501, "pair", 2),
        (502, "pair", None),
        (503, "empty", None),
    ]
    values_by_group = defaultdict(list)
    for _, group, value in measurements:
        if value is not None:
            values_by_group[group].append(value)
    df = make_df(spark, "id int, grp string, value int", measurements)
    medians = {
        group: statistics.median(values) for group, values in values_by_group.items()
    }
    assert dict(rows(ordering.exact_median(df, "value", ["grp"], "median"))) == medians
    second_smallest = {
        group: sorted(values)[1]
        for group, values in values_by_group.items()
        if len(values) > 1
    }
    assert dict(rows(ordering.nth_smallest(df, "value", ["grp"], 2))) == second_smallest


@pytest.mark.parametrize("wide_groups", [False, True])
def test_build_versions(spark, rng, wide_groups):
    days = sorted(rng.sample(range(1, 60), 30))
    observations = {
        (group, entity, day(day_num)): rng.choice([1, 1, 1, 2, None])
        for group in "gh"
        for entity in "xy"
        for day_num in days
        if rng.random() < 0.7
    }
    expected = []
    for group, entity in sorted({key[:2] for key in observations}):
        current, version_n = None, 0
        for date in sorted({key[2] for key in observations if key[0] == group}):
            value = observations.get((group, entity, date), "absent")
            if current and current[3] != value:
                current[5], current = date, None
            if value != "absent" and not current:
                version_n += 1
                expected.append(
                    current := [group, entity, version_n, value, date, None, date, 0]
                )
            if current:
                current[6:] = date, current[7] + 1

    snapshots = make_df(
        spark,
        "g string, e string, d date, v int",
        [(*key, value) for key, value in observations.items()],
    )
    versions = versioning.build_versions(
        snapshots, ["g"], ["e"], "d", ["v"], wide_groups=wide_groups
    )
    assert rows(versions) == [tuple(version) for version in expected]


def test_baselines_fall_back_to_first_observation(spark):
    points = [
        ("old", 1, 10),
        ("old", 3, 11),
        ("old", 4, 12),
        ("old", 10, 13),
        ("old", 12, 14),
    ]
    points += [("young", 8, 20), ("young", 10, 21), ("new", 10, 30), ("gone", 2, 40)]
    daily = make_df(
        spark,
        "key string, d date, v int",
        [(key, day(day_num), value) for key, day_num, value in points],
    )
    expected = [("new", day(10), 30), ("old", day(3), 11), ("young", day(8), 20)]
    columns = ["key", "base_date", "base_value"]
    assert (
        rows(series.get_baselines_as_of(daily, ["key"], "d", "v", day(10), 7), *columns)
        == expected
    )
    assert (
        rows(
            series.with_baselines(daily, ["key"], "d", "v", 7).filter(
                col("d") == day(10)
            ),
            *columns,
        )
        == expected
    )


def test_find_overlapping_versions(spark, tangled_versions, monkeypatch):
    monkeypatch.setattr(skew, "_REPEAT_STEP", 2)
    expected = [
        (a[0], a[1], b[1])
        for a, b in permutations(tangled_versions, 2)
        if a[0] == b[0] and a[1] < b[1] and (a[4] is None or a[4] > b[3])
    ]
    assert rows(
        intervals.find_overlapping_versions(
            make_df(spark, VERSIONS_SCHEMA, tangled_versions), ["key"]
        )
    ) == sorted(expected)


@pytest.mark.parametrize("shift", [0, -7, 2**40 - 5])
def test_count_overlaps_matches_pairwise_count(spark, tangled_versions, shift):
    versions = [
        (key, version_n + shift, *rest) for key, version_n, *rest in tangled_versions
    ]
    versions += [("sound", i, 1, day(i), day(i + 1)) for i in range(9)]
    expected = Counter(
        a[0]
        for a, b in permutations(versions, 2)
        if a[0] == b[0] and a[1] < b[1] and (a[4] is None or a[4] > b[3])
    )
    assert (
        dict(
            rows(
                intervals.count_overlaps(
                    make_df(spark, VERSIONS_SCHEMA, versions), ["key"]
                )
            )
        )
        == expected
    )


def test_counts_billions_of_overlaps_without_materializing_pairs(spark):
    open_versions = spark.range(100_000).selectExpr(
        "'one' as key",
        "id as version_n",
        "date_from_unix_date(id % 90) as valid_from",
        "date(null) as valid_to",
    )
    assert rows(intervals.count_overlaps(open_versions, ["key"])) == [
        ("one", 100_000 * 99_999 // 2)
    ]


def test_point_in_time_join(spark, tangled_versions):
    lookups = [
        (key, day(day_num), 1)
        for key in "abz"
        for day_num in [*range(-5, 260, 3), 9000]
    ]
    points = make_df(spark, "key string, d date, price int", lookups)
    versions = make_df(spark, VERSIONS_SCHEMA, tangled_versions)
    versions_by_point = {
        (key, date): [v for v in tangled_versions if covers(v, key, date)]
        for key, date, _ in lookups
    }

    joined = intervals.point_in_time_join(points.drop("price"), versions, ["key"], "d")
    expected = [
        (*point, version[1])
        for point, matches in versions_by_point.items()
        for version in matches
    ]
    assert rows(joined, "key", "d", "version_n") == sorted(expected)


def test_compute_version_coverage(spark, tangled_versions):
    # Prices 0 and 2 average to the lookup price of 1, but must not count as a match.
    overlapping = [(0, 1, 20), (2, 1, 20), (1, 10, 50), (1, 30, 50), (None, 40, 70)]
    tangled_versions += [
        ("m", n, price, day(start), day(end))
        for n, (price, start, end) in enumerate(overlapping)
    ]
    lookups = [
        (key, day(day_num), 1)
        for key in "abmz"
        for day_num in [*range(-5, 260, 3), 9000]
    ]
    expected = []
    for key, date, price in lookups:
        version_prices = [
            version[2] for version in tangled_versions if covers(version, key, date)
        ]
        non_null_prices = set(version_prices) - {None}
        expected.append(
            (
                key,
                date,
                len(version_prices),
                non_null_prices == {price} if non_null_prices else None,
            )
        )

    points = make_df(spark, "key string, d date, price int", lookups)
    versions = make_df(spark, VERSIONS_SCHEMA, tangled_versions)
    assert (
        rows(
            intervals.compute_version_coverage(points, versions, ["key"], "d", "price")
        )
        == expected
    )


def test_allocate_by_priority(spark, rng):
    requests = {
        requester: (rng.randint(0, 3), rng.sample(range(25), rng.randint(1, 7)))
        for requester in range(20)
    }
    # Each requester in this chain displaces the next, so the allocation can't converge in a few iterations.
    requests |= {
        100 + i: (1, [100 + max(i - 1, 0), 100 + i][: i + 1]) for i in range(7)
    }
    allocated = {}
    for requester, (quota, items) in sorted(requests.items()):
        allocated |= dict.fromkeys(
            [item for item in items if item not in allocated][:quota], requester
        )

    preferences = [
        (requester, item, rank, quota)
        for requester, (quota, items) in requests.items()
        for rank, item in enumerate(items)
    ]
    df = make_df(spark, "taker int, item int, place int, quota int", preferences)
    assert rows(
        allocate_by_priority(df, "taker", "item", "place", "quota"), "item", "taker"
    ) == sorted(allocated.items())


def test_connected_components(spark):
    chain = [(n, n + 1) for n in range(150)]
    star = [(1000, 1000 + n) for n in range(1, 100)]
    edges = make_df(
        spark,
        "src int, dst int",
        chain + star + [(2000, 2001), (2001, 2000), (3000, 3000)],
    )
    members = defaultdict(list)
    for node, component in rows(graph.connected_components(edges)):
        members[component].append(node)
    assert sorted(members.values()) == [
        list(range(151)),
        list(range(1000, 1100)),
        [2000, 2001],
    ]


def test_compute_page_rank(spark, rng):
    weights = Counter(
        (rng.randrange(8), rng.choice([9, rng.randrange(11)])) for _ in range(40)
    )
    adjacency = np.zeros((12, 12))
    for (src, dst), weight in weights.items():
        adjacency[src, dst] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    expected = np.full(12, 1 / 12)
    for _ in range(6):
        expected = 0.15 / 12 + 0.85 * expected @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    edges = make_df(
        spark,
        "src bigint, dst bigint, weight int",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    scores = rows(
        graph.compute_page_rank(spark.range(12).toDF("node"), edges, iterations=6)
    )
    assert [score for _, score in scores] == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_find_similar_pairs_matches_brute_force(spark, rng, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "_TILE_ROWS", 4)
    vocabulary = [f"w{n}" for n in range(90)]
    token_sets = [{"same", "name"}] * 15 + [set()]
    for size in (1, 2, 3, 4, 5, 8, 9, 10, 15, 38, 41, 44, 48, 60):
        base = rng.sample(vocabulary, size)
        for _ in range(8):
            max_edits = 1 + size // 6
            token_sets.append(
                {
                    *base[rng.randint(0, max_edits) :],
                    *rng.sample(vocabulary, rng.randint(0, max_edits)),
                }
            )
    expected = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(token_sets), 2)
        if x and Fraction(len(x & y), len(x | y)) >= Fraction(str(threshold))
    ]
    df = make_df(
        spark,
        "id int, words array<string>",
        [*enumerate(map(sorted, token_sets)), (-1, None)],
    )
    assert rows(similarity.find_similar_pairs(df, "id", "words", threshold)) == expected


def test_similarity_join_distributes_near_duplicates_across_partitions(
    spark, many_slices, monkeypatch
):
    joins, original_join = [], similarity.tiled_join
    monkeypatch.setattr(
        similarity,
        "tiled_join",
        lambda *args: joins.append(original_join(*args)) or joins[-1],
    )
    names = [(i, [*"abcdefghij", f"own{i}"]) for i in range(1500)]
    pairs = similarity.find_similar_pairs(
        make_df(spark, "id int, words array<string>", names), "id", "words", 0.8
    )
    assert pairs.count() == 1500 * 1499 // 2
    partition_sizes = [
        count for _, count in rows(joins[0].groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) <= sum(partition_sizes) / 3


def test_checks_count_violations_and_fail_only_on_errors(spark):
    records = [(1, 1, "a"), (1, 9, "b"), (None, 9, None), (-2, None, "a")]
    child = make_df(spark, "id int, parent int, kind string", records)
    warning_check = checks.accepted_values("kind_accepted", "kind", ["a"], checks.WARN)
    report = checks.report(
        [
            checks.count_row_violations(
                child, [checks.not_null("id"), checks.positive("parent"), warning_check]
            ),
            checks.count_violations(checks.unique(child, "id")),
            checks.count_violations(
                checks.build_foreign_key_check(
                    "known", child, make_df(spark, "parent int", [(1,)]), "parent"
                )
            ),
        ]
    )
    assert rows(report, "check_name", "violations", "status") == [
        ("id_not_null", 1, "error"),
        ("id_unique", 1, "error"),
        ("kind_accepted", 1, "warn"),
        ("known", 2, "error"),
        ("parent_positive", 0, "pass"),
    ]
    assert not checks.checks_passed(report)
    assert checks.checks_passed(
        checks.report([checks.count_row_violations(child, [warning_check])])
    )
