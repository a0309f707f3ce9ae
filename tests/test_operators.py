"""Tests for the generic operators against brute-force results, with a hot key holding a third of the rows."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from haulhouse.operators.frames import run_concurrently
from haulhouse.operators.graphs import connected_components, propagate_min_labels
from haulhouse.operators.intervals import (
    count_overlaps,
    daily_open_totals,
    merge_intervals,
)
from haulhouse.operators.joins import build_id_range_filter, lookup
from haulhouse.operators.ordering import (
    PARTITION_ID_COL,
    get_consecutive_pairs,
    compute_exact_medians,
    number_rows,
    repartition_by_partition_id,
    compute_running_totals,
    range_partition,
)
from haulhouse.operators.temporal import VersionHistory, point_in_time_join
from tests.support import get_executed_plan, rows

START = datetime(2025, 1, 1)


@pytest.fixture(params=[1, 13], ids=["one_slice", "many_slices"])
def session(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", request.param)
    return session


@pytest.fixture
def chance():
    return random.Random(3)


def random_skewed_key(rng):
    return rng.choice([5, rng.randrange(12), rng.randrange(12)])


def random_intervals(rng):
    starts = [START + timedelta(hours=rng.randrange(600)) for _ in range(500)]
    durations = rng.choices([1, 2, 5, 150], [30, 10, 10, 1], k=len(starts))
    return [
        (random_skewed_key(rng), n, s, s + timedelta(hours=h), 1)
        for n, (s, h) in enumerate(zip(starts, durations))
    ]


INTERVAL_SCHEMA = (
    "key int, id int, starts_at timestamp_ntz, ends_at timestamp_ntz, parts int"
)


def test_lookup_enables_aqe_skew_join_where_plain_join_does_not(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = session.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS x"
    )
    counts_df = facts_df.groupBy("key").count()

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.max("x"), F.max("count"))

    assert "skew=true" not in get_executed_plan(
        aggregate_by_key(facts_df.join(counts_df, "key"))
    )
    for how in ("inner", "left"):
        assert "skew=true" in get_executed_plan(
            aggregate_by_key(lookup(facts_df, counts_df, "key", how))
        )
    assert rows(lookup(facts_df, counts_df, "key")) == rows(
        facts_df.join(counts_df, "key")
    )


def test_id_range_filter_covers_all_ids_and_skips_widest_gaps(spark):
    ids = [None, -(2**63), 10, 20, 5_000_000, 2**40, 2**63 - 1]
    batch_df = spark.createDataFrame(zip(ids), "id bigint")
    target_df = spark.createDataFrame(zip([*ids, 9, 15, 3_000_000, 2**39]), "id bigint")
    assert {
        id for (id,) in rows(target_df.filter(build_id_range_filter(batch_df, "id")))
    } == {*ids[1:], 15}
    assert {
        id
        for (id,) in rows(
            target_df.filter(build_id_range_filter(batch_df, "id", max_ranges=4))
        )
    } == {*ids[1:], 15, 3_000_000}
    assert not rows(
        target_df.filter(build_id_range_filter(batch_df.filter("id IS NULL"), "id"))
    )


def test_id_range_filter_covers_randomly_distributed_ids(spark):
    hashed_ids_df = spark.range(50_000).select(F.xxhash64("id").alias("id"))
    assert (
        hashed_ids_df.filter(build_id_range_filter(hashed_ids_df, "id")).count()
        == 50_000
    )


def test_range_partition_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    facts_df = session.range(30_000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    partitioned_df = range_partition(facts_df, ["key", "id"])
    assert (
        max(size for _, size in rows(partitioned_df.groupBy(PARTITION_ID_COL).count()))
        < 3_000
    )
    windowed_df = repartition_by_partition_id(partitioned_df).selectExpr(
        f"count(*) OVER (PARTITION BY {PARTITION_ID_COL}) AS size"
    )
    assert (
        max(
            Counter(
                partition_id
                for partition_id, _ in rows(windowed_df, "spark_partition_id()", "size")
            ).values()
        )
        < 3_000
    )


def test_row_numbers_are_consecutive_and_ordered(session, chance):
    names = [f"{chance.choice('aAéZ')}{number}" for number in range(300)]
    numbered_df, row_count = number_rows(
        session.createDataFrame(zip(names), "name string"), ["name"], "n", start=2**33
    )
    assert row_count == 300
    assert rows(numbered_df, "n", "name") == list(enumerate(sorted(names), 2**33))


def test_running_totals_are_exact(session, chance):
    amounts = [
        chance.choice([None, Decimal(chance.randrange(-(10**9), 10**9)) / 100])
        for _ in range(300)
    ]
    amounts_df = session.createDataFrame(
        list(enumerate(amounts)), "id int, amount decimal(10,2)"
    )
    result_df, totals = compute_running_totals(
        amounts_df, [F.desc("id")], {"so_far": "amount"}
    )
    expected = list(accumulate(amount or 0 for amount in reversed(amounts)))
    assert [
        running_total for _, running_total in rows(result_df, "-id", "so_far")
    ] == expected
    assert totals == {"so_far": expected[-1]}


def test_each_row_is_paired_with_previous_row_per_key(session, chance):
    events = [
        (random_skewed_key(chance), time) for time in chance.sample(range(1000), 300)
    ]
    result_df = get_consecutive_pairs(
        session.createDataFrame(events, "key int, time int"), "key", ["time"]
    )
    expected = [
        (key, prev_time, time)
        for (prev_key, prev_time), (key, time) in pairwise(sorted(events))
        if key == prev_key
    ]
    assert rows(result_df, "key", "previous.time", "time") == expected


def test_medians_are_exact(session, chance):
    records = [
        (random_skewed_key(chance), Decimal(chance.randrange(60)) / 100)
        for _ in range(400)
    ] + [(99, Decimal(7))]
    groups = {
        key: [value for record_key, value in records if record_key == key]
        for key, _ in records
    }
    result_df = compute_exact_medians(
        session.createDataFrame(records, "key int, v decimal(10,2)"), ["key"], "v"
    )
    assert rows(result_df) == sorted(
        (key, len(group), statistics.median(group)) for key, group in groups.items()
    )


def test_overlap_counts_match_pairwise_comparison(session, chance):
    intervals = random_intervals(chance)
    expected = [
        (
            key,
            n,
            sum(
                k == key and m != n and s < end and start < e
                for k, m, s, e, _ in intervals
            ),
        )
        for key, n, start, end, _ in intervals
    ]
    assert rows(
        count_overlaps(
            session.createDataFrame(intervals, INTERVAL_SCHEMA), ["key"], "id"
        )
    ) == sorted(expected)


def test_merged_intervals_match_sequential_merge(session, chance):
    chained_intervals = [
        (20, 0, START + timedelta(hours=hour), START + timedelta(hours=hour + 2), 1)
        for hour in range(200)
    ]
    intervals = random_intervals(chance) + chained_intervals
    merged = []
    for key, _, start, end, _ in sorted(intervals, key=lambda row: (row[0], row[2])):
        if merged and merged[-1][0] == key and start < merged[-1][2]:
            merged[-1] = (
                key,
                merged[-1][1],
                max(end, merged[-1][2]),
                merged[-1][3] + 1,
            )
        else:
            merged.append((key, start, end, 1))
    assert (
        rows(
            merge_intervals(session.createDataFrame(intervals, INTERVAL_SCHEMA), "key")
        )
        == merged
    )


def test_daily_open_totals_match_brute_force_counts(session, chance):
    intervals = [
        (key, start.date(), end.date())
        for key, _, start, end, _ in random_intervals(chance)
    ]
    intervals = [interval for interval in intervals if interval[1] < interval[2]]
    daily_counts = Counter(
        (key, start + timedelta(n))
        for key, start, end in intervals
        for n in range((end - start).days)
    )
    intervals_df = session.createDataFrame(
        intervals, "key int, starts_at date, ends_at date"
    )
    result_df = daily_open_totals(intervals_df, "key", {"kg": F.lit(2)})
    assert rows(result_df) == sorted(
        (*key_and_day, count, 2 * count) for key_and_day, count in daily_counts.items()
    )


def test_point_in_time_join_matches_range_join(session, chance):
    def random_date():
        return date(2025, 1, 1) + timedelta(chance.randrange(100))

    versions = [
        (
            random_skewed_key(chance),
            n,
            *(chance.choice([None, *[random_date()] * 9]) for _ in "ab"),
        )
        for n in range(80)
    ]
    events = [
        (n, chance.choice([None, *[random_skewed_key(chance)] * 9]), random_date())
        for n in range(400)
    ]

    def get_effective_version(key, as_of):
        valid_versions = [
            (s or date.min, n)
            for k, n, s, e in versions
            if k == key and (s or date.min) <= as_of < (e or date.max)
        ]
        return max(valid_versions)[1] if valid_versions else None

    history = VersionHistory(
        session.createDataFrame(
            versions, "key int, v int, valid_from date, valid_to date"
        ),
        "key",
        ["v"],
    )
    result_df = point_in_time_join(
        session.createDataFrame(events, "id int, key int, on_day date"),
        "on_day",
        history,
    )
    assert rows(result_df, "id", "v") == [
        (n, get_effective_version(key, event_date)) for n, key, event_date in events
    ]


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_of_long_chain_star_and_disjoint_pairs(
    spark, chance, edges_per_task
):
    chain_nodes = [f"c{number}" for number in chance.sample(range(900), 900)]
    star_edges = [("hub", f"h{number}") for number in range(500)]
    pairs = [(f"p{number}", f"q{number}") for number in range(50)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        *pairs,
        *pairs,
        ("q0", "p0"),
        ("alone", "alone"),
        ("", "hub"),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "a string, b string"), edges_per_task
    )
    nodes_by_component = defaultdict(set)
    for node, component in rows(result_df):
        nodes_by_component[component].add(node)
    expected = [
        set(chain_nodes),
        {"", "hub", *(leaf for _, leaf in star_edges)},
        *map(set, pairs),
    ]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_label_propagation_finds_multi_hop_shortest_paths(spark):
    edges = [(n, n + 1, 1) for n in range(14)] + [(0, 14, 15), (14, 0, 1)]
    edges_df = spark.createDataFrame(edges, "node int, next int, km int")

    def expand_frontier(frontier_df):
        return frontier_df.join(edges_df, "node").selectExpr(
            "next AS node", "total + km AS total"
        )

    result_df = propagate_min_labels(
        spark.sql("SELECT 0 AS node, 0 AS total"), ["node"], ["total"], expand_frontier
    )
    assert rows(result_df) == [(n, n) for n in range(15)]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
