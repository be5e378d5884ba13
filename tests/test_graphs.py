"""Test connected components and neighbour discovery against brute-force results."""

import random
import re
from collections import defaultdict
from itertools import pairwise, permutations

import pytest

from roadcast.operators import discovery
from roadcast.operators.components import connected_components
from roadcast.operators.discovery import discover_neighbours
from roadcast.plans import congestion, congestion_sql
from roadcast.workspace import materialize, settings
from tests.support import (
    assert_rows_equal,
    at,
    make_df,
    make_neighbours_df,
    rows,
    make_stats_df,
)

EDGE_SCHEMA = "src STRING, dst STRING"


def collect_component_sets(components_df) -> set[frozenset]:
    nodes_by_component = defaultdict(list)
    for node, component in rows(components_df):
        nodes_by_component[component].append(node)
    assert all(len(nodes) == len(set(nodes)) for nodes in nodes_by_component.values())
    return {frozenset(nodes) for nodes in nodes_by_component.values()}


def test_components_of_graph_exceeding_max_edges_per_task(spark):
    rng = random.Random(3)
    path_nodes = [f"road {n}" for n in rng.sample(range(10**6), 1200)]
    spokes = [f"spoke {n}" for n in range(600)]
    edges = [
        *pairwise(path_nodes),
        *(("hub", spoke) for spoke in spokes),
        ("hub\0", "hub\0"),
    ]
    components_df = connected_components(
        make_df(spark, EDGE_SCHEMA, edges * 2), max_edges_per_task=300
    )
    assert collect_component_sets(components_df) == set(
        map(frozenset, [path_nodes, ["hub", *spokes], ["hub\0"]])
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(make_df(spark, EDGE_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize("followers_per_part", [1, 200])
def test_discovery_has_high_recall_and_no_false_positives(
    spark, monkeypatch, followers_per_part
):
    monkeypatch.setattr(
        "roadcast.operators.discovery.FOLLOWERS_PER_PART", followers_per_part
    )
    rng = random.Random(4)
    jam_minutes = {}
    for road in range(25):
        pattern = rng.sample(range(-400, 400), rng.choice([1, 5, 60]))
        for lag in range(4):
            jam_minutes[f"{road}.{lag}"] = {
                n + lag for n in pattern if rng.random() < 0.85
            } or {0}
    jam_minutes |= {f"copy {n}": set(range(1000, 1004)) for n in range(6)}
    expected = set()
    for follower, leader in permutations(jam_minutes, 2):
        shifted = {n + 1 for n in jam_minutes[leader]}
        similarity = len(jam_minutes[follower] & shifted) / len(
            jam_minutes[follower] | shifted
        )
        if similarity >= 0.6:
            is_listed = (follower, leader) == ("copy 0", "copy 1")
            expected.add((follower, leader, similarity, is_listed))

    speeds = {
        (id_, at("2025-03-12 00:00", n)): 10
        for id_, minutes in jam_minutes.items()
        for n in minutes
    }
    neighbours_df = make_neighbours_df(spark, {"copy 0": ["copy 1", "copy 1"]})
    actual = rows(discover_neighbours(make_stats_df(spark, speeds), neighbours_df))
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.98 * len(expected) > 50


def test_discovery_on_archive_matches_reference_sql(spark, data_dir, duck):
    pairs_df = congestion.discover_neighbours(spark, data_dir)
    assert_rows_equal(pairs_df, duck.sql(congestion_sql.ALL_SIMILAR_PAIRS))


def make_jam_stats_df(spark, jam_minutes):
    return make_stats_df(
        spark,
        {
            (id_, at("2025-03-12", n)): 10
            for id_ in jam_minutes
            for n in jam_minutes[id_]
        },
    )


def test_band_shuffle_contains_only_bucket_and_pattern_number(spark, capsys):
    stats_df = make_jam_stats_df(spark, {"a": [0, 5, 9], "b": [1, 6, 10]})
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        pairs_df = discover_neighbours(
            stats_df, make_neighbours_df(spark, {"b": ["a"]})
        )
        pairs_df.explain("formatted")
    plan = capsys.readouterr().out
    shuffles = re.findall(
        r"Input \[(\d+)\].*\nArguments: hashpartitioning\((\w+)", plan
    )
    band_shuffles = {
        shuffle for shuffle in shuffles if re.search("band|bucket", shuffle[1])
    }
    assert band_shuffles == {("2", "bucket")}
    assert rows(pairs_df) == [("b", "a", 1.0, True)]


def test_discovery_handles_skewed_bands_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(discovery, "FOLLOWERS_PER_PART", 1)
    monkeypatch.setattr(discovery, "MAX_BROADCAST_BANDS", 0)
    stats_df = make_jam_stats_df(
        spark, {"a": range(0, 20, 2), "b": range(1, 21, 2), "c": range(1, 19, 2)}
    )
    pairs_df = discover_neighbours(stats_df, make_neighbours_df(spark, {})).where(
        "leader_id = 'a'"
    )
    assert_rows_equal(pairs_df, [("b", "a", 1.0, False), ("c", "a", 0.9, False)])


def test_folded_bitmaps_prune_candidates_without_false_negatives(spark):
    rng = random.Random(7)
    jam_minutes = {"just": {0, 2, 4}, "enough": {1, 3, 5, 7, 9}}
    for road, size in enumerate([40] * 12 + [900]):
        pattern = rng.sample(range(-1500, 1500), size)
        for lag in range(3):
            jam_minutes[f"{road}.{lag}"] = {
                n + lag for n in pattern if rng.random() < 0.8
            }
    similarity = {}
    for follower, leader in permutations(jam_minutes, 2):
        shifted = {n + 1 for n in jam_minutes[leader]}
        similarity[follower, leader] = len(jam_minutes[follower] & shifted) / len(
            jam_minutes[follower] | shifted
        )

    bitmaps_df = materialize(
        discovery._build_congestion_bitmaps(make_jam_stats_df(spark, jam_minutes))
    )
    patterns_df = materialize(discovery._distinct_patterns(bitmaps_df))
    monitor_patterns_df = bitmaps_df.join(patterns_df, ["is_leader", "pattern"])
    ids = dict(rows(monitor_patterns_df.select("number", "monitor_id")))
    followers_df, leaders_df = discovery._split_by_role(patterns_df, "number")
    candidates_df = discovery._prune_candidates(
        followers_df.crossJoin(leaders_df), patterns_df, 0.6
    )
    candidate_pairs = {
        (ids[follower], ids[leader]) for follower, leader in rows(candidates_df)
    }
    assert similarity["enough", "just"] == 0.6
    assert {pair for pair in similarity if similarity[pair] >= 0.6} <= candidate_pairs
    assert len(candidate_pairs) < 0.03 * len(similarity)
