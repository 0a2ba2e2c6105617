"""Tests for the graph reports against single-machine reference implementations."""

from __future__ import annotations

import heapq
import random
import statistics
from collections import Counter, defaultdict

import pytest

from tests.builders import make_trips_df, make_trip
from tests.comparison import assert_rows_equal
from tripmill.reports import routes


def rides(spark, legs):
    return make_trips_df(
        spark,
        [
            make_trip(minutes=minutes, pulocationid=src, dolocationid=dst)
            for src, dst, minutes in legs
        ],
    )


@pytest.fixture
def legs() -> list[tuple]:
    rng = random.Random(3)
    random_legs = [
        (rng.choice([0, rng.randrange(25)]), rng.randrange(30), rng.randrange(-1, 9))
        for _ in range(150)
    ]
    return [
        *random_legs,
        (None, 1, 5),
        (1, None, 5),
        (40, 40, 5),
        (50, 51, 5),
        (-3, 0, 1),
    ]


@pytest.mark.parametrize("iterations", [1, 20])
def test_flow_rank_matches_weighted_pagerank(spark, legs, iterations):
    edges = [(src, dst) for src, dst, _ in legs if None not in (src, dst)]
    pickups = Counter(src for src, _ in edges)
    dropoffs = Counter(dst for _, dst in edges)
    zones = {*pickups, *dropoffs}
    scores = dict.fromkeys(zones, 1 / len(zones))
    for _ in range(iterations):
        dangling_mass = sum(
            score for zone, score in scores.items() if not pickups[zone]
        )
        next_scores = dict.fromkeys(zones, (0.15 + 0.85 * dangling_mass) / len(zones))
        for src, dst in edges:
            next_scores[dst] += 0.85 * scores[src] / pickups[src]
        scores = next_scores
    expected = [
        (zone, score, pickups[zone], dropoffs[zone]) for zone, score in scores.items()
    ]
    assert_rows_equal(routes.zone_flow_rank(rides(spark, legs), iterations), expected)


def test_fastest_paths_match_dijkstra(spark, legs):
    durations = defaultdict(list)
    for src, dst, minutes in legs:
        if None not in (src, dst) and src != dst and minutes > 0:
            durations[src, dst].append(minutes * 60)
    shortest_paths, frontier = {}, [(0, 0, 0)]
    while frontier:
        seconds, hops, zone = heapq.heappop(frontier)
        if zone not in shortest_paths:
            shortest_paths[zone] = seconds, hops
            for (src, dst), edge_durations in durations.items():
                if src == zone:
                    heapq.heappush(
                        frontier,
                        (
                            seconds + statistics.median_low(edge_durations),
                            hops + 1,
                            dst,
                        ),
                    )
    assert_rows_equal(
        routes.fastest_zone_paths(rides(spark, legs)),
        [(zone, 0, *path) for zone, path in shortest_paths.items()],
    )


def test_catchments_follow_long_chains_and_cycles(spark):
    chain = {zone: zone + 1 for zone in range(70)}
    cycle_with_tail = {100: 101, 101: 120} | {
        110 + step: 110 + (step + 5) % 17 for step in range(17)
    }
    edges = chain | cycle_with_tail
    rare_or_tied_legs = [(0, 1, 5), (0, 100, 5), (1, 100, 5), (500, 500, 5)]
    catchments_df = routes.zone_catchments(
        rides(spark, [(*edge, 5) for edge in edges.items()] + rare_or_tied_legs)
    )
    assert_rows_equal(
        catchments_df,
        [
            (zone, edges.get(zone), *((0, 71) if zone < 100 else (100, 19)))
            for zone in {*edges, 70}
        ],
    )


@pytest.mark.parametrize(
    "report", [routes.zone_flow_rank, routes.zone_catchments, routes.fastest_zone_paths]
)
def test_report_is_empty_without_valid_routes(spark, report):
    assert report(rides(spark, [(None, 1, 5)])).isEmpty()
