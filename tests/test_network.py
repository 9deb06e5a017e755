"""Test the graph analyses against brute-force solutions on small networks."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from aerostrata.network.airports import (
    airport_communities,
    airport_markets,
    rank_airports,
)
from aerostrata.network.reach import reach_from_hubs, yearly_components
from aerostrata.operators.communities import node_weights, find_self_contained_groups
from aerostrata.operators.components import connected_components
from aerostrata.sql_specs import expand_specs
from tests.comparison import assert_rows, fetch
from tests.records import leg, record_on, make_staged, table, values

# Records that produce no edge: unknown airports, self-loops and rows dropped in staging.
_IGNORED_LEGS = [
    leg(0, 1),
    leg(1, None),
    leg(500, 500),
    leg(1, 501, dt_referencia=None),
]


def random_legs(seed: int, num_airports: int, num_legs: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [tuple(rng.sample(range(1, num_airports + 1), 2)) for _ in range(num_legs)]


def solve_pagerank(legs: list[tuple[int, int]]) -> dict[int, float]:
    airports = sorted({airport for pair in legs for airport in pair})
    size = len(airports)
    weights = np.zeros((size, size))
    for origin, destination in legs:
        weights[airports.index(origin), airports.index(destination)] += 1
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix.T, np.full(size, 0.15 / size)
    )
    return dict(zip(airports, scores))


@pytest.mark.parametrize(
    "legs",
    [
        [(1, 2), (2, 1)],
        [(1, 2)],
        # A random graph with duplicate edges, a dangling node, a separate component and a sink cycle.
        [
            *random_legs(1, 12, 60),
            (3, 40),
            (50, 51),
            (4, 60),
            (60, 61),
            (61, 62),
            (62, 60),
        ],
    ],
    ids=["pair", "dead end", "mixed"],
)
def test_pagerank_matches_exact_solution(spark, legs):
    scores = rank_airports(
        make_staged(spark, *_IGNORED_LEGS, *itertools.starmap(leg, legs))
    )
    assert dict(values(scores)) == pytest.approx(solve_pagerank(legs), abs=1e-9)


def test_yearly_components_match_brute_force(spark):
    legs_by_year = {2020: random_legs(2, 40, 25), 2021: random_legs(3, 40, 45) * 2}
    expected = []
    for year, legs in legs_by_year.items():
        groups = {airport: {airport} for pair in legs for airport in pair}
        for a, b in legs:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
        expected += [
            (year, airport, min(group), len(group)) for airport, group in groups.items()
        ]
    records = [
        record_on(f"{year}-05-01", **leg(*pair))
        for year, legs in legs_by_year.items()
        for pair in legs
    ]
    assert_rows(
        yearly_components(make_staged(spark, *_IGNORED_LEGS, *records)), expected
    )


def test_long_chain_forms_single_component(spark):
    edges_df = table(
        spark, "g int, a int, b int", [(1, node, node + 1) for node in range(-5, 494)]
    )
    components_df = connected_components(edges_df, ["g"]).select(
        "node", "component", "size"
    )
    assert_rows(components_df, [(node, -5, 500) for node in range(-5, 495)])


def test_shortest_paths_from_hubs_match_bellman_ford(spark):
    rng = random.Random(4)
    networks = {
        1: [(*pair, rng.randrange(1, 900)) for pair in random_legs(5, 25, 70)],
        # The direct flight has the fewest hops, but the 12-leg path has the shortest distance.
        2: [
            (1, 13, 500),
            (1, 13, 400),
            (99, 1, 5),
            *((n, n + 1, 10) for n in range(1, 13)),
        ],
    }
    expected = []
    for carrier, flights in networks.items():
        departures = Counter(origin for origin, *_ in flights)
        hub = min(departures, key=lambda airport: (-departures[airport], airport))
        costs = defaultdict(lambda: (math.inf, math.inf), {hub: (0, 0.0)})
        for origin, destination, km in flights * len(flights):
            candidate = (costs[origin][0] + 1, costs[origin][1] + km)
            costs[destination] = tuple(map(min, costs[destination], candidate))
        expected += [
            (carrier, dst, hub, *cost)
            for dst, cost in costs.items()
            if cost[0] < math.inf
        ]
    records = [
        leg(origin, destination, id_empresa=carrier, km_distancia=km)
        for carrier, flights in networks.items()
        for origin, destination, km in [
            *flights,
            (1, 70, 0),
            (1, 71, -5),
            (1, 72, None),
        ]
    ]
    assert_rows(reach_from_hubs(make_staged(spark, *_IGNORED_LEGS, *records)), expected)


def groups_of(airports, column: str) -> set[frozenset[int]]:
    groups = defaultdict(set)
    for airport in airports:
        groups[airport[column]].add(airport.id_aerodromo)
    assert all(group_id in members for group_id, members in groups.items())
    return set(map(frozenset, groups.values()))


def test_detects_planted_markets(spark):
    markets = [range(1, 6), range(11, 17), range(21, 25)]
    internal_legs = [
        leg(*pair) for market in markets for pair in itertools.combinations(market, 2)
    ]
    external_legs = [
        leg(a, b, nr_passag_pagos=30) for a, b in ((1, 11), (12, 21), (22, 2))
    ]
    empty_legs = [leg(3, 90, nr_passag_pagos=None), leg(3, 91, nr_passag_pagos=-4)]
    airports = airport_markets(
        make_staged(spark, *_IGNORED_LEGS, *internal_legs, *external_legs, *empty_legs)
    ).collect()
    assert groups_of(airports, "community_id") == set(map(frozenset, markets))
    assert groups_of(airports, "market_id") == set(map(frozenset, markets))
    traffic = {(row.internal_passageiros, row.external_passageiros) for row in airports}
    assert traffic == {(1000, 60), (1500, 60), (600, 60)}


def test_communities_with_mostly_external_traffic_merge_into_one_market(spark):
    pairs = [(1, 2), (3, 4), (5, 6)]
    trunk_legs = [
        leg(a, b, nr_passag_pagos=20) for a, b in itertools.combinations(range(1, 7), 2)
    ]
    staged_df = make_staged(
        spark, *itertools.starmap(leg, pairs), *trunk_legs, leg(8, 9)
    )
    airports = airport_markets(staged_df).collect()
    assert groups_of(airports, "community_id") == set(map(frozenset, [*pairs, (8, 9)]))
    assert groups_of(airports, "market_id") == {
        frozenset(range(1, 7)),
        frozenset((8, 9)),
    }
    assert all(row.internal_passageiros > row.external_passageiros for row in airports)


def test_self_contained_group_is_not_merged(spark):
    # Group 3's best merge candidate is the small group 9, which is already self-contained
    # (30 internal vs. 20 external passengers).
    links = [(1, 2, 100), (1, 3, 100), (2, 3, 100), (3, 9, 20)]
    self_loops = [(1, 1, 300), (2, 2, 300), (3, 3, 300), (9, 9, 60)]
    edges = [*links, *((b, a, weight) for a, b, weight in links), *self_loops]
    markets = find_self_contained_groups(
        table(spark, "src long, dst long, weight long", edges)
    )
    traffic = values(node_weights(markets.edges), "internal", "external")
    assert sorted(traffic) == [(30, 20), (750, 20)]


def test_merging_any_two_sample_communities_does_not_improve_modularity(
    spark, rough_dir
):
    airports = airport_communities(spark, rough_dir).collect()
    community_by_airport = {row.id_aerodromo: row.community_id for row in airports}
    edges_sql = """SELECT least(id_aerodromo_origem, id_aerodromo_destino),
        greatest(id_aerodromo_origem, id_aerodromo_destino), sum(passageiros) AS weight
        FROM $linking_flights GROUP BY ALL HAVING weight > 0"""
    weights, degree = Counter(), Counter()
    for a, b, weight in fetch(rough_dir, expand_specs(edges_sql)):
        for src, dst in itertools.permutations(
            (community_by_airport[a], community_by_airport[b])
        ):
            weights[src, dst] += weight
            degree[src] += weight
    volume = degree.total()
    gains = {
        (a, b): weight - degree[a] * degree[b] / volume
        for (a, b), weight in weights.items()
    }
    assert all(gain <= 0 for (a, b), gain in gains.items() if a != b)
    assert sum(gains[community, community] for community in degree) / volume > 0.1
    assert all(row.internal_passageiros > row.external_passageiros for row in airports)


@pytest.mark.parametrize(
    "analysis", [rank_airports, airport_markets, yearly_components, reach_from_hubs]
)
def test_graph_without_edges_returns_no_rows(spark, analysis):
    assert analysis(make_staged(spark, *_IGNORED_LEGS)).isEmpty()
