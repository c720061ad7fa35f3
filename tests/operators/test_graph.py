from collections import defaultdict

import numpy as np

from snapmart.operators import graph
from snapmart.sources.scratch import get_scratch_folder
from tests.support import assert_rows

MEMBERSHIP_SCHEMA = "member int, club int"


def make_chain_memberships(members):
    return [(member, club) for club in members[:-1] for member in (club, club + 1)]


def test_pagerank_matches_dense_power_iteration(frame):
    edges = [*make_chain_memberships(range(4)), (0, 4), (2, 4), (4, 4), (5, 3)]
    incidence = np.zeros((6, 5))
    incidence[tuple(zip(*edges))] = 1
    scores = np.full(6, 1 / 6)
    for _ in range(6):
        scores = 0.2 / 6 + 0.8 * incidence @ (
            incidence.T @ (scores / incidence.sum(1)) / incidence.sum(0)
        )

    result = graph.compute_pagerank(
        frame(MEMBERSHIP_SCHEMA, edges), "member", "club", 6, 0.8
    )
    assert_rows(result.select("member", "score"), enumerate(scores.tolist()))


def test_shortest_path_lengths_use_nearest_source(frame):
    memberships = frame(MEMBERSHIP_SCHEMA, [*make_chain_memberships(range(7)), (9, 9)])
    sources = frame("member int", [(0,), (6,)])
    distances = graph.shortest_path_lengths(sources, memberships, "member", "club")
    assert_rows(distances, [*enumerate([0, 1, 2, 3, 2, 1, 0]), (9, None)])


def test_long_chain_and_large_group_each_form_one_connected_component(spark, frame):
    edges = [
        *make_chain_memberships(range(200)),
        *((member, 500) for member in range(500, 900)),
        (999, 999),
    ]
    components = defaultdict(list)
    for row in graph.find_connected_components(
        frame(MEMBERSHIP_SCHEMA, edges), "member", "club"
    ).collect():
        components[row.component].append(row.member)
    assert sorted(map(sorted, components.values())) == [
        list(range(200)),
        list(range(500, 900)),
    ]
    assert get_scratch_folder(spark).glob("temporary-*") == []
