"""Test role closure, identity resolution and PageRank against local reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from spokehouse import workspace
from spokehouse.operators import identities, ranking, roles
from spokehouse.plans.network import station_rank
from spokehouse.plans.signups import contact_identity_groups
from tests.support import to_multiset, create_df, read_rows


def shortest_distances(start, adjacency):
    distances, frontier = {start: 0}, [start]
    for node in frontier:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            frontier.append(neighbour)
    return distances


def generate_grant_graph():
    """Return (grantee, role) edges: a long chain, a ladder, odd-length cycles and random edges."""
    rng = random.Random(3)
    chain = list(pairwise([*(f"c{n}" for n in range(70)), "ANALYST", "above"]))
    ladder = [(f"{a}{n}", f"{b}{n + 1}") for n in range(6) for a in "lr" for b in "lr"]
    cycles = [*pairwise("xyzx"), *pairwise("pqsp"), ("q", "c10"), ("w", "w")]
    random_edges = [
        (f"t{rng.randrange(40)}", f"t{rng.randrange(40)}") for _ in range(55)
    ]
    return (
        chain
        + ladder
        + cycles
        + random_edges
        + [("l6", "c60"), ("c5", "c30"), ("t1", "ANALYST")]
    )


def test_role_traversals_match_breadth_first_search(spark):
    adjacency = defaultdict(set)
    for grantee, role in generate_grant_graph():
        adjacency[grantee].add(role)
    rows = [(1, role, grantee, None) for grantee, role in generate_grant_graph()]
    grants_df = create_df(spark, "role_grants", rows + [(2, "c0", "stranger", None)])
    expected = [
        (1, grantee, role, distance)
        for grantee in list(adjacency)
        for role, distance in shortest_distances(grantee, adjacency).items()
        if distance
    ]
    assert to_multiset(roles.role_closure(grants_df)) == to_multiset(
        expected + [(2, "stranger", "c0", 1)]
    )
    assert to_multiset(
        roles.compute_distance_to_roles(grants_df, ["ANALYST"])
    ) == to_multiset(
        (1, grantee, distance)
        for _, grantee, role, distance in expected
        if role == "ANALYST"
    )
    assert to_multiset(roles.find_circular_grants(grants_df)) == to_multiset(
        (1, role, grantee, shortest_distances(role, adjacency)[grantee] + 1)
        for grantee, role in set(generate_grant_graph())
        if grantee in shortest_distances(role, adjacency)
    )


def test_large_grant_cycle_keeps_intermediate_state_linear(spark, monkeypatch):
    row_counts, original_store = [], workspace._store

    def store_and_count(df, path):
        stored_df = original_store(df, path)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(workspace, "_store", store_and_count)
    grants = [(1, f"r:{(n + 1) % 10_000}", f"r:{n}", None) for n in range(10_000)]
    cycles_df = roles.find_circular_grants(create_df(spark, "role_grants", grants))
    assert to_multiset(cycles_df) == to_multiset(
        (*grant[:3], 10_000) for grant in grants
    )
    assert max(row_counts) == 10_000


def reference_identity_groups(contacts):
    adjacency = defaultdict(set)
    ids = {contact["id"] for contact in contacts} - {None}
    for contact in contacts:
        email = (contact["email"] or "").strip(" ").encode().lower()
        if contact["id"] in ids and all(email.partition(b"@")):
            adjacency[contact["id"]].add(email)
            adjacency[email].add(contact["id"])
    groups = {
        contact_id: min(ids.intersection(shortest_distances(contact_id, adjacency)))
        for contact_id in ids
    }
    sizes = Counter(groups.values())
    return to_multiset(
        (contact_id, group, sizes[group]) for contact_id, group in groups.items()
    )


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_identity_groups_match_breadth_first_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = reference_identity_groups(read_rows(data_dir, "contacts"))
    assert to_multiset(contact_identity_groups(spark, data_dir)) == expected


def test_identity_groups_handle_long_chains_and_shared_placeholder_email(spark):
    ids = random.Random(5).sample([str(n) for n in range(900)], 900)
    pairs = [*pairwise(ids[:200]), *pairwise(sorted(ids[200:400]))]
    contacts = [
        {"id": contact_id, "email": f"{n}@x"}
        for n, pair in enumerate(pairs)
        for contact_id in pair
    ]
    contacts += [{"id": contact_id, "email": "nobody@x"} for contact_id in ids[400:800]]
    similar_emails = ["É@x", "é@x", "@x"] * 2
    contacts += [
        {"id": contact_id, "email": email}
        for contact_id, email in zip(ids[800:], similar_emails)
    ]
    groups_df = identities.resolve_identity_groups(
        create_df(spark, "contacts", contacts)
    )
    assert to_multiset(groups_df) == reference_identity_groups(contacts)


def assert_matches_page_rank(ranks_df, trips):
    routes = [(trip["start_station_id"], trip["end_station_id"]) for trip in trips]
    routes = [route for route in routes if None not in route]
    index = {
        station: i
        for i, station in enumerate({station for route in routes for station in route})
    }
    transitions = np.zeros((len(index), len(index)))
    for start, end in routes:
        transitions[index[start], index[end]] += 1
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    stationary = np.linalg.matrix_power(0.85 * transitions + 0.15 / len(index), 1024)[0]
    scores = dict(ranks_df.collect())
    assert scores.keys() == index.keys()
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)
    assert (
        sum(abs(scores[station] - stationary[i]) for station, i in index.items()) < 1e-7
    )


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_pagerank_converges_to_stationary_distribution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_page_rank(
        station_rank(spark, data_dir), read_rows(data_dir, "trips")
    )


@pytest.mark.parametrize(
    "routes",
    [
        ["aa"],
        ["ab"],
        ["ab", "ba", "ca", "dd", "ed", "ef"],
        list(pairwise("abcdefghijklmnoc")),
    ],
)
def test_pagerank_handles_dangling_nodes_and_cycles(spark, routes):
    trips = [
        {"start_station_id": start, "end_station_id": end} for start, end in routes
    ]
    assert_matches_page_rank(
        ranking.compute_station_pagerank(create_df(spark, "trips", trips)), trips
    )
