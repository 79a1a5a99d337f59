"""Components, influence, distances and cores against plain Python on made-up graphs."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import numpy as np
import pytest

from amity.operators import networks

rng = random.Random(11)


def made_up_graph(n: int, m: int) -> tuple[list[int], set[tuple[int, int]]]:
    """Random edges, a hub with a third of the users, and users without edges."""
    users = rng.sample(range(-1000, 10_000), n)
    edges = {tuple(sorted(rng.sample(users[:-3], 2))) for _ in range(m)}
    return users, edges | {tuple(sorted((users[0], other))) for other in users[1:n // 3]}


def neighbours(edges) -> dict[int, set[int]]:
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    return near


def distances_from(source: int, near: dict[int, set[int]]) -> dict[int, int]:
    seen, queue = {source: 0}, deque([source])
    while queue:
        user = queue.popleft()
        for other in near[user] - seen.keys():
            seen[other] = seen[user] + 1
            queue.append(other)
    return seen


@pytest.fixture(scope="module")
def graph(spark):
    users, edges = made_up_graph(60, 45)
    return (users, edges, spark.createDataFrame(sorted(edges), "user_a long, user_b long"),
            spark.createDataFrame([(u,) for u in users + users[:5]], "user_id long"))


def test_components(graph):
    users, edges, edge_rows, user_rows = graph
    near = neighbours(edges)
    members = {u: set(distances_from(u, near)) for u in users}
    got = {tuple(r) for r in networks.friend_components(edge_rows, user_rows).collect()}
    assert got == {(u, min(m), len(m)) for u, m in members.items()}


def test_components_of_a_long_chain_and_a_hub(spark):
    order = rng.sample(range(10_000), 10_000)
    chain = [tuple(sorted(pair)) for pair in zip(order, order[1:])]
    hub = [(20_000, 20_000 + i) for i in range(1, 5_000)]
    edges = spark.createDataFrame(chain + hub, "user_a long, user_b long")
    users = spark.createDataFrame([(u,) for u in [*range(10_000), *range(20_000, 25_000)]], "user_id long")
    got = networks.friend_components(edges, users).groupBy("component_id", "n_members").count().collect()
    assert sorted(map(tuple, got)) == [(0, 10_000, 10_000), (20_000, 5_000, 5_000)]


def test_influence_equals_the_solved_equations(graph):
    users, edges, edge_rows, user_rows = graph
    place = {u: i for i, u in enumerate(users)}
    near, n, d = neighbours(edges), len(users), 0.85
    passed = np.zeros((n, n))
    for user in users:
        for other in near[user]:
            passed[place[other], place[user]] = 1 / len(near[user])
        if not near[user]:
            passed[:, place[user]] = 1 / n
    want = np.linalg.solve(np.eye(n) - d * passed, np.full(n, (1 - d) / n))
    got = {r.user_id: r.score for r in networks.influence_scores(edge_rows, user_rows).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9 and len(got) == n
    assert all(abs(got[u] / want[place[u]] - 1) < 1e-6 for u in users)


def test_distances(graph):
    users, edges, edge_rows, user_rows = graph
    sources = [users[0], users[7], users[-1], users[7], 99_999]  # one has no edges, one is named twice, one is unknown
    near = neighbours(edges)
    want = {(s, u, n) for s in sources[:-1] for u, n in distances_from(s, near).items()}
    got = networks.friend_distances(edge_rows, user_rows, sources).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_core_numbers_equal_peeling(graph):
    users, edges, edge_rows, user_rows = graph
    near, core, k = {u: set(neighbours(edges)[u]) for u in users}, {}, 0
    while near:
        user = min(near, key=lambda u: len(near[u]))
        k = max(k, len(near[user]))
        core[user] = k
        for other in near.pop(user):
            near[other].discard(user)
    assert {r.user_id: r.core for r in networks.core_numbers(edge_rows, user_rows).collect()} == core
    assert max(core.values()) >= 2


def test_no_edges_and_no_users(graph):
    _, _, edge_rows, user_rows = graph
    none = edge_rows.limit(0)
    assert {r.core for r in networks.core_numbers(none, user_rows).collect()} == {0}
    assert {round(r.score * 60, 9) for r in networks.influence_scores(none, user_rows).collect()} == {1.0}
    assert networks.friend_components(none, user_rows.limit(0)).count() == 0


def modularity(edges, group: dict[int, int]) -> float:
    inside, degrees = defaultdict(int), defaultdict(int)
    for a, b in edges:
        inside[group[a]] += group[a] == group[b]
        degrees[group[a]] += 1
        degrees[group[b]] += 1
    m = len(edges)
    return sum(inside[g] / m - (d / (2 * m)) ** 2 for g, d in degrees.items())


def plain_louvain(edges) -> dict[int, int]:
    """One node at a time moves to the best group, then groups become nodes."""
    links = defaultdict(lambda: defaultdict(int))
    for a, b in edges:
        links[a][b] += 1
        links[b][a] += 1
    group = {user: user for user in links}
    while True:
        home, degree = {n: n for n in links}, {n: sum(near.values()) for n, near in links.items()}
        size, whole, moved = dict(degree), sum(degree.values()), True
        while moved:
            moved = False
            for node, near in links.items():
                weight = defaultdict(int, {home[node]: 0})
                for other, w in near.items():
                    weight[home[other]] += w if other != node else 0
                size[home[node]] -= degree[node]
                best = max(weight, key=lambda h: (weight[h] - degree[node] * size[h] / whole, h == home[node]))
                size[best] += degree[node]
                moved, home[node] = moved or best != home[node], best
        if len(set(home.values())) == len(home):
            return group
        group = {user: home[node] for user, node in group.items()}
        merged = defaultdict(lambda: defaultdict(int))
        for node, near in links.items():
            for other, w in near.items():
                merged[home[node]][home[other]] += w
        links = merged


def test_communities_are_as_close_as_those_of_one_task(spark):
    users, edges = made_up_graph(300, 250)
    for start in range(0, 280, 20):  # made-up circles of friends
        circle = users[start:start + 20]
        edges |= {tuple(sorted(rng.sample(circle, 2))) for _ in range(90)}
    rows = networks.user_communities(spark.createDataFrame(list(edges), "user_a long, user_b long"),
                                     spark.createDataFrame([(u,) for u in users], "user_id long")).collect()
    group = {r.user_id: r.community_id for r in rows}
    assert len(rows) == len(group) == len(users)
    assert modularity(edges, group) >= 0.9 * modularity(edges, plain_louvain(edges))
    inside = neighbours((a, b) for a, b in edges if group[a] == group[b])
    for r in rows:
        members = {u for u, g in group.items() if g == r.community_id}
        assert r.n_members == len(members) and r.community_id == min(members)
        assert set(distances_from(r.community_id, inside)) == members


def test_communities_without_edges(spark):
    none = spark.createDataFrame([], "user_a long, user_b long")
    rows = networks.user_communities(none, spark.createDataFrame([(5,), (3,), (5,)], "user_id long")).collect()
    assert sorted(tuple(r) for r in rows) == [(3, 3, 1), (5, 5, 1)]
