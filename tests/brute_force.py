"""Brute-force reference implementations of graph metrics for small in-memory graphs."""

from collections import defaultdict

import numpy as np


def neighbours_of(pairs, directed=False):
    graph = defaultdict(set)
    for src, dst in pairs:
        graph[src].add(dst)
        graph[dst].update(() if directed else {src})
    return dict(graph)


def bfs_distances(graph, source):
    distances, queue = {source: 0}, [source]
    for user in queue:
        for neighbour in graph.get(user, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[user] + 1
                queue.append(neighbour)
    return distances


def components(graph):
    """Return (user, smallest member ID, size) for each user's strongly connected component."""
    reachable = {user: set(bfs_distances(graph, user)) for user in graph}
    members_by_user = {
        user: [other for other in reachable[user] if user in reachable[other]]
        for user in graph
    }
    return [
        (user, min(members), len(members)) for user, members in members_by_user.items()
    ]


def personalized_page_rank(graph):
    """Return each user's k-core number by repeatedly removing the node with the lowest degree."""
    remaining = {user: set(neighbours) for user, neighbours in graph.items()}
    core_numbers = {}
    k = 0
    while remaining:
        user = min(remaining, key=lambda candidate: len(remaining[candidate]))
        core_numbers[user] = k = max(k, len(remaining[user]))
        for neighbour in remaining.pop(user):
            remaining[neighbour].remove(user)
    return core_numbers


def walk_shares(weighted_arcs, source=None, damping=0.85):
    """Compute exact PageRank with a dense linear solve, personalized to ``source`` if given."""
    users = sorted({user for arc in weighted_arcs for user in arc[:2]})
    user_index = {user: index for index, user in enumerate(users)}
    teleport = (
        np.full(len(users), 1 / len(users))
        if source is None
        else np.eye(len(users))[user_index[source]]
    )
    transitions = np.zeros((len(users), len(users)))
    for sender, receiver, weight in weighted_arcs:
        transitions[user_index[sender], user_index[receiver]] += weight
    transitions[transitions.sum(axis=1) == 0] = teleport
    transitions /= transitions.sum(axis=1, keepdims=True)
    return dict(
        zip(
            users,
            np.linalg.solve(
                np.eye(len(users)) - damping * transitions.T, (1 - damping) * teleport
            ),
        )
    )


def betweenness(graph):
    scores = dict.fromkeys(graph, 0.0)
    for source in graph:
        hops = bfs_distances(graph, source)
        predecessors = {
            user: [other for other in graph[user] if hops[other] == hops[user] - 1]
            for user in hops
        }
        path_counts, dependency = {}, dict.fromkeys(hops, 0.0)
        for user in hops:
            path_counts[user] = (
                sum(path_counts[other] for other in predecessors[user]) or 1
            )
        for user in reversed(hops):
            for other in predecessors[user]:
                dependency[other] += (
                    path_counts[other] / path_counts[user] * (1 + dependency[user])
                )
            if user != source:
                scores[user] += dependency[user] / (len(graph) * (len(graph) - 1))
    return scores


def modularity(weighted_links, community):
    total_volume = 2 * sum(weight for *_, weight in weighted_links)
    volumes = defaultdict(int)
    for src, dst, weight in weighted_links:
        volumes[community[src]] += weight
        volumes[community[dst]] += weight
    internal_weight = sum(
        2 * weight
        for src, dst, weight in weighted_links
        if community[src] == community[dst]
    )
    return internal_weight / total_volume - sum(
        (volume / total_volume) ** 2 for volume in volumes.values()
    )


def pairwise_auc_score(positives, negatives):
    """Return ROC AUC: the fraction of pairs in which the positive outscores the negative, counting ties as half."""
    negatives = np.sort(negatives)
    below, at_or_below = (
        np.searchsorted(negatives, positives, side) for side in ("left", "right")
    )
    return float((below + at_or_below).mean() / 2 / len(negatives))
