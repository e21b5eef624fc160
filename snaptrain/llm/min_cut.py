"""Compute the minimum cut of a small graph with Dinic's maximum-flow algorithm."""

from collections.abc import Iterable, Sequence
from itertools import pairwise


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut.

    Ties go to the cut with the smallest source side. A positive entry in `terminal_capacities` is
    that node's capacity from the source, and a negative one its capacity to the sink. `edges` are
    undirected (node, node, capacity) tuples.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    while True:
        level_graph = _build_level_graph(excess, residual)
        if all(excess[node] >= 0 for node in level_graph):
            return [node in level_graph for node in range(len(excess))]
        for node in level_graph:
            _push_blocking_flow(node, excess, residual, level_graph)


def _build_level_graph(
    excess: list[int], residual: list[dict[int, int]]
) -> dict[int, list[int]]:
    """Map each node still reachable from the source to its neighbours in the next BFS level."""
    queue = [node for node, amount in enumerate(excess) if amount > 0]
    levels, level_graph = dict.fromkeys(queue, 0), {}
    for node in queue:
        reachable = [
            neighbour for neighbour, capacity in residual[node].items() if capacity
        ]
        for neighbour in reachable:
            if neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
        level_graph[node] = [
            neighbour for neighbour in reachable if levels[neighbour] > levels[node]
        ]
    return level_graph


def _push_blocking_flow(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    level_graph: dict[int, list[int]],
) -> None:
    """Push flow from `start` to the sink until it has no excess or no augmenting path remains."""
    path = [start]
    while path and excess[start] > 0:
        node = path[-1]
        if excess[node] < 0:
            flow = min(
                excess[start],
                -excess[node],
                *(residual[a][b] for a, b in pairwise(path))
            )
            excess[start] -= flow
            excess[node] += flow
            for u, v in pairwise(path):
                residual[u][v] -= flow
                residual[v][u] += flow
            path = [start]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
