"""Minimum-cost binary graph labelling using Dinic's maximum flow algorithm."""

from collections.abc import Iterable, Sequence


def minimum_cut(
    scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Assign each node a boolean label, minimising the sum of unary and pairwise costs.

    A positive score is the capacity from the source (True), and a negative score gives the capacity to
    the sink (False). Each edge (u, v, cost) is undirected. Ties are broken in favour of the labelling
    with the fewest True labels.
    """
    source, sink = len(scores), len(scores) + 1
    residual: list[dict[int, int]] = [{} for _ in range(sink + 1)]

    def add_edge(u: int, v: int, capacity: int, reverse_capacity: int) -> None:
        residual[u][v] = residual[u].get(v, 0) + capacity
        residual[v][u] = residual[v].get(u, 0) + reverse_capacity

    for node, score in enumerate(scores):
        add_edge(*((source, node) if score > 0 else (node, sink)), abs(score), 0)
    for u, v, cost in edges:
        add_edge(u, v, cost, cost)
    while sink in (levels := _bfs_levels(residual, source)):
        _push_blocking_flow(residual, levels, source, sink)
    return [node in levels for node in range(source)]


def _bfs_levels(residual: list[dict[int, int]], source: int) -> dict[int, int]:
    """Return the BFS level of each node reachable from the source in the residual graph."""
    levels, queue = {source: 0}, [source]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
    return levels


def _push_blocking_flow(
    residual: list[dict[int, int]], levels: dict[int, int], source: int, sink: int
) -> None:
    """Push flow along augmenting paths in the level graph until none remain."""
    level_graph = {
        node: [v for v in residual[node] if levels.get(v) == level + 1]
        for node, level in levels.items()
    }
    path = [source]
    while path:
        node = path[-1]
        if node == sink:
            edges = list(zip(path, path[1:], strict=False))
            flow = min(residual[u][v] for u, v in edges)
            for u, v in edges:
                residual[u][v] -= flow
                residual[v][u] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
