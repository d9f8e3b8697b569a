"""Compute the minimum cut of a small graph using maximum flow."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_source_partition(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the nodes on the source side of a minimum cut, choosing the smallest set on ties.

    A positive terminal is the capacity from the source to its node, and a negative one the capacity
    from the node to the sink. Edges are undirected. Flow follows shortest augmenting paths. If a
    search finds none, every node it visited is on the source side and later searches can skip it.
    """
    excess = list(terminals)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    source_side: set[int] = set()
    for start in range(len(excess)):
        while excess[start] > 0 and start not in source_side:
            parents, queue = {start: start}, [start]
            for node in queue:
                if excess[node] < 0:
                    _augment_path(start, node, parents, excess, residual)
                    break
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in parents
                        and neighbour not in source_side
                    ):
                        parents[neighbour] = node
                        queue.append(neighbour)
            else:
                source_side.update(queue)
    return source_side


def _augment_path(
    start: int,
    end: int,
    parents: dict[int, int],
    excess: list[int],
    residual: list[dict],
) -> None:
    path, node = [], end
    while node != start:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
    excess[start] -= flow
    excess[end] += flow
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow
