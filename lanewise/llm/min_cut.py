"""Exact binary labelling of a sparse graph using max-flow/min-cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def find_min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the source-side mask of a minimum cut, breaking ties by the smallest source side.

    A positive `terminal_capacities[i]` is the capacity from the source to node i; a negative value
    gives the capacity from node i to the sink. `edges` are undirected (u, v, capacity) tuples.

    Flow is pushed along shortest augmenting paths. Once a node has no augmenting path, all nodes
    reachable from it are permanently disconnected from the sink and skipped in later searches.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    on_source_side = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not on_source_side[start]:
            end, predecessors = _find_augmenting_path(
                start, supply, residual, on_source_side
            )
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
                continue
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(
                supply[start],
                -supply[end],
                *(residual[tail][head] for tail, head in path)
            )
            supply[start] -= flow
            supply[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return on_source_side


def _find_augmenting_path(
    start: int,
    supply: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[int | None, dict[int, int]]:
    """Return the nearest node with residual sink capacity (or None) and the BFS predecessor map."""
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not on_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if supply[neighbour] < 0:
                    return neighbour, predecessors
                queue.append(neighbour)
    return None, predecessors
