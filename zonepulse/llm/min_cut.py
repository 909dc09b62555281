"""Minimum s-t cut solver for binary labelling of small graphs."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the boolean node labels that minimize total cost, breaking ties towards false.

    A positive terminal capacity is the node's capacity from the source, i.e. the cost of labelling it false. A
    negative value gives its capacity to the sink. An edge ``(u, v, weight)`` costs ``weight`` if its endpoints have
    different labels. Flow is pushed along shortest augmenting paths until none remain; nodes still reachable from
    the source in the residual graph are labelled true.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            predecessors, target = _find_augmenting_path(
                start, residual, excess, on_source_side
            )
            if target is None:
                # No later augmenting path can pass through these nodes, so subsequent searches skip them.
                for node in predecessors:
                    on_source_side[node] = True
            else:
                _push_flow(start, target, predecessors, residual, excess)
    return on_source_side


def _find_augmenting_path(
    start: int,
    residual: list[dict[int, int]],
    excess: list[int],
    on_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for the nearest node with residual capacity to the sink."""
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
                if excess[neighbour] < 0:
                    return predecessors, neighbour
                queue.append(neighbour)
    return predecessors, None


def _push_flow(
    start: int,
    target: int,
    predecessors: dict[int, int],
    residual: list[dict[int, int]],
    excess: list[int],
) -> None:
    path, node = [], target
    while node != start:
        path.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(excess[start], -excess[target], *(residual[u][v] for u, v in path))
    excess[start] -= flow
    excess[target] += flow
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow
