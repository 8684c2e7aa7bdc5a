"""Binary labelling of a small graph by minimum cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def solve_min_cut(
    unary_weights: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, breaking ties in favour of the most true labels.

    A positive unary weight is the capacity from the source to a node: the cost of labelling it
    false. A negative weight gives the capacity to the sink: the cost of labelling it true. An edge
    (node, node, capacity) costs its capacity if its nodes have different labels. Flow is pushed
    along shortest augmenting paths. Nodes disconnected from the sink stay disconnected, so later
    searches skip them and stay local.
    """
    excess = list(unary_weights)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity
    disconnected = [False] * len(excess)

    def find_augmenting_path(start: int) -> list[int]:
        predecessors, queue = {start: start}, [start]
        for node in queue:
            if excess[node] < 0:
                path = [node]
                while path[-1] != start:
                    path.append(predecessors[path[-1]])
                return path[::-1]
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in predecessors
                    and not disconnected[neighbour]
                ):
                    predecessors[neighbour] = node
                    queue.append(neighbour)
        for node in queue:
            disconnected[node] = True
        return []

    for start in range(len(excess)):
        while (
            excess[start] > 0
            and not disconnected[start]
            and (path := find_augmenting_path(start))
        ):
            path_edges = list(zip(path, path[1:]))
            flow = min(
                excess[start],
                -excess[path[-1]],
                *(residual[a][b] for a, b in path_edges),
            )
            excess[start] -= flow
            excess[path[-1]] += flow
            for a, b in path_edges:
                residual[a][b] -= flow
                residual[b][a] += flow

    labels = [node_excess >= 0 for node_excess in excess]
    sink_side = [node for node, label in enumerate(labels) if not label]
    for node in sink_side:
        for neighbour in residual[node]:
            if labels[neighbour] and residual[neighbour][node]:
                labels[neighbour] = False
                sink_side.append(neighbour)
    return labels
