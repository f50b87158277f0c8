"""In-memory graph algorithms that each task runs on a bounded-size block of edges."""

import heapq
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Ship this module's code with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _rows(table: pa.Table | pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in columns))


def union_find(links: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node in its connected component."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in links:
        node_type = batch["source"].type
        for endpoints in _rows(batch, "source", "target"):
            min_root, max_root = sorted(map(find_root, endpoints))
            parent[max_root] = min_root
    if parent:
        nodes = list(parent)
        columns = [
            pa.array(nodes, node_type),
            pa.array(map(find_root, nodes), node_type),
        ]
        yield pa.record_batch(columns, names=["node", "root"])


def dijkstra(starts: pa.Table, edges: pa.Table) -> pa.Table:
    """Return the shortest-path cost and hop count for each node reachable from ``starts``."""
    adjacency = defaultdict(list)
    for source, target, cost in _rows(edges, "source", "target", "cost"):
        adjacency[source].append((target, cost))
    queue = sorted(_rows(starts, "cost", "hops", "node"))
    settled = {}
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = {"node": node, "cost": cost, "hops": hops}
            for target, edge_cost in adjacency[node]:
                heapq.heappush(queue, (cost + edge_cost, hops + 1, target))
    schema = starts.select(["node", "cost", "hops"]).schema
    return pa.Table.from_pylist(list(settled.values()), schema)


class _BranchDecomposition:
    """Decompose a sparse directed graph into linear branches, given edges by descending weight.

    A node's parent is the source of its highest-weight incoming edge. A branch continues through
    the highest-weight child, and every other child starts a new branch. Cycles are broken at
    their lowest-weight edge.
    """

    def __init__(self, edges: Iterable[tuple]) -> None:
        self._parent = {}
        self._length = {}
        self._successor = {}
        self._children = defaultdict(list)
        for source, target, length in edges:
            self._successor.setdefault(source, target)
            if target not in self._parent:
                self._parent[target], self._length[target] = source, length
                self._children[source].append(target)

        self.placed = {}
        for root in self._successor.keys() - self._parent.keys():
            self._follow(root)
        for node in reversed(self._parent):
            if node not in self.placed:
                self._follow(self._ring_above(node))

    def _ring_above(self, node):
        visited = set()
        while node not in visited:
            visited.add(node)
            node = self._parent[node]
        return node

    def _follow(self, root) -> None:
        stack = [(root, root, 1, 0)]
        while stack:
            node, branch, position, offset = stack.pop()
            children = [child for child in self._children[node] if child != root]
            self.placed[node] = {
                "node": node,
                "branch": branch,
                "number": position,
                "offset": offset,
                "parent": self._parent.get(node),
                "length": self._length.get(node),
                "next": children[0] if children else self._successor.get(node),
            }
            for child in children[:1]:
                stack.append(
                    (child, branch, position + 1, offset + self._length[child])
                )
            stack += [(child, child, 1, 0) for child in children[1:]]


def lay_out(schema: pa.Schema, key: tuple[pa.Scalar, ...], edges: pa.Table) -> pa.Table:
    """Decompose one group's graph into branches and number the nodes along each branch."""
    sort_keys = [
        ("weight", "descending"),
        ("source", "ascending"),
        ("target", "ascending"),
    ]
    branches = _BranchDecomposition(
        _rows(edges.sort_by(sort_keys), "source", "target", "length")
    )
    key_values = {name: value.as_py() for name, value in zip(edges.column_names, key)}
    return pa.Table.from_pylist(
        [key_values | node_row for node_row in branches.placed.values()], schema
    )
