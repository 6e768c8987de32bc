"""Plan the byte transfers that rebalance shards, modelled as a minimum-cost flow problem."""

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Transfer(NamedTuple):
    """Bytes assigned from an old shard to a new one. No data moves if source and target are equal."""

    source: int
    target: int
    n_bytes: int


@dataclass(eq=False)
class _Arc:
    head: Hashable
    room: int
    cost: int
    is_forward: bool
    back: "_Arc | None" = None


class FlowNetwork:
    """A network with whole capacities and non-negative whole costs, solved by successive shortest paths."""

    def __init__(self):
        self._arcs: dict[Hashable, list[_Arc]] = defaultdict(list)

    def add(self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0) -> None:
        """Add an arc from ``tail`` to ``head`` with the given ``capacity`` and per-unit ``cost``."""
        arc = _Arc(head, capacity, cost, is_forward=True)
        arc.back = _Arc(tail, 0, -cost, is_forward=False, back=arc)
        self._arcs[tail].append(arc)
        self._arcs[head].append(arc.back)

    def solve(
        self, source: Hashable, sink: Hashable
    ) -> list[tuple[list[Hashable], int]]:
        """Return the minimum-cost maximum flow as ``(path, amount)`` pairs. Paths omit the source node."""
        while sink in (distances := self._distances(source)):
            level_graph = {
                node: [
                    arc
                    for arc in self._arcs[node]
                    if distances.get(arc.head) == (cost + arc.cost, hops + 1)
                ]
                for node, (cost, hops) in distances.items()
            }
            _push_blocking_flow(level_graph, source, sink)
        flow_graph = FlowNetwork()
        for tail, arcs in self._arcs.items():
            for arc in arcs:
                if arc.is_forward:
                    flow_graph.add(tail, arc.head, arc.back.room)
        forward_arcs = {
            node: [arc for arc in arcs if arc.is_forward]
            for node, arcs in flow_graph._arcs.items()
        }
        return _push_blocking_flow(forward_arcs, source, sink)

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum cost to each reachable node, and the fewest hops at that cost (Bellman-Ford)."""
        distances, frontier = {source: (0, 0)}, [source]
        while frontier:
            relaxed = {}
            for node in frontier:
                cost, hops = distances[node]
                for arc in self._arcs[node]:
                    if arc.room and (cost + arc.cost, hops + 1) < distances.get(
                        arc.head, (math.inf, 0)
                    ):
                        distances[arc.head] = relaxed[arc.head] = (
                            cost + arc.cost,
                            hops + 1,
                        )
            frontier = list(relaxed)
        return distances


def _push_blocking_flow(
    arcs: Mapping[Hashable, list[_Arc]], source: Hashable, sink: Hashable
) -> list[tuple[list, int]]:
    """Push flow along acyclic ``arcs`` until no augmenting path remains, and return the paths with their amounts."""
    pending = defaultdict(
        deque, {node: deque(out_arcs) for node, out_arcs in arcs.items()}
    )
    path_flows, path = [], []
    while pending[source]:
        node = path[-1].head if path else source
        if node == sink:
            bottleneck = min(arc.room for arc in path)
            for arc in path:
                arc.room -= bottleneck
                arc.back.room += bottleneck
            path_flows.append(([arc.head for arc in path], bottleneck))
            path = []
        elif not pending[node]:
            pending[path.pop().back.head].popleft()
        elif pending[node][0].room:
            path.append(pending[node][0])
        else:
            pending[node].popleft()
    return path_flows


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Plan how to move the fewest bytes to fit shards of ``sizes`` into shards 0, 1, ... with the given ``capacities``.

    Ties are broken by minimising traffic between ``zones``, such as the racks or regions that host the shards.
    Transfers are routed through one hub per zone, so the network is linear rather than quadratic in the shard count.
    The result is sorted by source, with each shard's self-transfer first.
    """
    total = sum(sizes.values())
    if total > sum(capacities):
        raise ValueError(
            f"{total} bytes do not fit into a capacity of {sum(capacities)}"
        )
    hubs = {
        shard: ("zone", (zones or {}).get(shard))
        for shard in sorted({*sizes, *range(len(capacities))})
    }
    network = FlowNetwork()
    for shard, size in sorted(sizes.items()):
        network.add("source", ("old", shard), size)
        network.add(("old", shard), ("new", shard), total)
        network.add(("old", shard), (*hubs[shard], "out"), total, cost=2)
    for hub in dict.fromkeys(hubs.values()):
        network.add((*hub, "out"), (*hub, "in"), total)
        network.add((*hub, "out"), "between zones", total, cost=1)
        network.add("between zones", (*hub, "in"), total)
    for shard, capacity in enumerate(capacities):
        network.add((*hubs[shard], "in"), ("new", shard), total)
        network.add(("new", shard), "sink", capacity)
    transfers = [
        Transfer(path[0][1], path[-2][1], amount)
        for path, amount in network.solve("source", "sink")
    ]
    return sorted(transfers, key=lambda t: (t.source, t.source != t.target, t.target))
