"""Topological ordering of stops per route and direction, merged from stopping, express and short trips.

Consecutive stops of any trip form a link (a directed edge). A stop's position is the length of the longest path
ending at it, so every link leads to a higher position. Stops on or downstream of a cycle have a null position.
"""

from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame

from railtide.functions.parsing import parse_integer, parse_service_time
from railtide.relational import (
    aggregate,
    with_columns,
    evaluate_once,
    join_summary,
    select,
)
from railtide.storage.scratch import materialize, staged

_GRAPH_KEY = ["route_id", "direction_id"]
_STOP_KEY = [*_GRAPH_KEY, "stop_id"]
_ORIGIN_KEY = [*_GRAPH_KEY, "previous_stop_id"]
_POSITIONS_SCHEMA = (
    "route_id string, direction_id int, stop_id string, stop_position int"
)

# About 100 MB of Python objects. Real routes have a few hundred distinct links, regardless of trip count.
MAX_LINKS_PER_TASK = 250_000

# Exceeds any valid position. Only links on a cycle, whose length doubles every iteration, reach this cap.
_INFINITE_LENGTH = 1 << 32


def stop_links(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return distinct ``(previous_stop_id, stop_id)`` pairs per route and direction; first stops have a null predecessor."""
    trip_directions = select(
        trips, "trip_id", "route_id", direction_id=parse_integer("direction_id")
    ).dropna()
    timed_stops = evaluate_once(
        stop_times, seconds=parse_service_time("departure_time")
    ).where("seconds IS NOT NULL")
    trip_links = with_columns(
        timed_stops,
        previous_stop_id="lag(stop_id) OVER (PARTITION BY trip_id ORDER BY seconds, stop_id)",
    )
    return select(
        trip_links.join(trip_directions, "trip_id"), *_STOP_KEY, "previous_stop_id"
    ).distinct()


def order_stops(
    links: DataFrame, max_links_per_task: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Compute ``stop_position`` per route, direction and stop from ``stop_links`` output.

    Links are counted per graph first. A graph that fits in one task is sorted there in a single pass; a larger
    one uses distributed graph contraction. Both methods are exact.
    """
    links = materialize(links, "stop-links")
    oversized_graphs = aggregate(links, _GRAPH_KEY, links="count(*)").where(
        f"links > {max_links_per_task:d}"
    )
    if oversized_graphs.isEmpty():
        return _order_with_arrow(links)
    small_graph_links, large_graph_links = (
        join_summary(links, oversized_graphs, _GRAPH_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return _order_with_arrow(small_graph_links).unionByName(
        _order_by_pointer_doubling(large_graph_links)
    )


def _order_with_arrow(links: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors don't need this package installed.
    def topological_sort(key: tuple, graph: pa.Table) -> pa.Table:
        in_degree: dict[str, int] = {}
        successors: dict[str, list[str]] = {}
        for predecessor, stop in zip(
            graph["previous_stop_id"].to_pylist(), graph["stop_id"].to_pylist()
        ):
            in_degree[stop] = in_degree.get(stop, 0) + 1
            successors.setdefault(predecessor, []).append(stop)

        positions = dict.fromkeys(in_degree)
        frontier, position = [None], 0
        while frontier:
            next_stops, frontier = [
                stop
                for predecessor in frontier
                for stop in successors.get(predecessor, ())
            ], []
            for stop in next_stops:
                in_degree[stop] -= 1
                if not in_degree[stop]:
                    positions[stop] = position
                    frontier.append(stop)
            position += 1

        route_id, direction_id = (
            pa.repeat(key_value, len(positions)) for key_value in key
        )
        columns = (
            route_id,
            direction_id,
            pa.array(list(positions)),
            pa.array(list(positions.values()), pa.int32()),
        )
        return pa.table(
            columns, names=["route_id", "direction_id", "stop_id", "stop_position"]
        )

    return links.groupBy(*_GRAPH_KEY).applyInArrow(topological_sort, _POSITIONS_SCHEMA)


def _order_by_pointer_doubling(links: DataFrame) -> DataFrame:
    """Contract the graph until each stop's only incoming link is from the start; that link's length is its position.

    Each iteration halves unbranched chains and bypasses a fraction of the junctions, so the iteration count is
    logarithmic in route length. Each result is checkpointed to shared storage, which truncates lineage and limits
    recomputation after an executor failure to that iteration.
    """
    links = with_columns(links, length="bigint(previous_stop_id IS NOT NULL)")
    with ExitStack() as checkpoints:
        while not _get_frontier_stops(links).isEmpty():
            with checkpoints.pop_all():
                links = checkpoints.enter_context(
                    staged(_bypass_stops(links), "open-links")
                )
        position = "if(count(previous_stop_id) = 0, try_cast(max(length) AS INT), NULL)"
        return materialize(
            aggregate(links, _STOP_KEY, stop_position=position), "stop-positions"
        )


def _get_frontier_stops(links: DataFrame) -> DataFrame:
    """Return stops with a known position that still have outgoing links. If there are none, only cycles remain."""
    return _compute_degrees(links).where("ways_in = 1 AND from_start AND ways_out > 0")


def _compute_degrees(links: DataFrame) -> DataFrame:
    endpoints_expr = "inline(array(struct(stop_id AS id, true AS enters), struct(previous_stop_id AS id, false AS enters)))"
    endpoints = links.selectExpr(
        *_GRAPH_KEY,
        "previous_stop_id IS NULL AS from_start",
        f"{endpoints_expr} AS (stop_id, enters)",
    )
    agg_exprs = {
        "ways_in": "count_if(enters)",
        "ways_out": "count_if(NOT enters)",
        "from_start": "any(from_start)",
    }
    return aggregate(endpoints.where("stop_id IS NOT NULL"), _STOP_KEY, **agg_exprs)


def _bypass_stops(links: DataFrame) -> DataFrame:
    """Rewire the outgoing links of selected stops to start at their predecessors, keeping the longest parallel link.

    Bypassing any stop is correct but can multiply links, so it is limited to stops with in-degree 1 and junctions
    that create fewer new links than all their neighbours. Sinks (out-degree 0) are excluded from the comparison.
    """
    non_sink_stops = _compute_degrees(links).where("ways_out > 0")
    internal_links = links.where("previous_stop_id IS NOT NULL").join(
        non_sink_stops, _STOP_KEY, "left_semi"
    )
    out_degrees = aggregate(
        internal_links,
        _ORIGIN_KEY,
        onward="count(*)",
        draw="bit_xor(xxhash64(previous_stop_id, stop_id, length))",
    )
    stop_degrees = non_sink_stops.join(
        out_degrees.withColumnRenamed("previous_stop_id", "stop_id"), _STOP_KEY, "left"
    )
    costs = select(
        stop_degrees,
        *_STOP_KEY,
        price="struct(ways_in * coalesce(onward, 0) AS links, draw, stop_id, ways_in)",
    )
    origin_costs = select(costs, *_GRAPH_KEY, previous_stop_id="stop_id", rival="price")
    costlier_endpoints = select(
        internal_links.join(costs, _STOP_KEY).join(origin_costs, _ORIGIN_KEY),
        *_GRAPH_KEY,
        loser="greatest(price, rival)",
    )
    deferred_stops = select(
        costlier_endpoints.where("loser.ways_in > 1"),
        *_GRAPH_KEY,
        stop_id="loser.stop_id",
    )

    bypass_links = links.join(deferred_stops, _STOP_KEY, "left_anti")
    bypass_links = select(
        bypass_links,
        *_GRAPH_KEY,
        origin="previous_stop_id",
        detour="length",
        previous_stop_id="stop_id",
    )
    rewired_links = select(
        links.where("previous_stop_id IS NOT NULL").join(
            bypass_links, _ORIGIN_KEY, "left"
        ),
        *_STOP_KEY,
        previous_stop_id="if(detour IS NULL, previous_stop_id, origin)",
        length=f"least(length + coalesce(detour, 0), {_INFINITE_LENGTH})",
    )
    all_links = rewired_links.unionByName(links.where("previous_stop_id IS NULL"))
    return aggregate(all_links, [*_STOP_KEY, "previous_stop_id"], length="max(length)")
