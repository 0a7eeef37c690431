"""Connected components of links between ids, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import checkpointed

BROADCAST_MOVES = 200_000  # up to so many moves of one round (a few MB) are sent to all executors


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a, b): the smallest id it is connected to.

    Each round moves every node to its smallest neighbour and keeps the links between different
    nodes, so long chains shrink at least by half a round. Neighbours are reduced by partial
    aggregates before they are shuffled, and rounds are checkpointed to the shared folder.
    Once few links are left, a round shuffles nothing but them."""
    links = checkpointed(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                         .where("a < b").distinct())
    places = None
    while left := links.count():
        both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
        moves = checkpointed(both.groupBy(F.col("a").alias("node"))
                             .agg(F.least(F.min("b"), F.min("a")).alias("to")))
        if 2 * left <= BROADCAST_MOVES:
            moves = F.broadcast(moves)
        if places is None:
            places = moves.select(F.col("node").alias("id"), F.col("to").alias("component"))
        else:
            places = (places.join(moves, places["component"] == moves["node"], "left")
                      .select("id", F.coalesce("to", "component").alias("component")))
        ahead = moves.withColumnsRenamed({"node": "b", "to": "b_to"})
        links = checkpointed(links.join(moves, links["a"] == moves["node"]).join(ahead, "b")
                             .select(F.least("to", "b_to").alias("a"), F.greatest("to", "b_to").alias("b"))
                             .where("a < b").distinct())
    if places is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return checkpointed(places)
