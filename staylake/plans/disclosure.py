"""Revenue tables that are safe to publish."""

from __future__ import annotations

from collections.abc import Hashable, Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions import clean_name

#: Distinct hosts that must stand behind a published figure.
MIN_HOSTS = 3

Edge = tuple[Hashable, Hashable]


def lonely_edges(edges: Iterable[Edge]) -> set[Edge]:
    """Edges that lie on no circle; each joins a node of one kind to a node of another."""
    links: dict[tuple[int, Hashable], list[tuple[tuple[int, Hashable], Edge]]] = {}
    for edge in edges:
        ends = [(0, edge[0]), (1, edge[1])]
        for here, there in (ends, ends[::-1]):
            links.setdefault(here, []).append((there, edge))
    order, reach, found = {}, {}, set()
    for root in links:
        if root in order:
            continue
        order[root] = reach[root] = len(order)
        path = [(root, None, iter(links[root]))]
        while path:
            node, came_by, ahead = path[-1]
            for other, edge in ahead:
                if edge == came_by:
                    continue
                if other in order:
                    reach[node] = min(reach[node], order[other])
                    continue
                order[other] = reach[other] = len(order)
                path.append((other, edge, iter(links[other])))
                break
            else:
                path.pop()
                if path:
                    before = path[-1][0]
                    reach[before] = min(reach[before], reach[node])
                    if reach[node] > order[before]:
                        found.add(came_by)
    return found


def hidden_cells(cells: list[Edge], sensitive: set[Edge]) -> set[Edge]:
    """Cells of a table with totals to hide so that no sensitive one follows from the rest.

    A cell joins its row and its column, totals included. Hidden values are
    fixed by the shown ones exactly where their edge lies on no circle of
    hidden edges. All cells start hidden; each is shown, in the given order, if
    the sensitive ones stay open. So none is hidden that could be shown.
    """
    hidden = set(cells) if sensitive else set()
    for cell in cells:
        if cell in hidden and cell not in sensitive and not lonely_edges(hidden - {cell}) & sensitive:
            hidden.remove(cell)
    return hidden


def publishable_revenue(snapshot: DataFrame) -> DataFrame:
    """Revenue of active listings per month, area and room type, with sums; null where it must stay hidden.

    Hidden are figures of fewer than three hosts, and as few others as keep
    them from being worked out: sums are shown first, then large figures. The
    choice is made per month, over a table of areas by room types.
    """
    nights = F.lit(30) - F.col("availability_30")
    rows = snapshot.where("has_availability = 't' and price is not null and availability_30 is not null and listing_neighbourhood is not null and room_type is not null")
    hosts = rows.groupBy("month_year", "listing_neighbourhood", "room_type", "host_id").agg(F.sum(F.col("price") * nights).alias("revenue"))
    areas = hosts.select("listing_neighbourhood").distinct().withColumn("area", clean_name("listing_neighbourhood"))
    # a cell, its row's sum, its column's sum and the sum of all; a null area or room type is a sum
    none = F.lit(None).cast("string")
    places = F.array(*[F.struct(a.alias("area"), r.alias("room_type")) for a in (F.col("area"), none) for r in (F.col("room_type"), none)])
    placed = hosts.join(areas, "listing_neighbourhood").select("month_year", "host_id", "revenue", F.explode(places).alias("p")).select("month_year", "host_id", "revenue", "p.*")
    placed = placed.groupBy("month_year", "area", "room_type", "host_id").agg(F.sum("revenue").alias("revenue"))
    cells = placed.groupBy("month_year", "area", "room_type").agg(F.sum("revenue").alias("revenue"), F.count("host_id").alias("hosts"))

    def hide(month: pd.DataFrame) -> pd.DataFrame:
        sums = month["area"].isna().astype(int) + month["room_type"].isna()
        month = month.assign(_sums=sums).sort_values(["_sums", "revenue", "area", "room_type"], ascending=[False, False, True, True])
        edge = [(None if pd.isna(a) else a, None if pd.isna(r) else r) for a, r in zip(month["area"], month["room_type"])]
        hidden = hidden_cells(edge, {e for e, n in zip(edge, month["hosts"]) if n < MIN_HOSTS})
        month["revenue"] = month["revenue"].astype("Int64").mask([e in hidden for e in edge])
        return month[["month_year", "area", "room_type", "revenue"]]

    return cells.groupBy("month_year").applyInPandas(hide, "month_year string, area string, room_type string, revenue long")
