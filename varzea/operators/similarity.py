"""Teams that play alike, found among the neighbours of neighbours.

Comparing every profile with every other one grows with the square of their number.
Instead each profile starts with the nearest of a few random others, and profiles that
are near to the same one are then introduced to each other until hardly any finds
a nearer neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varzea.session import work_root

_PROFILE = ["team", "championship", "season"]
#: Neighbours kept per profile while searching; more of them find more of the true nearest.
_KEPT = 24
#: Profiles that meet at random in the first comparison; so few profiles in all are compared exactly.
_GROUP = 64
_DRAWS = 3
#: The search ends when fewer than this share of all neighbours are new.
_SETTLED = 0.01


def profile_vectors(profiles: DataFrame) -> DataFrame:
    """One row per team, championship and season with ``vector``, its percentile in every metric (50 if unknown)."""
    metrics = profiles.agg(F.sort_array(F.collect_set("metric"))).first()[0]
    wide = profiles.groupBy(*_PROFILE).pivot("metric", metrics).agg(F.max("percentile"))
    columns = wide.columns[len(_PROFILE):]
    vector = F.array(*[F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(50.0)) for c in columns])
    return wide.select(*_PROFILE, vector.alias("vector"))


def _nearer_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of profiles that meet, those that are nearer to each other than the neighbours they know."""
    for batch in batches:
        members = batch.column("members")
        ids, teams, reach, known, vectors = members.flatten().flatten()
        ids, teams, reach = (np.asarray(column) for column in (ids, teams, reach))
        known = np.asarray(known.flatten()).reshape(len(ids), -1)
        vectors = np.asarray(vectors.flatten()).reshape(len(ids), -1)
        ends = np.cumsum(np.asarray(members.value_lengths()))
        found = []
        for start, end in zip(np.append(0, ends[:-1]), ends):
            here = slice(start, end)
            distance = np.sqrt(((vectors[here, None] - vectors[None, here]) ** 2).sum(axis=2))
            new = (teams[here, None] != teams[None, here]) & (distance < reach[here, None])
            new &= ~(known[here, None, :] == ids[None, here, None]).any(axis=2)
            distance[~new] = np.inf
            best = np.argsort(distance, axis=1, kind="stable")[:, :_KEPT]
            row, place = np.nonzero(np.isfinite(np.take_along_axis(distance, best, axis=1)))
            other = best[row, place]
            found.append((ids[here][row], ids[here][other], distance[row, other]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*found)], ["id", "other", "distance"])


def _meet(seats: DataFrame, points: DataFrame) -> DataFrame:
    """New neighbours among the profiles (``id``) that share a seat ``at``; a seat holds few of them."""
    member = F.struct("id", "team_code", "reach", "known", "vector")
    return seats.join(points, "id").groupBy("at").agg(F.collect_list(member).alias("members")).select("members").mapInArrow(
        _nearer_pairs, "id long, other long, distance double").dropDuplicates(["id", "other"])


def _first(rows: DataFrame, key: str, *order: str, n: int = _KEPT) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("place", place).where(F.col("place") <= n)


def similar_teams(profiles: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` profiles of other teams nearest to each profile, from any championship and season.

    ``profiles`` has a row per team, championship, season and metric with its ``percentile``; the distance is
    Euclidean over all metrics. Distances are exact, but now and then a neighbour is not the very nearest.
    A team without a name counts as a name of its own; without profiles the result is empty.
    """
    work_root(profiles.sparkSession)
    # Stored, because the row numbers must stay the same in every step.
    points = profile_vectors(profiles).select(
        F.monotonically_increasing_id().alias("id"), "*", F.xxhash64("team").alias("team_code")).checkpoint()
    size = points.count()
    strangers = points.withColumn("reach", F.lit(float("inf"))).withColumn("known", F.array(F.lit(-1).cast("long")))
    groups = -(-size // _GROUP) or 1
    # Every profile joins several groups, so that a chain of neighbours leads from each to all others.
    draws = points.select("id", F.explode(F.sequence(F.lit(1), F.lit(_DRAWS))).alias("draw"))
    tables = draws.select(F.struct("draw", F.pmod(F.xxhash64("id", "draw"), F.lit(groups))).alias("at"), "id")
    links = _first(_meet(tables, strangers), "id", "distance", "other").drop("place").checkpoint()
    new = size * _KEPT if groups > 1 else 0
    while new > _SETTLED * size * _KEPT:
        known = links.groupBy("id").agg(F.collect_list("other").alias("known"), F.max("distance").alias("reach"))
        count = F.coalesce(F.size("known"), F.lit(0))
        acquainted = points.join(known, "id", "left").withColumns({
            "reach": F.when(count == _KEPT, F.col("reach")).otherwise(float("inf")),
            "known": F.concat(F.coalesce("known", F.array().cast("array<long>")),
                              F.array_repeat(F.lit(-1).cast("long"), F.lit(_KEPT) - count))})
        admirers = _first(links.withColumn("draw", F.xxhash64("id", "other")), "other", "draw")
        seats = links.select(F.col("id").alias("at"), F.col("other").alias("id")).union(
            admirers.select(F.col("other").alias("at"), "id")).union(points.select(F.col("id").alias("at"), "id")).distinct()
        found = _meet(seats, acquainted).withColumn("new", F.lit(1))
        closest = _first(links.withColumn("new", F.lit(0)).unionByName(found), "id", "distance", "other").checkpoint()
        new = closest.agg(F.coalesce(F.sum("new"), F.lit(0))).first()[0]
        links = closest.drop("new", "place")
    names = points.select(F.col("id").alias("other"), *[F.col(c).alias(f"similar_{c}") for c in _PROFILE])
    return _first(links, "id", "distance", "other", n=k).join(points.select("id", *_PROFILE), "id").join(names, "other").select(
        *_PROFILE, F.col("place").alias("rank"), *[f"similar_{c}" for c in _PROFILE], "distance")
