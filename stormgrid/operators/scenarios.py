"""Sorting the members of an ensemble into a few track scenarios."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormgrid.functions import codes

LEADS = (24, 48, 72)
SCENARIOS = 3
STORM = ["basetime", "storm_id"]


def group_points(points: np.ndarray, k: int) -> np.ndarray:
    """Split rows into ``k`` groups, or as many as there are different rows, none nearer to another group's mean.

    Starts from rows far from each other and moves rows to the nearest mean until none is nearer to
    another.  An emptied group takes the row farthest from its own mean.  Both steps lower the sum of squared
    distances, so this ends; it depends on the rows and their order alone.
    """
    k = min(k, len(np.unique(points, axis=0)))
    centres = points[:1]
    while len(centres) < k:
        centres = np.vstack([centres, points[((points[:, None] - centres) ** 2).sum(2).min(1).argmax()]])
    own = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
    rows = np.arange(len(points))
    while True:
        centres = np.array([points[own == g].mean(0) for g in range(k)])
        distance = np.sqrt(((points[:, None] - centres) ** 2).sum(2))
        better = distance.min(1) < distance[rows, own] - 1e-10
        if not better.any():
            return own
        own = np.where(better, distance.argmin(1), own)
        for g in range(k):
            if not (own == g).any():
                spread = np.where(np.bincount(own, minlength=k)[own] > 1, distance[rows, own], -1)
                own[spread.argmax()] = g


def member_positions(raw: DataFrame, leads: tuple[int, ...] = LEADS) -> DataFrame:
    """Each ensemble member's position at the given lead times, as unit vectors; other members have none."""
    lead = codes.hours_between("basetime", "ts")
    lat, lon = F.radians("lat"), F.radians("lon")
    vector = F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    at_lead = [F.min(F.when(lead == h, vector)).alias(f"at_{h}") for h in leads]
    members = raw.where(F.col("is_ensemble") & F.col("ensemble_no").between(1, 50))
    return members.groupBy(*STORM, "ensemble_no").agg(*at_lead)


def track_scenarios(positions: DataFrame, k: int = SCENARIOS) -> DataFrame:
    """The scenario of each member of ``member_positions`` and the share of members in it.

    Scenarios are numbered from 1 by falling size, ties by the smallest member.  Members without a position at
    every lead time are scenario 0.  A storm has at most 50 members, so each is grouped in one small batch.
    """
    columns = [c for c in positions.columns if c.startswith("at_")]
    whole = positions.where(" and ".join(f"{c} is not null" for c in columns))

    def sort_members(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ensemble_no")
        own = group_points(np.array([np.concatenate(v) for v in rows[columns].to_numpy()]), k)
        first, size = np.unique(own, return_index=True)[1], np.bincount(own)
        number = np.empty(len(size), int)
        number[np.lexsort((first, -size))] = np.arange(1, len(size) + 1)
        return rows[[*STORM, "ensemble_no"]].assign(scenario=number[own])

    grouped = whole.groupBy(*STORM).applyInPandas(sort_members, "basetime timestamp_ntz, storm_id string, ensemble_no int, scenario int")
    early = positions.where(" or ".join(f"{c} is null" for c in columns)).select(*STORM, "ensemble_no", F.lit(0).alias("scenario"))
    count = F.count(F.lit(1))
    share = count.over(Window.partitionBy(*STORM, "scenario")) / count.over(Window.partitionBy(*STORM))
    return grouped.unionByName(early).withColumn("share", share)


def scenario_tracks(scenarios: DataFrame, positions: DataFrame) -> DataFrame:
    """Mean position of each scenario at each lead time."""
    columns = [c for c in positions.columns if c.startswith("at_")]
    long = positions.unpivot([*STORM, "ensemble_no"], columns, "lead", "at").where("at is not null")
    mean = long.join(scenarios.where("scenario > 0"), [*STORM, "ensemble_no"]).groupBy(*STORM, "scenario", "share", "lead").agg(
        *[F.avg(F.col("at")[i]).alias(axis) for i, axis in enumerate("xyz")])
    return mean.select(
        *STORM, "scenario", "share", F.substring("lead", 4, 9).cast("int").alias("lead_hours"),
        F.degrees(F.atan2("y", "x")).alias("lon"), F.degrees(F.atan2("z", F.hypot("x", "y"))).alias("lat"))
