"""Track scenarios: every member is with the group whose mean track is nearest, on real and made-up ensembles."""

from __future__ import annotations

import datetime as dt

import numpy as np

from stormgrid.operators import scenarios, verification
from stormgrid.plans import jobs
from stormgrid.plans.store import Warehouse
from stormgrid.schemas import ANALYSES, RAW_TRACKS
from tests.conftest import data_dir

RUN = dt.datetime(2024, 8, 1)


def test_no_member_is_nearer_to_another_mean(spark, tmp_path):
    folder = str(tmp_path / "wh")
    found = jobs.track_scenarios(spark, data_dir("sf0.01"), folder).collect()
    positions = {tuple(r[:3]): r[3:] for r in scenarios.member_positions(jobs.Tables(spark, data_dir("sf0.01")).raw_tracks).collect()}
    assert len(found) == len(positions) > 100
    storms = {}
    for r in found:
        storms.setdefault((r["basetime"], r["storm_id"]), []).append(r)
    for members in storms.values():
        sizes = [sum(r["scenario"] == s for r in members) for s in range(max(r["scenario"] for r in members) + 1)]
        assert all(r["share"] == sizes[r["scenario"]] / len(members) for r in members)
        assert sizes[1:] == sorted(sizes[1:], reverse=True) and all(sizes[1:]) and len(sizes) <= 4
        points = {r["ensemble_no"]: np.concatenate(positions[tuple(r[:3])]) for r in members if r["scenario"]}
        own = {r["ensemble_no"]: r["scenario"] for r in members if r["scenario"]}
        means = {s: np.mean([points[m] for m in points if own[m] == s], 0) for s in set(own.values())}
        for m, point in points.items():
            assert np.linalg.norm(point - means[own[m]]) <= min(np.linalg.norm(point - mean) for mean in means.values()) + 1e-9
    tracks = spark.read.parquet(Warehouse(spark, folder).path("scenario_tracks"))
    assert {r[0] for r in tracks.select("lead_hours").distinct().collect()} == {24, 48, 72}


def test_groups_are_never_empty():
    random = np.random.default_rng(3)
    for _ in range(300):
        points = random.integers(0, 3, (random.integers(1, 12), 2)).astype(float)
        own = scenarios.group_points(points, 3)
        assert len(set(own.tolist())) == min(3, len(np.unique(points, axis=0)))


def test_errors_across_the_date_line_and_recycled_codes(spark):
    point = lambda hours, lon: (RUN, "01W", None, 1, True, "WP", "1", RUN + dt.timedelta(hours=hours), lon, 0.0, None, None, None, RUN)
    raw = spark.createDataFrame([point(6, 179.5), point(6, 179.5), point(12, 170.0), point(0, 179.0)], RAW_TRACKS)
    seen = lambda hours, first, lon: (RUN + dt.timedelta(hours=hours), "01W", RUN + dt.timedelta(hours=first), lon, 0.0)
    analyses = spark.createDataFrame([seen(6, -12, -179.5), seen(6, -12, -179.5), seen(12, 6, 170.0), seen(0, -12, 179.0)], ANALYSES)
    errors = verification.member_track_errors(raw, analyses)
    assert [(r["lead_hours"], round(r["error_km"], 3)) for r in errors.collect()] == [(6.0, 111.195)]
    assert [tuple(r)[::2] for r in verification.errors_by_lead_time(errors).collect()] == [(6.0, 1)]
