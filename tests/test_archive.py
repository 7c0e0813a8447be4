"""Archived runs: what stays in the series, stops midway, and the hit history over archive and series together."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stormgrid.operators import risk
from stormgrid.plans import archive, jobs
from stormgrid.plans.store import Warehouse
from tests.conftest import data_dir


def rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_history_and_young_runs_stay_as_they_were(spark, tmp_path):
    t, folder = jobs.Tables(spark, data_dir("odd")), str(tmp_path / "wh")
    first = rows(jobs.archive_runs(spark, t.root, folder))
    wh = Warehouse(spark, folder)
    history = risk.cell_hit_history(t.tracks, wh.read("series"), archive=archive.read_archive(wh))
    assert rows(history) == rows(risk.cell_hit_history(t.tracks, t.series))
    removed = t.series.exceptAll(wh.read("series").select(t.series.columns))
    newest = t.tracks.agg(F.max("basetime")).first()[0]
    runs = removed.join(t.tracks.select("track_id", F.col("basetime").alias("run")), "track_id").agg(F.max("run")).first()[0]
    assert runs < newest - dt.timedelta(days=90)
    assert wh.read("series").count() + removed.count() == t.series.count()
    assert [r[0] for r in removed.select("type_id").distinct().collect()] == [1]
    kept = rows(wh.read("series"))
    assert rows(jobs.archive_runs(spark, t.root, folder)) == first and rows(wh.read("series")) == kept


@pytest.mark.parametrize("step", ["archive_rest", "archive_pending", "series"])
def test_a_stop_midway_loses_nothing(spark, tmp_path, monkeypatch, step):
    root, folder = data_dir("sf0.001"), str(tmp_path / "wh")
    wanted = rows(jobs.archive_runs(spark, root))
    write = Warehouse.write

    def stop(*_):
        raise InterruptedError(step)

    with monkeypatch.context() as patch:
        if step == "series":
            patch.setattr(archive, "replace_runs", stop)
        else:
            patch.setattr(Warehouse, "write", lambda wh, name, *rest, **more: stop() if name == step else write(wh, name, *rest, **more))
        with pytest.raises(InterruptedError):
            jobs.archive_runs(spark, root, folder)
    assert rows(jobs.archive_runs(spark, root, folder)) == wanted
