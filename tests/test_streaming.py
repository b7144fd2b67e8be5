"""Streaming jobs: results equal the batch answer for any batch split and
arrival order, survive a stop and restart from the checkpoint, and a
replayed batch changes nothing."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from courtline.plans import form, games
from courtline.schemas import PLAYER_BOX
from courtline.sources.tables import read_raw
from courtline.streaming import box_ingest, incomplete_games, player_games, rolling_form
from courtline.streaming.runner import StreamPaths, run_available
from tests.compare import assert_same, assert_same_frames
from tests.conftest import data_dir

SOURCE = "sf0.001"


class Landing:
    """A folder that tables arrive in, one part file at a time."""

    def __init__(self, spark, source_root):
        self.spark = spark
        self.source = source_root
        self.root = tempfile.mkdtemp(prefix="landing-")
        self.staging = tempfile.mkdtemp(prefix="staging-")
        self.count = 0

    def split(self, name, n_parts, by):
        """Write table ``name`` as ``n_parts`` single-file parts, split by the hash of column ``by``."""
        df = read_raw(self.spark, self.source, name)
        parts = []
        for i in range(n_parts):
            out = os.path.join(self.staging, f"{name}-{i}")
            df.where(F.pmod(F.xxhash64(by), F.lit(n_parts)) == i).coalesce(1).write.parquet(out)
            parts.append(os.path.join(out, next(f for f in os.listdir(out) if f.endswith(".parquet"))))
        return parts

    def deliver(self, name, part):
        folder = os.path.join(self.root, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        self.count += 1
        shutil.copy(part, os.path.join(folder, f"part-{self.count:05d}.parquet"))

    def copy_table(self, name):
        shutil.copy(os.path.join(self.source, f"{name}.parquet"), os.path.join(self.root, f"{name}.parquet"))


def fresh_paths():
    return StreamPaths(tempfile.mkdtemp(prefix="stream-"))


def test_box_ingest_any_order_and_restart(spark):
    src = data_dir(SOURCE)
    land = Landing(spark, src)
    parts = land.split("team_box", 3, "src_row")
    paths = fresh_paths()
    land.deliver("team_box", parts[2])
    run_available(*box_ingest.start_box_ingest(spark, land.root, paths, max_files_per_trigger=1))
    land.deliver("team_box", parts[0])
    land.deliver("team_box", parts[1])
    run_available(*box_ingest.start_box_ingest(spark, land.root, paths, max_files_per_trigger=1))
    cols = ["team", "game_date", "src_row", "scraped_at", "pts", "pf", "n_versions"]
    got = box_ingest.read_versions(spark, paths).select(*cols)
    assert_same(got, src, box_ingest.STREAM_BOX_INGEST_SQL)
    # A restart with nothing new leaves the table as it is.
    before = got.collect()
    run_available(*box_ingest.start_box_ingest(spark, land.root, paths))
    assert sorted(box_ingest.read_versions(spark, paths).select(*cols).collect()) == sorted(before)
    quarantined = spark.read.parquet(paths.table(box_ingest.QUARANTINE_TABLE))
    assert_same_frames(quarantined.select("src_row", "match_up", "game_date", "reason"),
                       games.quarantined_team_box(read_raw(spark, src, "team_box")))


def test_box_ingest_keeps_latest_version(spark):
    src = data_dir("odd")
    got = box_ingest.stream_box_ingest_job(spark, src)
    assert_same(got, src, box_ingest.STREAM_BOX_INGEST_SQL)


def test_player_upsert_batches_and_replay(spark):
    src = data_dir(SOURCE)
    land = Landing(spark, src)
    parts = [spark.read.schema(PLAYER_BOX).parquet(p) for p in land.split("player_box", 3, "src_row")]
    table = os.path.join(tempfile.mkdtemp(prefix="players-"), "player_games")
    for i in [2, 0, 1, 0]:
        player_games.merge_player_rows(spark, table, parts[i])
    got = player_games.read_player_games(spark, table).select(
        "player_key", "team", "game_date", "src_row", "scraped_at", "pts")
    assert_same(got, src, player_games.UPSERT_PLAYER_GAMES_SQL)


def _player_row(src_row, player, team, date, scraped, pts):
    values = {c.name: None for c in PLAYER_BOX.fields}
    values.update(src_row=src_row, player=player, team=team, match_up=f"{team} @ ZZZ", game_date=date,
                  wl="W", pts=pts, scraped_at=scraped)
    return tuple(values[c.name] for c in PLAYER_BOX.fields)


def test_player_upsert_rules(spark):
    # Made-up rows: one player under two spellings, a re-scrape, a scrape-time tie and a bad date.
    t0, t1 = dt.datetime(2021, 1, 2, 8), dt.datetime(2021, 2, 1, 8)
    first = [_player_row(1, "A.J. Doe Jr.", "AAA", "1/1/2021", t0, 10),
             _player_row(2, "B. Roe", "AAA", "1/1/2021", t0, 5),
             _player_row(3, "C Poe", "AAA", "13/45/2021", t0, 7)]
    second = [_player_row(4, " AJ DOE ", "AAA", "1/1/2021", t1, 12),
              _player_row(6, "B ROE", "AAA", "1/1/2021", t0, 6),
              _player_row(5, "B. Roe", "AAA", "1/1/2021", t0, 4)]
    table = os.path.join(tempfile.mkdtemp(prefix="players-"), "player_games")
    for rows in [first, second, second]:
        player_games.merge_player_rows(spark, table, spark.createDataFrame(rows, PLAYER_BOX))
    got = {(r.player_key, r.src_row, r.pts) for r in player_games.read_player_games(spark, table).collect()}
    assert got == {("AJ DOE", 4, 12), ("B ROE", 6, 6)}


def test_rolling_form_late_games(spark):
    src = data_dir(SOURCE)
    land = Landing(spark, src)
    on_time, late = land.split("team_box", 2, "game_date")
    paths = fresh_paths()
    land.deliver("team_box", on_time)
    run_available(rolling_form.start_rolling_form(spark, land.root, paths, n_buckets=4))
    cols = ["team", "game_date", "pts_rolling_avg", "ortg_rolling_avg", "netrtg_rolling_avg"]
    assert_same_frames(rolling_form.read_rolling_form(spark, paths).select(*cols),
                       form.rolling_team_form_job(spark, land.root).select(*cols))
    land.deliver("team_box", late)
    run_available(rolling_form.start_rolling_form(spark, land.root, paths, n_buckets=4))
    assert_same(rolling_form.read_rolling_form(spark, paths).select(*cols), src,
                rolling_form.STREAM_ROLLING_TEAM_FORM_SQL)


def test_incomplete_games_in_any_order_after_a_restart(spark):
    src = data_dir(SOURCE)
    land, paths = Landing(spark, src), fresh_paths()
    land.copy_table("team_codes")
    parts = [(name, part) for name in ("odds_lines", "team_box") for part in land.split(name, 3, "src_row")]
    for name, part in [parts[0], parts[3]]:
        land.deliver(name, part)
    run_available(incomplete_games.start_arrivals(spark, land.root, paths, max_files_per_trigger=1))
    for name, part in [parts[5], parts[1], parts[4], parts[2], parts[0]]:
        land.deliver(name, part)
    run_available(incomplete_games.start_arrivals(spark, land.root, paths, max_files_per_trigger=1))
    arrivals = incomplete_games.read_arrivals(spark, paths)
    assert_same(incomplete_games.incomplete_games(arrivals), src, incomplete_games.STREAM_INCOMPLETE_GAMES_SQL)
    now = dt.datetime(2021, 2, 1)
    due = incomplete_games.incomplete_games(arrivals, now)
    assert due.count() > 0 and due.where("game_date >= '2021-01-25'").count() == 0
