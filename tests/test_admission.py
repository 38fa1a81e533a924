"""Admission in arrival order, batch ingestion, numbering and the approximate player counts."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pandas as pd
import pytest

from pitchbook.operators.admission import admit, fold_admissions
from pitchbook.plans import admission, booking
from pitchbook.sources.sinks import read_parts
from tests.compare import assert_same, run_sql
from tests.conftest import snapshot

SNAPSHOTS = ["sf0.001", "odd"]


def test_rejected_requests_block_nothing():
    hour = 3600
    flags = fold_admissions([0, 3 * hour, 6 * hour, 10 * hour, 11 * hour], [], 4 * hour)
    assert flags == [True, False, True, False, True]


def test_seeded_starts_block_requests():
    hour = 3600
    assert fold_admissions([5 * hour, 9 * hour, 6 * hour], [hour], 4 * hour) == [False, True, False]


@pytest.mark.parametrize("snap", SNAPSHOTS)
def test_admit_matches_recursive_sql(spark, snap):
    root = snapshot(snap)
    assert_same(admission.admit_signups(spark, root), run_sql(root, admission.ADMIT_SIGNUPS_SQL))


@pytest.mark.parametrize("snap", SNAPSHOTS)
def test_number_signups(spark, snap):
    root = snapshot(snap)
    got = admission.number_signups(spark, root)
    assert_same(got, run_sql(root, admission.NUMBER_SIGNUPS_SQL))


def _brute_ingest(root: str, as_of: datetime, hours: float, days: int) -> pd.DataFrame:
    signups = pd.read_parquet(os.path.join(root, "matches_players.parquet"))
    matches = pd.read_parquet(os.path.join(root, "match_offer.parquet"))
    stadiums = pd.read_parquet(os.path.join(root, "stadiums.parquet"))
    start = dict(zip(matches["id"], matches["start_time"]))
    stadium = dict(zip(matches["id"], matches["stadium_id"]))
    capacity = dict(zip(stadiums["id"], stadiums["max_players"]))
    h = timedelta(hours=hours)
    stored = signups[signups["signed_at"] < as_of]
    batch = signups[(signups["signed_at"] >= as_of) & (signups["signed_at"] < as_of + timedelta(days=days))]
    taken: dict[int, list] = {}
    for m, p in zip(stored["match_id"], stored["player_id"]):
        if m in start:
            taken.setdefault(p, []).append(start[m])
    out = []
    for row in batch.sort_values(["signed_at", "match_id"], kind="mergesort").itertuples(index=False):
        if row.match_id not in start:
            decision = "unknown_match"
        elif any(abs(start[row.match_id] - t) <= h for t in taken.get(row.player_id, [])):
            decision = "clash"
        else:
            decision = "admitted"
            taken.setdefault(row.player_id, []).append(start[row.match_id])
        out.append((row.match_id, row.player_id, row.signed_at, decision))
    res = pd.DataFrame(out, columns=["match_id", "player_id", "signed_at", "decision"])
    count = stored["match_id"].value_counts().to_dict()
    for m, n in res.loc[res["decision"] == "admitted", "match_id"].value_counts().items():
        count[m] = count.get(m, 0) + n

    def places(r):
        if r.decision != "admitted":
            return None
        cap = capacity.get(stadium.get(r.match_id))
        return None if cap is None or pd.isna(cap) else int(cap) - count.get(r.match_id, 0)

    res["places_after"] = pd.array([places(r) for r in res.itertuples()], dtype="Int64")
    return res


@pytest.mark.parametrize("snap", SNAPSHOTS)
def test_signup_ingest_matches_brute_force(spark, snap, scratch_dir):
    root = snapshot(snap)
    as_of = datetime(2024, 7, 1, 12, 0)
    got = admission.signup_ingest(spark, root, out=scratch_dir, as_of=as_of)
    assert_same(got, _brute_ingest(root, as_of, 4, 7))
    appended = read_parts(spark, f"{scratch_dir}/matches_players").count()
    again = admission.signup_ingest(spark, root, out=scratch_dir, as_of=as_of)
    assert again.count() == got.count()
    assert read_parts(spark, f"{scratch_dir}/matches_players").count() == appended


@pytest.mark.parametrize("snap", ["sf0.01", "odd"])
def test_frequent_players_bounds(spark, snap):
    root = snapshot(snap)
    signups = pd.read_parquet(os.path.join(root, "matches_players.parquet"))
    n = len(signups)
    exact = signups["player_id"].value_counts()
    got = admission.approx_top_active_players(spark, root).toPandas()
    assert len(got) <= 20
    found = dict(zip(got["player_id"], got["est_times"]))
    for player, count in exact.items():
        if count >= 0.01 * n:
            assert player in found
    for player, est in found.items():
        assert exact[player] >= 0.005 * n
        assert abs(est - exact[player]) <= 0.001 * n


def test_copies_of_a_first_arrival_clash_except_one(spark):
    # Made-up requests: five identical copies of player 7's first sign-up for
    # match 1, two later repeats, and a match 2 that starts three hours later.
    t = datetime(2024, 3, 1, 10, 0)
    start = datetime(2024, 3, 2, 18, 0)
    rows = [(1, 7, t, start)] * 5 + [(1, 7, t + timedelta(hours=1), start)] * 2
    rows += [(2, 7, t + timedelta(hours=2), start + timedelta(hours=3)), (3, 7, t, None)]
    requests = spark.createDataFrame(rows, "match_id long, player_id long, signed_at timestamp_ntz, start_time timestamp_ntz")
    for per_task in (1, 2, 1_000_000):
        got = sorted((r.match_id, r.decision) for r in admit(requests, copies_per_task=per_task).collect())
        assert got == [(1, "admitted")] + [(1, "clash")] * 6 + [(2, "clash"), (3, "unknown_match")]


def test_refresh_places_on_hand_rows(spark):
    # Made-up matches: 1 and 2 are touched, 3 keeps its stored value, 4 keeps its NULL,
    # 5 is touched but its stadium is unknown.
    matches = spark.createDataFrame(
        [(1, 10, None, 7), (2, 10, None, 1), (3, 10, None, 5), (4, 10, None, None), (5, 99, None, 3)],
        "id long, stadium_id long, start_time timestamp_ntz, places short",
    )
    stadiums = spark.createDataFrame([(10, "a", "p", 12)], "id long, address string, photo_path string, max_players short")
    t = datetime(2024, 6, 1, 9, 0)
    cols = "match_id long, player_id long, signed_at timestamp_ntz"
    before = spark.createDataFrame([(1, 5, t), (1, 5, t), (1, 6, t), (2, 7, t), (3, 8, t)], cols)
    additions = spark.createDataFrame([(2, 9, t), (5, 9, t)], cols)
    # Cancelling one of two identical rows leaves the other; cancelling an absent row changes nothing.
    cancellations = spark.createDataFrame([(1, 5, t), (1, 42, t)], cols)
    got = {r.id: (r.places, r.touched) for r in
           admission.refresh_places(matches, stadiums, before, additions, cancellations).collect()}
    assert got == {1: (10, True), 2: (10, True), 3: (5, False), 4: (None, False), 5: (None, True)}


def test_a_chain_without_gaps_folds_quickly():
    # One made-up player asks for 200,000 matches that start every five minutes.
    starts = [300 * ((k * 7919) % 200_000) for k in range(200_000)]
    flags = fold_admissions(starts, [0], 4 * 3600)
    taken = sorted([0] + [s for s, ok in zip(starts, flags) if ok])
    assert all(b - a > 4 * 3600 for a, b in zip(taken, taken[1:]))


@pytest.mark.parametrize("snap", ["sf0.001", "odd"])
def test_distinct_players_are_within_five_percent(spark, snap):
    root = snapshot(snap)
    got = {(r.stadium_id, r.month): r.approx_players for r in booking.approx_distinct_players_by_stadium(spark, root).collect()}
    exact = run_sql(root, """
        SELECT m.stadium_id, CAST(date_trunc('month', m.start_time) AS DATE) AS month, count(DISTINCT mp.player_id) AS n
        FROM matches_players mp JOIN match_offer m ON m.id = mp.match_id WHERE m.stadium_id IS NOT NULL GROUP BY 1, 2""")
    expected = {(int(r.stadium_id), r.month.date()): r.n for r in exact.itertuples()}
    assert expected and set(got) == set(expected)
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in expected.items())
