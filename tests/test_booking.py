"""Booking reports against their reference SQL on small and awkward snapshots."""

from __future__ import annotations

from datetime import datetime

import pytest

from pitchbook.plans import attendance, booking
from tests.compare import assert_same, run_sql
from tests.conftest import snapshot

SNAPSHOTS = ["sf0.001", "odd"]

CASES = [
    (booking.schedule_board, booking.SCHEDULE_BOARD_SQL),
    (booking.band_coverage, booking.BAND_COVERAGE_SQL),
    (booking.match_prices, booking.MATCH_PRICES_SQL),
    (booking.free_places, booking.FREE_PLACES_SQL),
    (booking.default_places, booking.DEFAULT_PLACES_SQL),
    (booking.overbooked_matches, booking.OVERBOOKED_MATCHES_SQL),
    (booking.upcoming_rosters, booking.UPCOMING_ROSTERS_SQL),
    (booking.member_activity, booking.MEMBER_ACTIVITY_SQL),
    (booking.top_companions, booking.TOP_COMPANIONS_SQL),
    (booking.top_companions_all, booking.TOP_COMPANIONS_ALL_SQL),
    (booking.match_day_parts, booking.MATCH_DAY_PARTS_SQL),
    (booking.signups_by_day_part, booking.SIGNUPS_BY_DAY_PART_SQL),
    (booking.stadium_utilisation, booking.STADIUM_UTILISATION_SQL),
    (booking.stadium_load_by_hour, booking.STADIUM_LOAD_BY_HOUR_SQL),
    (booking.signup_revenue, booking.SIGNUP_REVENUE_SQL),
    (booking.signup_calendar, booking.SIGNUP_CALENDAR_SQL),
    (booking.signup_clashes, booking.SIGNUP_CLASHES_SQL),
    (booking.players_with_signups, booking.PLAYERS_WITH_SIGNUPS_SQL),
    (attendance.match_lineups, attendance.MATCH_LINEUPS_SQL),
    (attendance.player_retention, attendance.PLAYER_RETENTION_SQL),
    (attendance.repeat_no_shows, attendance.REPEAT_NO_SHOWS_SQL),
    (attendance.match_invitations, attendance.MATCH_INVITATIONS_SQL),
]


@pytest.mark.parametrize("snap", SNAPSHOTS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, snap):
    root = snapshot(snap)
    assert_same(job(spark, root), run_sql(root, sql))


@pytest.mark.parametrize("snap", SNAPSHOTS)
@pytest.mark.parametrize("block", [1, 8])
def test_companions_are_exact_for_any_block_size(spark, snap, block):
    root = snapshot(snap)
    assert_same(booking.companions(booking._recent_signups(spark, root, booking.DEFAULT_AS_OF, 3), block=block), run_sql(root, booking.TOP_COMPANIONS_ALL_SQL))


def test_band_coverage_on_hand_bands(spark, tmp_path):
    # Made-up stadiums and bands: one band past midnight, one overlap, one copy,
    # one band out of the day's range, one stadium without bands.
    root = str(tmp_path)
    spark.createDataFrame([(1, "a", "p", 10), (2, "b", "p", 12), (3, "c", "p", 14), (4, "d", "p", 16)],
                          "id long, address string, photo_path string, max_players short").write.parquet(
        f"{root}/stadiums.parquet")
    spark.createDataFrame(
        [(1, 72000, 3599), (1, 3600, 7199), (1, 7000, 7199),
         (2, 0, 86399), (2, 0, 86399), (2, 80000, 90000), (9, 0, 10), (4, -100, 50)],
        "stadium_id long, tarif_starts int, tarif_ends int",
    ).selectExpr("stadium_id", "tarif_starts", "tarif_ends", "CAST(1.5 AS DECIMAL(3,2)) AS price").write.parquet(
        f"{root}/tariffs.parquet")
    got = {r["stadium_id"]: tuple(r)[1:] for r in booking.band_coverage(spark, root).collect()}
    assert got[1] == (3, 86400 - (14400 + 3600 + 3600), 200)
    assert got[2] == (3, 0, 86400)
    assert got[3] == (0, 86400, 0)
    assert got[4] == (1, 86400 - 51, 0)
    assert 9 not in got



@pytest.mark.parametrize("snap", SNAPSHOTS)
def test_friend_suggestions_match_reference_sql(spark, snap):
    root = snapshot(snap)
    assert_same(booking.friend_suggestions(spark, root), run_sql(root, booking.FRIEND_SUGGESTIONS_SQL))


def test_schedule_board_prices_both_modes_on_hand_rows(spark, tmp_path):
    # Made-up pitch: a day band and an evening band that runs past midnight.
    root = str(tmp_path)
    spark.createDataFrame([(1, "Made-up Street 1", "p.jpg", 14)],
                          "id long, address string, photo_path string, max_players short").write.parquet(
        f"{root}/stadiums.parquet")
    spark.createDataFrame([(1, 28800, 73799, "3.00"), (1, 73800, 1799, "4.50")],
                          "stadium_id long, tarif_starts int, tarif_ends int, price string").selectExpr(
        "stadium_id", "tarif_starts", "tarif_ends", "CAST(price AS DECIMAL(3,2)) AS price").write.parquet(
        f"{root}/tariffs.parquet")
    day = datetime(2024, 7, 2)
    starts = {10: day.replace(hour=18, minute=30), 11: day.replace(hour=20, minute=45), 12: day.replace(hour=23)}
    spark.createDataFrame([(m, 1, t, None) for m, t in starts.items()],
                          "id long, stadium_id long, start_time timestamp_ntz, places short").write.parquet(
        f"{root}/match_offer.parquet")
    spark.createDataFrame([(10, p, datetime(2024, 6, 1)) for p in (1, 2, 3)],
                          "match_id long, player_id long, signed_at timestamp_ntz").write.parquet(
        f"{root}/matches_players.parquet")
    got = {(r.match_id, r.mode): (r.start_text, None if r.price is None else float(r.price), r.places_left)
           for r in booking.schedule_board(spark, root).collect()}
    assert got == {
        (10, "default"): ("02 July, 18:30", 3.0, 11), (10, "literal"): ("02 July, 18:30", 3.0, 11),
        (11, "default"): ("02 July, 20:45", 4.5, 14), (11, "literal"): ("02 July, 20:45", 3.0, 14),
        (12, "default"): ("02 July, 23:00", 4.5, 14), (12, "literal"): ("02 July, 23:00", None, 14),
    }
