"""The command-line runner finds the jobs and writes a result."""

from __future__ import annotations

import os
import subprocess
import sys

from pitchbook.__main__ import available_jobs
from tests.conftest import snapshot


def test_every_report_is_available():
    jobs = available_jobs()
    for name in ["schedule_board", "admit_signups", "archive_expired", "check_unique", "stream_free_places"]:
        assert name in jobs
    assert "stamp_changes" not in jobs
    assert "current_places" not in jobs


def test_runs_a_job_end_to_end(scratch_dir):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    done = subprocess.run(
        [sys.executable, "-m", "pitchbook", "match_day_parts", snapshot("sf0.001"), scratch_dir,
         "--master", "local[2]", "--shuffle-partitions", "4"],
        capture_output=True, text=True, env=env, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "rows written" in done.stdout
    assert os.path.isdir(os.path.join(scratch_dir, "match_day_parts"))


def test_passes_the_clock_to_jobs_that_take_one(scratch_dir):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    done = subprocess.run(
        [sys.executable, "-m", "pitchbook", "member_activity", snapshot("sf0.001"), scratch_dir,
         "--as-of", "2024-07-01 12:00:00", "--master", "local[2]", "--shuffle-partitions", "4"],
        capture_output=True, text=True, env=env, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    refused = subprocess.run(
        [sys.executable, "-m", "pitchbook", "match_day_parts", snapshot("sf0.001"), scratch_dir,
         "--as-of", "2024-07-01 12:00:00"],
        capture_output=True, text=True, env=env, timeout=600,
    )
    assert refused.returncode != 0 and "takes no --as-of" in refused.stderr
