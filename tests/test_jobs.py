"""End-to-end jobs: partition overwrite, quarantine, publishing, resume."""

import pytest
from loglens.operators import cleaning as C
from loglens.operators.reports import compute_reports
from loglens.plans import resumable
from loglens.plans.resumable import ingested_clean_log, resumable_raw_ingest
from loglens.sources import tables as T


def test_ingest_goes_on_after_hours_failed(spark, small_dir, tmp_out, monkeypatch):
    raw, ranges, record = T.raw_log(spark, small_dir).where("received_at < timestamp'2024-03-05 06:00:00'"), T.ip_ranges(spark, small_dir), resumable._record_batch
    broken = ["2024030406", "2024030410"]

    def fail_at_times(session, progress, batch):
        if batch in broken:
            raise OSError("made up for the test")
        record(session, progress, batch)

    monkeypatch.setattr(resumable, "_record_batch", fail_at_times)
    with pytest.raises(OSError):
        resumable_raw_ingest(spark, raw, ranges, tmp_out, at_once=4)
    broken.clear()
    rest = resumable_raw_ingest(spark, raw, ranges, tmp_out)
    assert {"2024030406", "2024030410"} <= set(rest.ran) and len(rest.done) > len(rest.ran)
    clean = C.accepted_rows(C.assess_raw_lines(raw), ranges)
    assert sorted(ingested_clean_log(spark, tmp_out).collect()) == sorted(clean.collect())


def test_two_step_chain_matches_one_pass(spark, odd_dir):
    from collections import Counter

    from loglens.plans import ingest

    two = Counter(ingest.two_step_clean_log(spark, odd_dir).collect())
    one = Counter(ingest.raw_to_clean_log(spark, odd_dir).collect())
    assert not (two - one)
    assert all("" in (r.url, r.ip, r.time) for r in (one - two))


def test_reports_read_the_log_once(spark, small_dir):
    reports = compute_reports(T.clean_log(spark, small_dir))
    for report in reports.values():
        assert "clean_access" not in report._jdf.queryExecution().executedPlan().toString()
