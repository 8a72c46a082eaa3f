"""Supersede, archive, written-total comparison and flat cancels by event, against brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from covermark import jobs
from covermark.plans import written_fact as wf
from sqlcheck import duck


def test_supersede_and_archive(spark, sf01):
    now = jobs.CHANGE_AS_OF
    staging, superseded = (df.checkpoint() for df in jobs._superseded_staging(spark, sf01, now))
    at_now = F.lit(now).cast("timestamp_ntz")
    ended = superseded.filter("etl_current_indicator = -1")
    changed = ended.count()
    assert changed > 0
    assert superseded.count() == staging.count() + changed
    assert ended.filter(F.col("version_effective_date_to") != at_now).count() == 0
    before = staging.select("row_id", F.col("version_effective_date_to").alias("before"))
    assert ended.join(before, "row_id").filter("before <= version_effective_date_to").count() == 0
    successors = superseded.join(staging, "row_id", "left_anti")
    assert successors.count() == changed
    assert successors.filter("version_effective_date_from >= version_effective_date_to OR version_num_of_days < 0").count() == 0
    assert successors.filter("endorsement_premium < 0 AND annual_endorsement_premium >= 0").count() == 0
    assert superseded.count() == superseded.select("row_id").distinct().count()
    keys = superseded.groupBy("policy_version_id", "endorsement_type").count()
    assert keys.filter("count > 1").count() == 0
    history = wf.merge_written_history(None, staging, now)
    archived = wf.archive_superseded(history, superseded)
    assert archived.count() == history.count() + changed
    assert archived.exceptAll(history).filter("change_amount <> 0 OR etl_current_indicator").count() == 0


def test_successors_are_next_versions(spark, sf001):
    staging = jobs.staging_written_fact(spark, sf001)
    changes = {(r.policy_version_id, r.endorsement_type): r.new_policy_version_id
               for r in wf.version_successors(staging).collect()}
    by_group: dict = {}
    for r in staging.select("policy_id", "endorsement_type", "policy_version_id").collect():
        by_group.setdefault((r.policy_id, r.endorsement_type), []).append(r.policy_version_id)
    expected = {}
    for (_, typ), ids in by_group.items():
        ids.sort()
        for a, b in zip(ids, ids[1:]):
            expected[(a, typ)] = b
    assert changes == expected


def test_compare_written_totals_against_sums(spark, sf01):
    got = {r.policy_id: r for r in jobs.compare_written_totals(spark, sf01).collect()}
    cohort = {r.policy_id for r in jobs.untouched_policies(spark, sf01).collect()}
    fact = jobs.staging_written_fact(spark, sf01).filter("endorsement_type = 'earthquake'")
    fact_totals = {r.policy_id: float(r.t) for r in fact.groupBy("policy_id").agg(F.sum("endorsement_premium").alias("t")).collect()
                   if r.policy_id in cohort and r.t is not None}
    for pid, total in fact_totals.items():
        assert abs(got[pid].fact_total - total) < 1e-6
    assert set(got) <= cohort
    for r in got.values():
        assert abs(r.difference - (r.fact_total - r.legacy_total)) < 1e-9


def test_flat_cancelled_by_event_against_sql(spark, sf01):
    got = {r.entity_id: r.events for r in jobs.flat_cancelled_by_event(spark, sf01).collect()}
    want = dict(duck(sf01).execute(
        "SELECT p.encrypted_id, count(*) FROM premium_activities a JOIN policies p ON p.id = a.policy_id "
        "WHERE a.activity = 'policy_cancelation' AND json_valid(a.metadata) "
        "AND lower(json_extract_string(a.metadata, '$.flat_cancel')) = 'true' AND p.encrypted_id LIKE 'POL%' "
        "GROUP BY 1"
    ).fetchall())
    assert got == want
