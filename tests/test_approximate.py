"""Approximate statistics against exact answers computed by DuckDB, within their stated error."""

from __future__ import annotations

from covermark import jobs
from sqlcheck import duck, read_sql


def test_distinct_policies_within_five_percent(spark, sf01):
    got = {(r.activity, r.month): r.policies for r in jobs.approx_distinct_policies(spark, sf01).collect()}
    exact = duck(sf01).execute(
        "SELECT activity, CAST(date_trunc('month', accounting_date) AS DATE), count(DISTINCT policy_id) "
        "FROM premium_activities GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(exact)
    misses = [k for k in ((a, m, n) for a, m, n in exact) if abs(got[(k[0], k[1])] - k[2]) > 0.05 * k[2]]
    assert len(misses) <= 0.01 * len(exact) + 1


def test_incurred_quantiles_within_one_percent_of_rank(spark, sf01):
    ledger = read_sql("plans/sql/loss_ledger.sql")
    con = duck(sf01)
    per_claim = con.execute(
        f"WITH l AS ({ledger}) SELECT reporting_code, sum(losses_incurred_direct) FROM l "
        "GROUP BY reporting_code, claim_public_id"
    ).fetchall()
    values: dict[str, list[float]] = {}
    for code, x in per_claim:
        values.setdefault(code, []).append(float(x))
    for row in jobs.approx_claim_incurred_quantiles(spark, sf01).collect():
        xs = sorted(values[row.reporting_code])
        n = len(xs)
        assert row.claims == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = xs[max(0, int(q * n - 0.01 * n) - 1)]
            hi = xs[min(n - 1, int(q * n + 0.01 * n))]
            assert lo <= got <= hi, (row.reporting_code, q, got, lo, hi)
