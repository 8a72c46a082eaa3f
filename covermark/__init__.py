"""Insurance-finance analytics on Spark.

Premium facts from versioned policies and their JSON premium breakdowns,
an append-only claims loss ledger with reconciliation and repair, premium
accounting audits, and watermark-based incremental table maintenance.
Every job is a DataFrame transformation built from Spark built-ins.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
