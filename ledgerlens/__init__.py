"""ledgerlens: accounts-payable and GST/TDS audit analytics on Spark.

Registers of many companies are audited in one job. Every operator takes and
returns DataFrames keyed by ``audit_id``; nothing is collected to the driver.

Layout:
  functions  Column -> Column helpers (money, dates, keys, fingerprints, JSON)
  sources    table loading, uploaded-file readers and the cell table
  operators  findings, reconciliation, metrics, history, mapping
  plans      jobs that read a folder of tables and return a result
  streaming  Structured Streaming variants of the batch jobs
"""

from ledgerlens.config import AuditRules, DEFAULT_RULES

__all__ = ["AuditRules", "DEFAULT_RULES"]
