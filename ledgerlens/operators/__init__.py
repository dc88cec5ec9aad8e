"""DataFrame operators of the audit: findings, reconciliation, metrics, history, mapping."""
