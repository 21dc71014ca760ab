"""DataFrame-level plans: normalisation, integrity, reconciliation, checks and reports."""
