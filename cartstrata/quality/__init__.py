"""Data profiling, integrity checks, reconciliation and the mart's pre-publish quality gate."""
