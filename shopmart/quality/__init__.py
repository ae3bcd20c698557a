"""Data quality: pass/fail checks reported on every run, and diagnostic audits."""
