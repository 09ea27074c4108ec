"""Update gold tables incrementally for each delivery, without a full rebuild.

All jobs are idempotent: a delivery is counted exactly once, even after a rerun or restart.
"""
