"""Scoring, ranking and stacking the out-of-fold predictions of many training runs at once.

The input has one row per example: ``run_id``, ``fold``, ``actual`` and one column per base model. Rows
are aggregated to counts or moments before fitting, so the cost of a run's fitting task does not grow
with its row count.
"""
