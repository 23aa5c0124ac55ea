"""Incident analytics and walk-forward backtesting on Spark.

The library reads raw incident feeds, types and classifies them with ordered
keyword rules, removes duplicates with a defined winner, aggregates them per
segment and period, builds leak-safe window features, joins outside yearly
series, and scores walk-forward model predictions.  Every step is a DataFrame
transformation, so tables of any size are processed by Spark itself.
"""

from breachlens.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
