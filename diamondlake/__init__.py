"""diamondlake: baseball game and prediction-market analytics on Spark DataFrames.

Raw feeds (schedules, pitches, player register, standings, leaderboards, lineups and market
pulls) become typed tables; identities are reconciled across sources; pitches roll up into
per-game statistics; trailing features never see the game they describe; quotes are matched
to games in batch or as a stream; Elo and calibrated boosted trees give win probabilities
scored walk-forward.
"""

__all__ = ["session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package run inside Python tasks (grouped pandas functions, pandas UDFs).
# Pickling them by value lets executors run them without the package being installed there.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
