"""tollcast: short-term traffic-volume forecasting on Spark DataFrames.

The library counts vehicle passes at toll plazas in fixed time windows, profiles and
repairs weather readings, joins readings to the counts by time interval, builds scaled
and lagged features, and trains, scores and evaluates a small neural-network regressor.
All heavy work runs as Spark jobs; only model weights, gradient sums and metrics reach
the Spark driver.
"""

__version__ = "0.1.1"
