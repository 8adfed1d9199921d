"""Rating analytics and baseline recommendation on Spark DataFrames.

The library reads a rating log and a movie catalogue, cleans and splits them
into repeatable train / test / validation sets, profiles the data, fits
additive bias models (global mean plus movie, user, genre and year effects,
optionally shrunk towards zero) and scores them by RMSE.  Every job is a
DataFrame plan; Python only orchestrates and handles small, bounded results
such as a global mean or a 21-point tuning curve.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
