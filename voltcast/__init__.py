"""voltcast: load-curve preparation, forecasting and backtesting on Spark.

Every operator is a function from DataFrames to a DataFrame. Series are keyed by
``meter_id`` and all meters are processed in the same plan, so work spreads over
meters, fits and candidates instead of one file at a time.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
