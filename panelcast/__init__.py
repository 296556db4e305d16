"""panelcast: prepare and forecast large collections of monthly time series on Spark.

The library reads messy landed report lines and delivered files, cleans and
classifies them, aggregates them into a monthly panel per state and class,
enriches it with registry counts and economic regressors, derives calendar,
lag and rolling features, and fits, tunes and scores forecasting models for
every series in one Spark job.  Every public function maps DataFrames to
DataFrames; the heavy work stays inside Spark's shuffles, windows and
aggregations, with numpy only inside per-series or per-partition tasks.
"""

__version__ = "0.1.0"
