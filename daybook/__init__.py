"""daybook: business-date metric analytics on Spark.

Producers push labelled samples that carry a business date. daybook turns
them into one value per series and business date, loads stored series
incrementally, reports on submission completeness, and profiles, classifies,
backtests and forecasts every series in parallel.

Everything is expressed as DataFrame-in, DataFrame-out operators so that
Catalyst plans the work; Python runs inside tasks only for model fits and
binary payload decoding.
"""

__version__ = "0.1.0"
