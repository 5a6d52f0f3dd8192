"""marketlake: a market-data warehouse on Spark.

Daily prices, dividends and polled one-minute bars are staged, folded into a
star schema with repeatable keyed upserts, and turned into marts (daily
prices, dividends, returns with moving averages and volatility, five-minute
candles, a trailing live window) with DataFrames, Spark SQL and Structured
Streaming.
"""

__version__ = "0.1.0"
