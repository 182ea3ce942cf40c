"""tickwise: market quote analytics on Spark.

Raw quote bodies become ticks, ticks become candles and moving averages over
event-time windows, and keyed writes of those series become serving tables with
a change feed. Every operator is a DataFrame function, so the same code serves
batch replays and Structured Streaming micro-batches.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
