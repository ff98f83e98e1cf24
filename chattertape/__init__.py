"""Turn stock-forum posts into daily ticker mentions and sentiment with Apache Spark."""

__version__ = "0.1.0"
