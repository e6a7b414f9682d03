"""Year-ahead equity return forecasts and portfolio construction on Apache Spark."""
