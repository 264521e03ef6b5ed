"""Weekly retail demand forecasting on Apache Spark: panel, features, model, recursive forecast."""
