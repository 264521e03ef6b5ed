"""Streaming and incremental loads of the sale-line feed into stored weekly and modelling tables."""
