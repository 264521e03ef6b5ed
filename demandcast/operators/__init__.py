"""DataFrame-to-DataFrame building blocks: enrichment, weekly panel, features, ranking, timeline, forecast, model."""
