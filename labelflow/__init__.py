"""labelflow: the data side of a model lifecycle on any keyed, labelled table, run on Spark.

Ingest appended measurement batches and labels, keep a versioned keyed feature table, build
training sets by key lookup, make reproducible hash-based splits, tune random forests by
cross-validation, gate and promote model versions from run and registry tables, score new data
in batch or as a stream, and measure drift against the exact rows a model was trained on.

Every data-sized step is a DataFrame plan; only scalars, model parameters and per-class or
per-feature summaries reach the driver.
"""

__all__ = ["config", "functions", "operators", "plans", "sources", "streaming"]
