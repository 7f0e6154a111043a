"""DataFrame-to-DataFrame building blocks: facts, features, splits, metrics and diagnostics."""
