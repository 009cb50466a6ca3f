"""DataFrame-to-DataFrame operators of the pipelines."""
