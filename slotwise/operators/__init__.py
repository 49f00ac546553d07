"""DataFrame transformations for cleaning, targets, summaries, checks and report datasets."""
