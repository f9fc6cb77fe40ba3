SELECT *, shared_viewers / (viewers_a + viewers_b - shared_viewers) AS jaccard FROM channel_pairs
