"""DataFrame-to-DataFrame operators of the recommender."""
