"""DataFrame-to-DataFrame operators of the neighbourhood recommender."""
