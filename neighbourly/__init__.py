"""neighbourly: user-based collaborative filtering as Spark DataFrame jobs.

Ratings live in one long table ``(user_id, item_id, rating)``. From it the
library derives Pearson similarities between users, each user's nearest
neighbours, predicted ratings by two formulas, ranked recommendations and
cross-validated error, every step as a distributed DataFrame plan over all
users at once.
"""

__version__ = "0.1.0"
