"""Published lists and the dense core of the ratings against plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from conftest import ratings_frame
from neighbourly.operators.core import dense_core


def _made_up(seed, users, movies, n):
    rng = random.Random(seed)
    pairs = {(f"u{int(users * rng.random() ** 2)}", str(int(movies * rng.random() ** 2))) for _ in range(n)}
    return [(u, m, float(rng.randint(1, 5))) for u, m in sorted(pairs)]


@pytest.mark.parametrize("user_least, item_least, n", [(4, 3, 150), (11, 2, 300), (9, 9, 60), (1, 1, 50)])
def test_dense_core(spark, user_least, item_least, n):
    rows = _made_up(n, 40, 30, n)
    left, size = rows, None
    while size != len(left):
        size = len(left)
        users, movies = Counter(r[0] for r in left), Counter(r[1] for r in left)
        left = [r for r in left if users[r[0]] >= user_least and movies[r[1]] >= item_least]
    got = dense_core(ratings_frame(spark, rows), user_least, item_least)
    assert sorted(map(tuple, got.collect())) == sorted(left)
