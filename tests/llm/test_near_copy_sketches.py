"""What rules out pairs of near copies before full sets are compared; the sets are made up."""

import numpy as np

from routecast.llm.near_copies import few_differences, parities


def test_parities_tell_pairs_just_below_the_threshold_and_lose_none_at_it():
    rng = np.random.default_rng(4)

    def kept(n, shared, least):
        values = rng.integers(0, 2**64, (200, 2 * n - shared), np.uint64)
        one, other = (parities(x.reshape(-1), np.arange(0, x.size + 1, n)).view(np.uint64) for x in (values[:, :n], values[:, n - shared:]))
        return few_differences(np.full(200, n), np.full(200, n), one, other, least).sum()

    # 460 of 540 shingles shared are 85.2 %; 440 of 560 are 78.6 %.
    assert kept(500, 460, 0.85) == 200 and kept(500, 440, 0.85) == 0
    assert kept(5000, 4600, 0.85) == 200 and kept(1, 1, 0.85) == 200 and kept(2, 0, 0.85) == 0
