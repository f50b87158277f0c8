import random
from collections import Counter

from railwait.operators.quantiles import exact_percentiles
from tests.support import assert_rows, table

PERCENTS = {"least": 0, "median": 50, "p99": 99, "greatest": 100}


def reference_quantiles(values: list[int]) -> list[int]:
    ranks = (max(1, -(-len(values) * percent // 100)) for percent in PERCENTS.values())
    return [len(values), *(sorted(values)[rank - 1] for rank in ranks)]


def test_percentiles_are_exact_at_every_magnitude():
    rng = random.Random(4)
    groups = {
        "small": [rng.randrange(-50, 50) for _ in range(200)],
        "dense": [10**15 + rng.randrange(10**7) for _ in range(300)],
        "extreme": [-(2**63), *(2**63 - 1 - n**9 for n in range(40))],
        "equal": [7] * 10,
        "pair": [1, 2],
        None: [-3],
    }
    df = table(
        [(key, n) for key, values in groups.items() for n in values],
        "key string, n long",
    )
    assert_rows(
        exact_percentiles(df, ["key"], "n", PERCENTS),
        [(key, *reference_quantiles(values)) for key, values in groups.items()],
    )


def test_weights_are_treated_as_row_counts():
    values = [10**6 + n // 3 for n in range(100)] + [10**6 + 30] * 60
    weighted_df = table(
        [("a", *pair) for pair in Counter(values).items()], "key string, n long, w int"
    )
    result_df = exact_percentiles(weighted_df, ["key"], "n", PERCENTS, weight="w")
    assert_rows(result_df, [("a", *reference_quantiles(values))])
