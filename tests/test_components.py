"""Test connected components against a brute-force reference that merges overlapping sets."""

import random

import pytest

from tests.helpers import row_counts, make_df
from tierhouse.operators.components import find_connected_components

pytestmark = pytest.mark.usefixtures("spark")


def assert_groups(rows):
    components = []
    for key, *values in rows:
        nodes = {
            key,
            *(
                (column_index, value)
                for column_index, value in enumerate(values)
                if value
            ),
        }
        overlapping = [component for component in components if component & nodes]
        components = [
            component for component in components if component not in overlapping
        ] + [nodes.union(*overlapping)]
    component_keys = [
        {node for node in component if isinstance(node, str)}
        for component in components
    ]
    expected = [(key, min(keys), len(keys)) for keys in component_keys for key in keys]
    assert row_counts(
        find_connected_components(
            make_df("key string, a string, b string", *rows), "key", ["a", "b"]
        )
    ) == row_counts(expected)


def test_blanks_and_cross_column_matches_do_not_create_edges():
    assert_groups(
        [
            ("k1", "1", ""),
            ("k2", None, "1"),
            ("k3", None, ""),
            ("k4", "1 ", None),
            ("k4", "1 ", None),
        ]
    )


def test_matches_brute_force_on_chain_star_and_random_graphs():
    rng = random.Random(0)
    chains = {"up": list(range(40)), "mixed": rng.sample(range(40), 40)}
    rows = [
        (f"{name}{key:02d}", f"{name}{index // 2}", f"{name}{(index + 1) // 2}")
        for name, keys in chains.items()
        for index, key in enumerate(keys)
    ]
    rows += [(key, "hub", None) for key in ("😀", "ｚ", *(f"ｚ{n}" for n in range(50)))]
    rows += [
        (f"r{rng.randrange(70)}", str(rng.randrange(150)), str(rng.randrange(150)))
        for _ in range(90)
    ]
    assert_groups(rows)
