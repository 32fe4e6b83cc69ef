"""Tests for fuzzy matching, connected components and root resolution."""

import random
import re
from itertools import combinations, pairwise, product

from quayside.operators.graph import connected_components, resolve_roots
from quayside.operators.similarity import pairs_within_one_edit
from quayside.queries import customers
from quayside.queries.statements import with_shared_views
from tests.brute_force import edit_distance_within_one
from tests.support import assert_rows, run_sql


def brute_force_similar_pairs(records):
    pairs = [
        (a, b, edit_distance_within_one(left, right))
        for (a, left), (b, right) in combinations(sorted(records), 2)
    ]
    return [pair for pair in pairs if pair[2] is not None]


def test_every_pair_within_one_edit_is_found_once(table):
    texts = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("ab\N{GRINNING FACE}", repeat=length)
    ]
    long_text = "xy" * 10_000
    records = list(
        enumerate(
            [
                *texts,
                *["ab"] * 7,
                long_text,
                long_text + "z",
                "z" + long_text[1:],
                long_text[::-1],
            ],
            start=-5,
        )
    )
    pairs = pairs_within_one_edit(
        table("id bigint, name string", *records, (99, None)),
        "id",
        "name",
        block_size=3,
    )
    assert_rows(pairs, brute_force_similar_pairs(records))


def test_similar_customer_names_match_brute_force(spark, folder):
    names = run_sql(
        with_shared_views(
            "SELECT customer_id, coalesce(customer_name, '') FROM current_customers"
        ),
        folder,
    )
    normalized_names = [
        (key, re.sub("[ \t\N{NO-BREAK SPACE}]", "", name.lower()))
        for key, name in names
    ]
    expected = brute_force_similar_pairs(
        [(key, name) for key, name in normalized_names if len(name) >= 6]
    )
    assert expected
    assert_rows(customers.similar_customer_names(spark, folder), expected)


def test_chain_star_and_cycle_each_form_one_connected_component(table):
    chain = random.Random(1).sample(range(100), 100)
    star_edges = [(500, leaf) for leaf in range(200, 300)]
    edges = [
        *pairwise(chain),
        *star_edges,
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-3, -1),
        (7, 7),
        (7, None),
    ]
    expected = [(node, 0) for node in chain] + [
        (node, 200) for node in (500, *range(200, 300))
    ]
    assert_rows(
        connected_components(table("a bigint, b bigint", *edges)),
        [*expected, (-1, -3), (-2, -3), (-3, -3)],
    )


def test_resolve_roots_handles_chains_dangling_references_and_cycles(table):
    chain = [(0, None)] + [(node, node - 1) for node in range(1, 40)]
    dangling = [(50, 404), (51, 50)]
    cycles = [(60, 60), (61, 62), (62, 63), (63, 61), (64, 61)]
    assert_rows(
        resolve_roots(
            table("id bigint, next bigint", *chain, *dangling, *cycles), "id", "next"
        ),
        [(node, 0, node, "leads_to_root" if node else "root") for node, _ in chain]
        + [(node, None, None, "dangling") for node, _ in dangling]
        + [(node, None, None, "cycle") for node, _ in cycles],
    )
