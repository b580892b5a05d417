import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from docketry.mining.baskets import (
    frequent_operation_bundles,
    frequent_pairs,
    parts_used_together,
)
from docketry.mining.identity import link_vehicles, find_one_edit_edges
from docketry.mining.themes import NO_THEME, complaint_themes
from docketry.operators.components import connected_components
from tests.support import make_dataset_df, collect_sorted_rows, settings


def find_connected_components(edges):
    """Return the connected components with more than one node, computed by brute force."""
    components = []
    for edge in edges:
        overlapping = [
            component for component in components if not component.isdisjoint(edge)
        ]
        components = [
            component for component in components if component.isdisjoint(edge)
        ] + [frozenset(edge).union(*overlapping)]
    return {component for component in components if len(component) > 1}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = (
        [(n, n + 1) for n in range(1000)]
        + [(2000, n) for n in range(2000, 2300)]
        + [(9000, 9000)]
    )
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)
    ]
    # Use small Arrow batches so that the chain needs many iterations to converge.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        labels_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    components = labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert {frozenset(nodes) for _, nodes in components} == find_connected_components(
        edges
    )
    assert all(
        label in nodes and len(set(nodes)) == len(nodes) for label, nodes in components
    )


def test_one_edit_edges_yield_same_components_as_levenshtein(spark):
    rng = random.Random(2)
    names = {"".join(rng.choices("ab1:é🔧", k=rng.randint(1, 6))) for _ in range(150)}
    names_df = spark.createDataFrame([(name,) for name in names], "name string")
    pairs_df = spark.createDataFrame(list(combinations(names, 2)), "a string, b string")
    edges_df = find_one_edit_edges(names_df)
    assert edges_df.filter(F.levenshtein("a", "b") > 1).isEmpty()
    assert find_connected_components(edges_df.collect()) == find_connected_components(
        pairs_df.filter(F.levenshtein("a", "b") == 1).collect()
    )


def test_vehicle_linking_is_transitive_and_ignores_placeholders(spark):
    identifiers = [("V1", "p1"), (" v1", "P2"), ("V2", "P2 "), ("", "P1")]
    identifiers += [(None, "V1"), (None, "V1"), ("", None), (None, "TEMP")]
    identifiers += [(f"T{n}", "TEMP") for n in range(11)] + [
        (f"U{n}", "REUSED") for n in range(10)
    ]
    orders = [
        {
            "ro_number": f"{index:02}",
            "source_file": "a",
            "vin": vin,
            "license_plate": plate,
        }
        for index, (vin, plate) in enumerate(identifiers)
    ]
    linked_df = link_vehicles(make_dataset_df(spark, "ro_headers", orders))
    expected = (
        [("00", 4)] * 4
        + [("04", 2)] * 2
        + [(f"{n:02}", 1) for n in range(6, 19)]
        + [("19", 10)] * 10
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            linked_df, "ro_number", "vehicle_ro_number", "num_orders"
        )
    ] == expected


@pytest.mark.parametrize("min_shared", [2, 4])
def test_frequent_pairs_match_brute_force_counts(spark, min_shared):
    rng = random.Random(min_shared)
    baskets = [
        sorted(rng.sample(range(40), rng.choice([1, 2, 3, 3, 6, 15, 30])))
        for _ in range(30)
    ]
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    basket_items_df = spark.createDataFrame(rows, "basket int, item int")
    item_counts = Counter(item for items in baskets for item in items)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_shared
    )
    assert collect_sorted_rows(frequent_pairs(basket_items_df, min_shared)) == expected


def test_large_basket_is_fully_counted_without_pair_explosion(spark):
    """Each of the basket's 40,000 parts is on three orders, so generating all pairs would produce 800 million rows."""
    parts_df = spark.range(40_000).selectExpr(
        "explode(array('huge', concat('x', greatest(id, 1)), concat('y', greatest(id, 1)))) AS ro_number",
        "string(id) AS part_number",
    )
    assert collect_sorted_rows(parts_used_together(parts_df).drop("lift")) == [
        ("0", "1", 3, 3, 3)
    ]


def test_bundles_of_any_size_must_meet_both_support_thresholds(spark):
    baskets = [
        [*codes * 2, "", None] for codes in ["ABC"] * 3 + ["AD"] * 2 + ["E"] * 25
    ]
    rows = [
        {"ro_number": str(n), "op_code": code}
        for n, codes in enumerate(baskets)
        for code in codes
    ]
    lines_df = make_dataset_df(spark, "ro_lines", rows)
    assert collect_sorted_rows(
        frequent_operation_bundles(lines_df, min_orders=2, min_share=0.1)
    ) == [
        ("A+B", 2, 3, 0.1),
        ("A+B+C", 3, 3, 0.1),
        ("A+C", 2, 3, 0.1),
        ("B+C", 2, 3, 0.1),
    ]
    assert frequent_operation_bundles(lines_df, min_orders=6).isEmpty()


def test_complaint_themes_extract_symptoms_and_ignore_filler_text(spark):
    # The complaints are synthetic test data.
    symptoms = [
        "green puddle in the driveway",
        "rattle in the cabin",
        "will not start",
        "harsh shift",
    ]
    prefixes = ["Customer states ", "Owner reports ", ""]
    suffixes = [" after rain", " when cold", ""]
    variants = product(prefixes, symptoms, suffixes, range(4))
    lines = [
        {
            "ro_number": symptom if copy_index else "0",
            "op_code": symptom[:2],
            "complaint": prefix + symptom + suffix,
        }
        for prefix, symptom, suffix, copy_index in variants
    ]
    lines += [
        {"ro_number": "0", "complaint": text}
        for text in ("one of a kind", "???", " ", None)
    ]
    orders = [
        {"ro_number": "harsh shift", "source_file": "a", "make": "M", "model": "Lemon"}
    ]
    themes_df = complaint_themes(
        make_dataset_df(spark, "ro_headers", orders),
        make_dataset_df(spark, "ro_lines", lines),
    )
    assert dict(collect_sorted_rows(themes_df, "theme", "theme_complaints")) == {
        **dict.fromkeys(symptoms, 36),
        NO_THEME: 2,
    }
    lift = pytest.approx(146 / 36)
    assert collect_sorted_rows(themes_df.filter("model = 'Lemon'")) == [
        ("harsh shift", "M", "Lemon", 27, 36, 1.0, lift)
    ]
