"""Test graph algorithms and the similarity join against brute-force reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from hourloom.operators import graph, relations
from hourloom.operators.near_names import find_similar_names
from hourloom.plans.inputs import Inputs
from hourloom.plans.relations.jobs import project_name_variants
from tests.builders import doc, frame, collect_sorted


def build_pointer_graphs():
    rng = random.Random(3)
    ids = [f"n{n:03d}" for n in rng.sample(range(999), 300)]
    chain = dict(zip(ids[:150], ids[1:150]))
    cycle = dict(zip(ids[150:187], [*ids[151:187], ids[150]]))
    tail = dict(zip(ids[187:230], [*ids[188:230], ids[160]]))
    return {
        "long chain, long loop with a tail, self loop": {
            **chain,
            **cycle,
            **tail,
            ids[240]: ids[240],
        },
        "random": {node: rng.choice(ids) for node in ids if rng.random() < 0.93},
        "star": dict.fromkeys(ids[1:], ids[0]),
        "loops only": {"a": "b", "b": "c", "c": "d", "d": "a", "x": "y", "y": "x"},
    }


def traverse_pointers(pointers, node):
    """Return the path starting at `node` and whether it terminates without a cycle."""
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = pointers.get(node)
    return path, node is None


@pytest.mark.parametrize("shape", build_pointer_graphs())
def test_resolve_pointer_chains(spark, shape):
    pointers = build_pointer_graphs()[shape]
    traversals = {node: traverse_pointers(pointers, node) for node in pointers}
    expected = [
        (node, path[-1], len(path) - 1) if terminates else (node, None, None)
        for node, (path, terminates) in traversals.items()
    ]
    actual_df = graph.resolve_pointer_chains(
        spark.createDataFrame(list(pointers.items()), "node STRING, target STRING")
    )
    assert collect_sorted(actual_df) == sorted(expected)


@pytest.mark.parametrize("shape", build_pointer_graphs())
def test_subtree_totals(spark, shape):
    parents = build_pointer_graphs()[shape]
    weights = {
        node: n * n - 50 for n, node in enumerate(sorted({*parents, *parents.values()}))
    }
    counts, sums = Counter(), Counter()
    for node, weight in weights.items():
        for ancestor in traverse_pointers(parents, node)[0]:
            counts[ancestor] += 1
            sums[ancestor] += weight
    rows = [(node, parents.get(node), weight) for node, weight in weights.items()]
    actual_df = graph.subtree_totals(
        spark.createDataFrame(rows, "node STRING, parent STRING, weight BIGINT")
    )
    assert collect_sorted(actual_df, "node", "nodes", "weight") == [
        (node, counts[node], sums[node]) for node in weights
    ]


def test_connected_components(spark):
    rng = random.Random(5)
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(-7, n) for n in range(500, 700)]
        + [(900, 900)]
    )
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    components = []
    for edge in [{a, b} for a, b in edges if a != b]:
        components = [c for c in components if not c & edge] + [
            edge.union(*[c for c in components if c & edge])
        ]
    actual_df = graph.connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    )
    assert collect_sorted(actual_df) == sorted(
        (node, min(component)) for component in components for node in component
    )


def test_tiling_does_not_change_collaborator_pairs(spark, awkward_dir):
    entries_df = Inputs(spark, awkward_dir).entries()
    tiled_df = relations.find_collaborator_pairs(entries_df, tile_people=2)
    assert collect_sorted(tiled_df) == collect_sorted(
        relations.find_collaborator_pairs(entries_df)
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_find_similar_names_matches_brute_force(cluster_like):
    rng = random.Random(7)

    def apply_random_edits(name):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", "a", "é", "🚀"])
                + name[pos + rng.randrange(2) :]
            )
        return name

    names = {
        ("short", "".join(rng.choices("ab🚀", k=rng.randrange(7)))) for _ in range(250)
    }
    names |= {
        ("crowded", "ops " + "".join(rng.choices("abcdef", k=rng.randrange(3, 6))))
        for _ in range(250)
    }
    names |= {
        ("long", apply_random_edits("maintenance and field service")) for _ in range(80)
    }
    pairs = [
        (s, a, b, edit_distance(a, b))
        for (s, a), (t, b) in combinations(sorted(names), 2)
        if s == t
    ]
    actual_df = find_similar_names(
        cluster_like.createDataFrame(sorted(names), "scope STRING, name STRING")
    )
    assert collect_sorted(actual_df) == [pair for pair in pairs if pair[3] <= 2]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_project_name_variants(spark, request, data):
    data_dir = request.getfixturevalue(data)
    docs_df = Inputs(spark, data_dir).read("task_docs")
    docs = collect_sorted(
        docs_df, "doc_pos", "task_list.id", "task_space.id", "task_list.name"
    )
    task_lists = sorted(
        row for row in {row[1]: row[1:] for row in docs}.values() if None not in row
    )
    expected = []
    for (id_a, space_a, name_a), (id_b, space_b, name_b) in combinations(task_lists, 2):
        if space_a == space_b and name_a != name_b:
            distance = edit_distance(
                *[
                    re.sub(" +", " ", name.lower().strip(" "))
                    for name in (name_a, name_b)
                ]
            )
            expected += [(space_a, id_a, id_b, name_a, name_b, distance)] * (
                distance <= 2
            )
    assert expected
    assert collect_sorted(project_name_variants(spark, data_dir)) == sorted(expected)


def test_identically_named_lists_match_variants_but_not_each_other(spark):
    names = ["Équipe  ops", "Équipe  ops", " équipe OPS ", "equipe\tops"]
    docs_df = frame(
        spark,
        "task_docs",
        [doc(n, f"t{n}", name, f"l{n}") for n, name in enumerate(names)],
    )
    assert collect_sorted(
        relations.find_name_variants(docs_df), "list_a", "list_b", "edits"
    ) == [
        ("l0", "l2", 0),
        ("l0", "l3", 2),
        ("l1", "l2", 0),
        ("l1", "l3", 2),
        ("l2", "l3", 2),
    ]
