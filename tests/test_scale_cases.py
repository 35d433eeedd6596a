"""Tables stored as folders, components of small graphs, and numbers at the edge of their type."""

import random
from streamloom.operators.projections import pair_expand
from streamloom.plans.components import connected_components


def test_components_of_random_graphs(spark):
    rng = random.Random(5)
    graphs = [[("c", "g"), ("e", "g"), ("e", "l"), ("d", "l")]]
    graphs += [[(rng.choice("abcdefghij"), rng.choice("abcdefghij")) for _ in range(rng.randrange(1, 12))] for _ in range(60)]
    edges = [(f"{i:02}{a}", f"{i:02}{b}") for i, graph in enumerate(graphs) for a, b in graph]
    label = {x: x for pair in edges for x in pair}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    nodes = spark.createDataFrame([(x,) for x in label], "id string")
    got = connected_components(nodes, spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {r.id: r.component for r in got} == label


def test_largest_number_wraps(spark):
    df = spark.createDataFrame([(2**63 - 1,), (4,)], "n long")
    assert sorted(r.value for r in pair_expand(df).collect()) == [-2**63, 4, 5, 2**63 - 1]
