"""Reachability and connected components against plain-Python brute force."""

import random

import pytest

from gridloom.operators.graph import connected_components, reachability
from gridloom.plans.topology import commodity_reachability, network_components


def brute_reachability(inputs, outputs):
    ins, producers = {}, set()
    for t, m, f in inputs:
        ins.setdefault((t, m), set()).add(f)
    for t, m, f in outputs:
        producers.add((t, m))
    depth = {}
    while True:
        new = {}
        for t, m, f in outputs:
            need = ins.get((t, m), set())
            if all(x in depth for x in need):
                level = 1 + max((depth[x] for x in need), default=0)
                new[f] = min(new.get(f, level), level)
        if new == depth:
            return depth
        depth = new


def brute_components(links):
    adj = {}
    for t, f in links:
        adj.setdefault(("technology", t), set()).add(("fuel", f))
        adj.setdefault(("fuel", f), set()).add(("technology", t))
    seen, out = set(), {}
    for node in adj:
        if node in seen:
            continue
        comp, stack = [], [node]
        seen.add(node)
        while stack:
            n = stack.pop()
            comp.append(n)
            for m in adj[n]:
                if m not in seen:
                    seen.add(m)
                    stack.append(m)
        label = min(n[1] for n in comp)
        for n in comp:
            out[n] = (label, len(comp))
    return out


def test_reachability_matches_brute_force_on_random_graphs(spark):
    rnd = random.Random(7)
    for _ in range(3):
        fuels = [f"F{i}" for i in range(12)]
        inputs, outputs = set(), set()
        for t in range(15):
            m = rnd.choice([1, 2, None])  # a missing mode is a mode of its own
            for f in rnd.sample(fuels, rnd.choice([0, 1, 2])):
                inputs.add((f"T{t}", m, f))
            outputs.add((f"T{t}", m, rnd.choice(fuels)))
        schema = "technology string, mode int, fuel string"
        got = {r.fuel: r.depth for r in reachability(spark.createDataFrame(sorted(inputs, key=repr), schema),
                                                     spark.createDataFrame(sorted(outputs, key=repr), schema)).collect()}
        assert got == brute_reachability(inputs, outputs)


def test_components_match_brute_force(spark):
    rnd = random.Random(3)
    # Made-up network; 'X' is both a technology and a fuel name, which are different nodes.
    links = {(f"T{rnd.randint(0, 20)}", f"F{rnd.randint(0, 25)}") for _ in range(30)} | {("X", "X"), ("X", "F99")}
    got = {(r.node_kind, r.name): (r.component, r.size)
           for r in connected_components(spark.createDataFrame(sorted(links), "technology string, fuel string")).collect()}
    assert got == brute_components(links)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_base_model_network_jobs_match_brute_force(spark, data_dir, folder):
    from gridloom.plans.base import ratio_edges
    from gridloom.sources.tables import Inputs
    from pyspark.sql import functions as F

    root = f"{data_dir}/{folder}"
    edges = ratio_edges(Inputs(spark, root).base_rows).filter(
        F.col("technology").isNotNull() & F.col("fuel").isNotNull()).collect()
    live = [e for e in edges if e.value is not None and e.value != 0]
    ins = {(e.technology, e.mode_of_operation, e.fuel) for e in live if e.table_name == "InputActivityRatio"}
    outs = {(e.technology, e.mode_of_operation, e.fuel) for e in live if e.table_name == "OutputActivityRatio"}
    depth = brute_reachability(ins, outs)
    got = {r.fuel: (r.reachable, r.depth) for r in commodity_reachability(spark, root).collect()}
    assert got == {f: (f in depth, depth.get(f)) for f in {e.fuel for e in live}}
    comps = brute_components({(e.technology, e.fuel) for e in edges})
    got = {(r.node_kind, r.name): (r.component, r.size) for r in network_components(spark, root).collect()}
    assert got == comps
