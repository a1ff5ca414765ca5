"""Approximate indicators within their stated bounds, and cooperation networks
against a brute-force union-find."""

from __future__ import annotations

import pytest

from quarterbook.plans import network
from quarterbook.sources.inputs import read_table


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cooperation_components_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [(r.codigo_projeto, r.cnpj) for r in read_table(spark, folder, "projetos_empresas").collect()
            if r.cnpj is not None]
    by_project = {}
    for code, cnpj in rows:
        by_project.setdefault(code, set()).add(cnpj)
    find = _union_find([(min(s), c) for s in by_project.values() for c in s])
    members = {}
    for c in {c for _, c in rows}:
        members.setdefault(find(c), set()).add(c)
    projects = {root: {code for code, c in rows if find(c) == root} for root in members}
    want = {c: (root, len(ms), len(projects[root])) for root, ms in members.items() for c in ms}
    got = {r.cnpj: (r.component, r.size, r.projects) for r in network.cooperation_components(spark, folder).collect()}
    assert got == want


def test_components_of_a_chain(spark):
    """A long made-up chain a-b-c-... needs several rounds and ends in one component."""
    nodes = [f"n{i:03d}" for i in range(60)]
    edges = spark.createDataFrame([(nodes[i + 1], nodes[i]) for i in range(59)] + [("x2", "x1")], "u string, v string")
    labels = {r.node: r.component for r in network.component_labels(edges).collect()}
    assert all(labels[n] == "n000" for n in nodes[1:]) and labels["x2"] == "x1"
