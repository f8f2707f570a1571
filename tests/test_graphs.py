"""Connected components against a plain union-find."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lotpulse.operators.graphs import component_sizes, connected_components, star_links


def union_find(nodes, links):
    parent = {n: n for n in nodes}
    for a, b in links:
        parent.setdefault(a, a)
        parent.setdefault(b, b)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


codes = st.sampled_from([f"{i:05d}" for i in range(12)])


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(codes, min_size=1, max_size=8, unique=True), st.lists(st.tuples(codes, codes), max_size=12))
def test_components_match_union_find(spark, nodes, links):
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    link_df = spark.createDataFrame(links, "src string, dst string")
    got = {r["node"]: (r["component"], r["size"]) for r in component_sizes(connected_components(node_df, link_df)).collect()}
    assert got == union_find(nodes, links)


def test_shared_values_link_through_a_hub(spark):
    pairs = spark.createDataFrame(
        [("03", "x"), ("01", "x"), ("02", "x"), ("04", None), ("05", "y")], "code string, name string")
    links = {(r["src"], r["dst"]) for r in star_links(pairs, "code", "name").collect()}
    assert links == {("01", "01"), ("02", "01"), ("03", "01"), ("05", "05")}
