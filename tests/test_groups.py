"""Communities of tickers against the rules that a good division keeps."""

import collections
import itertools

import pytest

from tickerlens.operators.communities import communities
from tickerlens.plans import audits, groups


def modularity(links, community):
    total = sum(links.values())
    inside, degrees = collections.Counter(), collections.Counter()
    for (a, b), weight in links.items():
        degrees[community[a]] += weight
        degrees[community[b]] += weight
        inside[community[a]] += weight * (community[a] == community[b])
    return sum(inside[c] / total - (degrees[c] / (2 * total)) ** 2 for c in degrees)


def assert_settled(links, community):
    """Each community is connected, and neither moving a node nor merging two communities raises the modularity."""
    members = collections.defaultdict(set)
    for node, name in community.items():
        members[name].add(node)
    near = collections.defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    for name, nodes in members.items():
        assert name == min(nodes)
        reached, todo = {name}, [name]
        while todo:
            new = (near[todo.pop()] & nodes) - reached
            reached |= new
            todo += new
        assert reached == nodes
    now = modularity(links, community) + 1e-9
    for node in community:
        for target in {community[n] for n in near[node]} | {"a new one"}:
            assert modularity(links, {**community, node: target}) <= now
    for a, b in itertools.combinations(members, 2):
        assert modularity(links, {n: a if c == b else c for n, c in community.items()}) <= now


@pytest.mark.parametrize("count", [4, 10])
def test_linked_groups_are_found(spark, count):
    names = [[f"T{g}{i}" for i in range(5)] for g in range(count)]
    links = [pair for group in names for pair in itertools.combinations(group, 2)]
    links += [(names[g][0], names[(g + 1) % count][g % 5]) for g in range(count)]
    rows = spark.createDataFrame([(*sorted(pair), 3) for pair in links], "a string, b string, weight long")
    assert {r.node: r.community for r in communities(rows).collect()} == {n: group[0] for group in names for n in group}
    assert communities(rows.limit(0)).count() == 0


def test_no_single_step_improves_ticker_communities(spark, sf0001):
    links = {(r.Ticker_A, r.Ticker_B): r.Articles for r in audits.related_ticker_pairs(spark, sf0001).collect()}
    rows = groups.ticker_communities(spark, sf0001).collect()
    community = {r.Ticker: r.Community_ID for r in rows}
    assert len(rows) == len(community) and community.keys() == {t for pair in links for t in pair}
    assert all(r.Members == list(community.values()).count(r.Community_ID) for r in rows)
    assert_settled(links, community)
