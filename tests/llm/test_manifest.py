from hashlib import sha256

import pytest

from lotpulse.llm.manifest import Block, corpus_proofs, layout

FIELDS = "doc_id long, text string, lang string, source string, n_chars long, received string"


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    i, text, lang, source, n_chars = row
    values = [None if v is None else str(v) for v in (i, source, lang, n_chars, text)]
    return h("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes):
    """The root over some nodes, and every node's ``(before, after)`` siblings on the way to it."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
    root, above = tree([h("".join(r)) for r in runs])
    return root, [[("".join(r[:k]), "".join(r[k + 1 :])), *above[n]] for n, r in enumerate(runs) for k in range(len(r))]


def plain_proofs(rows):
    """All trees at once, in memory."""
    sources = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(r[:5]))):
        sources.setdefault(row[3], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: tree([leaf(r[:5]) for r in sources[s]]) for s in order}
    root, above = tree([built[s][0] for s in order])
    out = []
    for s, upper in zip(order, above, strict=True):
        for row, way in zip(sources[s], built[s][1], strict=True):
            steps = way + upper
            folded = leaf((row[0], row[5], *row[2:5]))
            for before, after in steps:
                folded = h(before + folded + after)
            out.append((row[0], leaf(row[:5]), built[s][0], root, h("".join(a + b for a, b in steps)), folded, folded == root))
    return out


def test_all_hashes_equal_trees_built_in_memory(spark):
    rows = [(i, f"Text {i}", "en", f"site{i % 3}" if i % 7 else "hot", i, f"Text {i}") for i in range(700)]
    rows += [(2000 + i, "ß" * i, None, None, i, "other") for i in range(17)]
    rows += [(3000, None, "en", "site1", None, None), (3001, "", "en", "é", 0, ""), (3002, "a", "en", "~", 1, None)]
    rows += [(5, "Text 5", "en", "site2", 5, "Text 5")] * 2
    frame = spark.createDataFrame(rows, FIELDS)
    got = corpus_proofs(frame, {"text": "received"}).collect()
    assert sorted(map(tuple, got)) == sorted(plain_proofs(rows))
    assert {r.doc_id for r in got if not r.verified} == {*range(2000, 2017), 3002}


@pytest.mark.parametrize("sources", [1, 40])
def test_tall_trees_over_several_tiers_of_blocks(spark, sources):
    rows = [(i, "t", "en", f"s{i % sources}", 1, "t") for i in range(300)]
    got = corpus_proofs(spark.createDataFrame(rows, FIELDS), height=1).collect()
    assert sorted(map(tuple, got)) == sorted(plain_proofs(rows))


def test_nodes_of_a_run_lie_together():
    assert [len(level) for level in layout(4)] == [1, 16, 256, 4096]
    assert sorted(p for level in layout(4) for p in level) == list(range(4369))
    # Below the upper half, each parent is followed by its 16 children.
    parents, children = layout(4)[2:]
    assert (children.reshape(256, 16) == parents[:, None] + range(1, 17)).all()


def test_an_incomplete_last_run():
    digests = [bytes([i]) * 32 for i in range(17)]
    block = Block.over(2, digests)
    lone = h(digests[16].hex())
    assert block.root().hex() == h(h("".join(d.hex() for d in digests[:16])) + lone)
    assert dict(block.proofs(["x", "y"]))[16] == ["", "", h("".join(d.hex() for d in digests[:16])), "", "x", "y"]


def test_an_empty_table_has_no_proofs(spark):
    assert corpus_proofs(spark.createDataFrame([], FIELDS)).count() == 0
