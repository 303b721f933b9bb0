from hashlib import sha256

import pytest

from creditflow.llm.merkle import prove_rows

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, now STRING, size INT, tree INT"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels(nodes):
    found = [nodes]
    while len(nodes) > 1:
        nodes = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        found.append(nodes)
    return found


def climb(tree, place, now):
    proof = []
    for nodes in tree[:-1]:
        start = place // 8 * 8
        run = nodes[start : start + 8]
        proof += run[: place - start] + run[place - start + 1 :]
        run[place - start] = now
        now, place = h(*run), place // 8
    return proof, now


def brute_force(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1]))) for lang in langs]
    trees = [levels([leaf(r, r[1]) for r in g]) for g in groups]
    upper = levels([t[-1][0] for t in trees])
    for number, (group, tree) in enumerate(zip(groups, trees)):
        for place, row in enumerate(group):
            proof, now = climb(tree, place, leaf(row, row[5]))
            above, now = climb(upper, number, now)
            yield row[0], tree[0][place], tree[-1][0], upper[-1][0], h(*proof, *above), now, now == upper[-1][0]


@pytest.mark.parametrize("sizes", [[1], [8], [9], [600, 65, 1, 0, 8], [3] * 11, [1, 1]])
def test_proofs_equal_brute_force(spark, sizes):
    rows = [(lang * 1000 + i, f"Text {i}", f"l{lang}" if lang else None, "é" if i % 2 else None, i, f"text {i}" if i % 3 == 0 else f"Text {i}", 0, 0) for lang, size in enumerate(sizes) for i in range(size)]
    if len(rows) > 500:  # repeated rows, and rows that lack everything
        rows += [rows[5], rows[5], (None,) * 8, (None,) * 8, (7, "", "l1", None, 0, None, 0, 0)]
    got = prove_rows(spark.createDataFrame(rows, SCHEMA).repartition(3), "now").collect()
    key = repr
    assert sorted(map(tuple, got), key=key) == sorted(brute_force(rows), key=key)
    assert {r.verified for r in got} == {False, True} or len(rows) < 3


def test_untouched_and_missing_rows(spark):
    docs = spark.createDataFrame([(i, "t", "en", None, 1, None, 0, 0) for i in range(20)], SCHEMA)
    assert all(r.verified for r in prove_rows(docs).collect())
    assert prove_rows(docs.limit(0)).collect() == []
