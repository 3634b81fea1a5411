"""Dataset manifests against a tree built level by level. All rows are made up for the test."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from demandlens.llm import merkle

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, received string, proof string, tree string, place string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reduce_tree(digests):
    """Root, and for each leaf what stands left and right of its node on every level."""
    proofs, level, at = [[] for _ in digests], digests, list(range(len(digests)))
    while len(level) > 1:
        for leaf, k in enumerate(at):
            first = k // 3 * 3
            proofs[leaf].append(("".join(level[first:k]), "".join(level[k + 1 : first + 3])))
        level = [digest("".join(level[k : k + 3])) for k in range(0, len(level), 3)]
        at = [k // 3 for k in at]
    return level[0], proofs


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    subtrees, found = {}, []
    for name in names:
        groups[name].sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row[:3])))
        subtrees[name] = reduce_tree([leaf_of(row[:3]) for row in groups[name]])
    root, above = reduce_tree([subtrees[name][0] for name in names])
    for name, upper in zip(names, above):
        subroot, proofs = subtrees[name]
        for row, proof in zip(groups[name], proofs):
            folded = leaf_of([row[0], row[1], row[3]])
            for left, right in proof + upper:
                folded = digest(left + folded + right)
            siblings = digest("".join(left + right for left, right in proof + upper))
            found.append((row[0], leaf_of(row[:3]), subroot, root, siblings, folded, folded == root))
    return sorted(found, key=repr)


def verified(spark, rows):
    table = spark.createDataFrame([(*row, "p", "t", "x") for row in rows], SCHEMA)
    return merkle.verify_copy(table, COLUMNS, {"text": "received"}, "source", "doc_id")


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 1}, {"a": 4, "é": 9, "": 3, None: 10}, {"hot": merkle.BLOCK + 200, "b": 2}])
def test_manifest_equals_tree_built_by_level(spark, sizes):
    rows = []
    for source, size in sizes.items():
        for _ in range(size):
            number = (len(rows) * 7919) % 100_003
            text = None if number % 11 == 0 else f"line {number}\nmore é"
            rows.append((number, source, text, text.replace("\n", "") if text and number % 2 else text))
    assert sorted(map(tuple, verified(spark, rows).collect()), key=repr) == expected(rows)


def test_repeated_rows_missing_ids_and_long_texts(spark):
    rows = [(None, None, None, None), (5, "s", "w " * 200_000, "w"), *[(7, "s", "same", "same")] * 4]
    assert sorted(map(tuple, verified(spark, rows).collect()), key=repr) == expected(rows)


def test_empty_table_gives_no_rows(spark):
    assert verified(spark, []).collect() == []


def test_proof_holds_the_neighbours(spark):
    table = spark.createDataFrame([(k, "s") for k in range(3)], "doc_id long, source string")
    leaf = merkle.row_digest(["doc_id"])
    middle = merkle.dataset_manifest(table, leaf, "source", "doc_id", [F.col("doc_id")]).where("doc_id = 1").first()
    assert [tuple(step) for step in middle["proof"]] == [(digest("1:0"), digest("1:2"))]
