from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import isnull

from landloom.llm import merkle_manifest
from landloom.llm.merkle_manifest import Manifest, write_manifest
from tests.llm.corpus import documents, generate_text, records, with_conflicting_columns
from tests.support import FORCE_SHUFFLE_SETTINGS, settings, collect_sorted_tuples


def sha256_hex(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(doc_id, text=None, lang=None, source=None, n_chars=None) -> str:
    fields = (doc_id, source, lang, n_chars, text)
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)
    )


def reference_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root and the inclusion proof for each leaf."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for leaf, proof in enumerate(proofs):
            parent, offset = divmod(leaf // leaves_per_node, arity)
            before = sibling_groups[parent][:offset]
            after = sibling_groups[parent][offset + 1 :]
            proof.append({"before": "".join(before), "after": "".join(after)})
        nodes, leaves_per_node = [
            sha256_hex(*siblings) for siblings in sibling_groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def reference_proofs(rows: list[tuple], arity: int = 8) -> list[dict]:
    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
        )

    ordered = sorted(rows, key=lambda row: (sort_key(row), reference_leaf_hash(*row)))
    groups = [list(group) for _, group in groupby(ordered, lambda row: row[2])]
    trees = [
        reference_merkle_tree([reference_leaf_hash(*row) for row in group], arity)
        for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        dict(
            doc_id=row[0],
            leaf=reference_leaf_hash(*row),
            subroot=subroot,
            root=root,
            proof=proof + subroot_proof,
        )
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


@pytest.fixture(scope="module")
def rows():
    sizes = {
        None: 9,
        "": 1,
        "aa": 8,
        "Zz": 65,
        "é": 2,
        "ｱ": 1,
        "😀": 64,
        "big": 600,
        "x": 7,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    regular_rows = [
        (n * 37 % 1009 - 5, generate_text(3, n), lang, "web", n)
        for n, lang in enumerate(langs)
    ]
    edge_cases = [
        (None, None, "x"),
        (None, "", "x"),
        (2**63 - 1, "é" * 300_000, "big", "-"),
    ]
    return [
        *regular_rows,
        *edge_cases,
        regular_rows[100],
        (regular_rows[101][0], "a reused id", "big"),
    ]


@pytest.fixture(scope="module")
def manifest(spark, rows, tmp_path_factory):
    corpus = with_conflicting_columns(
        documents(spark, rows), "group", "entry", "tree", "leaf", "piece"
    )
    path = str(tmp_path_factory.mktemp("manifest"))
    write_manifest(corpus, path)
    return Manifest(spark, path)


def test_proofs_match_reference_merkle_tree(manifest, rows):
    expected = reference_proofs(rows)
    assert sorted(records(manifest.proofs()), key=str) == sorted(expected, key=str)
    assert manifest.root == expected[0]["root"]


def test_sibling_groups_stay_intact_with_small_blocks_and_no_broadcast(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(merkle_manifest, "_RUNS_PER_BLOCK", 2)
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        written_manifest = write_manifest(
            documents(spark, rows[:45]).repartition(3), str(tmp_path), arity=3
        )
        actual = records(written_manifest.proofs())
    assert sorted(actual, key=str) == sorted(reference_proofs(rows[:45], 3), key=str)


def test_only_unchanged_manifest_rows_pass_verification(spark, manifest, rows):
    # Synthetic examples of tampered rows.
    tampered = [
        (rows[0][0], "forged", *rows[0][2:]),
        (*rows[9][:3], "mail", 9),
        (None, "new", "x"),
    ]
    modified_df = with_conflicting_columns(
        documents(spark, [*rows[10:], *tampered, (5000, "unlisted")]), "offered"
    )
    result_df = manifest.verify(modified_df)
    assert result_df.count() == len(rows) - 10 + 4
    failed_df = result_df.filter("NOT verified").select("doc_id", isnull("folded_root"))
    assert set(collect_sorted_tuples(failed_df)) == {
        *((row[0], False) for row in tampered),
        (5000, True),
    }
    assert collect_sorted_tuples(
        manifest.missing_from(modified_df), "doc_id"
    ) == sorted(row[:1] for row in rows[:10])


def test_single_leaf_is_root_and_manifest_cannot_be_overwritten(spark, tmp_path):
    corpus = documents(spark, [(1, "alone", "aa")])
    (row,) = records(write_manifest(corpus, str(tmp_path)).verify(corpus))
    assert (
        row["root"]
        == row["subroot"]
        == row["folded_root"]
        == reference_leaf_hash(1, "alone", "aa")
    )
    assert row["proof"] == [] and row["verified"]
    with pytest.raises(FileExistsError):
        write_manifest(corpus, str(tmp_path))


def test_empty_manifest_has_no_root(spark, tmp_path):
    empty_manifest = write_manifest(documents(spark, []), str(tmp_path))
    assert empty_manifest.root is None and empty_manifest.proofs().isEmpty()
    assert collect_sorted_tuples(
        empty_manifest.verify(documents(spark, [(1, "a")])), "doc_id", "verified"
    ) == [(1, False)]
