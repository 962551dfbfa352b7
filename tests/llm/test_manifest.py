"""The document modifications in this file are synthetic test data."""

import hashlib
from itertools import batched, groupby

import pytest
from pyspark.sql import functions as F

from meterwell.llm.documents import ascii_lower
from meterwell.llm.manifest import (
    Layout,
    Manifest,
    audit_corpus,
    build_manifest,
    add_proofs,
    verify_proofs,
)
from meterwell.llm.reports import manifest_audit
from meterwell.llm.tables import SCHEMAS, read_corpus_table
from meterwell.sources.tables import create_literal_table
from tests.llm.corpus import sort_rows, read_rows, write_corpus
from tests.support import physical_plan, collect_sorted_rows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(digests, fan_out):
    """Return the Merkle root and each digest's proof: its left and right siblings at every level."""
    if len(digests) == 1:
        return digests[0], [[]]
    batches = [list(batch) for batch in batched(digests, fan_out)]
    root, parent_paths = build_merkle_tree(
        [sha256_hex(*batch) for batch in batches], fan_out
    )
    return root, [
        [(batch[:i], batch[i + 1 :]), *path]
        for batch, path in zip(batches, parent_paths)
        for i in range(len(batch))
    ]


def reference_proofs(rows, fan_out=8):
    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf_of(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf_of, group)), fan_out) for group in groups
    ]
    root, upper_paths = build_merkle_tree([subroot for subroot, _ in subtrees], fan_out)
    for group, (subroot, paths), upper_path in zip(
        groups, subtrees, upper_paths, strict=True
    ):
        yield from (
            (row, subroot, root, path + upper_path)
            for row, path in zip(group, paths, strict=True)
        )


def compute_root_from_proof(digest, proof):
    for before, after in proof:
        digest = sha256_hex(*before, digest, *after)
    return digest


def table(spark, rows):
    reordered = [
        (doc_id, text, lang, source, n_chars)
        for doc_id, source, lang, n_chars, text in rows
    ]
    return create_literal_table(spark, reordered, SCHEMAS["documents"])


def test_manifest_audit_matches_reference(spark, corpus):
    expected = []
    for row, subroot, root, proof in reference_proofs(
        read_rows(corpus, "documents", *FIELDS)
    ):
        doc_id, text = row[0], row[-1]
        if doc_id is not None and text and doc_id % 2 == 0:
            text = text.encode().lower().decode()
        computed_root = compute_root_from_proof(leaf_of((*row[:-1], text)), proof)
        siblings = [digest for before, after in proof for digest in before + after]
        expected.append(
            (
                doc_id,
                leaf_of(row),
                subroot,
                root,
                sha256_hex(*siblings),
                computed_root,
                computed_root == root,
            )
        )
    docs = read_corpus_table(spark, corpus, "documents")
    modified_docs = docs.withColumn(
        "text", F.when(docs.doc_id % 2 == 0, ascii_lower("text")).otherwise(docs.text)
    )
    assert sort_rows(manifest_audit(docs, modified_docs)) == sort_rows(expected)


def test_single_row_root_equals_leaf_hash(spark):
    docs = table(spark, [(7, None, "fr", -1, "Été")])
    root = hashlib.sha256("1:7-2:fr2:-15:Été".encode()).hexdigest()
    assert sort_rows(audit_corpus(build_manifest(docs), docs)) == [
        (7, root, root, root, root, [], True)
    ]


def test_deep_trees_with_skewed_group_and_doc_id(spark, like_a_cluster, configure):
    configure({"spark.sql.cteRecursionRowLimit": "10"})
    rows = [(doc_id, "web", "en", 1, "A") for doc_id in range(82)] + [
        (None, "web", "en", 1, "B")
    ] * 60
    rows += [
        (1000 * size + offset, "web", f"é{size}", 1, "C")
        for size in range(1, 11)
        for offset in range(size)
    ]
    docs = table(spark, rows).withColumns(
        dict.fromkeys(["digest", "group", "copy", "position", "a.b"], F.lit("mine"))
    )
    audit_df = audit_corpus(build_manifest(docs, layout=Layout(fan_out=3)), docs)
    assert "UnionLoop" in physical_plan(audit_df)
    actual = [
        (row.doc_id, row.subroot, row.root, [*map(tuple, row.proof)], row.verified)
        for row in audit_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (row[0], *rest, True) for row, *rest in reference_proofs(rows, 3)
    )


def test_stored_manifest_detects_modified_deleted_and_added_rows(spark, tmp_path):
    rows = [(doc_id, "web", "ab"[doc_id % 2], 4, "Text") for doc_id in range(20)]
    path = str(tmp_path / "manifest")
    manifest = build_manifest(table(spark, rows), path)
    with pytest.raises(FileExistsError):
        build_manifest(table(spark, rows[1:]), path)
    modified_rows = [
        (0, "web", "a", 4, "text"),
        (1, "web", "a", 4, "Text"),
        (2, "web", "a", None, "Text"),
    ]
    modified_docs = table(
        spark, [*modified_rows, *rows[4:], rows[4], (99, "web", "a", 4, "Text")]
    )
    audit_rows = audit_corpus(
        Manifest(spark.read.parquet(path)), modified_docs
    ).collect()
    failures = [
        (row.doc_id, bool(row.leaf), bool(row.folded_root))
        for row in audit_rows
        if not row.verified
    ]
    deleted_and_added = [(3, True, False), (4, False, False), (99, False, False)]
    assert (
        sorted(failures)
        == [(doc_id, True, True) for doc_id in range(3)] + deleted_and_added
    )
    assert len(audit_rows) == 22
    assert {
        compute_root_from_proof(row.leaf, row.proof) for row in audit_rows if row.leaf
    } == {manifest.root()}

    edges = manifest.nodes.alias("child").join(
        manifest.nodes.alias("up"), F.col("child.parent") == F.col("up.node")
    )
    is_listed_in_parent = F.substr(
        "up.children", 32 * F.col("child.place") + 1, F.lit(32)
    ) == F.col("child.digest")
    assert collect_sorted_rows(
        edges.groupBy(is_listed_in_parent.alias("listed")).count()
    ) == [(True, manifest.nodes.count() - 1)]


def test_shard_proofs_match_reference_and_verify_without_manifest(
    spark, odd_corpus, tmp_path
):
    docs = read_corpus_table(spark, odd_corpus, "documents")
    first_proofs = {}
    for row, _, _, proof in reference_proofs(
        read_rows(odd_corpus, "documents", *FIELDS)
    ):
        first_proofs.setdefault(row, proof)
    manifest = build_manifest(docs)
    unmatched_df = table(spark, [(8, "web", "en", 3, "One")])
    shard = (
        docs.filter("doc_id IS NULL OR doc_id != 2")
        .union(unmatched_df)
        .withColumn("leaf", F.lit("mine"))
    )
    add_proofs(manifest, shard).write.parquet(str(tmp_path / "shard"))

    loaded_df = spark.read.parquet(str(tmp_path / "shard"))
    result = verify_proofs(loaded_df, manifest.root())
    assert "Exchange" not in physical_plan(result)
    assert sort_rows(result.select(shard.columns)) == sort_rows(shard)
    for row in result.collect():
        expected = first_proofs.get(tuple(row[name] for name in FIELDS))
        assert (row.proof and [*map(tuple, row.proof)], row.verified) == (
            expected,
            expected is not None,
        )
    assert (
        verify_proofs(loaded_df.withColumn("source", F.lit("new")), manifest.root())
        .filter("verified")
        .isEmpty()
    )
    assert all(
        verify_proofs(loaded_df, root).filter("verified").isEmpty()
        for root in (sha256_hex("another"), None)
    )
    assert add_proofs(manifest, table(spark, [])).collect() == []


def test_rejects_proof_forged_from_digest_embedded_in_text(spark):
    forged_row = (2, None, None, None, "Forged")
    authentic_row = (1, None, None, None, leaf_of(forged_row))
    assert compute_root_from_proof(
        leaf_of(forged_row), [(["1:1---64:"], [])]
    ) == leaf_of(authentic_row)
    proof = F.expr(
        "array(named_struct('before', array('1:1---64:'), 'after', CAST(array() AS array<string>)))"
    )
    docs = table(spark, [authentic_row, forged_row]).withColumn(
        "proof", F.slice(proof, 1, F.expr("int(doc_id) - 1"))
    )
    assert collect_sorted_rows(
        verify_proofs(docs, leaf_of(authentic_row)), "doc_id", "verified"
    ) == [(1, True), (2, False)]


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    manifest = build_manifest(table(spark, []))
    assert manifest.root() is None
    assert collect_sorted_rows(
        audit_corpus(manifest, table(spark, [(1, None, None, None, "")])),
        "doc_id",
        "verified",
    ) == [(1, False)]


def test_manifest_audit_is_empty_for_empty_corpus(spark, tmp_path):
    docs = read_corpus_table(spark, write_corpus(tmp_path), "documents")
    assert manifest_audit(docs, docs).collect() == []


def test_layout_rejects_fan_out_of_one():
    with pytest.raises(ValueError):
        Layout(fan_out=1)
