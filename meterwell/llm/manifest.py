"""Merkle tree manifest of a corpus: one root hash commits to all rows, and each row has a short inclusion proof.

Each row is a leaf. The leaves of a group (by default, a language) form a tree whose root is the group's *subroot*,
and the subroots form a top-level tree that yields the corpus root. A parent's digest is the SHA-256 of its children's
concatenated hex digests. Nodes at every level are stored as rows with a parent pointer, and an audit is a recursive
query that follows those pointers from every leaf. Texts are hashed map-side and shuffled only to join them to
their proofs, which let anyone who knows the root verify them without the manifest.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.llm.documents import pack, unpack
from meterwell.operators.joins import join_summary
from meterwell.operators.ordering import (
    count_before,
    with_position,
    with_running_aggregates,
)
from meterwell.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    scratch_path,
    shuffle_cleanup_enabled,
)
from meterwell.session import shuffle_partitions
from meterwell.sources.files import check_not_exists
from meterwell.sources.tables import write_table

# Id of the top-level tree over the subroots. Group trees are numbered from 0.
TOP_TREE = -1

# Approximate minimum rows per task. The session's partition count is sized for texts, but digests are far smaller
# and each tree level is smaller than the one below.
MIN_ROWS_PER_TASK = 1 << 13

# Each recursion step emits one row with that level's siblings. Accumulating the whole proof instead would reshuffle
# earlier siblings at every level. Digests are shuffled as 32 bytes and hex-encoded only for hashing.
PROOF_PATH_SQL = """
WITH RECURSIVE climb AS (
    SELECT first_leaf AS leaf_no, 0 AS step, parent, place, doc_id, digest AS leaf,
           if(is_subroot, digest, NULL) AS subroot, if(parent IS NULL, digest, NULL) AS root,
           X'' AS before, X'' AS after, claimed AS folded
    FROM {leaves}
    UNION ALL
    SELECT /*+ COALESCE({tasks}) */
           below.leaf_no, below.step + 1, node.parent, node.place, CAST(NULL AS BIGINT), CAST(NULL AS BINARY),
           if(node.is_subroot, node.digest, NULL), if(node.parent IS NULL, node.digest, NULL),
           substr(node.children, 1, 32 * below.place) AS to_the_left,
           substr(node.children, 32 * below.place + 33) AS to_the_right,
           unhex(sha2(lower(hex(to_the_left || below.folded || to_the_right)), 256))
    FROM (SELECT /*+ COALESCE({tasks}) */ * FROM climb) AS below JOIN {inner_nodes} AS node
      ON node.node = below.parent AND node.stripe = below.leaf_no DIV {stripe_leaves}
)
SELECT * FROM climb LIMIT ALL
"""


@dataclass(frozen=True)
class Layout:
    """Tree configuration: the columns hashed into each leaf, the grouping column and the children per node."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    fan_out: int = 8

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("A node needs room for at least two children")

    def leaf(self) -> Column:
        """Return the row digest, encoding each field as ``<byte length>:<value>``, or ``-`` if null."""
        values = [F.col(name).cast("string") for name in self.fields]
        length_prefixed = (
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
            for value in values
        )
        return F.unhex(
            F.sha2(
                F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)),
                256,
            )
        )


@dataclass(frozen=True)
class Manifest:
    """Stored Merkle tree nodes. Load an existing manifest with ``Manifest(spark.read.parquet(path), layout)``.

    Each row holds a ``node`` address, its ``digest``, the digests of its ``children``, its ``parent`` address, its
    position among its siblings (``place``) and the range of leaves it covers. Leaves also have a ``doc_id``.
    """

    nodes: DataFrame
    layout: Layout = Layout()

    def root(self) -> str | None:
        """Return the hex root digest to publish, or ``None`` for an empty corpus."""
        return (
            self.nodes.filter(F.isnull("parent")).agg(F.max(_hex("digest"))).first()[0]
        )


def build_manifest(
    docs: DataFrame, path: str | None = None, layout: Layout = Layout()
) -> Manifest:
    """Build the trees bottom-up and write them to a new ``path``, by default in the shared scratch directory.

    Groups are sorted bytewise and their leaves by ``doc_id``, both nulls first, with the digest as tiebreaker.
    Duplicate rows get separate leaves. A level's last set of siblings is hashed even if it has one node, but a
    single-node level is its tree's root. Null and empty texts hash differently. Any text is hashed in one pass.
    """
    spark = docs.sparkSession
    path = path or scratch_path(docs.sparkSession, "manifest")
    check_not_exists(spark, path)
    with shuffle_cleanup_enabled(spark):
        digests, num_rows = _compute_leaf_digests(docs, layout)
        numbered = with_position(digests, ["group", "doc_id", "copy"]).coalesce(
            _num_tasks(num_rows)
        )
        leaves = numbered.withColumn("first_leaf", F.col("position") - 1).drop(
            "position", "group_rows"
        )
        group_ranges = leaves.groupBy("group").agg(
            F.min("first_leaf").alias("offset"), F.count("*").alias("width")
        )
        groups, metrics = checkpoint_with_metrics(
            with_position(group_ranges, ["offset"]),
            groups=F.count("*"),
            widest=F.zeroifnull(F.max("width")),
        )
        leaf_nodes = join_summary(
            leaves, groups, ["group"], spread_by="first_leaf"
        ).select(
            _node_address(
                F.col("position") - 1, F.lit(0), F.col("first_leaf") - F.col("offset")
            ).alias("node"),
            *("width", "digest", "doc_id", "copy", "first_leaf"),
            F.col("first_leaf").alias("last_leaf"),
            F.lit(None).cast("binary").alias("children"),
        )
        group_nodes = _union_levels(
            [
                leaf_nodes,
                *_build_upper_levels(
                    leaf_nodes, num_rows, metrics["widest"], layout.fan_out
                ),
            ]
        )
        top_address = _top_tree_address()
        width = F.lit(metrics["groups"]).cast("long")
        subroots = group_nodes.filter(F.col("width") == 1).withColumns(
            {"node": top_address, "width": width}
        )
        nodes = _union_levels(
            [
                group_nodes,
                *_build_upper_levels(
                    subroots, metrics["groups"], metrics["groups"], layout.fan_out
                ),
            ]
        )
        linked_nodes = _with_parents(nodes, metrics["groups"], layout.fan_out)
        return Manifest(write_table(linked_nodes, path), layout)


def audit_corpus(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify a copy of the corpus against its manifest, row by row.

    Returns each ``doc_id`` with the stored ``leaf``, ``subroot`` and ``root``, and its ``proof``: the siblings
    ``before`` and ``after`` it at each level. ``folded_root`` is the root recomputed from the input row and that
    proof; ``verified`` is true if it matches ``root``. A modified row fails only itself. Other columns are dropped.

    Rows are joined by id; rows sharing an id (including null) are paired in group and digest order. A leaf with no
    matching row has a null ``folded_root``, and a row with no matching leaf has only its id. Both fail verification.
    """
    spark = docs.sparkSession
    is_leaf = F.isnull("children")
    stored_leaves = manifest.nodes.filter(is_leaf).withColumn(
        "key", F.struct("doc_id", "copy")
    )
    with shuffle_cleanup_enabled(spark):
        digests, num_rows = _compute_leaf_digests(docs, manifest.layout)
        actual_digests = digests.select(
            F.struct("doc_id", "copy").alias("key"), F.col("digest").alias("claimed")
        )
        num_leaves = stored_leaves.count()
        joined = checkpoint(
            stored_leaves.join(actual_digests, "key", "full")
            .select(
                "key.doc_id",
                "first_leaf",
                "digest",
                "is_subroot",
                "parent",
                "place",
                "claimed",
            )
            .coalesce(_num_tasks(max(num_rows, num_leaves)))
        )
    proofs = _traverse_to_root(
        manifest,
        joined.filter(F.isnotnull("first_leaf")),
        num_leaves,
        _num_tasks(num_leaves),
    )
    results = proofs.unionByName(
        joined.filter(F.isnull("first_leaf")).select("doc_id"), allowMissingColumns=True
    )
    return results.withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    )


def add_proofs(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Add each row's ``proof`` as returned by :func:`audit_corpus`, or null if its digest is not in the manifest.

    Only the paths of these rows are traversed, so ``docs`` may be one shard or a few rows of the corpus. Duplicate
    rows all get the proof of their first leaf. Other columns pass through. ``docs`` is read twice.
    """
    leaf_digest = manifest.layout.leaf()
    stored_leaves = manifest.nodes.filter(F.isnull("children"))
    leaf_location = F.struct("first_leaf", "doc_id", "is_subroot", "parent", "place")
    matched_leaves = (
        stored_leaves.join(
            docs.select(leaf_digest.alias("digest")).distinct(), "digest", "left_semi"
        )
        .groupBy("digest")
        .agg(F.min(leaf_location).alias("seat"))
        .select("seat.*", "digest", F.col("digest").alias("claimed"))
    )
    leaves, metrics = checkpoint_with_metrics(matched_leaves, rows=F.count("*"))
    proofs = _traverse_to_root(
        manifest, leaves, stored_leaves.count(), _num_tasks(metrics["rows"])
    ).select("leaf", "proof")
    return unpack(
        pack(docs, leaf=_hex(leaf_digest)).join(proofs, "leaf", "left"),
        proof=F.col("proof"),
    )


def verify_proofs(
    docs: DataFrame, root: str | None, layout: Layout = Layout()
) -> DataFrame:
    """Add ``verified``: whether a row and its ``proof`` hash to the published ``root``. Requires no shuffle.

    Verification fails if the proof or root is null. It also fails if any sibling is not a valid digest, since
    arbitrary siblings could reconstruct a genuine row whose text happens to contain a forged row's digest.
    """

    def is_well_formed(step: Column) -> Column:
        return F.forall(
            F.concat(step["before"], step["after"]),
            lambda sibling: sibling.rlike(r"\A[0-9a-f]{64}\z"),
        )

    def compute_parent_digest(digest: Column, step: Column) -> Column:
        return F.sha2(F.concat_ws("", step["before"], digest, step["after"]), 256)

    computed_root = F.aggregate("proof", _hex(layout.leaf()), compute_parent_digest)
    is_verified = F.forall("proof", is_well_formed) & (computed_root == F.lit(root))
    return docs.withColumn("verified", F.coalesce(is_verified, F.lit(False)))


def _traverse_to_root(
    manifest: Manifest, start_leaves: DataFrame, total_leaves: int, num_tasks: int
) -> DataFrame:
    """Build a proof for each of ``start_leaves`` and recompute the root from its ``claimed`` digest."""
    # All paths converge on the top nodes. Replicate those per stripe (range of leaves) to avoid join key skew.
    spark = start_leaves.sparkSession
    stripe_size = max(
        math.ceil(total_leaves / (8 * shuffle_partitions(spark))),
        manifest.layout.fan_out,
    )
    stripes = F.sequence(
        _div(F.col("first_leaf"), stripe_size), _div(F.col("last_leaf"), stripe_size)
    )
    steps = spark.sql(
        PROOF_PATH_SQL,
        leaves=start_leaves,
        inner_nodes=manifest.nodes.filter(~F.isnull("children"))
        .withColumn("stripe", F.explode(stripes))
        .hint("merge"),
        stripe_leaves=stripe_size,
        tasks=num_tasks,
    )
    return _assemble_proofs(steps, num_tasks)


def _compute_leaf_digests(docs: DataFrame, layout: Layout) -> tuple[DataFrame, int]:
    """Return each row's id, group, digest and index among rows with that id (``copy``), plus the row count."""
    columns = (
        F.col("doc_id").cast("long"),
        F.col(layout.group).alias("group"),
        layout.leaf().alias("digest"),
    )
    digests, metrics = checkpoint_with_metrics(docs.select(*columns), rows=F.count("*"))
    num_tasks = _num_tasks(metrics["rows"])
    numbered = with_running_aggregates(
        digests.coalesce(num_tasks),
        ["doc_id"],
        ["group", "digest"],
        {"copy": count_before()},
    )
    leaf_digests = numbered.select(
        "doc_id", "group", "digest", F.zeroifnull("copy").alias("copy")
    )
    return checkpoint(leaf_digests.coalesce(num_tasks)), metrics["rows"]


def _build_upper_levels(
    level: DataFrame, num_rows: int, max_width: int, fan_out: int
) -> list[DataFrame]:
    """Build the levels above ``level`` for all trees at once. ``width`` is a tree's node count at a given level."""
    levels, node = [], F.col("node")
    child_digests = F.sort_array(F.collect_list(F.struct(node["index"], "digest")))[
        "digest"
    ]
    while max_width > 1:
        parents = (
            level.filter(F.col("width") > 1)
            .groupBy(_parent_address(node, fan_out).alias("node"))
            .agg(
                _div(F.max("width") + fan_out - 1, fan_out).alias("width"),
                F.aggregate(
                    child_digests, F.lit(b""), lambda acc, digest: F.concat(acc, digest)
                ).alias("children"),
                F.min("first_leaf").alias("first_leaf"),
                F.max("last_leaf").alias("last_leaf"),
            )
        )
        hashed = parents.withColumn("digest", F.unhex(F.sha2(_hex("children"), 256)))
        level, metrics = checkpoint_with_metrics(
            hashed.coalesce(_num_tasks(num_rows)), rows=F.count("*")
        )
        levels.append(level)
        num_rows = metrics["rows"]
        max_width = -(-max_width // fan_out)
    return levels


def _with_parents(nodes: DataFrame, num_groups: int, fan_out: int) -> DataFrame:
    """Link every non-root node to its parent. A subroot's parent is derived from its top-level tree address."""
    is_subroot = (F.col("width") == 1) & (F.col("node.tree") != TOP_TREE)
    address = F.when(is_subroot, _top_tree_address()).otherwise(F.col("node"))
    has_parent = F.when(is_subroot, num_groups).otherwise(F.col("width")) > 1
    links = {
        "parent": F.when(has_parent, _parent_address(address, fan_out)),
        "place": (address["index"] % fan_out).cast("int"),
    }
    return nodes.withColumns({"is_subroot": is_subroot, **links}).drop("width")


def _assemble_proofs(steps: DataFrame, num_tasks: int) -> DataFrame:
    """Aggregate each leaf's traversal steps, one per level, into a single row with its proof."""

    def split_digests(digests: Column) -> Column:
        offsets = F.sequence(F.lit(1), F.length(digests), F.lit(32))
        hex_digests = F.transform(
            offsets, lambda offset: _hex(F.substr(digests, offset, F.lit(32)))
        )
        return F.when(F.length(digests) > 0, hex_digests).otherwise(F.array())

    scalar_cols = ("doc_id", "leaf", "subroot", "root", "folded_root")
    sides = ("before", "after")
    siblings = F.when(F.col("step") > 0, F.struct("step", *sides))
    paths = (
        steps.withColumn("folded_root", F.when(F.isnull("parent"), F.col("folded")))
        .select("leaf_no", *scalar_cols, siblings.alias("siblings"))
        .coalesce(num_tasks)
        .repartition("leaf_no")
        .groupBy("leaf_no")
        .agg(
            *(F.max(name).alias(name) for name in scalar_cols),
            F.sort_array(F.collect_list("siblings")).alias("path"),
        )
    )
    proof = F.transform(
        "path",
        lambda step: F.struct(
            *(split_digests(step[side]).alias(side) for side in sides)
        ),
    )
    return paths.select(
        "doc_id",
        *(_hex(name).alias(name) for name in scalar_cols[1:]),
        proof.alias("proof"),
    )


def _num_tasks(num_rows: int) -> int:
    return num_rows // MIN_ROWS_PER_TASK + 1


def _union_levels(levels: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda acc, level: acc.unionByName(level, allowMissingColumns=True), levels
    )


def _node_address(tree: Column, level: Column, index: Column) -> Column:
    return F.struct(
        tree.cast("long").alias("tree"), level.alias("level"), index.alias("index")
    )


def _parent_address(node: Column, fan_out: int) -> Column:
    return _node_address(node["tree"], node["level"] + 1, _div(node["index"], fan_out))


def _top_tree_address() -> Column:
    return _node_address(F.lit(TOP_TREE), F.lit(0), F.col("node.tree"))


def _div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _hex(digests: Column | str) -> Column:
    return F.lower(F.hex(digests))
