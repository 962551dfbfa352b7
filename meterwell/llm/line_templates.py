"""Line deduplication with a log-template tree.

Each line is routed through a fixed-depth tree: first by token count, then by each of its leading tokens.
Within a leaf, fields shared across lines are constants and the rest are variables, so that
"Posted by Ann in the forum at 10:42" becomes "Posted by <*> in the forum at <*>". Lines whose template
recurs across documents are dropped.

A typical log parser merges the lines of a leaf sequentially. Here a leaf may hold a third of the corpus, so field
frequencies are counted instead, which is independent of row order. Large leaves are split into slices that are
pre-aggregated, so only their distinct fields are shuffled for the final sum. The counts do not depend on the split.
"""

import re
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from meterwell.llm.documents import (
    document_key,
    iter_values,
    list_array,
    pack,
    portions,
    unpack,
    utf8_bytes,
)
from meterwell.operators.joins import join_with_key_counts, join_summary
from meterwell.scratch import checkpoint, shuffle_cleanup_enabled

WILDCARD = b"<*>"
_DIGIT = re.compile(rb"[0-9]")

# Placeholder for a token marked as a variable during tokenization. Never part of a template's core.
_MASK = b""
_MASK_HASH = crc32(_MASK)

# A leaf that exceeds either limit (line count or total field count) is split into slices of about this size.
MAX_GATHERED_LINES = 1 << 8
MAX_GATHERED_FIELDS = 1 << 18


@dataclass(frozen=True)
class TemplateTree:
    """Tokenization and template matching rules for lines.

    Each token is a field, regardless of line length. A template keeps at least ``constant_percent`` of the unmasked
    fields as constants, and matches a line only if they cover at least ``covered_percent`` of its characters.
    """

    leading_tokens: int = 2
    constant_percent: int = 70
    covered_percent: int = 40

    def tokens(self, line: bytes) -> list[bytes]:
        """Tokenize a line, masking tokens with digits unless that would leave no letters or too little coverage."""
        words = line.split()
        if not _DIGIT.search(line):
            return words
        masked = [_MASK if _DIGIT.search(word) else word for word in words]
        return (
            masked
            if self._covers(masked, words)
            and any(map(str.isalpha, _decode_tokens(masked)))
            else words
        )

    def leaf(self, tokens: list[bytes]) -> int:
        return xxh3_64_intdigest(
            b" ".join([b"%d" % len(tokens), *tokens[: self.leading_tokens]])
        )

    def parse(self, texts: list[bytes]) -> pa.Array:
        """Parse each text into a list of lines, each a struct of its ``leaf`` and its hashed ``fields``."""
        lines = list(map(self.tokens, b"\n".join(texts).split(b"\n")))
        leaves = np.fromiter(map(self.leaf, lines), np.uint64).view(np.int64)
        hashes = np.fromiter(map(crc32, chain.from_iterable(lines)), np.uint32).view(
            np.int32
        )
        parsed = pa.StructArray.from_arrays(
            [leaves, list_array(hashes, list(map(len, lines)))], ["leaf", "fields"]
        )
        return list_array(parsed, [text.count(b"\n") + 1 for text in texts])

    def template(self, line: bytes, constant_positions: list[int]) -> str | None:
        """Replace non-constant tokens with wildcards, or return ``None`` if coverage is below ``covered_percent``."""
        words = line.split()
        positions = set(constant_positions)
        if not self._covers([words[position] for position in positions], words):
            return None
        return b" ".join(
            word if i in positions else WILDCARD for i, word in enumerate(words)
        ).decode(errors="replace")

    def _covers(self, constants: list[bytes], words: list[bytes]) -> bool:
        return 100 * len(_decode_tokens(constants)) >= self.covered_percent * len(
            _decode_tokens(words)
        )


def _decode_tokens(tokens: list[bytes]) -> str:
    return b"".join(tokens).decode(errors="replace")


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    min_docs: int = 5,
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines from ``text`` whose template occurs in at least ``min_docs`` documents.

    With ``keep_first``, the document with the smallest ``doc_id`` keeps them, so a widely copied article is not
    lost entirely. Null ids sort first and the text hash breaks ties. Rows with identical text count as one document
    and get the same result, so document-level deduplication can still detect them.

    Adds ``dropped_lines``: the zero-based line number and template of each removed line. No rows are removed. Null
    texts and blank lines are unchanged. Processing cost grows with the length of each text and line.
    """
    with shuffle_cleanup_enabled(docs.sparkSession):
        lines = _lines_in_frequent_leaves(docs, tree, min_docs)
        templates = _extract_templates(lines, tree, min_docs)
        parsed = checkpoint(
            join_with_key_counts(
                lines.select("key", "line_no", "form"),
                templates,
                "form",
                spread_by="key",
            )
        )
        recurring_templates = (
            parsed.groupBy("template", "key.text_hash")
            .agg(F.min("key").alias("key"))
            .groupBy("template")
            .agg(
                F.count("*").alias("docs"),
                F.min("key")["text_hash"].alias("first_text"),
            )
            .filter(F.col("docs") >= min_docs)
        )
        lines_to_drop = join_summary(
            parsed, recurring_templates, ["template"], spread_by="key"
        )
    if keep_first:
        lines_to_drop = lines_to_drop.filter(
            F.col("key.text_hash") != F.col("first_text")
        )
    drops_by_doc = lines_to_drop.groupBy("key").agg(
        F.collect_set(F.struct("line_no", "constants")).alias("dropped")
    )
    return _remove_marked_lines(
        pack(docs, key=document_key()).join(drops_by_doc, "key", "left"), tree
    )


def _lines_in_frequent_leaves(
    docs: DataFrame, tree: TemplateTree, min_docs: int
) -> DataFrame:
    """Return one row of hashes per non-blank line, excluding leaves with fewer than ``min_docs`` lines."""

    @F.arrow_udf("array<struct<leaf: long, fields: array<int>>>")
    def parse_lines_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(tree.parse, portions(texts))))

    lines = checkpoint(
        docs.select(
            document_key().alias("key"),
            parse_lines_udf(utf8_bytes("text")).alias("lines"),
        )
        .select("key", F.posexplode_outer("lines").alias("line_no", "line"))
        .select("key", "line_no", "line.*")
        .filter(F.size("fields") > 0)
    )
    size_ratio = F.greatest(
        F.count("*") / MAX_GATHERED_LINES,
        F.sum(F.size("fields")) / (MAX_GATHERED_FIELDS + 1),
    )
    frequent_leaves = (
        lines.groupBy("leaf")
        .agg(F.count("*").alias("count"), F.ceil(size_ratio).alias("slices"))
        .filter(F.col("count") >= min_docs)
    )
    candidate_lines = checkpoint(
        join_summary(lines, frequent_leaves.drop("count"), ["leaf"], spread_by="key")
    )
    return candidate_lines.withColumn("form", F.xxhash64("leaf", "fields"))


def _extract_templates(
    lines: DataFrame, tree: TemplateTree, min_docs: int
) -> DataFrame:
    """Return the template hash and constant positions of each distinct token sequence whose template may recur.

    A field's support is the number of lines in its leaf with the same value at the same position, counting each line
    once per document. The fields with the highest support form the template's core. Any other field is a variable
    unless its support exceeds half the core's minimum, so even a common name is generalised.
    """
    frequent_cells = _find_frequent_cells(
        _with_leaf_totals(_build_slices(lines), min_docs), tree, min_docs
    )
    # Explode to evaluate this once per form. A plain column would be inlined, repeating the sort for every cell.
    min_core_support = F.explode(
        F.array(
            F.element_at(F.sort_array("cells.support", asc=False), F.col("core_size"))
        )
    )
    constants = F.filter("cells", lambda cell: 2 * cell["support"] > F.col("weakest"))
    return (
        frequent_cells.withColumn("weakest", min_core_support)
        .withColumn("cells", constants)
        .select(
            "form",
            "count",
            F.xxhash64("cells.cell").alias("template"),
            F.col("cells.place").alias("constants"),
        )
    )


def _build_slices(lines: DataFrame) -> DataFrame:
    """Return one row per slice with its ``forms``: distinct token sequences and their document and line counts."""
    return checkpoint(
        lines.groupBy("leaf", "slices", "form", "fields")
        .agg(
            F.count_distinct("key.text_hash").alias("docs"), F.count("*").alias("count")
        )
        .groupBy(
            "leaf",
            "slices",
            F.size("fields").alias("width"),
            F.pmod("form", "slices").alias("slice"),
        )
        .agg(F.collect_list(F.struct("form", "count", "docs", "fields")).alias("forms"))
    )


def _with_leaf_totals(slices: DataFrame, min_docs: int) -> DataFrame:
    """Add ``totals`` to slices of split leaves: the leaf-wide support of each frequent (position, value) cell."""

    @F.arrow_udf("array<struct<cell: long, support: long>>")
    def count_cells_udf(fields: pa.Array, doc_counts: pa.Array) -> pa.Array:
        counts = [
            _count_cell_support(_encode_cells(*row), row[1])
            for row in zip(fields, doc_counts, strict=True)
        ]
        columns = [np.concatenate(column) for column in zip(*counts, strict=True)]
        return list_array(
            pa.StructArray.from_arrays(columns, ["cell", "support"]),
            [len(cells) for cells, _ in counts],
        )

    unsplit = slices.filter(F.col("slices") == 1)
    split = slices.filter(F.col("slices") > 1)
    partials = checkpoint(
        split.select(
            "leaf",
            "slice",
            F.inline_outer(count_cells_udf("forms.fields", "forms.docs")),
        )
    )
    totals = (
        partials.groupBy("leaf", "cell")
        .agg(F.sum("support").alias("support"))
        .filter(F.col("support") >= min_docs)
    )
    totals_by_slice = (
        join_summary(
            partials.drop("support"), totals, ["leaf", "cell"], spread_by="slice"
        )
        .groupBy("leaf", "slice")
        .agg(F.sort_array(F.collect_list(F.struct("cell", "support"))).alias("totals"))
    )
    return unsplit.unionByName(
        split.join(totals_by_slice, ["leaf", "slice"]), allowMissingColumns=True
    )


def _find_frequent_cells(
    slices: DataFrame, tree: TemplateTree, min_docs: int
) -> DataFrame:
    """Return each form's ``cells`` with support of at least ``min_docs``, dropping forms with too few for a core."""

    def compute_slice_support(
        fields: pa.ListScalar, doc_counts: pa.ListScalar, totals: pa.ListScalar
    ) -> pa.Array:
        cells = _encode_cells(fields, doc_counts)
        keys, counts = (
            (column.to_numpy() for column in totals.values.flatten())
            if totals.is_valid
            else _count_cell_support(cells, doc_counts)
        )
        indices = np.searchsorted(keys, cells) % len(keys)
        is_unmasked = cells // cells.shape[1] != _MASK_HASH
        support = counts[indices] * (keys[indices] == cells) * is_unmasked
        num_frequent = (support >= min_docs).sum(axis=1)
        has_core = (num_frequent > 0) & (
            100 * num_frequent >= is_unmasked.sum(axis=1) * tree.constant_percent
        )
        return list_array(
            support[has_core].ravel(), (has_core * cells.shape[1]).tolist()
        )

    @F.arrow_udf("array<array<long>>")
    def compute_support_udf(
        fields: pa.Array, doc_counts: pa.Array, totals: pa.Array
    ) -> pa.Array:
        slice_supports = list(map(compute_slice_support, fields, doc_counts, totals))
        return list_array(
            pa.concat_arrays(slice_supports), list(map(len, slice_supports))
        )

    def build_cell(value: Column, position: Column) -> Column:
        support = F.get("supports", position).alias("support")
        return F.struct(
            position.alias("place"),
            F.xxhash64("leaf", position, value).alias("cell"),
            support,
        )

    frequent_cells = F.filter(
        F.transform("fields", build_cell), lambda cell: cell["support"] >= min_docs
    )
    num_unmasked = F.size(F.array_remove("fields", _MASK_HASH)).cast("long")
    core_size = F.ceil(num_unmasked * tree.constant_percent / 100).cast("int")
    return (
        slices.withColumn(
            "supports", compute_support_udf("forms.fields", "forms.docs", "totals")
        )
        .select("leaf", F.inline_outer(F.arrays_zip("forms", "supports")))
        .filter(F.size("supports") > 0)
        .select("leaf", "forms.*", "supports")
        .select(
            "form", "count", core_size.alias("core_size"), frequent_cells.alias("cells")
        )
    )


def _encode_cells(fields: pa.ListScalar, doc_counts: pa.ListScalar) -> np.ndarray:
    """Encode each field's value and position as one integer, returning one matrix row per form in the slice."""
    values = (
        fields.values.flatten().to_numpy().astype(np.int64).reshape(len(doc_counts), -1)
    )
    return values * values.shape[1] + np.arange(values.shape[1])


def _count_cell_support(
    cells: np.ndarray, doc_counts: pa.ListScalar
) -> tuple[np.ndarray, np.ndarray]:
    """Return a slice's sorted distinct cells and their support within that slice."""
    distinct, inverse = np.unique(cells.ravel(), return_inverse=True)
    return distinct, np.bincount(
        inverse, doc_counts.values.to_numpy().repeat(cells.shape[1])
    ).astype(np.int64)


def _remove_marked_lines(marked_docs: DataFrame, tree: TemplateTree) -> DataFrame:
    dropped_type = pa.list_(pa.struct({"line_no": pa.int32(), "template": pa.string()}))

    def remove_lines(
        text: bytes | None, to_drop: list[dict] | None
    ) -> tuple[bytes | None, list[tuple[int, str]]]:
        if text is None:
            return None, []
        lines = text.split(b"\n")
        candidates = (
            (line["line_no"], tree.template(lines[line["line_no"]], line["constants"]))
            for line in to_drop
        )
        templates = {line_no: template for line_no, template in candidates if template}
        remaining_lines = (
            line for line_no, line in enumerate(lines) if line_no not in templates
        )
        return b"\n".join(remaining_lines), sorted(templates.items())

    @F.arrow_udf("text binary, dropped array<struct<line_no: int, template: string>>")
    def remove_lines_udf(texts: pa.Array, to_drop: pa.Array) -> pa.Array:
        rows = map(remove_lines, iter_values(texts), iter_values(to_drop))
        return pa.array(rows, pa.struct({"text": pa.binary(), "dropped": dropped_type}))

    affected_text = F.when(F.col("dropped").isNotNull(), utf8_bytes("doc.text"))
    return unpack(
        marked_docs.select(
            "doc", remove_lines_udf(affected_text, "dropped").alias("cut")
        ),
        text=F.coalesce(F.col("cut.text").cast("string"), "doc.text"),
        dropped_lines=F.col("cut.dropped"),
    )
