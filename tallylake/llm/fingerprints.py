"""Document Merkle trees: compare roots to test equality, and diff subtrees to locate edits.

The root hashes the section digests, each section hashes its paragraph digests, and each paragraph
(one line) hashes its sentence digests. A section ends at a blank line or at a content-defined
boundary based on the paragraph digest, so an insertion leaves later sections unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_prepend,
    array_union,
    col,
    collect_list,
    concat_ws,
    count,
    element_at,
    flatten,
    inline_outer,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

from tallylake.functions.columns import with_pushdown_barrier, or_zero
from tallylake.llm.corpus import sanitise_text

# Long sentences are split into several leaves, so an edit changes only some of them.
_SENTENCE_PATTERN = r"[^.!?。]{1,256}+[.!?。]*+ ?|[.!?。]++ ?"
_DIGITS_BELOW_ROOT = 32
# A paragraph digest below this value ends a section, giving eight paragraphs on average.
_SECTION_BOUNDARY_THRESHOLD = "2"


def fingerprint(
    docs: DataFrame, text_col: str = "text", output_col: str = "tree"
) -> DataFrame:
    """Add or replace ``output_col`` with the Merkle tree of the full text, treating null as empty.

    A tree has ``root`` and ``sections``. A section has ``digest``, ``size`` and ``paragraphs``, and
    a paragraph has ``digest``, ``size`` and the digests of its ``sentences``. Sizes are in code
    points, including one per line ending. Roots match if and only if the texts do. Rows are hashed
    independently: duplicates and other columns are preserved, and empty input gives empty output.
    """
    paragraphs = transform(split(sanitise_text(text_col), "\n"), _build_paragraph_node)
    tree = _let(
        _let(paragraphs, _build_section_nodes),
        lambda sections: struct(
            _digest("document", sections.digest).alias("root"),
            sections.alias("sections"),
        ),
    )
    return docs.withColumn(output_col, with_pushdown_barrier(tree))


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of the two trees' leaf digests."""
    leaves = [
        flatten(flatten(tree.sections.paragraphs).sentences) for tree in (left, right)
    ]
    jaccard = try_divide(F.size(array_intersect(*leaves)), F.size(array_union(*leaves)))
    return when(left.root == right.root, 1.0).otherwise(or_zero(jaccard))


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two tables of ``doc_id, tree`` and return ``doc_id, change, start, end``.

    Each row is a paragraph that was ``removed`` (old offsets) or ``added`` (new offsets); a modified
    paragraph appears as both. Only changed sections are expanded. Moved paragraphs are not listed,
    and a document with only moves gets a single ``reordered`` row. A missing document or null tree
    has no paragraphs, and rows with a null id are skipped. If an id has several trees, the one with
    the greatest root is used.
    """
    old_trees, new_trees = (
        trees.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("tree").alias(change))
        for trees, change in ((before, "removed"), (after, "added"))
    )
    changed_trees = (
        old_trees.join(new_trees, "doc_id", "full")
        .filter(~col("removed.root").eqNullSafe(col("added.root")))
        .unpivot("doc_id", ["removed", "added"], "change", "node")
        .withColumns({"start": lit(0), "differs": lit(True)})
    )
    paragraphs = _diff_children(_diff_children(changed_trees, "sections"), "paragraphs")
    edit = struct("change", "start", (col("start") + col("node.size") - 1).alias("end"))
    edits = sort_array(collect_list(when(col("differs"), edit)))
    return (
        paragraphs.groupBy("doc_id")
        .agg(edits.alias("edits"))
        .select("doc_id", inline_outer("edits"))
        .fillna("reordered", "change")
    )


def _diff_children(nodes: DataFrame, children_field: str) -> DataFrame:
    """Explode the children of changed nodes and flag those with no match on the other side."""
    children = posexplode_outer(when(col("differs"), col("node")[children_field]))
    sibling_window = Window.partitionBy("doc_id", "change", "parent").orderBy("index")
    digest_window = Window.partitionBy("doc_id", "node.digest")
    side_window = Window.partitionBy("doc_id", "node.digest", "change")
    other_side_count = count("node").over(digest_window) - count("node").over(
        side_window
    )
    size = col("node.size")
    return (
        nodes.withColumn("parent", col("start"))
        .select("doc_id", "change", "parent", children.alias("index", "node"))
        .withColumn("start", col("parent") + F.sum(size).over(sibling_window) - size)
        .withColumn(
            "differs",
            count("node").over(side_window.orderBy("start")) > other_side_count,
        )
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _digest(level: str, content: Column) -> Column:
    """Hash ``content`` prefixed with its tree level, so text cannot be mistaken for a digest list."""
    digest = sha2(concat_ws(" ", lit(level), content), 256)
    return digest if level == "document" else substring(digest, 1, _DIGITS_BELOW_ROOT)


def _build_paragraph_node(line: Column) -> Column:
    leaves = regexp_extract_all(line, lit(_SENTENCE_PATTERN), 0)
    return _let(
        transform(leaves, lambda text: _digest("sentence", text)),
        lambda sentences: struct(
            _digest("paragraph", sentences).alias("digest"),
            (length(line) + 1).alias("size"),
            sentences.alias("sentences"),
        ),
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def is_section_end(position: Column) -> Column:
        paragraph = element_at(paragraphs, position)
        is_last = position == F.size(paragraphs)
        return (
            is_last
            | (paragraph.size == 1)
            | (paragraph.digest < _SECTION_BOUNDARY_THRESHOLD)
        )

    def build_section(children: Column) -> Column:
        return struct(
            _digest("section", children.digest).alias("digest"),
            aggregate(children.size, lit(0), lambda total, size: total + size).alias(
                "size"
            ),
            children.alias("paragraphs"),
        )

    def split_at(ends: Column) -> Column:
        starts = F.slice(array_prepend(ends, 0), 1, F.size(ends))
        return zip_with(
            starts, ends, lambda start, end: F.slice(paragraphs, start + 1, end - start)
        )

    ends = F.filter(sequence(lit(1), F.size(paragraphs)), is_section_end)
    return transform(_let(ends, split_at), build_section)
