import hashlib
import re

from pyspark.sql.functions import col

from tallylake.llm.corpus import read_documents
from tallylake.llm.fingerprints import fingerprint, tree_similarity, locate_edits
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_words,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows

LINES = [" ".join(generate_words(seed, 6)) + ". The end." for seed in range(200)]


def compute_root_digest(text: str | None) -> str:
    def digest(*parts: str) -> str:
        return hashlib.sha256(" ".join(parts).encode()).hexdigest()

    sections = [[]]
    for line in (text or "").split("\n"):
        leaves = re.findall(r"[^.!?。]{1,256}[.!?。]* ?|[.!?。]+ ?", line)
        assert "".join(leaves) == line
        sentence_digests = [digest("sentence", leaf)[:32] for leaf in leaves]
        sections[-1].append(digest("paragraph", *sentence_digests)[:32])
        if not line or sections[-1][-1][0] in "01":
            sections.append([])
    return digest(
        "document", *(digest("section", *part)[:32] for part in sections if part)
    )


def test_roots_match_reference_merkle_tree_and_are_unique_per_text(spark, sample_dir):
    texts = [
        text for (text,) in read_documents(spark, sample_dir).select("text").collect()
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "A. B",
        "A.  B",
        "A.\nB",
        "A. B ",
        "a. b",
        "line\n" * 60_000,
    ]
    trees = fingerprint(
        with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    )
    roots_by_text = dict(trees.select("text", "tree.root").collect())
    assert roots_by_text == {text: compute_root_digest(text) for text in texts}
    assert len(set(roots_by_text.values())) == len({text or "" for text in texts})
    assert preserves_conflicting_columns(trees.drop("tree"), "tree")
    assert not uses_python_udf(trees) and "Exchange" not in get_executed_plan(trees)


def test_insertion_changes_only_enclosing_section(spark):
    texts = ["\n".join(lines) for lines in (LINES, [*LINES[:9], "New.", *LINES[9:]])]
    trees = fingerprint(documents(spark, enumerate(texts)))
    (_, before), (_, after) = collect_sorted_rows(
        trees, "doc_id", "tree.sections.digest"
    )
    assert len(before) > 15 and len(set(before) - set(after)) == 1


def test_similarity_is_fraction_of_shared_sentences(spark):
    rows = [
        (1, "A. B.\nC.", "A. X.\nC."),
        (2, "A.", "B."),
        (3, None, ""),
        (4, "A.\nB.", "A.\nB."),
    ]
    rows += [(5, "", "\n"), (6, "a" * 256 + "b", "a" * 256)]
    trees = fingerprint(
        fingerprint(documents(spark, rows, "other string")), "other", "other"
    )
    scores = trees.select("doc_id", tree_similarity(col("tree"), col("other")))
    assert collect_sorted_rows(scores) == [
        (1, 0.5),
        (2, 0.0),
        (3, 1.0),
        (4, 1.0),
        (5, 0.0),
        (6, 0.5),
    ]


def test_tree_diff_locates_edited_paragraphs(spark):
    revised = [
        *LINES[:20],
        "Néw 😀.",
        *LINES[20:90],
        "Changed.",
        *LINES[91:150],
        *LINES[151:],
    ]
    before = {
        1: "\n".join(LINES),
        2: "same",
        3: "a\nb",
        4: "gone",
        6: "x\nx\nx",
        None: "no id",
    }
    after = {
        1: "\n".join(revised),
        2: "same",
        3: "b\na",
        5: "fresh",
        6: "x\nx",
        None: "other",
    }
    trees = [
        fingerprint(documents(spark, [*texts.items()] * 2)) for texts in (before, after)
    ]
    edits = locate_edits(*trees)
    texts = {"removed": before, "added": after, "reordered": after}
    actual = [
        (n, change, texts[change][n][start:end])
        for n, change, start, end in collect_sorted_rows(edits)
    ]
    assert actual == [
        (1, "added", "Néw 😀."),
        (1, "added", "Changed."),
        (1, "removed", LINES[90]),
        (1, "removed", LINES[150]),
        (3, "reordered", "b\na"),
        (4, "removed", "gone"),
        (5, "added", "fresh"),
        (6, "removed", "x"),
    ]
    assert not uses_python_udf(edits)


def test_empty_tables_have_no_edits(spark):
    empty = fingerprint(documents(spark, []))
    assert not locate_edits(empty, empty).collect()
