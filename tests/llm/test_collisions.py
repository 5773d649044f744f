import random
from collections import defaultdict

import numpy as np

from tallylake.llm import collisions
from tests.support import collect_sorted_rows

ENTRY_DTYPE = np.dtype([("hash", "<i8"), ("kind", "<i8"), ("value", "<i4")])
ENTRIES = collisions.EntrySpec(ENTRY_DTYPE, keys=("hash", "kind"), compared=("value",))


def test_shared_entries_match_reference_grouping(cramped_spark):
    rng = random.Random(1)

    def generate_entry() -> tuple:
        return rng.randrange(-3000, 3000), rng.randrange(2), rng.randrange(2)

    docs = {
        doc_id: [generate_entry() for _ in range(150)] + [(5000, 0, 0)] * 20
        for doc_id in range(-5, 55)
    }
    docs[30] += [(5000, 0, 1), (5000, 1, 0), *[(5001, 0, 0), (5002, 0, 0)] * 40]
    docs[54] += [(5002, 0, 0)]
    ids_by_key = defaultdict(set)
    values_by_key = defaultdict(set)
    for doc_id, entries in docs.items():
        for entry in entries:
            ids_by_key[entry[:2]].add(doc_id)
            values_by_key[entry[:2]].add(entry[2])

    rows = [
        (doc_id, np.array(entries, ENTRY_DTYPE).tobytes())
        for doc_id, entries in docs.items()
    ]
    result = collisions.find_shared_entries(
        cramped_spark.createDataFrame(rows, "doc_id long, entries binary"),
        ENTRIES,
        lambda shared: shared,
        "hash long, kind long, value int, doc_id long, kept_in long, is_uniform boolean",
    )
    assert sorted(collect_sorted_rows(result, *result.columns)) == sorted(
        (*entry, doc_id, min(ids_by_key[entry[:2]]), len(values_by_key[entry[:2]]) == 1)
        for doc_id, entries in docs.items()
        for entry in entries
        if len(ids_by_key[entry[:2]]) > 1
    )


def test_hot_hash_is_distributed_across_buckets():
    entries = np.zeros(10_000, [*ENTRY_DTYPE.descr, ("doc_id", "<i8"), ("waits", "?")])
    entries["doc_id"] = np.arange(len(entries))
    entries["waits"][collisions._find_deferred_entries(entries, ENTRIES)] = True
    assert np.bincount(collisions._assign_buckets(entries, ENTRIES, 10)).max() < 1200
