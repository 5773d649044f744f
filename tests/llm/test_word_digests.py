import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash

from tallylake.llm.arrays import TextBatch
from tallylake.llm.word_digests import compute_word_digests
from tests.llm.support import EDGE_CASE_TEXTS


def generate_random_text(alphabet: str) -> str:
    # These words are synthetic test data.
    rng = random.Random(alphabet)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 20))) for _ in range(40_000)
    )


@pytest.mark.parametrize("others", ["", "\u0080ÉßİKΣ漢😀"])
def test_word_digests_match_xxhash(others):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text("".join(map(chr, range(128))) + others),
        "Last",
        "É",
        "a",
    ]
    words = [word for text in texts for word in (text or "").encode().split()]
    lowercase_words = pc.utf8_lower(pa.array(words).cast(pa.string())).to_pylist()
    batch = TextBatch(pa.array(texts))
    actual = compute_word_digests(batch.data, *batch.words()[:2])
    assert actual.tolist() == [
        xxhash.xxh3_64_intdigest(word.encode()) for word in lowercase_words
    ]
