"""Compare the vectorized helpers with pure-Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import reference_connected_components, split_words
from zonepulse.llm.groups import UnionFind
from zonepulse.llm.words import TokenizedTexts, hash_ngrams, iter_slices

TEXT_FRAGMENTS = st.sampled_from(
    [
        " ",
        "\t",
        "\n\r",
        "\x0b",
        "\x1c",
        "\xa0",
        "\0",
        "a",
        "b",
        "é",
        "😀",
        "x" * 7,
        "y" * 31,
    ]
)
TEXTS = st.lists(st.lists(TEXT_FRAGMENTS, max_size=20).map("".join), max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokens_match_reference_and_map_one_to_one_to_hashes(texts):
    tokenized = TokenizedTexts(pa.array(["left out", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert tokenized.joined(np.ones(len(expected), bool)).to_pylist() == [
        " ".join(split_words(text)) for text in texts
    ]
    hashes = tokenized.hashes()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )
    bigrams = list(zip(expected, expected[1:], strict=False))
    bigram_hashes = hash_ngrams(hashes, np.arange(len(hashes) - 1), 2)
    assert (
        len(set(zip(bigrams, bigram_hashes, strict=True)))
        == len(set(bigrams))
        == len(set(bigram_hashes))
    )


def test_slices_include_each_text_once_without_splitting_it():
    texts = pa.array(["ab", "", "c" * 50, "de", "f", "ghijk", "l"])
    batches = [texts[batch_slice].to_pylist() for batch_slice in iter_slices(texts, 5)]
    assert sum(batches, []) == texts.to_pylist() and all(
        len("".join(batch[:-1])) < 5 for batch in batches
    )


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1),
        max_size=3,
    )
)
@settings(deadline=None, database=None)
def test_union_find_root_is_smallest_node_in_component(batches):
    union_find = UnionFind(20)
    for edges in batches:
        union_find.union(*np.array(edges).T)
    assert dict(enumerate(union_find.roots)) == reference_connected_components(
        range(20), sum(batches, [])
    )
