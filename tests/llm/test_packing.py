import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from restock.llm import packing
from restock.llm.jobs import tokenizer_path


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2 ** 64 - 1)), max_size=300))
def test_ids_survive(ids):
    blocks = list(range(0, len(ids), 7)) or [0]
    words, first = packing.encode(np.array(ids, np.uint64), blocks)
    assert packing.decode(words).tolist() == ids
    for a, b, i in zip(first, [*first[1:], len(words)], blocks):
        assert packing.decode(words[a:b]).tolist() == ids[i:i + 7]


def test_packing_is_dense():
    assert len(packing.encode(np.zeros(600, np.uint64))[0]) == 10
    assert len(packing.encode(np.full(400, 32_000))[0]) == 100


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path())


@settings(max_examples=150, deadline=None)
@given(text=st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\t\u0085 ́ΣAé'<|>")),
                    max_size=60))
def test_words_code_like_whole_texts(text, tokenizer):
    ids = next(packing._tokenizer(tokenizer_path())([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_of_latin_letters_are_remembered_without_their_punctuation(tokenizer):
    words = packing.WordTokenizer(tokenizer_path())
    text = "Straße straße, STRASSE? señor señor... Señor! plain plain; İx ﬁn"
    assert next(words([text])).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert {"straße".encode(), "señor".encode(), b"plain"} <= words.known.keys()
    assert not {"straße,".encode(), "señor...".encode(), b"plain;"} & words.known.keys()


def test_files_hold_the_tokens_in_order(documents, tokenizer):
    rows = [(i * 3 % 101, f"Text number {i}, with SOME words. " * (i % 5)) for i in range(101)]
    rows += [(500, None), (501, "<|endoftext|> x"), (502, "long text " * 80_000), (None, "no id"), (7, "again")]
    got = packing.token_file_digests(documents(rows), tokenizer_path(), 2).collect()
    expected = []
    for doc_id, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((doc_id, len(ids), zlib.crc32(ids.tobytes())))
    assert sorted(map(str, ((r.doc_id, r.n_tokens, r.ids_crc32) for r in got))) == sorted(map(str, expected))
    start = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == start
        start += r.n_tokens
    ids = [r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])


def test_empty_table(documents):
    assert packing.token_file_digests(documents([]), tokenizer_path()).count() == 0
