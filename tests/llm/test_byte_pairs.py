"""Byte-level BPE against an independent encoder over the same rank file."""

import base64
import hashlib
import os
import sys
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from edrflow.llm.byte_pairs import RANK_FILE, SPLIT_PATTERN, codec, encode_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
# Texts made up for the test: odd spaces, split characters, contractions, special tokens.
ODD = ["", " ", "  a  b ", "it's we'll I'd\n\n x", "a b", "　 中文字 。 ", "👩‍👩‍👧 x́", "<|endoftext|> hi", "a \n b\t\tc  ", "x" * 3000, "12 345  6"]


@pytest.fixture(scope="module")
def independent():
    with open(PATH, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_every_character_between_letters_and_spaces(independent):
    texts = []
    for low in range(0, sys.maxunicode + 1, 512):
        chars = [chr(c) for c in range(low, low + 512) if unicodedata.category(chr(c)) not in ("Cn", "Co", "Cs")]
        texts.append("".join(f"a{c}b {c} {c}1" for c in chars))
    for text, ids in zip(texts, codec(PATH).encode(texts)):
        assert ids == independent.encode_ordinary(text), hex(ord(text[1])) if text else ""


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(" \n\t\x1c\x85\u00a0\u3000'sdaéÿ×÷À中1.-")))))
def test_column_equals_independent_encoder(independent, texts):
    found = codec(PATH).encode_column(pa.array(texts, pa.string()))
    assert found == [independent.encode_ordinary(text or "") for text in texts]


@settings(max_examples=100, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'sdé中1.-"), st.characters(codec="utf-8"))))
def test_any_text_equals_independent_encoder(independent, text):
    coder = codec(PATH)
    (ids,) = coder.encode([text])
    assert ids == independent.encode_ordinary(text)
    assert coder.decode_bytes(ids).decode() == text


def test_offsets_and_split_characters():
    coder = codec(PATH)
    text = "né 👩‍👧!"
    found = coder.encode_with_offsets(text)
    assert [i for i, _, _ in found] == coder.encode([text])[0]
    assert {c for _, a, b in found for c in range(a, b)} == set(range(len(text)))
    ids = coder.encode(["👧"])[0]
    assert coder.decode(ids) == "👧"
    if len(ids) > 1:
        assert "�" in coder.decode(ids[:1])


def test_documents(spark, independent):
    rows = [(i, t, "z") for i, t in enumerate([*ODD, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = {r.doc_id: (r.n_tokens, r.ids) for r in encode_documents(docs).collect()}
    want = {i: independent.encode_ordinary(t or "") for i, t, _ in rows}
    assert got == {i: (len(ids), ids) for i, ids in want.items()}
    for r in encode_documents(docs, digests=True).collect():
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, want[r.doc_id])).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((rows[r.doc_id][1] or "").encode()).hexdigest()
    assert encode_documents(docs.limit(0)).count() == 0
