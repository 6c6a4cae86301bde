"""Encoding against the tiktoken library, and exact round trips."""

import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from telemetron.llm import bpe
from telemetron.llm.bpe import Prefixes, Vocabulary, decode_documents, encode_documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="no rank file: set TOKENIZER_DIR")


@pytest.fixture(scope="module")
def both():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(ranks), own


WORDS = ["it's", "  ", "\n\n", " \n x", "Überprüfung", "élève", "12345", "!!!", "東京", "\x1c", "\x85", "　", "a" * 90, "🙂🙂",
         "<|endoftext|>", "aaaaab", "don't've", " ' s", "\t\ttab", "http://x.y/z?q=1", "\0"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(WORDS), st.text(max_size=12), st.text("abcdest ,.'", max_size=30)), max_size=12))
def test_equals_the_library(both, parts):
    text = "".join(parts)
    ids = both[0].encode(text).tolist()
    assert ids == both[1].encode_ordinary(text)
    lists = pa.array([None, ids, [], ids], pa.list_(pa.int32()))
    assert both[0].decode(lists).to_pylist() == [None, text.encode(), b"", text.encode()]
    assert both[0].decode(lists.slice(2)).to_pylist() == [b"", text.encode()]


@pytest.mark.parametrize("together", [1, 500, 1_000_000])
def test_new_words_of_many_texts_are_encoded_together(both, monkeypatch, together):
    """Texts keep their own ids, whether they share a pass or not and when the caches overflow."""
    monkeypatch.setattr(bpe, "TOGETHER", together)
    monkeypatch.setattr(bpe, "CACHED", 200)
    rng = random.Random(5)
    made = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 80))) for _ in range(400)]
    texts = ["", *("".join(rng.choices([*made, *WORDS, " ", " ", "\n"], k=rng.randint(0, 40))) for _ in range(200)), ""]
    vocabulary = Vocabulary(both[0].ranks)
    found = list(vocabulary.encode_all(texts))
    ids, counts = (np.concatenate(parts) for parts in zip(*found, strict=True))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [both[1].encode_ordinary(t) for t in texts]
    assert (len(found) == 1) == (together == 1_000_000)


def test_rows_leave_in_small_parts(both, monkeypatch):
    """A worker never holds the ids or the decoded bytes of a whole batch of long texts."""
    monkeypatch.setattr(bpe, "TOGETHER", 500)
    texts = ["", "some words " * 20, "x", "long " * 300, "", "more words " * 30] * 5
    batch = pa.record_batch({"id": range(len(texts)), "text": texts})
    encoded = list(both[0].encode_rows(batch))
    table = pa.Table.from_batches(encoded)
    assert table.to_pydict() == {"id": [*range(len(texts))], "ids": [both[1].encode_ordinary(t) for t in texts]}
    decoded = list(both[0].decode_rows(table.combine_chunks().to_batches()[0], "data"))
    assert pa.Table.from_batches(decoded).to_pydict() == {"id": [*range(len(texts))], "data": [t.encode() for t in texts]}
    assert len(encoded) >= 10 and len(decoded) >= 4


def test_appends_and_edits(both):
    vocabulary, _ = both
    rng = random.Random(3)
    letters = b"etaoinshrdlu" * 4 + bytes(range(256))
    for _ in range(60):
        data = bytes(rng.choices(letters, k=rng.randint(0, 300)))
        prefixes = Prefixes(vocabulary, data)
        more = bytes(rng.choices(letters, k=rng.randint(0, 20)))
        prefixes.append(more)
        data += more
        assert prefixes.ids() == vocabulary.merged(data)
        start = rng.randint(0, len(data))
        stop = rng.randint(start, min(len(data), start + 9))
        by = bytes(rng.choices(letters, k=rng.randint(0, 9)))
        prefixes.replace(start, stop, by)
        data = data[:start] + by + data[stop:]
        assert prefixes.ids() == vocabulary.merged(data)


def test_an_edit_leaves_far_prefixes_alone(both):
    prefixes = Prefixes(both[0], b"thequickbrownfox" * 200)
    assert prefixes.replace(40, 41, b"x") < 200


def test_documents(spark, both):
    rows = [(1, None), (2, ""), (3, "two words"), (3, "two words"), (None, "x"), (4, "long " * 30000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'a' as id", "'b' as ids")
    encoded = encode_documents(docs, RANKS)
    assert sorted(map(str, ((r.id, r.ids) for r in encoded.collect()))) == sorted(
        str((i, both[1].encode_ordinary(t or ""))) for i, t in rows
    )
    decoded = decode_documents(encoded, RANKS).collect()
    assert sorted(str((r.id, bytes(r.data).decode())) for r in decoded) == sorted(str((i, t or "")) for i, t in rows)
    assert encode_documents(docs.limit(0), RANKS).count() == 0
