import collections
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cropcast.llm import attribution, encoding, id_store, packing

LONG = "so wächst the text, word by word.\n" * 3000
ODD = [(3, "one two"), (1, None), (2, ""), (3, "one two"), (None, "no id"), (5, "  led by\n\n\nspace \t "), (9, LONG)]


def whole(vocabulary, text, end):
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


@pytest.fixture(scope="module")
def encoders():
    """One encoder of ids and one of spans, as making one takes longer than using it."""
    vocabulary = encoding.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoding.WordEncoder(vocabulary), encoding.WordEncoder(vocabulary, spans=True), Tokenizer.from_str(vocabulary)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from(" \n\t\r,.'aBé1́\xa0😀s"), max_size=30), block=st.sampled_from([3, 10**6]))
def test_word_by_word_equals_whole_text(encoders, text, block):
    encoding.BLOCK = block
    try:
        ids, spans = (e.encode(text).tolist() for e in encoders[:2])
    finally:
        encoding.BLOCK = 1_000_000
    found = encoders[2].encode(text, add_special_tokens=False)
    assert ids == found.ids
    assert [tuple(s) for s in spans] == found.offsets


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_control_strings_are_text_or_tokens(name):
    vocabulary = encoding.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for text in ("a <|endoftext|> b", "<|endoftext|><|endoftext|>\n<|endoftext|>", "x<|endoftext|>y <|endo ftext|>"):
        for control in (False, True):
            tokenizer = Tokenizer.from_str(vocabulary)
            tokenizer.encode_special_tokens = not control
            found = encoding.encoder(vocabulary, control=control).encode(text).tolist()
            assert found == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(vocabulary, documents):
    pieces = packing.pack_documents(documents(*ODD), vocabulary, end_id=0, length=64)
    rows = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    place = 0
    for r in rows:
        assert r.sequence_id * 64 + r.offset == place
        place += r.length
    stream = b"".join(bytes(r.ids) for r in rows)
    assert len(stream) == 4 * place == 4 * sum(len(whole(vocabulary, t, 0)) for _, t in ODD)
    long = b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == 9), key=lambda r: r.start))
    assert np.frombuffer(long, "<u4").tolist() == whole(vocabulary, LONG, 0)
    joined = sorted(packing.sequences(pieces, 64, pad_id=5).collect())
    assert b"".join(bytes(r.ids) for r in joined)[: len(stream)] == stream
    last = joined[-1]
    assert len(last.ids) == 4 * (last.n_tokens if last.n_tokens & (last.n_tokens - 1) == 0 else 64)


def test_packing_nothing(vocabulary, documents):
    assert packing.pack_documents(documents(), vocabulary, end_id=0).count() == 0


def test_sections_share_out_all_tokens(vocabulary, documents):
    rows = attribution.count_by_section(documents(*ODD), vocabulary).collect()
    counts = collections.Counter()
    for r in rows:
        counts[r.doc_id] += r.n_tokens
    assert counts[9] == len(whole(vocabulary, LONG, 0)) - 1 and counts[5] == len(whole(vocabulary, ODD[5][1], 0)) - 1
    assert counts[3] == 4 and 1 not in counts and 2 not in counts


def test_a_token_across_a_boundary_goes_to_the_named_side(vocabulary, documents):
    docs = documents((1, "ab--cd"))
    counted = {c: [r.n_tokens for r in attribution.count_by_section(docs, vocabulary, "-", c).collect()] for c in ("first", "last")}
    assert counted == {"first": [2, 0, 1], "last": [1, 1, 1]}


def test_perfect_hash_gives_each_key_its_own_slot():
    for n in (0, 1, 2, 3, 1000, 5000):
        keys = np.arange(n, dtype=np.int64) * 7919 - 5
        slots = id_store.slots_of(keys, id_store.perfect_hash(keys), n) if n else np.array([])
        assert sorted(slots.tolist()) == list(range(n))


def test_store_returns_what_was_written(spark, vocabulary, documents, scratch):
    path = f"{scratch}/ids"
    id_store.write_ids(documents(*ODD), path, vocabulary, end_id=1, shard_tokens=50)
    rows = sorted(id_store.read_ids(spark, path).collect(), key=lambda r: r.start)
    expected = sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in rows] == [i for i, _ in expected]
    start = 0
    for row, (_, text) in zip(rows, expected):
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, whole(vocabulary, text, 1))
        start += row.n_tokens
    found = id_store.read_ids(spark, path, [3, 9, 4, 1000]).collect()
    assert sorted(r.doc_id for r in found) == [3, 3, 9]
