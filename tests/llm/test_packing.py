"""Packing keeps every token once, in gapless sequences, and close to the fewest possible."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from editscope.llm.encode import default_tokenizer, encoder
from editscope.llm.packing import Places, pack, plan, token_pieces


def check_places(counts, capacity):
    bins = plan(counts, capacity)
    places = Places(bins)
    used = defaultdict(list)
    for length, n in counts.items():
        for s, o in zip(*places.find(np.full(n, length), np.arange(n))):
            used[s].append((o, length))
    for parts in used.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(used) == sum(b.count for b in bins)
    return len(used)


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30), min_size=1, max_size=25))
def test_plan_places_every_piece(counts):
    assert check_places(counts, 40) >= math.ceil(sum(k * n for k, n in counts.items()) / 40)


def test_plan_is_near_the_bound():
    rng = random.Random(5)
    counts = Counter(min(1024, 1 + int(rng.expovariate(1 / 300))) for _ in range(20000))
    total = math.ceil(sum(k * n for k, n in counts.items()) / 1024)
    assert check_places(counts, 1024) <= total * 1.002 + 1


def test_round_trip(spark):
    texts = ["", None, "word " * 37, "été " * 11, "日本語 x", "a" * 3000, "one two three"] * 3
    rows = [(i, t, "c") for i, t in enumerate(texts)] + [(3, "été " * 11, "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, length string")
    got = pack(token_pieces(df, default_tokenizer(), 2, 16, with_ids=True), 16).collect()
    exact = encoder(default_tokenizer()).exact
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for r in got:
        assert zlib.crc32(bytes(r.ids)) == r.ids_crc32 and len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.piece, r.start, np.frombuffer(bytes(r.ids), "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, _ in rows[:-1]:
        want = exact.encode(text or "", add_special_tokens=False).ids + [2]
        own = [x for k, x in enumerate(sorted(pieces[i])) if i != 3 or k % 2 == 0]
        assert [t for _, _, ids in own for t in ids] == want
        assert all(len(ids) == 16 for _, _, ids in own[1:])
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 16


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(df, default_tokenizer(), 2, 16), 16).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(max_codepoint=0x3000, exclude_categories=["Cs"]), max_size=60))
def test_fast_path_gives_the_same_ids(text):
    encode = encoder(default_tokenizer())
    assert encode(text).tolist() == encode.exact.encode(text, add_special_tokens=False).ids


def test_quoted_end_marker():
    """An added token in a text has its own id, as with the plain tokenizer."""
    plain = Tokenizer.from_file(default_tokenizer())
    encode = encoder(default_tokenizer())
    # Made-up texts that quote the marker.
    for text in ("one <|endoftext|> two", "<|endoftext|>", "日本 <|endoftext|>", "<|endoftext| >"):
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert encode("<|endoftext|>").tolist() == [plain.token_to_id("<|endoftext|>")]
