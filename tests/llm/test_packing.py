import math
import os
import random
import struct
import zlib
from collections import Counter
from itertools import chain, combinations, permutations

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spudcast.llm.bins import best_fit_decreasing, improve_packing
from spudcast.llm.packing import assemble_sequences, pack_documents
from spudcast.llm.tokens import Encoder, default_tokenizer_path
from tests.llm.corpus import (
    documents,
    create_numbered_documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = Encoder(path)
    reference = Tokenizer.from_file(path)
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x1c\x85\xa0　'sTld1²é中😀.!",
        "'re",
        "  ",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    characters = [
        chr(code) for code in range(1, 0x33500, 7) if not 0xD800 <= code < 0xE000
    ]
    texts += [f"a{character}'s 1{character}'t" for character in characters]
    texts += ["", "a" * 50_000, "x" + " " * 50_000 + "y"]
    for text in texts:
        assert (
            encoder.encode(text).tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=25))
@example([3, 3, 8, 15, 20])
def test_local_search_stops_when_no_swap_increases_squared_bin_loads(lengths):
    initial_bins = best_fit_decreasing(lengths, 30)
    bins = improve_packing(initial_bins, 30)
    assert Counter(chain(*bins)) == Counter(lengths) and len(bins) <= len(initial_bins)
    assert all(0 < sum(items) <= 30 for items in bins)
    for target_bin, source_bin in permutations(bins, 2):
        outgoing_sizes = {
            sum(subset)
            for size in (0, 1, 2)
            for subset in combinations(target_bin, size)
        }
        incoming_sizes = {
            sum(subset) for size in (1, 2) for subset in combinations(source_bin, size)
        }
        loads = {
            sum(target_bin) - removed + added
            for removed in outgoing_sizes
            for added in incoming_sizes
        }
        assert not any(
            max(sum(target_bin), sum(source_bin)) < load <= 30 for load in loads
        )


def test_local_search_uses_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert (
        len(initial_bins) == 3
        and [sorted(items) for items in improve_packing(initial_bins, 10)]
        == [[3, 3, 4]] * 2
    )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    texts = [generate_text(seed, seed % 40) for seed in range(300)]
    texts += [None, " a" * 63, " a" * 64, " a" * 127, generate_text(0, 30_000)]
    docs = with_conflicting_columns(
        create_numbered_documents(spark, texts), "length", "offset", "piece"
    )
    packed_df = pack_documents(docs, capacity=64, shard_pieces=900, with_ids=True)
    pieces = packed_df.collect()
    sequences = assemble_sequences(packed_df).collect()

    ids_by_sequence = {row.sequence_id: row.ids for row in sequences}
    ids_by_doc = [[] for _ in texts]
    for piece in sorted(pieces, key=lambda row: row.piece):
        ids = ids_by_sequence[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
        assert piece.start == len(ids_by_doc[piece.doc_id]) and (
            piece.piece == 0 or len(ids) == 64
        )
        assert piece.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        ids_by_doc[piece.doc_id] += ids
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert ids_by_doc == [[*encoding.ids, 0] for encoding in encodings]

    n_tokens = sum(map(len, ids_by_doc))
    assert (
        sum(map(len, ids_by_sequence.values())) == n_tokens
        and max(map(len, ids_by_sequence.values())) == 64
    )
    assert len(ids_by_sequence) <= math.ceil(n_tokens / 64) + 3


def test_packing_duplicate_rows_is_independent_of_partitioning(spark, setting):
    docs = documents(
        spark,
        [(None, "one two")] * 120 + [(n % 9, generate_text(n, 3)) for n in range(60)],
    )
    baseline = Counter(pack_documents(docs, capacity=16, shard_pieces=50).collect())
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    repacked_df = pack_documents(docs.orderBy("text"), capacity=16, shard_pieces=50)
    assert baseline == Counter(repacked_df.collect()) and len(baseline) == 180
    assert set(Counter(row.sequence_id // 50 for row in baseline).values()) == {45}


def test_empty_input_yields_no_pieces(spark):
    assert pack_documents(create_numbered_documents(spark, [])).count() == 0
