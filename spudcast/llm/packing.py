"""Pack tokenised documents into as few training sequences as possible.

Only documents longer than a sequence are split. Pieces are ranked by length and assigned
round-robin to shards of bounded size, so every shard has the same length distribution and the
result does not depend on the cluster. Each shard is packed by best-fit decreasing followed by a
local search (see ``bins``).
"""

import zlib
from collections import defaultdict
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spudcast.llm.batches import map_values, sanitise_text
from spudcast.llm.bins import best_fit_decreasing, improve_packing
from spudcast.llm.tokens import Encoder, default_tokenizer_path
from spudcast.operators.ranking import with_rank
from spudcast.operators.sizes import spread
from spudcast.sources.scratch import stage

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 0
PIECES_PER_SHARD = 100_000

_PIECES_SCHEMA = (
    "array<struct<piece int, start long, length long, ids_crc32 long, ids array<int>>>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = EOS_TOKEN_ID,
    shard_pieces: int = PIECES_PER_SHARD,
    with_ids: bool = False,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is tokenised in full and terminated with ``end_id``, so a null or empty text is
    one token. When a document is split, only its first piece may be short. Returns ``doc_id``,
    ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, ``ids_crc32``
    (checksum of the ids as little-endian 32-bit integers), ``sequence_id``, ``offset`` (contiguous
    from 0) and, if ``with_ids`` is set, ``ids``. Every row is packed, even if its id is null or
    duplicated. Other columns are ignored.
    """
    encoder = Encoder(tokenizer_path or default_tokenizer_path())
    pieces_col = map_values(
        partial(_tokenise_and_split, encoder, capacity, end_id, with_ids),
        sanitise_text(),
        _PIECES_SCHEMA,
    )
    pieces = spread(docs.select("doc_id", "text")).select(
        "doc_id", F.inline(pieces_col)
    )
    pieces = stage(pieces.withColumn("serial", F.monotonically_increasing_id()))

    sort_cols = ["length", "doc_id", "piece", "ids_crc32", "start", "serial"]
    ranked = with_rank(pieces.drop("ids"), sort_cols, rank="rank", size="pieces")
    sharded = ranked.withColumn(
        "shard", F.col("rank") % F.ceil(F.col("pieces") / shard_pieces)
    )
    packed = sharded.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, capacity, shard_pieces),
        f"{sharded.schema.toDDL()}, sequence_id long, offset long",
    )
    if with_ids:
        packed = packed.join(pieces.select("serial", "ids"), "serial")
    return packed.drop("serial", "rank", "pieces", "shard")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Combine pieces packed with ``with_ids=True`` into one row per training sequence.

    Returns ``sequence_id``, its ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.flatten(sorted_pieces["ids"]).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _tokenise_and_split(
    encoder: Encoder, capacity: int, end_id: int, with_ids: bool, text: str
) -> list[tuple]:
    ids = np.append(encoder.encode(text), np.uint32(end_id)).astype("<u4", copy=False)
    pieces = []
    for index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
        chunk = ids[max(end - capacity, 0) : end]
        output_ids = chunk.astype(np.int32) if with_ids else None
        pieces.append(
            (index, end - len(chunk), len(chunk), zlib.crc32(chunk), output_ids)
        )
    return pieces


def _pack_shard(pieces: pa.Table, capacity: int, shard_pieces: int) -> pa.Table:
    pieces = pieces.sort_by("rank")
    lengths = pieces["length"].to_pylist()
    bins = improve_packing(best_fit_decreasing(lengths, capacity), capacity)
    slots_by_length = defaultdict(list)
    for sequence_id, piece_lengths in enumerate(
        bins, pieces["shard"][0].as_py() * shard_pieces
    ):
        for length, offset in zip(piece_lengths, accumulate(piece_lengths, initial=0)):
            slots_by_length[length].append((sequence_id, offset))
    sequence_ids, offsets = map(
        pa.array, zip(*(slots_by_length[length].pop() for length in lengths))
    )
    return pieces.append_column("sequence_id", sequence_ids).append_column(
        "offset", offsets
    )
