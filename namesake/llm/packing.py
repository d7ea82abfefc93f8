"""Pack documents into training sequences that each mix the sources in their target proportions.

Every source has a queue of tokens. In each cycle of a deficit round-robin (Shreedhar and Varghese, 1995), a queue
is credited with its share of one sequence and emits as many whole tokens as its credit covers. The remainder is its
deficit, which carries over to the next cycle. When a queue is exhausted, its share is redistributed to the others.

Between two such events, credits grow linearly. The deficits at the start of any cycle can therefore be derived from
a small lookup table, and every task follows the same global schedule exactly, without waiting for earlier tasks.

That table has one queue for each of the largest sources and a shared queue for the rest. Sources in the shared queue
are interleaved by a second round-robin, which is fully distributed and so scales to any number of sources.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_repeat,
    arrow_udf,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from namesake.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    list_array,
    offsets_to_row_indices,
    iter_row_blocks,
)
from namesake.llm.bpe import ENCODING_BLOCK_BYTES, Encoder, Vocabulary
from namesake.llm.frames import document_key, text_or_empty
from namesake.operators.relational import create_local_dataframe
from namesake.workspace import materialize

PIECE_SCHEMA = (
    "doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint, sequence_id bigint, offset bigint,"
    " ids binary"
)

# Shard each queue so that no task holds more than a small fraction of the largest source.
SHARDS_PER_QUEUE = 4096

# Fixed-point scale for credit, which keeps the schedule exact for up to 10^14 tokens.
_CREDIT_PER_TOKEN = 1 << 16


class TokenSchedule:
    """Maps every token of every queue to its output position. A phase lasts until the next queue is exhausted."""

    def __init__(
        self, totals: Sequence[int], weights: Sequence[float], sequence_length: int
    ):
        required_credits = [total * _CREDIT_PER_TOKEN for total in totals]
        phases, cycle, credits = [], 0, [0] * len(totals)
        while remaining_by_queue := {
            queue: required - credits[queue]
            for queue, required in enumerate(required_credits)
            if credits[queue] < required
        }:
            shares = [
                Fraction(weight) if queue in remaining_by_queue else 0
                for queue, weight in enumerate(weights)
            ]
            scale = sequence_length * _CREDIT_PER_TOKEN / sum(shares)
            quanta = [math.ceil(share * scale) for share in shares]
            phases.append((cycle, credits, quanta))
            num_cycles = min(
                -(-remaining // quanta[queue])
                for queue, remaining in remaining_by_queue.items()
            )
            credits = [
                credit + num_cycles * quantum
                for credit, quantum in zip(credits, quanta, strict=True)
            ]
            cycle += num_cycles
        self._totals = np.array(totals, np.int64)
        self._first_cycles, self._credits, self._quanta = (
            np.array([phase[i] for phase in phases], np.int64) for i in range(3)
        )

    def places(self, queue: int, token_indices: np.ndarray) -> np.ndarray:
        """Return the output positions of the tokens at ``token_indices`` in ``queue``."""
        cycles = self._cycles(queue, token_indices)
        cycle_starts = np.flatnonzero(np.diff(cycles, prepend=-1))
        # Earlier queues have already been served in the current cycle; later queues have not.
        emitted_by_others = self._sent(
            cycles[cycle_starts] + 1, slice(queue)
        ) + self._sent(cycles[cycle_starts], slice(queue + 1, None))
        return token_indices + np.repeat(
            emitted_by_others, np.diff(cycle_starts, append=len(token_indices))
        )

    def _cycles(self, queue: int, token_indices: np.ndarray) -> np.ndarray:
        """Return the first cycle whose cumulative credit covers each token."""
        required_credits = (token_indices + 1) * _CREDIT_PER_TOKEN
        credits = self._credits[:, queue]
        quanta = self._quanta[:, queue]
        phase = np.searchsorted(credits, required_credits) - 1
        return (
            self._first_cycles[phase]
            + (required_credits - credits[phase] - 1) // quanta[phase]
        )

    def _sent(self, cycles: np.ndarray, queues: slice) -> np.ndarray:
        """Return the total number of tokens that ``queues`` emit before each of ``cycles``."""
        phase = np.searchsorted(self._first_cycles, cycles, side="right") - 1
        elapsed = (cycles - self._first_cycles[phase])[:, None]
        credits = self._credits[phase, queues] + elapsed * self._quanta[phase, queues]
        return np.minimum(credits // _CREDIT_PER_TOKEN, self._totals[queues]).sum(
            axis=1
        )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    sequence_length: int = 2048,
    targets: Mapping[str | None, float] | None = None,
    max_sources: int = 64,
) -> DataFrame:
    """Tokenise all documents, append ``end_id`` to each, and split them into pieces that fill fixed-length sequences.

    A piece holds the ``ids`` (32-bit little-endian) from index ``start`` of its document's ``doc_tokens`` tokens, and
    is placed at ``offset`` in ``sequence_id``. Every token is in exactly one piece, and only the last sequence can be
    short.

    ``targets`` maps each ``source`` to a positive weight. The key ``None`` covers all unlisted sources combined;
    without it, they are packed last. The weights apply until a source is exhausted. By default, each source's target
    is its share of all tokens, the only mixture that can be sustained to the end. The ``max_sources`` sources with
    the most tokens then get a queue each, and the rest share one queue in which each keeps its own share.

    A null source is treated as unlisted. A null or empty text becomes the single token ``end_id``. Ids may be null,
    and duplicate rows are each packed. Documents are queued in hash order, so the result doesn't depend on how the
    input is ordered or partitioned.
    """
    if sequence_length < 1 or any(weight <= 0 for weight in (targets or {}).values()):
        raise ValueError("the sequence length and all targets must be positive")
    spark = documents.sparkSession
    id_type = np.dtype(
        "<u2" if max(end_id, len(vocabulary.tokens) - 1) < 1 << 16 else "<u4"
    )
    tokenised = materialize(
        _tokenise_documents(
            documents, spark.sparkContext.broadcast(vocabulary), end_id, id_type
        )
    )
    largest_sources = (
        [] if targets else _get_largest_sources(tokenised, max_sources + 2)
    )
    sources = [source for source in targets or largest_sources if source is not None][
        : None if targets else max_sources
    ]
    source_position = array_position(lit(sources).cast("array<string>"), col("source"))
    queue_index = (
        when(source_position > 0, source_position - 1)
        .otherwise(len(sources))
        .cast("int")
    )
    queued = tokenised.withColumns(
        {
            "queue": queue_index,
            "start": lit(0).cast("bigint"),
            "size": col("doc_tokens"),
        }
    )
    # Interleaving is only needed if the shared queue holds more than one source.
    if len(largest_sources) > len(sources) + 1:
        is_shared = col("queue") == len(sources)
        num_cycles = tokenised.agg(F.sum("doc_tokens")).first()[0] / sequence_length
        queued = queued.filter(~is_shared).unionByName(
            materialize(
                _interleave_sources(queued.filter(is_shared), num_cycles, id_type)
            )
        )

    # There is at most one row per (queue, shard), which bounds the size of both the collect and the broadcast.
    totals = [0] * (len(sources) + 1)
    shard_starts = []
    shard_sizes = queued.groupBy("queue", "shard").agg(F.sum("size")).toArrow()
    for queue, shard, num_tokens in sorted(
        zip(*shard_sizes.to_pydict().values(), strict=True)
    ):
        shard_starts.append((queue, shard, totals[queue]))
        totals[queue] += num_tokens
    shard_starts_df = broadcast(
        create_local_dataframe(
            spark, shard_starts, "queue int, shard int, shard_start bigint"
        )
    )

    weights = (
        [*map(targets.get, sources), targets.get(None, math.ulp(0))]
        if targets
        else totals
    )
    schedule = spark.sparkContext.broadcast(
        TokenSchedule(totals, weights, sequence_length)
    )
    shard_window = Window.partitionBy("queue", "shard").orderBy(
        "draw", "source", "doc_id", "start", "ids"
    )
    queue_end = col("shard_start") + F.sum("size").over(
        shard_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = queued.join(shard_starts_df, ["queue", "shard"]).withColumn(
        "queue_start", queue_end - col("size")
    )
    split_batches = partial(
        _split_into_pieces,
        schedule=schedule,
        sequence_length=sequence_length,
        id_type=id_type,
    )
    return with_offsets.mapInArrow(split_batches, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``token_ids`` and ``piece_lengths`` for attention masks.

    A short sequence is padded to ``sequence_length``, unless its own length is a power of two.
    """

    @arrow_udf("array<int>")
    def unpack_ids(packed: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(packed)
        return list_array(data.view("<i4"), offsets // 4)

    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    packed_ids = array_join(col("pieces.ids").cast("array<string>"), "").cast("binary")
    sequences = (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .withColumn("ids", unpack_ids(packed_ids))
    )
    pad_length = when(bit_count(size("ids")) == 1, 0).otherwise(
        sequence_length - size("ids")
    )
    return sequences.select(
        "sequence_id",
        concat("ids", array_repeat(lit(pad_id), pad_length)).alias("token_ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def _get_largest_sources(tokenised: DataFrame, limit: int) -> list[str | None]:
    totals = tokenised.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    return [
        row["source"]
        for row in totals.orderBy(desc("tokens"), "source").limit(limit).collect()
    ]


def _tokenise_documents(
    documents: DataFrame, vocabulary: Broadcast, end_id: int, id_type: np.dtype
) -> DataFrame:
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for block in iter_row_blocks(batches, "text", ENCODING_BLOCK_BYTES):
            token_lists = encoder(block["text"])
            offsets = token_lists.offsets.to_numpy()
            ids = np.insert(
                token_lists.values.to_numpy().astype(id_type), offsets[1:], end_id
            )
            yield block.drop_columns("text").append_column(
                "ids", binary_array(ids, offsets + np.arange(len(offsets)))
            )

    texts = documents.select(
        col("doc_id").cast("bigint"),
        "source",
        xxhash64(document_key()).alias("draw"),
        text_or_empty().alias("text"),
    )
    return texts.mapInArrow(
        tokenise, "doc_id bigint, source string, draw bigint, ids binary"
    ).withColumns(
        {
            "shard": pmod("draw", lit(SHARDS_PER_QUEUE)).cast("int"),
            "doc_tokens": (octet_length("ids") / id_type.itemsize).cast("bigint"),
        }
    )


def _interleave_sources(
    shared_queue: DataFrame, num_cycles: float, id_type: np.dtype
) -> DataFrame:
    """Split documents into the chunks that their source emits in each cycle, and queue the chunks in cycle order.

    Each source receives a constant credit per cycle. Its initial credit is a fraction of a token derived from a hash
    of its name, so that sources with less than one token per cycle don't all emit in the same cycles.
    """
    keyed = shared_queue.withColumn("owner", struct("source"))
    shard_sizes = keyed.groupBy("owner", "shard").agg(F.sum("size").alias("size"))
    source_window = Window.partitionBy("owner")
    shard_start = F.sum("size").over(source_window.orderBy("shard")) - col("size")
    shard_starts = shard_sizes.select(
        "owner",
        "shard",
        shard_start.alias("sent"),
        F.sum("size").over(source_window).alias("total"),
    )
    shard_window = (
        Window.partitionBy("owner", "shard")
        .orderBy("draw", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = keyed.join(shard_starts, ["owner", "shard"]).withColumns(
        {
            "sent": col("sent") + F.sum("size").over(shard_window) - col("size"),
            "credit": (pmod(xxhash64("source"), lit(_CREDIT_PER_TOKEN)) + 0.5)
            / _CREDIT_PER_TOKEN,
        }
    )
    columns = shared_queue.columns

    def split_by_cycle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_row_blocks(batches, "ids"):
            data, offsets = get_bytes_and_offsets(block["ids"])
            offsets //= id_type.itemsize
            row_indices = offsets_to_row_indices(offsets)
            index_in_document = np.arange(len(row_indices)) - offsets[row_indices]
            source_offset, credit, total = (
                block[name].to_numpy()[row_indices]
                for name in ("sent", "credit", "total")
            )
            cycle = (
                (source_offset + index_in_document + 1 - credit) / total * num_cycles
            ).astype(np.int64)
            chunk_starts = np.flatnonzero(
                (index_in_document == 0) | (np.diff(cycle, prepend=0) != 0)
            )
            chunk_offsets = np.append(chunk_starts, len(row_indices))
            chunks = {
                **{
                    name: block[name].take(row_indices[chunk_starts])
                    for name in ("doc_id", "source", "doc_tokens", "queue")
                },
                "shard": (
                    cycle[chunk_starts] * SHARDS_PER_QUEUE // (int(num_cycles) + 1)
                ).astype(np.int32),
                "draw": cycle[chunk_starts],
                "start": index_in_document[chunk_starts],
                "size": np.diff(chunk_offsets),
                "ids": binary_array(data.view(id_type), chunk_offsets),
            }
            yield pa.record_batch(chunks).select(columns)

    return with_offsets.drop("owner").mapInArrow(split_by_cycle, shared_queue.schema)


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch],
    schedule: Broadcast,
    sequence_length: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Split documents wherever consecutive tokens are not scheduled at adjacent positions in the same sequence."""
    for block in iter_row_blocks(batches, "ids"):
        queues = block["queue"].to_numpy()
        for queue in np.unique(queues).tolist():
            documents = block.filter(queues == queue)
            data, offsets = get_bytes_and_offsets(documents["ids"])
            offsets //= id_type.itemsize
            shifts = np.repeat(
                documents["queue_start"].to_numpy() - offsets[:-1], np.diff(offsets)
            )
            positions = schedule.value.places(queue, np.arange(offsets[-1]) + shifts)
            sequence_ids = positions // sequence_length
            is_start = np.diff(positions + sequence_ids, prepend=0) != 1
            is_start[offsets[:-1]] = True
            starts = np.flatnonzero(is_start)
            piece_offsets, row_indices = (
                np.append(starts, len(positions)),
                np.searchsorted(offsets, starts, side="right") - 1,
            )
            yield pa.record_batch(
                {
                    **{
                        name: documents[name].take(row_indices)
                        for name in ("doc_id", "source", "doc_tokens")
                    },
                    "start": documents["start"].to_numpy()[row_indices]
                    + starts
                    - offsets[row_indices],
                    "length": np.diff(piece_offsets),
                    "sequence_id": sequence_ids[starts],
                    "offset": positions[starts] % sequence_length,
                    "ids": binary_array(
                        data.view(id_type).astype("<u4"), piece_offsets
                    ),
                }
            )
