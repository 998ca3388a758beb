"""Pack documents into training sequences that follow a target source mixture.

Each source is a token queue, and ``RoundRobin`` maps queue positions to output positions. Documents are tokenized
once and split within their partitions. Only one count per partition and source is shuffled, so a source that
dominates the corpus does not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from tieweave.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from tieweave.llm.bpe import BLOCK_BYTES, Tokenizer
from tieweave.llm.joins import join_with_keys
from tieweave.llm.round_robin import RoundRobin
from tieweave.llm.workers import block_slices, map_batches, sanitize_text
from tieweave.plans.scratch import materialize

ID_TYPE = np.dtype("<u4")

# Partitions are coalesced so that the per-partition, per-queue token counts are small enough to broadcast.
_MAX_COUNTS = 400_000

_QUEUED_SCHEMA = (
    "doc_id long, source string, queue long, position long, doc_tokens long, ids binary"
)
_PIECES_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class Packer:
    """Packs documents, each followed by ``separator_id``, into sequences of ``sequence_length`` tokens.

    ``mixture`` maps source names to target shares. An exhausted source's share is redistributed to the others, and
    unlisted sources are packed last, so no tokens are dropped. Without a mixture, every sequence follows the
    proportions of the whole corpus: the ``max_sources`` sources with the most documents each get their own queue,
    and the rest share a default queue. Rows with a null source always use the default queue.
    """

    tokenizer: Tokenizer
    separator_id: int
    sequence_length: int = 2048
    mixture: Mapping[str, float] | None = None
    max_sources: int = 63

    def __post_init__(self) -> None:
        if self.sequence_length < 1 or self.separator_id < 0:
            raise ValueError(
                "sequence_length must be positive and separator_id must not be negative"
            )
        if not all(0 <= share < math.inf for share in (self.mixture or {}).values()):
            raise ValueError("the shares of a mixture must be finite and not negative")

    def pieces(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
    ) -> DataFrame:
        """Return one row per document span within a sequence, with token ``ids`` as little-endian 32-bit integers.

        ``start`` and ``length`` locate the piece within its document's ``doc_tokens`` tokens; ``sequence_id`` and
        ``offset`` locate it in the output. All sequences but the last are full, and each queue preserves input order.
        Null or empty texts produce only a separator, long texts span multiple sequences, and duplicate rows are
        kept. Document IDs must be integers or null. Other columns are ignored, and empty input gives empty output.
        """
        input_df = docs.select(
            col(id_col).cast("long").alias("doc_id"),
            col(source_col).cast("string").alias("source"),
            sanitize_text(text_col).alias("text"),
        )
        sources = sorted(self.mixture or self._largest_sources(input_df))
        queue_id = coalesce(
            array_position(lit(sources).cast("array<string>"), col("source")), lit(0)
        )
        input_df = input_df.withColumn("queue", queue_id).coalesce(
            math.ceil(_MAX_COUNTS / (len(sources) + 1))
        )
        queued_df = map_batches(
            input_df, partial(self._enqueue, len(sources) + 1), _QUEUED_SCHEMA
        )
        queued_df = materialize(queued_df.withColumn("part", spark_partition_id()))

        counts_df = materialize(
            queued_df.groupBy("queue", "part").agg(F.sum("doc_tokens").alias("tokens"))
        )
        tokens_by_queue = dict(counts_df.groupBy("queue").sum("tokens").collect())
        queue_sizes = np.array(
            [tokens_by_queue.get(i, 0) for i in range(len(sources) + 1)]
        )
        shares = (
            np.array([0, *map(self.mixture.get, sources)])
            if self.mixture
            else queue_sizes
        )
        partition_offset = F.sum("tokens").over(
            Window.partitionBy("queue").orderBy("part")
        ) - col("tokens")
        positioned_df = join_with_keys(
            queued_df,
            counts_df.select("queue", "part", partition_offset.alias("ahead")),
            ["queue", "part"],
        )
        positioned_df = positioned_df.withColumn(
            "position", col("ahead") + col("position")
        )
        return map_batches(
            positioned_df,
            partial(
                _split_batches,
                RoundRobin.plan(queue_sizes, shares),
                self.sequence_length,
            ),
            _PIECES_SCHEMA,
        )

    def sequences(self, pieces_df: DataFrame, padding_id: int = 0) -> DataFrame:
        """Return one row per ``sequence_id`` with its padded ``ids`` and its piece ``lengths`` for attention masking."""
        sorted_pieces = sort_array(
            collect_list(struct("offset", "length", "ids"))
        ).alias("pieces")
        token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
        padding = lit(np.array(padding_id, ID_TYPE).tobytes())
        padded_ids = rpad(
            token_ids, self.sequence_length * ID_TYPE.itemsize, padding
        ).alias("ids")
        grouped_df = pieces_df.groupBy("sequence_id").agg(sorted_pieces)
        return grouped_df.select(
            "sequence_id", padded_ids, col("pieces.length").alias("lengths")
        )

    def _largest_sources(self, df: DataFrame) -> list[str]:
        counts_df = df.filter("source IS NOT NULL").groupBy("source").count()
        return [
            row.source
            for row in counts_df.orderBy(desc("count"), "source").take(self.max_sources)
        ]

    def _enqueue(
        self, num_queues: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Tokenize a partition and record each document's partition-local offset in its queue."""
        codec = self.tokenizer.codec
        queue_sizes = np.zeros(num_queues, np.int64)
        storage_dtype = np.min_scalar_type(max(codec.size, self.separator_id))
        for batch in batches:
            for docs in (
                batch[rows] for rows in block_slices(batch["text"], BLOCK_BYTES)
            ):
                encoded = codec.encode(docs["text"])
                queues = docs["queue"].to_numpy()
                doc_offsets = encoded.offsets.to_numpy().astype(np.int64)
                ids = np.insert(
                    encoded.values.to_numpy().astype(storage_dtype),
                    doc_offsets[1:],
                    self.separator_id,
                )
                lengths = np.diff(doc_offsets) + 1
                positions = np.empty(len(docs), np.int64)
                for queue in np.unique(queues):
                    offsets = queue_sizes[queue] + lengths_to_offsets(
                        lengths[queues == queue]
                    )
                    positions[queues == queue], queue_sizes[queue] = (
                        offsets[:-1],
                        offsets[-1],
                    )
                new_columns = {
                    "position": positions,
                    "doc_tokens": lengths,
                    "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
                }
                yield pa.record_batch(
                    {name: docs[name] for name in ("doc_id", "source", "queue")}
                    | new_columns
                )


def _split_batches(
    order: RoundRobin, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            _split_block(order, size, batch[rows])
            for rows in block_slices(batch["ids"], BLOCK_BYTES)
        )


def _split_block(order: RoundRobin, size: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Split documents into pieces by intersecting their queue ranges with the range allocated to each sequence."""
    queues, positions, lengths = (
        docs[name].to_numpy() for name in ("queue", "position", "doc_tokens")
    )
    first_seq = order.turn_of(queues, positions) // size
    last_seq = order.turn_of(queues, positions + lengths - 1) // size
    # A document from a rare source skips most sequences, so enumerate its tokens instead of the sequences it spans.
    counts = np.minimum(last_seq - first_seq + 1, lengths)
    rows = lengths_to_row_indices(counts)
    steps = concat_ranges(0, counts)
    seq_ids = first_seq[rows] + steps
    is_sparse = (counts <= last_seq - first_seq)[rows]
    seq_ids[is_sparse] = (
        order.turn_of(
            queues[rows[is_sparse]], positions[rows[is_sparse]] + steps[is_sparse]
        )
        // size
    )

    unique_seq_ids, inverse = np.unique(seq_ids, return_inverse=True)
    queue_starts = order.given(unique_seq_ids * size)
    queue_ends = order.given((unique_seq_ids + 1) * size)
    idx = (inverse, queues[rows])
    starts = np.maximum(queue_starts[idx] - positions[rows], 0)
    ends = np.minimum(queue_ends[idx] - positions[rows], lengths[rows])
    offsets = np.cumsum(queue_ends - queue_starts, axis=1)[idx] - (
        queue_ends[idx] - positions[rows] - starts
    )
    is_valid = (starts < ends) & ((steps == 0) | (seq_ids != np.roll(seq_ids, 1)))

    id_bytes = get_bytes_and_offsets(docs["ids"])[0]
    ids = id_bytes.view(f"u{len(id_bytes) // lengths.sum()}").astype(ID_TYPE)
    piece_columns = {
        "start": starts,
        "length": ends - starts,
        "sequence_id": seq_ids,
        "offset": offsets,
    }
    return pa.record_batch(
        {
            name: docs[name].take(rows[is_valid])
            for name in ("doc_id", "source", "doc_tokens")
        }
        | {name: values[is_valid] for name, values in piece_columns.items()}
        | {
            "ids": to_binary_array(
                ids, lengths_to_offsets(piece_columns["length"][is_valid])
            )
        }
    )
