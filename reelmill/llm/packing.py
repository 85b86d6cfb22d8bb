"""Online, bounded-memory packing of tokenized documents into fixed-length training sequences.

Each partition runs best-fit bin packing over a fixed number of open windows, emitting the fullest window when a piece
fits in none of them. Only the windows still open at the end of a partition are shuffled and merged.
"""

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.corpus import select_text_columns
from reelmill.llm.kernels.merging import CHUNK_BYTES, BpeEncoder, Vocabulary
from reelmill.llm.kernels.text import chunks, to_utf8_bytes
from reelmill.llm.kernels.windows import ID_BYTES, SequencePacker, Piece
from reelmill.workspace import materialize

_PIECE_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY, sequence_id BIGINT, offset BIGINT"

# Number of partitions whose leftovers are merged by one task, which bounds that task's memory use.
MERGED_PARTITIONS = 8
# Width of the counter in the low bits of a sequence id. The high bits hold the packer id.
_COUNTER_BITS = 32


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 1024,
    end_id: int = 0,
    open_windows: int = 128,
    max_padding: int = 8,
) -> DataFrame:
    """Tokenize and pack documents, one row per piece: ``(doc_id, start, length, doc_tokens, ids, sequence_id, offset)``.

    ``end_id`` is appended to each document's token ids, so an empty document has only that id. Each row is a separate
    document, including duplicates and rows with a null id. ``ids`` holds the piece as little-endian unsigned 32-bit
    integers; ``start`` is its position in the document and ``offset`` its position in the sequence. Sequence ids are
    unique but not consecutive, and depend on the input partitioning. Ties between equally full windows go to the oldest.

    A document is split at multiples of ``sequence_length``, and otherwise only to fill a window that would need more
    than ``max_padding`` padding tokens. At most one window per ``MERGED_PARTITIONS`` partitions can exceed that limit.
    """
    if min(sequence_length, open_windows) < 1:
        raise ValueError("sequence_length and open_windows must be positive")
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")

    def create_packer(packer_id: int) -> SequencePacker:
        return SequencePacker(
            sequence_length, open_windows, max_padding, packer_id << _COUNTER_BITS
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BpeEncoder(vocabulary)
        packer = create_packer(2 * TaskContext.get().partitionId())
        for chunk in chunks(batches, CHUNK_BYTES):
            ids, offsets = encoder.encode(to_utf8_bytes(chunk["text"]))
            ids = ids.astype("<u4")
            for doc_id, (start, end) in zip(
                chunk["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                packer.add(
                    Piece(
                        doc_id,
                        0,
                        end - start + 1,
                        end - start + 1,
                        ids[start:end].tobytes() + end_id_bytes,
                    )
                )
            yield packer.drain()
        packer.hand_over()
        yield packer.drain()

    def merge_leftovers(key: tuple, leftovers: pa.Table) -> pa.Table:
        packer = create_packer(2 * key[0].as_py() + 1)
        longest_first = leftovers.sort_by(
            [(name, "descending") for name in ("length", "doc_id", "start", "ids")]
        )
        for piece in longest_first.select(Piece._fields).to_pylist():
            packer.add(Piece(**piece))
        packer.close()
        return pa.Table.from_batches([packer.drain()])

    packed = select_text_columns(docs).mapInArrow(pack_partition, _PIECE_SCHEMA)
    # Materialize so that a partition's sequences and leftovers come from the same task attempt.
    packed = materialize(
        packed.withColumn(
            "merger", F.floor(F.spark_partition_id() / MERGED_PARTITIONS)
        ),
        "pieces",
    )
    merged = (
        packed.filter("sequence_id IS NULL")
        .groupBy("merger")
        .applyInArrow(merge_leftovers, _PIECE_SCHEMA)
    )
    return packed.filter("sequence_id IS NOT NULL").drop("merger").unionByName(merged)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble the pieces from :func:`pack_documents` into ``(sequence_id, n_tokens, piece_offsets, ids)`` rows.

    ``ids`` is padded to ``sequence_length`` unless ``n_tokens`` is a power of two, which can be batched unpadded.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        sequence_length * ID_BYTES,
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    ids = F.when(F.bit_count("n_tokens") == 1, concatenated).otherwise(padded)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        ids.alias("ids"),
    )
