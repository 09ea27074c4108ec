"""Pack documents into training sequences with little padding and no unnecessary splits.

Each document is encoded as its token ids plus the EOS id, so an empty document is a single token.
Only documents longer than a sequence are split, into full-length chunks and a remainder. The only
shuffle of the texts is a round-robin repartition, which avoids skew by id or source. Each task then
tokenizes its texts and packs them one pool at a time, which bounds memory and leaves about one
partially filled sequence per pool. Retries are deterministic: a retried task reads the same texts
in the same order and produces the same sequences.

Rows are not deduplicated, so duplicates are trained on again. Token ids are returned as bytes in
little-endian uint32 format. See :mod:`shoptrail.llm.documents` for other edge cases.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shoptrail.llm.batches import slice_batches, chunked
from shoptrail.llm.best_fit import best_fit_decreasing
from shoptrail.llm.documents import doc_id, text_or_empty
from shoptrail.llm.encoding import ID_TYPE, Encoder, WordEncoder, pack_ids

PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary,"
    " sequence_id bigint, offset bigint"
)
SEQUENCES = (
    "sequence_id bigint, n_tokens bigint, doc_ids array<bigint>, offsets array<bigint>,"
    " token_ids binary"
)

# Target text size per task. A small corpus is still split across up to FEW_TASKS tasks, each with
# at least SMALLEST_TASK_BYTES, because fewer documents per task would increase padding.
TASK_BYTES = 128 << 20
FEW_TASKS = 12
SMALLEST_TASK_BYTES = 4 << 20

# Fixed per-row overhead, so that very short documents cannot overload a task or pool.
_ROW_WEIGHT = 32
_ENCODED_AT_ONCE = 4 << 20
_SEQUENCES_PER_BATCH = 256


class DocumentChunk(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


@dataclass(frozen=True)
class SequencePacker:
    """Tokenizes documents and packs them into training sequences.

    Attributes:
        tokenizer_file: Path to a ``tokenizers`` JSON file. Only required on the driver.
        by_word: Encode each distinct word once, for tokenizers that discard whitespace.
        pool_tokens: Approximate number of tokens buffered for each round of bin packing.
    """

    tokenizer_file: str
    end_id: int
    sequence_length: int = 4096
    pad_id: int = 0
    by_word: bool = False
    pool_tokens: int = 8 << 20

    def __post_init__(self) -> None:
        if self.sequence_length < 1:
            raise ValueError("a sequence must hold at least one token")

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Return one row per chunk, with its document ``start`` and its sequence ``offset``."""

        def build_rows(
            sequence_id: int, chunks: list[DocumentChunk], offsets: list[int]
        ) -> list[tuple]:
            return [
                (*chunk, sequence_id, offset) for chunk, offset in zip(chunks, offsets)
            ]

        return self._pack(docs, build_rows, PIECES)

    def sequences(self, docs: DataFrame) -> DataFrame:
        """Return one row per sequence, with the start ``offsets`` of its documents.

        ``token_ids`` is padded to the full length, unless ``n_tokens`` is a power of two.
        """

        def build_rows(
            sequence_id: int, chunks: list[DocumentChunk], offsets: list[int]
        ) -> list[tuple]:
            *starts, n_tokens = offsets
            padding = (
                0 if n_tokens.bit_count() == 1 else self.sequence_length - n_tokens
            )
            ids = (
                b"".join(chunk.token_ids for chunk in chunks)
                + pack_ids([self.pad_id]) * padding
            )
            return [
                (sequence_id, n_tokens, [chunk.doc_id for chunk in chunks], starts, ids)
            ]

        return self._pack(docs, build_rows, SEQUENCES)

    def _pack(
        self, docs: DataFrame, build_rows: Callable[..., list[tuple]], schema: str
    ) -> DataFrame:
        tokenizer_json = Path(self.tokenizer_file).read_text(encoding="utf-8")
        row_type = to_arrow_type(StructType.fromDDL(schema))

        def pack_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = (
                WordEncoder(tokenizer_json) if self.by_word else Encoder(tokenizer_json)
            )
            first_id = TaskContext.get().partitionId() << 32
            indexed_sequences = enumerate(
                self._fill(self._cut(batches, encoder)), first_id
            )
            for sequence_batch in chunked(
                indexed_sequences, lambda _: 1, _SEQUENCES_PER_BATCH
            ):
                rows = []
                for sequence_id, chunks in sequence_batch:
                    offsets = list(
                        accumulate((chunk.length for chunk in chunks), initial=0)
                    )
                    rows += build_rows(sequence_id, chunks, offsets)
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

        return _shuffle_documents(docs).mapInArrow(pack_partition, schema)

    def _cut(
        self, batches: Iterable[pa.RecordBatch], encoder: Encoder
    ) -> Iterator[DocumentChunk]:
        eos_bytes = pack_ids([self.end_id])
        id_size = ID_TYPE.itemsize
        for batch in slice_batches(batches, _ENCODED_AT_ONCE):
            encoded = [ids + eos_bytes for ids in encoder.encode(batch["text"])]
            for document_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                doc_tokens = len(ids) // id_size
                for start in range(0, doc_tokens, self.sequence_length):
                    chunk = ids[
                        start * id_size : (start + self.sequence_length) * id_size
                    ]
                    yield DocumentChunk(
                        document_id, start, len(chunk) // id_size, doc_tokens, chunk
                    )

    def _fill(self, chunks: Iterable[DocumentChunk]) -> Iterator[list[DocumentChunk]]:
        for pool in chunked(
            chunks, lambda chunk: chunk.length + _ROW_WEIGHT, self.pool_tokens
        ):
            bins = best_fit_decreasing(
                [chunk.length for chunk in pool], self.sequence_length
            )
            yield from (
                [pool[index] for index in chunk_indices] for chunk_indices in bins
            )


def _shuffle_documents(docs: DataFrame) -> DataFrame:
    texts = docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))
    n_bytes = texts.agg(F.sum(F.length("text") + _ROW_WEIGHT)).first()[0] or 0
    n_partitions = max(
        math.ceil(n_bytes / TASK_BYTES),
        min(n_bytes // SMALLEST_TASK_BYTES, FEW_TASKS),
        1,
    )
    return texts.repartition(n_partitions).sortWithinPartitions(
        xxhash64("doc_id", "text")
    )
