"""Read and write a tokenized corpus as grammar-compressed binary shards, sorted by ascending document id.

A store is a directory. `shards/` contains the shard files, whose names sort in document order. `manifest/`
is a Parquet table with one row per shard. It is committed last, so a store with a manifest is complete.

A shard file starts with eight magic bytes, followed by the item size and item count of each of eight
arrays as 64-bit integers. The arrays follow, each padded to a multiple of eight bytes: the document ids,
their token offsets, and the fields of `Grammar` in order. All values are little-endian.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from kindred.llm.arrays import lengths_to_offsets
from kindred.llm.documents import (
    select_id_and_text,
    limit_python_batches,
    deduplicate_by_id,
)
from kindred.llm.grammar import Grammar
from kindred.llm.tokenizer import Encoder, broadcast_encoder
from kindred.llm.words import BATCH_BYTES, iter_text_chunks
from kindred.plans.partitioning import parallelism, repartition_across_tasks
from kindred.plans.scratch import materialize, write_table
from kindred.sources import files

_MAGIC = b"REPAIR01"
_NUM_ARRAYS = 8


@dataclass(frozen=True)
class Shard:
    """Token ids for a range of documents. Does not need Spark, so a training data loader can use it on a memory-mapped file."""

    doc_ids: np.ndarray
    bounds: np.ndarray
    grammar: Grammar

    def to_bytes(self) -> bytes:
        """Serialize the shard to its binary file format."""
        arrays = [self.doc_ids, self.bounds, *vars(self.grammar).values()]
        header = np.array([(array.itemsize, len(array)) for array in arrays], "<i8")
        padded = (
            array.astype(f"<u{array.itemsize}").tobytes() + bytes(-array.nbytes % 8)
            for array in arrays
        )
        return b"".join([_MAGIC, header.tobytes(), *padded])

    @classmethod
    def from_buffer(cls, content: bytes | memoryview) -> "Shard":
        """Return a zero-copy shard view of a file's content. Raises ValueError if it is truncated or not a shard."""
        if bytes(content[: len(_MAGIC)]) != _MAGIC:
            raise ValueError("not a token shard")
        header = np.frombuffer(content, "<i8", 2 * _NUM_ARRAYS, len(_MAGIC))
        arrays, offset = [], len(_MAGIC) + header.nbytes
        for item_size, count in header.reshape(_NUM_ARRAYS, 2).tolist():
            arrays.append(
                np.frombuffer(
                    content,
                    "<i8" if item_size == 8 else f"<u{item_size}",
                    count,
                    offset,
                )
            )
            offset += item_size * count + -(item_size * count) % 8
        return cls(arrays[0], arrays[1], Grammar(*arrays[2:]))

    def document(self, doc_id: int) -> np.ndarray:
        """Return one document's token ids without decoding the rest of the shard. Raises KeyError for an unknown id."""
        index = np.searchsorted(self.doc_ids, doc_id)
        if index == len(self.doc_ids) or self.doc_ids[index] != doc_id:
            raise KeyError(doc_id)
        return self.grammar.decode(self.bounds[index], self.bounds[index + 1])


def _build_shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[Shard]:
    """Encode sorted documents into shards, flushing whenever a document brings the buffer to at least `shard_tokens` tokens."""

    def build_shard(documents: dict[int, np.ndarray]) -> Shard:
        sequences = list(documents.values())
        bounds = lengths_to_offsets(np.array([len(sequence) for sequence in sequences]))
        return Shard(
            np.array(list(documents), np.int64),
            bounds,
            Grammar.compress(np.concatenate(sequences)),
        )

    buffered_docs, buffered_tokens = {}, 0
    for chunk in iter_text_chunks(batches, BATCH_BYTES):
        token_ids, bounds = encoder.encode(chunk["text"])
        terminated_sequences = np.split(
            np.insert(token_ids, bounds[1:], end_id),
            bounds[1:-1] + np.arange(1, len(chunk)),
        )
        for doc_id, sequence in zip(
            chunk["doc_id"].to_pylist(), terminated_sequences, strict=True
        ):
            buffered_docs[doc_id] = sequence
            buffered_tokens += len(sequence)
            if buffered_tokens >= shard_tokens:
                yield build_shard(buffered_docs)
                buffered_docs, buffered_tokens = {}, 0
    if buffered_docs:
        yield build_shard(buffered_docs)


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 21,
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and write the token ids to a new store in `folder`.

    Returns the manifest: `file_name`, `first_doc_id`, `last_doc_id`, `n_tokens`, `n_bytes`, and
    `start`, the number of tokens in earlier shards. A null or empty text is encoded as just `end_id`.
    Documents are never split across shards, regardless of length. Rows with a null id are dropped,
    duplicate ids keep the greatest text, and other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    limit_python_batches(spark)
    get_encoder = broadcast_encoder(spark, tokenizer_file)
    uri = files.as_uri(spark, f"{folder}/shards")

    # Writes are idempotent: a retried task gets the same documents, so it writes the same bytes to the same files.
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for shard_index, shard in enumerate(
            _build_shards(batches, get_encoder(), end_id, shard_tokens)
        ):
            file_name = f"{partition_id:07d}-{shard_index:05d}.repair"
            content = shard.to_bytes()
            files.write_file_atomically(uri, file_name, content)
            first_id, last_id = shard.doc_ids[[0, -1]].tolist()
            entry = {
                "file_name": file_name,
                "first_doc_id": first_id,
                "last_doc_id": last_id,
                "n_tokens": len(shard.grammar),
            }
            yield pa.RecordBatch.from_pylist(
                [
                    entry
                    | {
                        "n_bytes": len(content),
                        "part": partition_id,
                        "start": token_offset,
                    }
                ]
            )
            token_offset += len(shard.grammar)

    partitioned_docs = deduplicate_by_id(select_id_and_text(docs)).repartitionByRange(
        parallelism(spark), "doc_id"
    )
    schema = "file_name string, first_doc_id long, last_doc_id long, n_tokens long, n_bytes long, part long, start long"
    shard_entries = materialize(
        partitioned_docs.sortWithinPartitions("doc_id").mapInArrow(
            write_partition, schema
        )
    )
    # The unpartitioned window for the running total only processes one row per task.
    partition_totals = shard_entries.groupBy("part").agg(F.sum("n_tokens").alias("own"))
    offsets = partition_totals.select(
        "part",
        (F.sum("own").over(Window.orderBy("part")) - col("own")).alias("earlier"),
    )
    manifest = (
        shard_entries.join(offsets, "part")
        .withColumn("start", expr("earlier + start"))
        .drop("part", "earlier")
    )
    return write_table(manifest, f"{folder}/manifest")


def read_shards(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Decode a store into one row per document.

    The columns are `doc_id`, `start` (the number of tokens in earlier documents), `n_tokens`, `ids_crc32`
    (the checksum of its token ids as little-endian 32-bit integers), `file_name` and, if `with_ids` is true, `ids`.
    """
    uri = files.as_uri(spark, f"{folder}/shards")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = files.get_arrow_file_system(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(f"{root}/{entry['file_name']}") as file:
                shard = Shard.from_buffer(file.read())
            token_ids = shard.grammar.decode(0, len(shard.grammar)).astype(
                "<u4", copy=False
            )
            columns = {
                "doc_id": shard.doc_ids,
                "start": entry["start"] + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids_crc32": [
                    zlib.crc32(sequence)
                    for sequence in np.split(token_ids, shard.bounds[1:-1])
                ],
                "file_name": pa.repeat(entry["file_name"], len(shard.doc_ids)),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    shard.bounds.astype(np.int32), token_ids.view(np.int32)
                )
            yield pa.record_batch(columns)

    manifest = spark.read.schema("file_name string, start long").parquet(
        f"{folder}/manifest"
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long, file_name string"
    return repartition_across_tasks(manifest).mapInArrow(
        read_partition, f"{schema}, ids array<int>" if with_ids else schema
    )
