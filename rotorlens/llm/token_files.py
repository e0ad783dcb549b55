"""Read and write a tokenized corpus as compact binary shards, ordered by document id.

A corpus is a folder with shard files and a Parquet `manifest`, which records each shard's name, checksum, document
id range and `start` offset in the global token stream. The shard layout is little-endian throughout:

    magic        8 bytes, "S8BTOK01"
    header       7 int64: documents, tokens, escape value, blocks, words, excesses, bytes per excess
    doc_ids      int64 per document, ascending
    doc_offsets  int64 token offset per document, plus an end offset
    offsets      int64 word offset per block, plus an end offset; then the same for the excesses
    words        uint64 Simple-8b words
    excesses     each escaped token id minus the escape value

Tasks write shards directly to shared storage, with file names unique to each task attempt. The manifest is written
last and lists only the attempts that Spark accepts, so a lost executor at worst leaves unreferenced orphan files.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rotorlens.llm import simple8b
from rotorlens.llm.arrays import to_binary_array, numbers, lengths_to_offsets
from rotorlens.llm.documents import doc_id, deduplicate_by_id, sanitized_text
from rotorlens.llm.running_totals import with_exclusive_prefix_sum
from rotorlens.llm.tasks import Batches, map_batches, scratch_tables
from rotorlens.llm.texts import iter_blocks, slices_by_size
from rotorlens.llm.tokens import BLOCK_BYTES, ID_TYPE, block_tokenizer, broadcast_file
from rotorlens.scale.sizing import get_shuffle_parallelism
from rotorlens.sources.folders import Folder

IDS_PER_SHARD = 2**23

_MAGIC = b"S8BTOK01"
_HEADER = struct.Struct("<8s7q")
_MANIFEST_SCHEMA = "file string, crc32 long, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, n_bytes long"
_IDS_PER_BATCH = 2**20


@dataclass(frozen=True)
class Shard:
    """In-memory representation of one shard file."""

    doc_ids: np.ndarray
    doc_offsets: np.ndarray
    ids: simple8b.PackedIntegers

    def to_bytes(self) -> bytes:
        ids = self.ids
        counts = (
            len(ids.word_offsets) - 1,
            len(ids.words),
            len(ids.excesses),
            ids.excesses.itemsize,
        )
        arrays = (
            self.doc_ids,
            self.doc_offsets,
            ids.word_offsets,
            ids.excess_offsets,
            ids.words,
            ids.excesses,
        )
        header = _HEADER.pack(_MAGIC, len(self.doc_ids), ids.size, ids.escape, *counts)
        return b"".join(
            [
                header,
                *(
                    array.astype(array.dtype.newbyteorder("<"), copy=False)
                    for array in arrays
                ),
            ]
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Return a zero-copy view of `content`, which may be memory-mapped, without decoding the token ids."""
        magic, num_docs, size, escape, num_blocks, words, excesses, excess_itemsize = (
            _HEADER.unpack_from(content)
        )
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        arrays, offset = [], _HEADER.size
        index_layout = [
            ("<i8", count)
            for count in (num_docs, num_docs + 1, num_blocks + 1, num_blocks + 1)
        ]
        for dtype, count in [
            *index_layout,
            ("<u8", words),
            (f"<u{excess_itemsize}", excesses),
        ]:
            arrays.append(np.frombuffer(content, dtype, count, offset))
            offset += arrays[-1].nbytes
        doc_ids, doc_offsets, word_offsets, excess_offsets, words, excesses = arrays
        return cls(
            doc_ids,
            doc_offsets,
            simple8b.PackedIntegers(
                size, escape, words, word_offsets, excesses, excess_offsets
            ),
        )

    def ids_of(self, doc_slice: slice) -> np.ndarray:
        """Decode the token ids for a slice of documents, indexed from the start of the shard."""
        return self.ids.decode(
            self.doc_offsets[doc_slice.start], self.doc_offsets[doc_slice.stop]
        ).astype(ID_TYPE)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    ids_per_shard: int = IDS_PER_SHARD,
) -> DataFrame:
    """Write each document's token ids, followed by `end_id`, to shards in `folder` and return the manifest.

    The folder must not already contain a corpus, and must be on a file system accessible to both Spark and PyArrow.
    `ids_per_shard` is a soft limit: a shard is flushed soon after reaching it.

    A null or empty text is encoded as just `end_id`, and documents are never split across shards. Rows with a null id
    are dropped, the rest are deduplicated by id, and other columns are ignored. Empty input gives an empty manifest.
    """
    spark = docs.sparkSession
    manifest = Folder(spark, folder).create() / "manifest"
    if manifest.exists():
        raise FileExistsError(f"{folder} holds a corpus already")
    texts = deduplicate_by_id(docs.select(doc_id(), sanitized_text()))
    shards = map_batches(
        texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id"),
        _write_shards,
        _MANIFEST_SCHEMA,
        folder=manifest.parent.path,
        tokenizer=broadcast_file(spark, tokenizer_path),
        end_id=end_id,
        size=ids_per_shard,
    )
    with scratch_tables() as store:
        return manifest.write_once(
            with_exclusive_prefix_sum(
                store(shards), ["first_doc_id"], "n_tokens", "start"
            )
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's `doc_id`, global `start` offset, `n_tokens`, and `ids` as little-endian uint32.

    The read fails if a shard's checksum does not match the manifest.
    """
    manifest = Folder(spark, folder) / "manifest"
    shards = spark.read.parquet(manifest.path).select("file", "crc32", "start")
    return map_batches(
        shards.repartitionByRange(get_shuffle_parallelism(spark), col("start")),
        _read_shards,
        "doc_id long, start long, n_tokens long, ids binary",
        folder=manifest.parent.path,
    )


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path. Strips `file:` because Hadoop does not percent-encode its paths."""
    return FileSystem.from_uri(folder.removeprefix("file:"))


def _build_shards(
    batches: Batches, tokenizer: bytes, end_id: int, size: int
) -> Iterator[Shard]:
    def flush() -> Shard:
        doc_ids, ids, lengths = map(np.concatenate, zip(*pending))
        pending.clear()
        return Shard(doc_ids, lengths_to_offsets(lengths), simple8b.encode(ids))

    pending = []
    for block in iter_blocks(batches, min(BLOCK_BYTES, size)):
        pending.append(
            (
                numbers(block, "doc_id")[0].copy(),
                *block_tokenizer(tokenizer).encode(block["text"], end_id),
            )
        )
        if sum(len(ids) for _, ids, _ in pending) >= size:
            yield flush()
    if pending:
        yield flush()


def _write_shards(
    batches: Batches, folder: str, tokenizer: Broadcast, end_id: int, size: int
) -> Batches:
    fs, path = _resolve_file_system(folder)
    for shard in _build_shards(batches, tokenizer.value, end_id, size):
        name = f"tokens-{shard.doc_ids[0]:020d}-{uuid.uuid4().hex}.s8b"
        content = shard.to_bytes()
        with fs.open_output_stream(f"{path}/{name}") as file:
            file.write(content)
        yield pa.record_batch(
            {
                "file": [name],
                "crc32": [zlib.crc32(content)],
                "first_doc_id": shard.doc_ids[:1],
                "last_doc_id": shard.doc_ids[-1:],
                "n_docs": [len(shard.doc_ids)],
                "n_tokens": [shard.ids.size],
                "n_bytes": [len(content)],
            }
        )


def _read_shards(batches: Batches, folder: str) -> Batches:
    fs, path = _resolve_file_system(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{path}/{entry['file']}") as file:
            content = file.read()
        if zlib.crc32(content) != entry["crc32"]:
            raise OSError(f"{entry['file']} is damaged")
        shard = Shard.from_bytes(content)
        lengths = np.diff(shard.doc_offsets)
        for doc_slice in slices_by_size(lengths, _IDS_PER_BATCH):
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids[doc_slice],
                    "start": entry["start"] + shard.doc_offsets[doc_slice],
                    "n_tokens": lengths[doc_slice],
                    "ids": to_binary_array(shard.ids_of(doc_slice), lengths[doc_slice]),
                }
            )
