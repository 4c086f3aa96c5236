"""Read and write a corpus as binary files of Simple-8b encoded token ids, sorted by doc_id.

A file is a sequence of segments. Each segment consists of little-endian 64-bit integers: the magic
number, five array lengths, and the arrays themselves. These are the document ids, the token offset
of each document (plus the end offset), and the three arrays of `simple8b.PackedValues`.

The Parquet table `index` in the same folder lists the segments. Each task attempt writes to a unique
file name, and Spark commits the index, so orphaned files from lost executors are never read.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import chunks, simple8b
from ordermill.llm.batches import Columns, arrow_schema, split_batches
from ordermill.llm.documents import select_texts
from ordermill.llm.ragged import Ragged
from ordermill.operators.ordering import with_running_total
from ordermill.sources.files import Folder, literal_path
from ordermill.sources.scratch import scratch_scope, stage_with_stats

MAGIC = int.from_bytes(b"SIMPLE8B", "little")

# Target input text bytes per output file, and target encoded bytes per read task.
FILE_TEXT_BYTES = 160 << 20
READ_BYTES = 32 << 20

_SEGMENT_SCHEMA = """file string, offset bigint, size bigint, crc32 bigint,
    first_doc_id bigint, last_doc_id bigint, n_tokens bigint"""
_DOCUMENT_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids array<int>"
)

# Stored in a segment in place of a null doc_id.
_NULL_ID_SENTINEL = np.iinfo(np.int64).min
_FULL_ID_RANGE = (_NULL_ID_SENTINEL, np.iinfo(np.int64).max)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_text_bytes: int = FILE_TEXT_BYTES,
) -> None:
    """Encode every text with the tokenizers library, append `end_id`, and write a new corpus.

    Null or empty text is encoded as just `end_id`. Rows with a null id come first, and rows with
    duplicate ids are all written, ordered by text. Other columns are ignored, and empty input
    produces an empty index. Executors access the folder through PyArrow's file systems.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.names("index"):
        raise FileExistsError(f"{target.location} holds a corpus already")
    target.file_system.mkdirs(target.path)

    texts = select_texts(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    file_count = math.ceil(total_bytes / file_text_bytes)
    tokenizer = chunks.load_tokenizer(tokenizer_path)
    split_rules = chunks.find_safe_split_rules(tokenizer)
    encoder = chunks.ChunkEncoder(
        split_rules, chunks.LibraryEncoder(tokenizer, split_rules)
    )
    write = partial(
        _write_file,
        _to_pyarrow_uri(target),
        encoder,
        end_id,
        arrow_schema(_SEGMENT_SCHEMA),
    )
    # The text prefix only spreads out duplicate ids; full texts would bloat the partitioner's sample.
    segments = (
        texts.repartitionByRange(file_count, "doc_id", F.expr("left(text, 32)"))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, _SEGMENT_SCHEMA)
        .withColumn("sequence", F.monotonically_increasing_id())
    )
    with scratch_scope(spark):
        cumulative = with_running_total(
            stage_with_stats(segments), [], "sequence", F.col("n_tokens"), "stop"
        )
        index = cumulative.selectExpr(
            "* EXCEPT (sequence, stop)", "stop - n_tokens AS start"
        )
        index.write.parquet(f"{target.location}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the segment index, where `start` is each segment's token offset in the corpus."""
    return spark.read.schema(f"{_SEGMENT_SCHEMA}, start bigint").parquet(
        f"{literal_path(folder)}/index"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: tuple[int, int] = _FULL_ID_RANGE
) -> DataFrame:
    """Return one row per document: doc_id, start (token offset), n_tokens, ids_crc32 and ids.

    The checksum covers the token ids as little-endian 32-bit integers. Only segments and blocks
    that overlap the inclusive `doc_ids` range are decoded. A corrupt segment fails the job.
    """
    min_doc_id, max_doc_id = doc_ids
    index = read_index(spark, folder)
    segments = index.where(
        (index.last_doc_id >= min_doc_id) & (index.first_doc_id <= max_doc_id)
    )
    partition_count = math.ceil(
        (segments.agg(F.sum("size")).first()[0] or 1) / READ_BYTES
    )
    read = partial(
        _read_segments,
        _to_pyarrow_uri(Folder(spark, folder)),
        doc_ids,
        arrow_schema(_DOCUMENT_SCHEMA),
    )
    return segments.repartitionByRange(partition_count, "start").mapInArrow(
        read, _DOCUMENT_SCHEMA
    )


def encode_segment(doc_ids: np.ndarray, token_ids: Ragged) -> bytes:
    packed = simple8b.pack(token_ids.values)
    arrays = (
        doc_ids,
        token_ids.offsets,
        packed.words,
        packed.block_offsets,
        packed.escapes,
    )
    return np.concatenate([[MAGIC, *map(len, arrays)], *arrays], dtype="<i8").tobytes()


def decode_segment(
    segment: bytes, start: int = 0, doc_ids: tuple[int, int] = _FULL_ID_RANGE
) -> Columns:
    """Decode a segment at token offset `start` into the columns returned by `read_token_files`."""
    data = np.frombuffer(segment, "<i8")
    if data[0] != MAGIC:
        raise ValueError("This is not a segment of a token file")
    stored_ids, offsets, *packed = np.split(data[6:], np.cumsum(data[1:5]))
    low = np.searchsorted(stored_ids, doc_ids[0])
    high = np.searchsorted(stored_ids, doc_ids[1], "right")
    offsets = offsets[low : high + 1]
    values = (
        simple8b.PackedValues(*packed).unpack(offsets[0], offsets[-1]).astype("<i4")
    )
    token_ids = Ragged(values, offsets - offsets[0])
    return {
        "doc_id": pa.array(
            stored_ids[low:high], mask=stored_ids[low:high] == _NULL_ID_SENTINEL
        ),
        "start": start + offsets[:-1],
        "n_tokens": token_ids.lengths,
        "ids_crc32": [
            crc32(values[begin:end]) for begin, end in pairwise(token_ids.offsets)
        ],
        "ids": token_ids.to_arrow(),
    }


def _write_file(
    folder: str,
    encoder: chunks.ChunkEncoder,
    end_id: int,
    fields: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition to one file, yielding its index entries only after the file is closed."""
    file_system, path = FileSystem.from_uri(folder)
    file_name = f"tokens-{TaskContext.get().partitionId():06d}-{uuid4().hex}.s8b"
    entries = []
    with file_system.open_output_stream(f"{path}/{file_name}") as file:
        for batch in split_batches(batches):
            token_ids = encoder(batch["text"])
            with_eos = np.insert(token_ids.values, token_ids.offsets[1:], end_id)
            doc_ids = batch["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()
            data = encode_segment(
                doc_ids,
                Ragged(with_eos, token_ids.offsets + np.arange(len(token_ids) + 1)),
            )
            metadata = (file_name, file.tell(), len(data), crc32(data))
            entries.append((*metadata, doc_ids[0], doc_ids[-1], len(with_eos)))
            file.write(data)
    yield pa.RecordBatch.from_struct_array(pa.array(entries, pa.struct(fields)))


def _read_segments(
    folder: str,
    doc_ids: tuple[int, int],
    fields: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with file_system.open_input_file(f"{path}/{entry['file']}") as file:
            segment = file.read_at(entry["size"], entry["offset"])
        if crc32(segment) != entry["crc32"]:
            raise ValueError(f"{entry['file']} is damaged after byte {entry['offset']}")
        yield pa.RecordBatch.from_pydict(
            decode_segment(segment, entry["start"], doc_ids), fields
        )


def _to_pyarrow_uri(folder: Folder) -> str:
    """Convert a folder's Hadoop URI to a PyArrow-compatible URI."""
    return re.sub("^s3[an]:", "s3:", folder.path.toUri().toASCIIString())
