"""Store a tokenized corpus as compressed binary files with random access to individual documents.

Files are range-partitioned by document id. Each document is one zstandard frame of little-endian token ids, two bytes
each if all ids fit and four otherwise; the file's metadata lists the document ids. A Parquet manifest with one row per
file records the file order and each file's starting token offset. Tasks access the files through PyArrow filesystems.
"""

from __future__ import annotations

import itertools
import uuid
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.expressions import constant_array, count_at_most
from tickloom.functions.frames import collect_bounded
from tickloom.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    chunk_ranges,
    concat_ranges,
    run_bounds,
    split_batches,
)
from tickloom.llm.columns import text_or_empty
from tickloom.llm.seekable import FrameReader, FrameWriter
from tickloom.llm.tables import materialize_to_parquet
from tickloom.llm.token_ids import CHUNK_BYTES, shared_encoder
from tickloom.sources import files

MAX_FILES = 1_000_000

_MANIFEST_SCHEMA = "part int, name string, id_bytes int, first_doc_id long, last_doc_id long, n_docs long, n_ids long"


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_path: str,
    eos_id: int,
    compression_level: int = 3,
) -> TokenFiles:
    """Tokenize every text, append `eos_id`, and write the documents to a new directory in ascending id order.

    The texts are range-partitioned by id in one shuffle, and each task streams its partition to one file. Every task
    attempt uses a unique file name and the manifest is written last, so readers never see a failed attempt.

    A null or empty text is encoded as just `eos_id`. Rows with duplicate ids are all written, ordered by text hash,
    and null ids sort last. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if not 0 <= eos_id < 1 << 32:
        raise ValueError("the end id must be an unsigned 32-bit integer")
    if files.exists(spark, directory):
        raise FileExistsError(f"{directory} exists already")
    location = files.qualify_path(spark, directory)
    worker_encoder = shared_encoder(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches(batches, CHUNK_BYTES)
        if (first_chunk := next(chunks, None)) is None:
            return
        encoder = worker_encoder.get()
        partition_id = TaskContext.get().partitionId()
        token_dtype = np.dtype(
            "<u2" if max(encoder.size - 1, eos_id) < 1 << 16 else "<u4"
        )
        file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.zst"
        eos_bytes = np.array(eos_id, token_dtype).tobytes()
        doc_ids, n_docs, n_tokens = array("q"), 0, 0

        fs, path = FileSystem.from_uri(location)
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=1 << 20
        ) as stream:
            writer = FrameWriter(stream, compression_level)
            for chunk in itertools.chain([first_chunk], chunks):
                for token_ids in encoder.encode(chunk["text"]):
                    writer.add(token_ids.astype(token_dtype).tobytes() + eos_bytes)
                    n_docs, n_tokens = n_docs + 1, n_tokens + len(token_ids) + 1
                doc_ids.extend(chunk["doc_id"].drop_null().to_pylist())
            writer.finish(np.array(doc_ids, "<i8").tobytes())

        file_stats = [
            min(doc_ids, default=None),
            max(doc_ids, default=None),
            n_docs,
            n_tokens,
        ]
        file_columns = [
            pa.array([partition_id], pa.int32()),
            pa.array([file_name]),
            pa.array([token_dtype.itemsize], pa.int32()),
        ]
        column_names = [
            "part",
            "name",
            "id_bytes",
            "first_doc_id",
            "last_doc_id",
            "n_docs",
            "n_ids",
        ]
        yield pa.record_batch(
            file_columns + [pa.array([stat], pa.int64()) for stat in file_stats],
            column_names,
        )

    input_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    manifest_df = (
        input_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    manifest = _collect_manifest(materialize_to_parquet(manifest_df, "token-files"))
    manifest = manifest.append_column(
        "start", pa.array(lengths_to_offsets(manifest["n_ids"].to_numpy())[:-1])
    )
    spark.createDataFrame(manifest, f"{_MANIFEST_SCHEMA}, start long").coalesce(
        1
    ).write.parquet(f"{directory}/manifest")
    return TokenFiles(spark, directory)


def _collect_manifest(manifest_df: DataFrame) -> pa.Table:
    manifest = collect_bounded(manifest_df, MAX_FILES)
    if manifest is None:
        raise ValueError(
            f"a corpus may have at most {MAX_FILES} files: use fewer shuffle partitions"
        )
    return manifest.sort_by("part")


class TokenFiles:
    """Reads the output of `write_token_files`. A corrupt frame fails only the reads that request it."""

    def __init__(self, spark: SparkSession, directory: str):
        self._location = files.qualify_path(spark, directory)
        self.manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
            f"{directory}/manifest"
        )

    def read(
        self, requested_ids: DataFrame | None = None, packed: bool = False
    ) -> DataFrame:
        """Return `doc_id`, `start` (global token offset), `n_tokens` and `ids` for all or the requested documents.

        `requested_ids` must have a `doc_id` column; duplicate, null and unknown ids in it are ignored. `ids` is an
        array, or a binary value of little-endian unsigned 32-bit integers if `packed` is set.
        """
        spark = self.manifest.sparkSession
        location = self._location
        manifest = _collect_manifest(self.manifest)
        broadcast_manifest = spark.sparkContext.broadcast(manifest)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, path = FileSystem.from_uri(location)
            for batch in batches:
                for first, end in itertools.pairwise(
                    run_bounds(batch["file"].to_numpy())
                ):
                    entry = broadcast_manifest.value.slice(
                        batch["file"][first].as_py(), 1
                    ).to_pylist()[0]
                    doc_ids = (
                        batch["doc_id"][first:end].to_numpy()
                        if "doc_id" in batch.schema.names
                        else None
                    )
                    with fs.open_input_file(f"{path}/{entry['name']}") as file:
                        yield from _read_document_batches(
                            FrameReader(file), entry, doc_ids, packed
                        )

        if requested_ids is None:
            requests = spark.range(
                manifest.num_rows, numPartitions=max(manifest.num_rows, 1)
            ).toDF("file")
        else:
            requests = _locate_files(requested_ids, manifest)
        ids_type = "binary" if packed else "array<long>"
        return requests.mapInArrow(
            read_partition, f"doc_id long, start long, n_tokens long, ids {ids_type}"
        )


def _locate_files(requested_ids: DataFrame, manifest: pa.Table) -> DataFrame:
    """Map each requested id to the files whose range contains it, in file order. Duplicate ids may span files."""

    def count_files_up_to(bounds: Iterable[int], key_expr: str) -> str:
        bounds = list(bounds)
        return count_at_most(constant_array(bounds, "bigint"), len(bounds), key_expr)

    first_file = count_files_up_to(
        manifest["last_doc_id"].drop_null().to_pylist(),
        "CAST(doc_id AS DECIMAL(20)) - 1",
    )
    end_file = count_files_up_to(
        manifest["first_doc_id"].drop_null().to_pylist(), "doc_id"
    )
    doc_ids = requested_ids.select(F.col("doc_id").cast("long")).dropna().distinct()
    file_ranges = doc_ids.selectExpr(
        "doc_id", f"{first_file} AS first", f"{end_file} AS end"
    ).filter("first < end")
    requests = file_ranges.selectExpr(
        "explode(sequence(first, end - 1)) AS file", "doc_id"
    )
    return requests.repartitionByRange("file", "doc_id").sortWithinPartitions(
        "file", "doc_id"
    )


def _read_document_batches(
    reader: FrameReader, entry: dict, requested_ids: np.ndarray | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    non_null_ids = np.frombuffer(reader.note, "<i8")
    lengths = reader.sizes // entry["id_bytes"]
    doc_ids = pa.concat_arrays(
        [pa.array(non_null_ids), pa.nulls(len(lengths) - len(non_null_ids), pa.int64())]
    )
    token_offsets = entry["start"] + lengths_to_offsets(lengths)
    frame_indices = np.arange(len(lengths))
    if requested_ids is not None:
        match_starts = np.searchsorted(non_null_ids, requested_ids)
        frame_indices = concat_ranges(
            match_starts,
            np.searchsorted(non_null_ids, requested_ids, "right") - match_starts,
        )
    for first, end in chunk_ranges(4 * lengths[frame_indices], CHUNK_BYTES):
        batch_indices = frame_indices[first:end]
        token_ids = np.frombuffer(
            b"".join(reader.read(batch_indices.tolist())), f"<u{entry['id_bytes']}"
        )
        bounds = lengths_to_offsets(lengths[batch_indices])
        ids_column = (
            to_binary_array(token_ids.astype("<u4"), bounds)
            if packed
            else pa.ListArray.from_arrays(bounds, token_ids.astype(np.int64))
        )
        columns = [
            doc_ids.take(batch_indices),
            token_offsets[batch_indices],
            lengths[batch_indices],
            ids_column,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
