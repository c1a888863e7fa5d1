"""Store a corpus as compressed token ids, in files that support parallel decoding and random access.

Read in name order, the files in a folder contain the documents sorted by id. Each file is a sequence of frames, and
documents never span frames. All numbers are little-endian. The frame layout is:

    header: "RANS" and the counts of documents, null ids, distinct token ids and blocks              4 + 4 x 4 bytes
    the id and token count of each document                                                          2 x 8 bytes each
    the frequency table shared by all blocks: token ids, then frequencies                            2 x 4 bytes each
    the checkpoint of each block                                                                     rans.CHECKPOINT_DTYPE
    the CRC-32 of all the above                                                                      4 bytes
    the encoded words of the blocks                                                                  4 bytes each

The manifest has one row per frame, including the corpus-wide offset of the frame's first token.
"""

import itertools
import math
import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factmill.llm import rans
from factmill.llm.tables import limit_arrow_batch_size
from factmill.llm.task_files import (
    MANIFEST,
    attempt_file_name,
    create_file,
    resolve_output_folder,
)
from factmill.llm.tokenizing import SharedEncoder, TextEncoder
from factmill.llm.words import as_strings, counts_to_offsets, rebatch_by_text_size
from factmill.plans.ordering import with_prefix_sums
from factmill.plans.sizing import estimate_size_bytes
from factmill.plans.workspace import written
from factmill.sources.files import get_arrow_fs_and_path, qualify_path

_MAGIC = b"RANS"
_HEADER_FORMAT = "<4s4I"
_HEADER_SIZE = struct.calcsize(_HEADER_FORMAT)
_MANIFEST_SCHEMA = "file string, offset long, length long, n_tokens long"

_TEXT_BATCH_BYTES = 2**20
_INPUT_BYTES_PER_FILE = 64 * 2**20
_FRAMES_PER_TASK = 32


def _pack_frame(doc_ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray) -> bytes:
    freq_table = rans.FrequencyTable.of(tokens)
    checkpoints, words = rans.encode(tokens, freq_table)
    metadata = b"".join(
        (
            struct.pack(
                _HEADER_FORMAT,
                _MAGIC,
                len(doc_ids),
                doc_ids.null_count,
                len(freq_table.ids),
                len(checkpoints),
            ),
            np.array([doc_ids.fill_null(0).to_numpy(), lengths], "<i8").tobytes(),
            np.array(freq_table, "<u4").tobytes(),
            checkpoints.tobytes(),
        )
    )
    return metadata + struct.pack("<I", zlib.crc32(metadata)) + words.tobytes()


class _Frame:
    """Reader for the frame referenced by a manifest entry."""

    def __init__(self, folder: str, entry: dict):
        fs, path = get_arrow_fs_and_path(f"{folder}/{entry['file']}")
        with fs.open_input_file(path) as file:
            data = file.read_at(entry["length"], entry["offset"])
        magic, n_docs, n_null_ids, n_token_ids, n_blocks = struct.unpack_from(
            _HEADER_FORMAT, data.ljust(_HEADER_SIZE)
        )
        offsets = counts_to_offsets(
            [
                _HEADER_SIZE,
                16 * n_docs,
                8 * n_token_ids,
                rans.CHECKPOINT_DTYPE.itemsize * n_blocks,
                4,
            ]
        ).tolist()
        is_valid = magic == _MAGIC and data[offsets[4] : offsets[5]] == struct.pack(
            "<I", zlib.crc32(data[: offsets[4]])
        )
        if not is_valid or len(data) != entry["length"]:
            raise rans.CorruptBlockError(
                f"The frame at byte {entry['offset']} of {entry['file']} fails its checksum."
            )
        doc_ids, self.lengths = (
            np.frombuffer(data, "<i8", 2 * n_docs, offsets[1]).reshape(2, -1).copy()
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)
        self._table = rans.FrequencyTable(
            *np.frombuffer(data, "<u4", 2 * n_token_ids, offsets[2]).reshape(2, -1)
        )
        self._checkpoints = np.frombuffer(
            data, rans.CHECKPOINT_DTYPE, n_blocks, offsets[3]
        )
        self._words = np.frombuffer(data, "<u4", offset=offsets[5])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the frame's token ids in ``[start, stop)``, decoding only the blocks that overlap the range."""
        start_block = start // rans.BLOCK_TOKENS
        stop_block = math.ceil(stop / rans.BLOCK_TOKENS)
        word_offsets = counts_to_offsets(self._checkpoints["n_words"])
        n_skipped = start_block * rans.BLOCK_TOKENS
        tokens = rans.decode(
            self._checkpoints[start_block:stop_block],
            self._words[word_offsets[start_block] : word_offsets[stop_block]],
            self._table,
        )
        return tokens[start - n_skipped : stop - n_skipped]


def _encode_frames(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, frame_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Tokenize the documents and yield the token count and serialized bytes of each frame."""
    for docs in rebatch_by_text_size(batches, frame_bytes):
        # Arrow's pool retains freed memory, including from this worker's earlier tasks. Release it for the tokenizer.
        pa.default_memory_pool().release_unused()
        encoded = (
            encoder.encode(batch["text"])
            for batch in rebatch_by_text_size([docs], _TEXT_BATCH_BYTES)
        )
        tokens, lengths = map(np.concatenate, zip(*encoded))
        yield len(tokens), _pack_frame(docs["doc_id"], lengths, tokens)


def _choose_file_count(docs: DataFrame) -> int:
    """Return the number of output files, at least one per core.

    For large inputs, compute the actual text size, since the size estimate can be far too high.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(docs) <= cores * _INPUT_BYTES_PER_FILE:
        return cores
    return max(
        math.ceil(
            (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
            / _INPUT_BYTES_PER_FILE
        ),
        cores,
    )


class TokenFiles:
    """Token files written to ``folder`` by :meth:`write`. Ids are read as little-endian unsigned 32-bit integers.

    Reads fail if a frame or block has a checksum mismatch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = qualify_path(spark, folder)
        self.manifest = spark.read.parquet(f"{self.folder}/{MANIFEST}")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        end_id: int,
        n_files: int | None = None,
        frame_bytes: int = 2 * 2**20,
    ) -> "TokenFiles":
        """Tokenize ``docs`` (``doc_id``, ``text``) without truncation, append ``end_id`` to each and write in id order.

        Null text is treated as empty. Null ids sort first, and duplicate ids are kept to support data mixes that
        repeat documents. Each frame covers about ``frame_bytes`` of text. The tokenizer's JSON file is read on the
        driver. Fails if the folder already contains a manifest.
        """
        spark = docs.sparkSession
        folder = resolve_output_folder(spark, folder)
        encoder_bc = spark.sparkContext.broadcast(
            SharedEncoder(Path(tokenizer_path).read_text(encoding="utf-8"), end_id)
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is None:
                return
            # Disable tokenizer parallelism, since each task gets a single core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            frames = _encode_frames(
                itertools.chain([first_batch], batches),
                encoder_bc.value.encoder,
                frame_bytes,
            )
            file_name = attempt_file_name(TaskContext.get().partitionId(), ".rans")
            entries = []
            with create_file(f"{folder}/{file_name}") as file:
                for n_tokens, frame in frames:
                    entries.append(
                        {
                            "file": file_name,
                            "offset": file.tell(),
                            "length": len(frame),
                            "n_tokens": n_tokens,
                        }
                    )
                    file.write(frame)
            yield pa.RecordBatch.from_pylist(entries)

        sort_keys = "doc_id", F.xxhash64("text")
        sorted_docs = (
            docs.select(F.col("doc_id").cast("long"), "text")
            .repartitionByRange(n_files or _choose_file_count(docs), *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        frames = written(
            limit_arrow_batch_size(sorted_docs).mapInArrow(
                write_partition, _MANIFEST_SCHEMA
            )
        )
        manifest = with_prefix_sums(
            frames, [], ["file", "offset"], start=F.col("n_tokens")
        )
        manifest.write.parquet(f"{folder}/{MANIFEST}")
        return cls(spark, folder)

    def documents(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``start`` (corpus-wide token offset), ``n_tokens`` and ``ids``."""
        folder = self.folder

        def read_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in itertools.chain.from_iterable(
                batch.to_pylist() for batch in batches
            ):
                frame = _Frame(folder, entry)
                doc_offsets = counts_to_offsets(frame.lengths)
                ids = as_strings(
                    frame.tokens(0, entry["n_tokens"]), 4 * doc_offsets, pa.binary()
                )
                columns = [
                    frame.doc_ids,
                    entry["start"] + doc_offsets[:-1],
                    frame.lengths,
                    ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

        return _repartition_frames(self.manifest).mapInArrow(
            read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the token ids in ``[start, stop)`` as one row (``start``, ``ids``) per overlapping frame."""
        folder = self.folder

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in itertools.chain.from_iterable(
                batch.to_pylist() for batch in batches
            ):
                local_start = max(start - entry["start"], 0)
                local_stop = min(stop - entry["start"], entry["n_tokens"])
                ids = _Frame(folder, entry).tokens(local_start, local_stop).tobytes()
                yield pa.record_batch(
                    {"start": [entry["start"] + local_start], "ids": [ids]}
                )

        overlaps = F.greatest("start", F.lit(start)) < F.least(
            F.col("start") + F.col("n_tokens"), F.lit(stop)
        )
        return _repartition_frames(self.manifest.filter(overlaps)).mapInArrow(
            read_ranges, "start long, ids binary"
        )


def _repartition_frames(frames: DataFrame) -> DataFrame:
    """Repartition manifest rows by frame count, since their size in bytes does not reflect the decoding cost."""
    cores = frames.sparkSession.sparkContext.defaultParallelism
    return frames.repartition(max(cores, math.ceil(frames.count() / _FRAMES_PER_TASK)))
