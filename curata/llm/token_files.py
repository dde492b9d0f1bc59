"""Token ids in Arrow files of equal-length sequences, with masks, for random access.

The documents, in ascending order of their ids, form one stream of tokens.  Each file holds
a stretch of it as record batches with three fixed-size lists a row: ``ids``, ``mask`` (true
for a token, false for the padding at a file's end) and ``ends`` (true for the last token of
a document).  A reader maps a file into memory and takes any sequence without copying.
Beside it lies a file with the ids of its documents.
"""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.llm.shared import read, shared_folder, written
from curata.llm.tokens import small_batches, word_ids

SEQUENCES_PER_BATCH = 256


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 2, length: int = 1024) -> DataFrame:
    """Write the ids of (doc_id, text) below the URI ``folder``, which all executors reach.

    Returns a row per file: ``path`` (without its ending), ``part`` (files in this order hold
    the stream), ``documents`` and ``tokens``.  A task that runs again writes files of a new
    name, and only those of the tasks that count are listed.  A null text is an empty one;
    documents of the same id, a null one included, follow each other.
    """

    def write(batches):
        ids = word_ids(tokenizer)
        kind = pa.uint16() if ids.tokenizer.get_vocab_size() <= 1 << 16 else pa.uint32()
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        name = f"{uuid.uuid4().hex}"
        schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length)), ("ends", pa.list_(pa.bool_(), length))])
        tokens, ends, held, documents, total = [], [], 0, 0, 0
        with store.open_output_stream(f"{base}/{name}.tokens.arrow") as a, pa.ipc.new_file(a, schema) as out, store.open_output_stream(f"{base}/{name}.documents.arrow") as b, pa.ipc.new_file(b, pa.schema([("doc_id", pa.int64())])) as index:

            def flush(whole: int):
                nonlocal tokens, ends, held
                flat, last = np.concatenate(tokens or [np.zeros(0, "<u4")]), np.zeros(held, bool)
                last[np.array(ends, int) - 1] = True
                now = min(held, whole * length)
                pad = whole * length - now
                columns = (np.append(flat[:now], np.zeros(pad, "<u4")).astype(kind.to_pandas_dtype()), np.arange(whole * length) < now, np.append(last[:now], np.zeros(pad, bool)))
                out.write_batch(pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(pa.array(c), length) for c in columns], schema=schema))
                tokens, ends, held = [flat[now:]], [e - now for e in ends if e > now], held - now

            for batch in small_batches(batches):
                index.write_batch(pa.RecordBatch.from_arrays([batch.column(0)], ["doc_id"]))
                documents += batch.num_rows
                for text in batch.column(1).to_pylist():
                    tokens.append(np.append(np.frombuffer(ids.encode(text), "<u4"), np.uint32(end_id)))
                    held += len(tokens[-1])
                    total += len(tokens[-1])
                    ends.append(held)
                    if held >= SEQUENCES_PER_BATCH * length:
                        flush(held // length)
            if held:
                flush(-(-held // length))
        yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "part": TaskContext.get().partitionId(), "documents": documents, "tokens": total}])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    ranged = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    return written(ranged.mapInArrow(write, "path string, part long, documents long, tokens long").where("documents > 0"), "token-files")


class TokenFile:
    """The sequences of one token file on a disk of this machine, mapped into memory.

    ``file[n]`` gives the ids of sequence n as a numpy array, and which of them are tokens and
    which end a document as Arrow arrays.  All three are views of the file: nothing is copied
    and only the pages touched are read.
    """

    def __init__(self, path: str):
        self._file = pa.ipc.open_file(pa.memory_map(f"{path.removeprefix('file://')}.tokens.arrow"))
        self._upto = np.cumsum([self._file.get_batch(i).num_rows for i in range(self._file.num_record_batches)], dtype=np.int64)

    def __len__(self) -> int:
        return int(self._upto[-1]) if len(self._upto) else 0

    def __getitem__(self, n: int) -> tuple[np.ndarray, pa.BooleanArray, pa.BooleanArray]:
        if not 0 <= n < len(self):
            raise IndexError(n)
        i = int(np.searchsorted(self._upto, n, "right"))
        batch = self._file.get_batch(i)
        ids, mask, ends = (c.slice(n - int(self._upto[i]) + batch.num_rows, 1).flatten() for c in batch.columns)
        return ids.to_numpy(zero_copy_only=True), mask, ends


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the ``files`` listed.

    ``start`` counts the ids of all documents before it; the checksum is that of its ids as
    little-endian unsigned 32-bit integers.
    """

    def documents(batches):
        for path, start in ((p, s) for b in batches for p, s in zip(*(c.to_pylist() for c in b.columns))):
            store, base = fs.FileSystem.from_uri(path)
            with store.open_input_file(f"{base}.documents.arrow") as f:
                doc_ids = pa.ipc.open_file(f).read_all().column(0).combine_chunks()
            sizes, checks, n, crc = [], [], 0, 0
            with store.open_input_file(f"{base}.tokens.arrow") as f:
                sequences = pa.ipc.open_file(f)
                for i in range(sequences.num_record_batches):
                    ids, mask, ends = (c.flatten().to_numpy(zero_copy_only=False) for c in sequences.get_batch(i).columns)
                    ids, at = ids[mask].astype("<u4"), 0
                    for stop in [*(np.flatnonzero(ends[mask]) + 1), None]:
                        part = ids[at:stop]
                        n, crc = n + len(part), zlib.crc32(part, crc)
                        if stop is not None:
                            sizes.append(n)
                            checks.append(crc)
                            n, crc, at = 0, 0, stop
            sizes = np.array(sizes, "int64")
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(checks, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.select("path", before.alias("start"))
    return placed.repartition(max(1, files.count())).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write ``documents`` as token files in the shared folder and describe each from what they hold."""
    folder = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    folder = folder if ":" in folder else f"file://{os.path.abspath(folder)}"
    return read_token_files(write_token_files(read(spark, root, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
