"""Token ids of a corpus as flat binary files that training jobs map into memory.

Every set of files holds a range of documents in ascending order of their ids:

- ``<name>.ids``: the token ids one after the other, as unsigned little-endian integers of
  16 bits (32 for vocabularies that need them);
- ``<name>.idx``: the 64-bit offset of each document in it, with the end as last entry;
- ``<name>.doc``: the 64-bit id of each document.

The manifest lists the files with ``base``, the number of token ids in all files before,
so a document lies at ``base + offset`` of the whole corpus.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatline.llm.encoding import encoder
from seatline.llm.storage import open_folder, small_text_batches, stored
from seatline.llm.words import slices

NO_ID = -(1 << 63)
MANIFEST = pa.schema([("file", pa.string()), ("width", pa.int32()), ("first_doc", pa.int64()),
                      ("documents", pa.int64()), ("tokens", pa.int64())])


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode ``text`` of every document, close it with ``end_id`` and write the ids to ``folder``.

    Returns the manifest, one row per file. A missing text is an empty one. Documents that share
    an id lie next to each other, ordered by text; documents without an id come first. An empty
    table gives an empty manifest.
    """
    small_text_batches(docs.sparkSession)
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    ordered = (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                           F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        kind = "<u2" if max(coder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        system, path = open_folder(folder)
        # A repeated attempt of this task writes files of its own; the manifest names those that count.
        name = f"tokens-{uuid.uuid4().hex}"
        lengths, doc_ids = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
        with system.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                doc_ids.append(batch.column("doc_id").to_numpy())
                for _, texts in slices(batch.column("text")):
                    ids, starts = coder.encode(texts)
                    out.write(np.insert(ids, starts[1:], end_id).astype(kind).tobytes())
                    lengths.append(np.diff(starts) + 1)
        doc_ids, offsets = np.concatenate(doc_ids), np.cumsum(np.concatenate(lengths))
        for suffix, numbers in (("idx", offsets), ("doc", doc_ids)):
            with system.open_output_stream(f"{path}/{name}.{suffix}") as out:
                out.write(numbers.astype("<i8").tobytes())
        if len(doc_ids):
            yield pa.RecordBatch.from_pylist([{
                "file": name, "width": int(kind[2]), "first_doc": int(doc_ids[0]), "documents": len(doc_ids),
                "tokens": int(offsets[-1])}], MANIFEST)

    files = stored(ordered.mapInArrow(write, "file string, width int, first_doc long, documents long, tokens long"),
                   "token-manifest")
    # One row per file, each with a range of ids of its own: this running sum stays short.
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str, ids: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` in the corpus, ``n_tokens``, ``ids_crc32`` and ``ids``.

    The checksum covers the ids as little-endian 32-bit integers. ``ids=False`` leaves the ids out.
    """
    columns = [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema(columns + [("ids", pa.list_(pa.int32()))] * ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            name = f"{path}/{entry['file']}"
            offsets, doc_ids = _mapped(system, f"{name}.idx", "<i8"), _mapped(system, f"{name}.doc", "<i8")
            tokens = _mapped(system, f"{name}.ids", f"<u{entry['width']}")
            row = 0
            while row < len(doc_ids):  # about two million token ids at a time
                stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + (1 << 21), "right")) - 1)
                part = tokens[offsets[row]:offsets[stop]].astype("<u4")
                starts = offsets[row:stop + 1] - offsets[row]
                found = [pa.array(doc_ids[row:stop], mask=doc_ids[row:stop] == NO_ID),
                         pa.array(entry["base"] + offsets[row:stop]), pa.array(np.diff(starts)),
                         pa.array([zlib.crc32(part[a:b]) for a, b in zip(starts, starts[1:])], pa.int64())]
                if ids:
                    found.append(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(part.view("<i4"))))
                yield pa.RecordBatch.from_arrays(found, schema=schema)
                row = stop

    ddl = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * ids
    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, ddl)


def _mapped(system: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """The numbers in a file: mapped into memory from a disk or mounted folder, else read."""
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with system.open_input_stream(path) as source:
        return np.frombuffer(source.read(), kind)
