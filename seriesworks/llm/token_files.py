"""Write a corpus as flat binary token files and read it back without parsing.

The files of part N are ``ids-N`` (unsigned 16- or 32-bit ids, little-endian, as the vocabulary
needs), ``ends-N`` (per document the 64-bit number of ids up to its end within the part) and
``docs-N`` (64-bit document ids). The ``parts`` table says how many ids lie before each part: a
prefix sum over one row per part turns offsets within parts into offsets within the corpus.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesworks.config import fresh_dir
from seriesworks.llm.encoding import TEXT_BYTES, encoder, tokenizer_file
from seriesworks.llm.storage import file_store, mapped
from seriesworks.llm.words import slices

#: Stands for a missing document id in the ``docs`` files.
NO_ID = -1 << 63


def _part_writer(folder: str, tokenizer: str, end_id: int | None):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_store(folder)
        store.create_dir(root, recursive=True)
        part, names = TaskContext.get().partitionId(), ("ids", "ends", "docs")
        encode = encoder(tokenizer)
        kind = np.dtype("<u2" if encode.vocabulary <= 1 << 16 else "<u4")
        end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
        # A repeated or speculative attempt writes files of its own and puts them in place at its end.
        own = {name: f"{root}/.{name}-{part}-{uuid.uuid4().hex}" for name in names}
        outputs = {name: store.open_output_stream(path) for name, path in own.items()}
        written = documents = 0
        for batch in batches:
            for rows in slices(batch, "text", TEXT_BYTES):
                ids = [x + end for x in encode.encode(rows.column("text"))]
                ends = written + np.cumsum([len(x) // 4 for x in ids])
                outputs["ids"].write(np.frombuffer(b"".join(ids), "<u4").astype(kind).tobytes())
                outputs["ends"].write(ends.astype("<i8").tobytes())
                outputs["docs"].write(rows.column("doc_id").fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                written, documents = int(ends[-1]), documents + rows.num_rows
        for name in names:
            outputs[name].close()
            store.move(own[name], f"{root}/{name}-{part}")
        yield pa.RecordBatch.from_pydict({"part": [part], "documents": [documents], "tokens": [written],
                                          "id_bytes": [kind.itemsize]},
                                         schema=pa.schema([("part", pa.int32()), ("documents", pa.int64()),
                                                           ("tokens", pa.int64()), ("id_bytes", pa.int32())]))
    return write


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int | None = None,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text and write the corpus in ascending order of document id.

    ``folder`` is one that all executors see. Null and empty texts are documents of the end id
    alone. Rows without an id come first; repeated rows are written each.
    """
    rows = (documents.select(F.col(id_column).cast("long").alias("doc_id"),
                             F.col(text_column).cast("string").alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    parts = rows.mapInArrow(_part_writer(folder, tokenizer, end_id),
                            "part int, documents long, tokens long, id_bytes int")
    parts.write.parquet(f"{folder}/parts")


def _part_reader(folder: str, rows_at_once: int = 4096):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_store(folder)
        for batch in batches:
            for part in batch.to_pylist():
                ids = mapped(store, f"{root}/ids-{part['part']}", f"<u{part['id_bytes']}")
                ends = mapped(store, f"{root}/ends-{part['part']}", "<i8")
                names = mapped(store, f"{root}/docs-{part['part']}", "<i8")
                for at in range(0, len(ends), rows_at_once):
                    stop = np.asarray(ends[at:at + rows_at_once])
                    start = np.append(ends[at - 1] if at else 0, stop[:-1])
                    crc = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(start, stop)]
                    doc = np.asarray(names[at:at + rows_at_once])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc, mask=doc == NO_ID), pa.array(start + part["before"]), pa.array(stop - start),
                         pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])
    return read


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files: where it starts in the corpus, its length and a checksum of its ids."""
    parts = spark.read.schema("part int, documents long, tokens long, id_bytes int").parquet(f"{folder}/parts")
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = parts.withColumn("before", F.coalesce(before, F.lit(0).cast("long")))
    spread = placed.repartition(max(1, parts.count()), "part")
    return spread.mapInArrow(_part_reader(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write ``documents`` as token files, closed by id 2 each, and list them as read back."""
    folder = fresh_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), folder, tokenizer_file("byte_bpe_50k.json"),
                      end_id=2)
    return read_token_files(spark, folder)
