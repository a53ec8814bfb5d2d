"""Read and write a corpus as a folder of token files, sorted by ascending ``doc_id``.

Each task attempt writes uniquely named files. The ``manifest`` table is committed last and lists
the files from successful attempts with their starting token offsets. Orphaned files from lost
executors are not in the manifest and are never read.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, get, xxhash64

from tallybrook.functions.literals import literal_array
from tallybrook.llm.core.documents import doc_id, sanitize_text
from tallybrook.llm.core.steps import store
from tallybrook.llm.core.tasks import Columns, map_partitions
from tallybrook.llm.tokens.encoding import DocumentEncoder
from tallybrook.llm.tokens.shards import ShardReader, ShardWriter
from tallybrook.llm.tokens.vocabulary import Vocabulary
from tallybrook.operators.ranking import sort_with_salt
from tallybrook.session import get_parallelism
from tallybrook.storage.files import SharedPath
from tallybrook.storage.tables import ResultTable

_READ_BATCH_TOKENS = 1 << 18


def write_token_files(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    end_id: int,
    percentile: float = 90,
    tokens_per_file: int = 1 << 24,
) -> DataFrame:
    """Encode all documents, each followed by ``end_id``, into ``folder``; return the manifest.

    Null or empty text produces only the end id. All rows are written, including duplicates. Rows
    with the same id are ordered by text hash, and null ids sort last. Files roll over at a document
    boundary soon after ``tokens_per_file`` tokens. Empty input produces no files. Writing to the
    same folder again replaces the manifest but does not delete earlier files.
    """
    spark = documents.sparkSession
    shards_dir = SharedPath(spark, folder) / "shards"
    shards_dir.make_folder()
    shards_uri = shards_dir.uri()

    def write_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, path = _resolve_file_system(shards_uri)
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        for first_chunk in chunks:
            shard = ShardWriter(percentile)
            encoder = vocabulary.build(DocumentEncoder)
            for chunk in chain([first_chunk], chunks):
                shard.add(chunk["doc_id"], encoder.encode(chunk["text"], end_id))
                if shard.n_tokens >= tokens_per_file:
                    break
            file_name = (
                f"{partition_id:06d}-{tokens_written:012d}-{uuid.uuid4().hex}.tokens"
            )
            with fs.open_output_stream(posixpath.join(path, file_name)) as file:
                shard.write(file)
            yield {
                "file": [file_name],
                "start": [tokens_written],
                "n_tokens": [shard.n_tokens],
                "n_documents": [shard.n_documents],
                "part": [partition_id],
            }
            tokens_written += shard.n_tokens

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_documents = sort_with_salt(
        documents.select(doc_id(), sanitize_text()), sort_keys
    )
    schema = "file string, start bigint, n_tokens bigint, n_documents bigint, part int"
    manifest = store(map_partitions(sorted_documents, write_partition, schema))
    sizes = dict(manifest.groupBy("part").sum("n_tokens").collect())
    offsets = accumulate(
        (sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=0
    )
    start = col("start") + get(literal_array(list(offsets), "bigint"), "part")
    return _manifest_table(spark, folder).replace(
        manifest.withColumn("start", start).drop("part")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start`` and little-endian uint32 ``ids``."""
    shards_uri = (SharedPath(spark, folder) / "shards").uri()

    def read_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, path = _resolve_file_system(shards_uri)
        for entry in chain.from_iterable(chunk.to_pylist() for chunk in chunks):
            with fs.open_input_file(posixpath.join(path, entry["file"])) as file:
                shard = ShardReader(file)
                _, batch_starts = np.unique(
                    shard.starts[:-1] // _READ_BATCH_TOKENS, return_index=True
                )
                for start, end in pairwise([*batch_starts, len(shard.doc_ids)]):
                    yield {
                        "doc_id": shard.doc_ids[start:end],
                        "start": entry["start"] + shard.starts[start:end],
                        "ids": shard.documents(start, end).to_binary(),
                    }

    manifest = _manifest_table(spark, folder).read().repartition(get_parallelism(spark))
    return map_partitions(
        manifest,
        read_partition,
        "doc_id bigint, start bigint, ids binary",
        source="file",
    )


def _manifest_table(spark: SparkSession, folder: str) -> ResultTable:
    return ResultTable(spark, posixpath.join(folder, "manifest"))


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, mapping ``s3a`` to ``s3``."""
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))
