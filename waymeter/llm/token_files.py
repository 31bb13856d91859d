"""Write and read a corpus as a single sequence of token ids in compressed binary files.

An output directory contains numbered ``.planes`` files (see ``planes`` for the format), which form
the sequence when read in order, and a Parquet index table, ``documents``. The index records each
document's ``id``, its ``start`` offset in the sequence, its ``n_tokens``, its ``file`` and its
``position`` in that file. It is written last, so its presence marks the output as complete. A
document never spans multiple files.
"""

from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymeter.execution import Counted, checkpoint, materialize_lookup, scratch_table
from waymeter.functions.sql import aliased_exprs
from waymeter.llm.arrays import sizes_to_offsets, run_starts, slices_by_size
from waymeter.llm.frames import limit_arrow_batch_size, quoted_col, read_table
from waymeter.llm.planes import TokenFileLayout, PlaneReader, PlaneWriter
from waymeter.llm.task_files import (
    drafted,
    resolve_filesystem,
    create_output_dir,
    commit_file,
)
from waymeter.llm.token_ids import (
    TokenSequences,
    as_packed,
    get_token_ids_type,
    pack_ids,
    unpack_ids,
)
from waymeter.llm.tokenizing import SLICE_BYTES, TextEncoder, sanitize_utf8
from waymeter.llm.vocabularies import WORD_TOKENIZER_FILE, get_tokenizer_path
from waymeter.operators.ordered import OrderedScan
from waymeter.sources import files

_INDEX_DIR = "documents"
_IDS_PER_BATCH = 2**19

# Token ids per read task: the minimum that justifies a separate task, and the target maximum.
_IDS_PER_TASK = 2**20, 2**25


def export_tokens(
    documents_df: DataFrame,
    output_dir: str,
    tokenizer: str,
    end_id: int | None = None,
    layout: TokenFileLayout = TokenFileLayout(),
    specials_as_text: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode full texts with a ``tokenizer`` file and write them in ascending document id order.

    Equivalent to ``tokenize_texts`` followed by ``write_token_files``, and returns the same index
    table. However, texts are sorted first and the same worker encodes and writes them, so token ids
    are never shuffled or passed through the JVM.

    Null or empty text produces only the ``end_id``. Null ids sort first, ties on id are broken by a
    hash of the text, and duplicate rows are kept.
    """
    texts_df = documents_df.select(
        quoted_col(id_column).alias("id"), sanitize_utf8(text_column).alias("content")
    )
    encoder = TextEncoder(documents_df.sparkSession, tokenizer, specials_as_text)
    return _write(
        texts_df.orderBy("id", F.xxhash64("content")),
        encoder,
        output_dir,
        end_id,
        layout,
    )


def write_token_files(
    sequences_df: DataFrame,
    output_dir: str,
    end_id: int | None = None,
    layout: TokenFileLayout = TokenFileLayout(),
    id_column: str = "doc_id",
    tokens_column: str = "token_ids",
) -> DataFrame:
    """Write token ids (packed or as arrays) to a new directory in row order.

    Writes one file per partition and appends ``end_id`` to each document. Null sequences are
    treated as empty, and a token id that is null or exceeds 32 bits is read back as -1. Long
    documents span multiple chunks. Empty input produces no token files, and other columns are
    ignored. Returns the document index table.
    """
    df = sequences_df.select(
        quoted_col(id_column).alias("id"), quoted_col(tokens_column).alias("content")
    )
    return _write(df, unpack_ids, output_dir, end_id, layout)


def list_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{_INDEX_DIR}")


def read_token_files(
    spark: SparkSession,
    input_dir: str,
    selected_df: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each document's ``id``, ``start`` and ``token_ids`` from a directory of token files.

    If ``selected_df`` holds a subset of ``list_documents``, only the chunks containing those
    documents are read. Multiple tasks may read the same file. A corrupt file fails the job.
    """
    location = files.qualify_path(spark, input_dir)
    index_df = list_documents(spark, input_dir) if selected_df is None else selected_df
    index_df = index_df.select("id", "start", "n_tokens", "file", "position")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _split_by_key(
                batch, batch["file"].dictionary_encode().indices.to_numpy()
            ):
                fs, path = resolve_filesystem(f"{location}/{rows['file'][0]}")
                with fs.open_input_file(path) as file:
                    yield from _read_documents(PlaneReader(file), rows, packed)

    (total_tokens,) = index_df.selectExpr("nvl(sum(n_tokens), 0)").first()
    num_partitions = Counted(index_df, total_tokens).tasks(*_IDS_PER_TASK)
    schema_df = index_df.selectExpr(
        "id", "start", f"CAST(NULL AS {get_token_ids_type(packed)}) AS token_ids"
    )
    sorted_df = index_df.repartitionByRange(
        num_partitions, "start"
    ).sortWithinPartitions("start")
    return sorted_df.mapInArrow(read_partition, schema_df.schema)


def exported_token_checksums(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Export all documents as token files to ``output``, then read back and checksum each document.

    ``tokenizer`` defaults to the word-level tokenizer in ``TOKENIZER_DIR``.
    """
    output_dir = files.resolve_output_dir(spark, output)
    documents_df = read_table(spark, source, "documents")
    export_tokens(
        documents_df,
        output_dir,
        tokenizer or get_tokenizer_path(WORD_TOKENIZER_FILE),
        end_id,
    )
    return read_token_files(spark, output_dir, packed=True).selectExpr(
        "id AS doc_id",
        "start",
        "length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def _write(
    rows: DataFrame,
    to_token_ids: Callable[[pa.Array], TokenSequences],
    output_dir: str,
    end_id: int | None,
    layout: TokenFileLayout,
) -> DataFrame:
    """Convert each row's ``content`` to token ids, write the token files, then write the index.

    Row order can differ between task attempts, so a file is committed only after Spark has accepted
    the attempt whose positions go into the index.
    """
    spark = rows.sparkSession
    location = create_output_dir(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = chain.from_iterable(map(_slice_batch, batches))
        if (first_slice := next(slices, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():08d}.planes"
        with drafted(location) as (temp_name, stream):
            writer = PlaneWriter(stream, layout)
            for batch in chain([first_slice], slices):
                tokens, offsets = to_token_ids(batch["content"])
                if end_id is not None:
                    tokens = np.insert(tokens, offsets[1:], end_id)
                    offsets = offsets + np.arange(len(offsets))
                span_cols = {
                    "position": writer.count + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                writer.append(tokens)
                file_cols = {
                    "draft": [temp_name] * len(batch),
                    "file": [file_name] * len(batch),
                }
                yield pa.record_batch({"id": batch["id"], **file_cols, **span_cols})
            writer.finish()

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                commit_file(location, row["draft"], row["file"])
            yield batch

    limit_arrow_batch_size(spark)
    schema_df = rows.selectExpr(
        "id", "'' AS draft", "'' AS file", "0L AS position", "0L AS n_tokens"
    )
    positions_df = scratch_table(rows.mapInArrow(write_partition, schema_df.schema))

    file_sizes_df = positions_df.groupBy("draft", "file").agg(
        *aliased_exprs(size="sum(n_tokens)")
    )
    file_sizes_df = checkpoint(
        file_sizes_df.mapInArrow(commit_files, file_sizes_df.schema)
    )
    scan = OrderedScan.suited_to(file_sizes_df, [])
    file_offsets_df = materialize_lookup(
        scan.with_earlier(file_sizes_df, [], ["file"], earlier=("sum", "size"))
    )
    index_df = positions_df.join(file_offsets_df, "file").selectExpr(
        "id", "nvl(earlier, 0) + position AS start", "n_tokens", "file", "position"
    )
    index_df.write.parquet(f"{output_dir}/{_INDEX_DIR}")
    return list_documents(spark, output_dir)


def _slice_batch(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        rows[row_slice]
        for row_slice in slices_by_size(as_packed(rows["content"]), SLICE_BYTES)
    )


def _read_documents(
    reader: PlaneReader, rows: pa.RecordBatch, packed: bool
) -> Iterator[pa.RecordBatch]:
    for batch in _split_by_key(
        rows, sizes_to_offsets(rows["n_tokens"].to_numpy())[:-1] // _IDS_PER_BATCH
    ):
        positions = batch["position"].to_pylist()
        sizes = batch["n_tokens"].to_pylist()
        ids = np.concatenate(list(map(reader.read, positions, sizes)))
        token_ids = pack_ids(ids, sizes_to_offsets(sizes), packed)
        yield batch.select(["id", "start"]).append_column("token_ids", token_ids)


def _split_by_key(rows: pa.RecordBatch, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split a batch into groups of consecutive rows with the same key."""
    return (
        rows[start:stop] for start, stop in pairwise([*run_starts(keys), len(rows)])
    )
