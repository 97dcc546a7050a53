"""Parallel CSV folder reader that numbers records in sequential read order.

Spark's CSV source is unsuitable here: it uses one header for all files, cannot distinguish empty
cells from missing ones, and reads a file with quoted line breaks in a single task. Instead, files
are read as splittable text and grouped into chunks of lines. Whether a chunk starts inside quotes
is initially unknown, so it is summarised for both cases. An ordered scan of those small summaries
then determines each chunk's quote state, file header and first record number, after which chunks
are parsed independently. See Ge et al., "Speculative Distributed CSV Data Parsing for Big Data
Analytics", SIGMOD 2019, for the two-pass approach.
"""

from __future__ import annotations

from functools import cached_property
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    expr,
    monotonically_increasing_id,
)

from starloom.functions.csv_text import (
    split_cells_sql,
    has_unclosed_quote_sql,
    split_records_sql,
)
from starloom.operators.lookup import MAX_BROADCAST_BYTES, can_broadcast
from starloom.operators.ordered import SortedRows, earliest, previous, sum_before
from starloom.operators.rows import skew_aware_join
from starloom.runtime import checkpoint_dataframe, stage_as_parquet
from starloom.storage.folder import Folder

FILE_PATTERN = "MOCK_DATA*.csv"
CHUNK_LINES = 1024
# Each record is reassembled in a single task. Larger records are rejected as having an unclosed quote.
MAX_RECORD_BYTES = 64 << 20

_CHUNKS_PER_ROW_GROUP = 64
_CHUNK_KEY_COLUMNS = ("file_name", "split_start", "first_line")
# Prepending a quote lets a chunk that starts inside a quoted field be parsed like any other.
_QUOTE_PREFIXED_TEXT_SQL = """'"' || text"""
_IS_HEADER_CONTINUATION_SQL = "inside AND starts_before = 1"
# Hadoop's local checksums fail on file names containing a colon, and CSV files have no checksums anyway.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class NoMatchingFilesError(FileNotFoundError):
    """Raised when the folder does not exist or no file matches the pattern."""


def _read_text(
    reader, folder: Folder, pattern: str, line_end: str | None = None
) -> DataFrame:
    """Read matching files as lines, split on ``line_end`` or by default on LF, CRLF or CR."""
    reader = reader.options(**_NO_CHECKSUM_OPTIONS)
    # Recursive lookup disables partition discovery for subfolders with names like `year=2023`.
    return reader.text(
        folder.path, lineSep=line_end, pathGlobFilter=pattern, recursiveFileLookup=True
    )


def _list_input_files(text_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file, including empty ones. The listing stays in the JVM."""
    spark = text_df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        text_df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def _filter_top_level_files(
    rows: DataFrame, folder: Folder, uri_column: str
) -> DataFrame:
    """Keep only rows from files directly under the folder."""
    path_sql = f"regexp_replace({uri_column}, '^[^/]*(//[^/]*)?', '')"
    return rows.where(
        f"regexp_count({path_sql}, '/') = {urlsplit(folder.uri()).path.count('/') + 1}"
    )


def _file_name_sql(encoded_name_sql: str) -> str:
    return f"url_decode(replace({encoded_name_sql}, '+', '%2B')) AS file_name"


def _select_top_level_lines(text_df: DataFrame, folder: Folder) -> DataFrame:
    """Select lines from files directly under the folder. Other files are pruned before the scan."""
    return _filter_top_level_files(text_df, folder, "_metadata.file_path").selectExpr(
        _file_name_sql("_metadata.file_name"),
        "_metadata.file_size AS file_size",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )


def stream_lines(folder: Folder, pattern: str = FILE_PATTERN) -> DataFrame:
    """Stream lines from files as they arrive in a folder. Each micro-batch can be passed to ``CsvFiles``.

    A file is read only once, so it must be complete on arrival: write it elsewhere and move it in.
    """
    # By default, Spark ignores files more than a week older than the newest file seen.
    reader = folder.spark.readStream.option("maxFileAge", "36500d")
    return _select_top_level_lines(_read_text(reader, folder, pattern), folder)


def _group_into_chunks(lines_df: DataFrame, chunk_lines: int) -> DataFrame:
    """Group each file's consecutive lines into chunks whose ``text`` holds the LF-terminated lines."""
    numbered_df = lines_df.withColumn("line_no", monotonically_increasing_id())
    return numbered_df.groupBy(
        "file_name",
        "file_size",
        "split_start",
        expr(f"line_no DIV {chunk_lines} AS run"),
    ).agg(
        expr("min(line_no) AS first_line"),
        expr("count(*) AS lines"),
        expr(
            r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n') || '\n' AS text"
        ),
    )


def _stored(chunks_df: DataFrame) -> DataFrame:
    # Limit row group size: readers decode up to 4,096 rows at once, and that many chunks would take gigabytes.
    return stage_as_parquet(
        chunks_df,
        "csv-chunks",
        {"parquet.block.row.count.limit": str(_CHUNKS_PER_ROW_GROUP)},
    )


def _concat_chunks_sql(part_sql: str) -> str:
    """Build a SQL aggregate that concatenates ``part_sql`` over a group's chunks in file order."""
    return f"array_join(sort_array(collect_list(struct(split_start, first_line, {part_sql} AS part))).part, '')"


class CsvFiles:
    """Parser for complete CSV files, supplied as the lines of an unshuffled text scan."""

    def __init__(self, lines_df: DataFrame, chunk_lines: int = CHUNK_LINES):
        self._lines = lines_df
        self._chunk_lines = chunk_lines

    @cached_property
    def _chunks(self) -> DataFrame:
        """Line chunks with parse summaries for both initial states: outside and inside quotes."""
        base_columns = (*_CHUNK_KEY_COLUMNS, "text")
        parsed_df = _group_into_chunks(self._lines, self._chunk_lines).selectExpr(
            *base_columns,
            f"{split_records_sql('text')} AS outside",
            f"{split_records_sql(_QUOTE_PREFIXED_TEXT_SQL)} AS inside",
        )
        summary_df = parsed_df.selectExpr(
            *base_columns,
            "octet_length(text) AS bytes",
            "get(outside, 0) AS first_record",
            "size(outside) AS starts_if_outside",
            "size(inside) - 1 AS starts_if_inside",
            f"{has_unclosed_quote_sql('try_element_at(outside, -1)')} AS open_if_outside",
            f"{has_unclosed_quote_sql('try_element_at(inside, -1)')} AS open_if_inside",
        )
        return _stored(summary_df)

    def _with_quote_state(self, chunks: SortedRows) -> SortedRows:
        """Add ``inside`` (whether a chunk starts inside quotes) and ``starts`` (how many records start in it).

        Each chunk preserves the quote state, toggles it, or resets it to a fixed value. The state at
        any chunk is therefore the last reset value, toggled once for each toggling chunk since.
        """
        toggle_count = sum_before("int(open_if_outside AND NOT open_if_inside)")
        last_reset = previous(
            "IF(open_if_outside = open_if_inside, int(open_if_outside) - flips, NULL)"
        )
        chunks = (
            chunks.scan("file_name", flips=toggle_count)
            .settled()
            .scan("file_name", settled=last_reset)
        )
        return chunks.select(
            "bytes",
            "first_record",
            "(coalesce(settled, 0) + flips) % 2 = 1 AS inside",
            "IF(inside, starts_if_inside, starts_if_outside) AS starts",
            "IF(inside, open_if_inside, open_if_outside) AS ends_inside",
        ).settled()

    @cached_property
    def _places(self) -> DataFrame:
        """Per-chunk quote state, record offsets and file header (truncated if it spans chunks)."""
        chunks = self._with_quote_state(
            SortedRows.by(self._chunks.drop("text"), *_CHUNK_KEY_COLUMNS)
        )
        chunks = chunks.scan(
            "file_name",
            starts_before=sum_before("starts"),
            earlier_header=earliest("first_record"),
        )
        chunks = chunks.select(
            "inside",
            "ends_inside",
            "starts_before",
            "IF(inside AND starts = 0, bytes, 0) AS quoted_bytes",
            "coalesce(earlier_header, first_record) AS header_text",
            "IF(starts_before = 0, greatest(starts - 1, 0), starts) AS records",
        )
        chunks = chunks.settled().scan(records_before=sum_before("records"))
        file_offset_sql = (
            "records_before - greatest(starts_before - 1, 0) AS records_before_file"
        )
        return checkpoint_dataframe(
            chunks.rows.selectExpr("* EXCEPT (records_before)", file_offset_sql)
        )

    @cached_property
    def _overview(self) -> Row:
        stats = self._places.selectExpr(
            "coalesce(sum(records), 0) AS records",
            "coalesce(sum(octet_length(to_json(struct(*)))), 0) AS index_bytes",
            "coalesce(sum(quoted_bytes), 0) AS quoted_bytes",
            "bool_or(ends_inside) AS has_split_records",
            f"bool_or({_IS_HEADER_CONTINUATION_SQL}) AS has_split_headers",
        ).first()
        if stats.quoted_bytes > MAX_RECORD_BYTES:
            record_sizes_df = self._places.groupBy("file_name", "starts_before").agg(
                F.sum("quoted_bytes").alias("bytes")
            )
            if oversized := record_sizes_df.where(
                f"bytes > {MAX_RECORD_BYTES}"
            ).first():
                raise ValueError(
                    f"unclosed quote in record {oversized.starts_before - 1} of {oversized.file_name}"
                )
        return stats

    @cached_property
    def _index(self) -> DataFrame:
        """Chunk metadata with each file's complete ``header`` as an array of column names."""
        index_df = self._places
        if self._overview.has_split_headers:
            header_chunks_df = self._chunks.join(
                index_df.where(_IS_HEADER_CONTINUATION_SQL),
                list(_CHUNK_KEY_COLUMNS),
                "semi",
            )
            header_suffix = expr(
                f"{_concat_chunks_sql(f'substr({split_records_sql(_QUOTE_PREFIXED_TEXT_SQL)}[0], 2)')} AS rest"
            )
            index_df = skew_aware_join(
                index_df,
                header_chunks_df.groupBy("file_name").agg(header_suffix),
                ["file_name"],
                "left",
            )
            index_df = checkpoint_dataframe(
                index_df.withColumn(
                    "header_text", concat_ws("", "header_text", "rest")
                ).drop("rest")
            )
        return index_df.selectExpr(
            "* EXCEPT (header_text)", f"{split_cells_sql('header_text')} AS header"
        )

    def _indexed_chunks(self) -> DataFrame:
        # Use an explicit join hint: the text compresses so well that Spark might otherwise broadcast that side.
        should_broadcast = (
            self._overview.index_bytes <= MAX_BROADCAST_BYTES
            and not self._overview.has_split_headers
        )
        index_df = self._index.hint("broadcast" if should_broadcast else "merge")
        return self._chunks.select(*_CHUNK_KEY_COLUMNS, "text").join(
            index_df, list(_CHUNK_KEY_COLUMNS)
        )

    def record_count(self) -> int:
        return self._overview.records

    def totals(self) -> DataFrame:
        """Return ``file_name``, ``header`` and the number of ``records`` for each non-empty file."""
        return self._index.groupBy("file_name").agg(
            expr("first(header, true) AS header"), expr("sum(records) AS records")
        )

    def records(self) -> DataFrame:
        """Return one row per CSV record.

        ``record_no`` is 1-based within ``file_name``; ``number`` is 1-based across all files, sorted
        by name in code-point order. ``fields`` maps each header name to its cell, or to null if the
        record is too short. For duplicate header names, the last column is used. ``surplus_cells``
        is the record's cell count minus the header's, and is negative for a short record.
        """
        last_index_sql = "size(header) - int(array_position(reverse(header), name))"
        indices_sql = f"IF(names = header, sequence(0, size(header) - 1), transform(names, name -> {last_index_sql}))"
        chunks_df = self._indexed_chunks().withColumn("names", array_distinct("header"))
        chunks_df = chunks_df.selectExpr(
            "*",
            f"struct(names, {indices_sql} AS slots, size(header) AS width, records_before_file) AS layout",
        )
        records_df = (
            self._pieces(chunks_df)
            .where("is_whole")
            .select("file_name", "record_no", "layout", "record")
        )
        if self._overview.has_split_records:
            records_df = records_df.unionByName(self._rejoined(chunks_df))
        matches_header_sql = (
            "size(cells) = layout.width AND size(cells) = size(layout.names)"
        )
        values_sql = f"IF({matches_header_sql}, cells, transform(layout.slots, slot -> get(cells, slot)))"
        return (
            records_df.where("record_no > 0")
            .withColumn("cells", expr(split_cells_sql("record")))
            .selectExpr(
                "file_name",
                "record_no",
                "layout.records_before_file + record_no AS number",
                f"map_from_arrays(layout.names, {values_sql}) AS fields",
                "size(cells) - layout.width AS surplus_cells",
            )
        )

    def _rejoined(self, chunks_df: DataFrame) -> DataFrame:
        """Reassemble the few records that span chunk boundaries."""
        fragments_df = self._pieces(chunks_df.where("inside OR ends_inside")).where(
            "NOT is_whole"
        )
        return fragments_df.groupBy("file_name", "record_no").agg(
            expr("first(layout) AS layout"),
            expr(f"{_concat_chunks_sql('record')} AS record"),
        )

    @staticmethod
    def _pieces(chunks_df: DataFrame) -> DataFrame:
        """Explode each chunk into records. A chunk's first and last records may be partial."""
        records_sql = split_records_sql(f"IF(inside, {_QUOTE_PREFIXED_TEXT_SQL}, text)")
        return chunks_df.selectExpr(
            "*", f"posexplode({records_sql}) AS (offset, piece)"
        ).selectExpr(
            *_CHUNK_KEY_COLUMNS,
            "layout",
            "starts_before + offset - int(inside) AS record_no",
            "IF(inside AND offset = 0, substr(piece, 2), piece) AS record",
            f"NOT (inside AND offset = 0 OR {has_unclosed_quote_sql('piece')}) AS is_whole",
        )


class CsvFolder(CsvFiles):
    """Reader for CSV files directly under a folder that match a case-sensitive glob."""

    def __init__(
        self,
        folder: Folder,
        pattern: str = FILE_PATTERN,
        chunk_lines: int = CHUNK_LINES,
    ):
        if not folder.exists():
            raise NoMatchingFilesError(f"there is no folder {folder.path}")
        text_df = _read_text(folder.spark.read, folder, pattern)
        self._names = _filter_top_level_files(
            _list_input_files(text_df), folder, "uri"
        ).selectExpr(_file_name_sql("substring_index(uri, '/', -1)"))
        self.file_count = self._names.count()
        if not self.file_count:
            raise NoMatchingFilesError(f"no file in {folder.path} matches {pattern}")
        self._folder, self._pattern = folder, pattern
        super().__init__(_select_top_level_lines(text_df, folder), chunk_lines)

    def files(self) -> DataFrame:
        """Return ``totals`` for every matching file, including zero-byte files."""
        return self._names.join(self.totals(), "file_name", "left").fillna(0, "records")

    def fingerprints(self) -> DataFrame:
        """Return each ``file_name`` with a ``fingerprint`` of its content, including line endings.

        The fingerprint combines the file size with two sums of 64-bit hashes of numbered lines, so
        it is independent of input split boundaries.
        """
        text_df = _read_text(
            self._folder.spark.read, self._folder, self._pattern, line_end="\n"
        )
        chunks_df = _stored(
            _group_into_chunks(
                _select_top_level_lines(text_df, self._folder), self._chunk_lines
            )
        )
        running_counts = SortedRows.by(
            chunks_df.select(*_CHUNK_KEY_COLUMNS, "lines"), *_CHUNK_KEY_COLUMNS
        ).scan("file_name", before=sum_before("lines"))
        offsets_df = checkpoint_dataframe(running_counts.rows.drop("lines"))
        lines_df = chunks_df.join(
            offsets_df.hint("broadcast" if can_broadcast(offsets_df) else "merge"),
            list(_CHUNK_KEY_COLUMNS),
        ).selectExpr(
            "file_name",
            "file_size",
            "before",
            r"posexplode(slice(split(text, '\n'), 1, int(lines))) AS (offset, line)",
        )
        hash_sums = (
            f"sum(CAST(xxhash64({seed}, before + offset, line) AS decimal(28,0)))"
            for seed in (1, 2)
        )
        fingerprint = expr(
            f"concat_ws(':', max(file_size), {', '.join(hash_sums)}) AS fingerprint"
        )
        return lines_df.groupBy("file_name").agg(fingerprint)
