"""Parallel CSV reader that applies the same parsing rules at any file size and reads each file with its own header.

A field that starts with a quote extends to its closing quote and may contain commas, doubled quotes and line breaks.
In any other field a quote is a literal character. Records end in LF or CRLF, and empty lines are skipped.

Spark's reader cannot split a file with multiline fields, so files are read as plain lines. If a pre-scan finds that
every line is a complete record, the lines are parsed directly from the files. Otherwise a task cannot know whether
its input split starts inside a quoted field. It parses from both start states until they converge, usually at the
next quoted field. One small summary row per split then determines the actual start state, and only the fragments of
records that cross a split boundary are shuffled.
"""

import csv
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    format_string,
    get,
    lag,
    last,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
)

from orderlens.functions.text import csv_value
from orderlens.operators.joins import lookup_join
from orderlens.operators.rows import union_by_name
from orderlens.runtime import materialize

# A multiline record above this size is treated as an unclosed quote and fails the read.
MAX_RECORD_BYTES_SETTING = "spark.orderlens.csv.maxRecordBytes"
_MAX_RECORD_BYTES = 16 << 20

# Number of leading lines to check for an unclosed quote. Finding one makes the full pre-scan unnecessary.
_HEAD_LINE_COUNT = 1000

_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_QUOTED_PREFIX_PATTERN}"|(?!")[^,]*+)'
_UNCLOSED_QUOTE_PATTERN = rf"\A(?:{_FIELD_PATTERN}[^,]*+,)*+{_QUOTED_PREFIX_PATTERN}\z"
_BLANK_LINES = ("", "\r")

_FRAGMENT_SCHEMA = (
    "file STRING, split BIGINT, if_open BOOLEAN, kind STRING, size BIGINT, text STRING"
)

# Takes string columns keyed by header name and returns any number of aggregate expressions over them.
Summarizer = Callable[[Mapping[str, Column]], list[Column]]


class CsvFiles:
    """A UTF-8 CSV file, or a folder of them. ``headers`` maps each distinct header to the first file that has it.

    If the pre-scan finds one record per line, ``summary`` holds the ``summarize`` aggregates computed in that scan.
    Otherwise it is empty. The aggregates must ignore nulls, which represent header, empty and malformed lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | list[str],
        summarize: Summarizer = lambda _: [],
    ):
        max_bytes = int(
            spark.conf.get(MAX_RECORD_BYTES_SETTING, str(_MAX_RECORD_BYTES))
        )
        lines = _read_lines(spark, path)
        kind = col("kind")
        text = col("text")
        header_files, self.summary = _scan_single_line_records(
            lines, max_bytes, summarize
        )
        if header_files:
            self._records = lines.where(~text.isin(*_BLANK_LINES, *header_files))
        else:
            self._pieces, header_files, needs_resolution = _write_fragments(
                lines, max_bytes
            )
            self._records = (
                _resolve_fragments(self._pieces, max_bytes)
                if needs_resolution
                else self._pieces.where(kind == "record")
            )
        if not header_files:
            raise ValueError(f"{path} holds no CSV header.")
        self._names = {
            header: next(csv.reader([header]))
            for header in sorted(header_files, key=header_files.get)
        }
        self.headers = {
            tuple(names): header_files[header]
            for header, names in reversed(self._names.items())
        }

    def lacking(self, required: Sequence[str]) -> list[str]:
        """Return an error message for each header that is missing required columns."""
        missing_by_file = {
            file: [name for name in required if name not in names]
            for names, file in self.headers.items()
        }
        return [
            f"{file} lacks the columns {', '.join(missing)}."
            for file, missing in sorted(missing_by_file.items())
            if missing
        ]

    def fields(self) -> DataFrame:
        """Return one string column per name in any header. Empty and missing fields are null; nothing is trimmed.

        A record with too few or too many fields, or with text after a closing quote, fails the read.
        """
        dfs = []
        for header, names in self._names.items():
            records = self._records
            if len(self._names) > 1:
                matching_files = self._pieces.where(
                    (col("kind") == "header") & (col("text") == header)
                ).select("file")
                records = lookup_join(
                    records, materialize(matching_files), "file", "left_semi"
                )
            # Wrapping the expression in a generator makes Spark parse each record once instead of once per column.
            parsed = records.select(
                explode(array(_checked_fields(len(names)))).alias("fields")
            )
            dfs.append(
                parsed.select(
                    *(
                        csv_value(col("fields")[i]).alias(name)
                        for i, name in enumerate(names)
                    )
                )
            )
        return union_by_name(dfs)


def read_csv_as_text(
    spark: SparkSession, path: str | list[str], required: Sequence[str] = ()
) -> DataFrame:
    """Return ``CsvFiles.fields``, raising an error if any file is missing a ``required`` column."""
    csv_files = CsvFiles(spark, path)
    if errors := csv_files.lacking(required):
        raise ValueError(" ".join(errors))
    return csv_files.fields()


def _strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _split_fields(text: Column) -> Column:
    """Split a record into fields, keeping quotes. Return null for an unclosed quote or text after a closing quote."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), text), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(~text.contains('"'), F.split(text, ",")).when(
        text.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), quoted_fields
    )


def _checked_fields(expected_count: int) -> Column:
    text = _strip_carriage_return(col("text"))
    fields = _split_fields(text)
    error_message = format_string(
        f"MALFORMED record in %s, where {expected_count} fields are expected: %.200s",
        "file",
        "text",
    )
    return coalesce(
        get(F.filter(array(fields), lambda values: size(values) == expected_count), 0),
        raise_error(error_message),
    )


def _read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read lines and flag those that end inside quotes when starting outside (``opens``) or inside (``continues``)."""
    text = make_valid_utf8("value")
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        text.alias("text"),
        (text.contains('"') & text.rlike(_UNCLOSED_QUOTE_PATTERN)).alias("opens"),
        (
            ~text.contains('"') | concat(lit('"'), text).rlike(_UNCLOSED_QUOTE_PATTERN)
        ).alias("continues"),
    )


def _scan_single_line_records(
    lines: DataFrame, max_bytes: int, summarize: Summarizer
) -> tuple[dict[str, str], list]:
    """Pre-scan the lines and return the header mapped to its first file, along with the summary aggregates.

    Both are empty unless all files start with that header, none repeats it and no line has an unclosed quote.
    """
    text, position = col("text"), col("place")
    first_text = when(
        (monotonically_increasing_id() == 0) & (octet_length(text) < max_bytes), text
    )
    first_lines = lines.select(first_text.alias("text"), "opens").take(_HEAD_LINE_COUNT)
    header = first_lines[0].text if first_lines else None
    if header in (None, *_BLANK_LINES) or any(line.opens for line in first_lines):
        return {}, []
    lines, observation = _observe_fields(lines, header, summarize)
    header_count = count_if(text == header)
    header_is_first = F.min(when(text == header, position)) == F.min(position)
    is_regular = ~bool_or("opens") & when(
        col("split") == 0, (header_count == 1) & header_is_first
    ).otherwise(header_count == 0)
    numbered = lines.withColumn("place", monotonically_increasing_id())
    splits = numbered.groupBy("file", "split").agg(is_regular.alias("regular"))
    # Irregular splits sort first, so taking the first row saves a shuffle compared with a second aggregation.
    all_regular, first_file = (
        splits.select("regular", "file").orderBy("regular", "file").first()
    )
    if not all_regular:
        return {}, []
    return {header: first_file}, observation.get["summary"] if observation else []


def _observe_fields(
    lines: DataFrame, header: str, summarize: Summarizer
) -> tuple[DataFrame, Observation | None]:
    """Attach an observation that computes the summary during the next scan, treating each line as a full record."""
    names = next(csv.reader([header]))
    text = col("text")
    aggregates = summarize({name: col(f"field_{i}") for i, name in enumerate(names)})
    if not aggregates:
        return lines, None
    lines = lines.withColumn(
        "fields",
        when(
            ~text.isin(*_BLANK_LINES, header),
            _split_fields(_strip_carriage_return(text)),
        ),
    )
    lines = lines.withColumns(
        {f"field_{i}": csv_value(get("fields", i)) for i in range(len(names))}
    )
    observation = Observation()
    return lines.observe(observation, array(*aggregates).alias("summary")), observation


def _write_fragments(
    lines: DataFrame, max_bytes: int
) -> tuple[DataFrame, dict[str, str], bool]:
    """Return the materialized fragments, the first file for each header, and whether any fragments need resolving.

    The last two are observed during the write. The fragments are queried again only if the headers differ.
    """
    is_header = col("kind") == "header"
    observation = Observation()
    header = when(is_header, struct("text", "file"))
    needs_resolution = expr(
        "count_if((kind = 'end' AND (split > 0 OR size > 0)) OR kind = 'long') > 0 AS in_doubt"
    )
    fragments = lines.mapInArrow(
        lambda batches: _cut(batches, max_bytes), _FRAGMENT_SCHEMA
    )
    fragments = materialize(
        fragments.observe(
            observation,
            F.min(header).alias("lowest"),
            F.max(header).alias("highest"),
            needs_resolution,
        )
    )

    metrics = observation.get
    headers = [metrics["lowest"]] if metrics["lowest"] else []
    if headers and metrics["lowest"].text != metrics["highest"].text:
        headers = (
            fragments.where(is_header).groupBy("text").agg(F.min("file")).collect()
        )
    return fragments, dict(headers), metrics["in_doubt"]


class _SplitParser:
    """Parse a split's lines into fragments, assuming it starts either inside or outside a quoted field.

    Fragment kinds are ``header``, ``record``, ``long`` (an oversized record, without its text), ``rest`` (the
    remainder of a record from an earlier split) and ``end`` (any incomplete record at the end of the split).
    Sizes include one byte per line break, so only a fragment with no lines has size 0.
    """

    def __init__(self, file: str, split: int, starts_open: bool, max_bytes: int):
        self.file = file
        self.split = split
        self.limit = max_bytes
        self.if_open = starts_open if split else None
        self.is_open = starts_open
        self.next_kind = "rest" if starts_open else "record" if split else "header"
        self.held, self.size = [], 0

    def closing_lines(self, lines: pa.RecordBatch) -> np.ndarray:
        """Return the indices of lines that end a record, looping only over lines that can change the quote state."""
        opens, continues = (
            lines[name].to_numpy(zero_copy_only=False)
            for name in ("opens", "continues")
        )
        transition_indices = np.flatnonzero(opens | ~continues)
        states = [self.is_open]
        for next_states in zip(
            opens[transition_indices].tolist(),
            continues[transition_indices].tolist(),
            strict=True,
        ):
            states.append(next_states[states[-1]])
        return np.flatnonzero(
            ~np.repeat(
                states, np.diff(transition_indices, prepend=0, append=len(lines))
            )
        )

    def read(self, lines: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not len(lines):
            return
        texts = lines["text"]
        ends = self.closing_lines(lines) + 1
        start = 0
        while len(ends) and (self.size or self.next_kind != "record"):
            self._hold(texts[start : ends[0]])
            start, ends = ends[0], ends[1:]
            if self.next_kind == "header" and self.held in ([""], ["\r"]):
                self.held, self.size = [], 0
            else:
                yield self.release(self.next_kind)
                self.next_kind = "record"
        if len(ends):
            records = pc.binary_join(
                pa.ListArray.from_arrays(np.int32(np.insert(ends, 0, start)), texts),
                "\n",
            )
            sizes = pc.add(pc.binary_length(records), 1)
            if (sizes.to_numpy()[np.diff(ends, prepend=start) > 1] > self.limit).any():
                yield self._pieces("long", [self.limit + 1], [None])
            non_blank = pc.invert(pc.is_in(records, pa.array(_BLANK_LINES)))
            yield self._pieces(
                "record", sizes.filter(non_blank), records.filter(non_blank)
            )
            start = ends[-1]
        self._hold(texts[start:])
        self.is_open = bool(start < len(lines))

    def release(self, kind: str) -> pa.RecordBatch:
        too_long = self.size > self.limit and kind in ("header", "record")
        fragment = self._pieces(
            "long" if too_long else kind, [self.size], ["\n".join(self.held)]
        )
        self.held, self.size = [], 0
        return fragment

    def _hold(self, texts: pa.Array) -> None:
        self.size += pc.sum(pc.binary_length(texts), min_count=0).as_py() + len(texts)
        if self.size > self.limit:
            self.held = []
        else:
            self.held += texts.to_numpy(zero_copy_only=False).tolist()

    def _pieces(
        self, kind: str, sizes: Sequence[int], texts: Sequence[str | None]
    ) -> pa.RecordBatch:
        constants = (self.file, self.split, pa.scalar(self.if_open, pa.bool_()), kind)
        columns = [pa.repeat(value, len(texts)) for value in constants]
        columns += [pa.array(sizes, pa.int64()), pa.array(texts, pa.string())]
        return pa.record_batch(
            columns, ["file", "split", "if_open", "kind", "size", "text"]
        )


def _cut(batches: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Parse all of a task's splits into fragments. ``if_open`` is null for those independent of the start state."""
    for (file, split), split_batches in groupby(
        _runs(batches),
        lambda batch: (batch["file"][0].as_py(), batch["split"][0].as_py()),
    ):
        parsers = [
            _SplitParser(file, split, starts_open, max_bytes)
            for starts_open in (False, True)[: 2 if split else 1]
        ]
        for lines in split_batches:
            if len(parsers) > 1 and len(
                common_ends := np.intersect1d(
                    *(p.closing_lines(lines) for p in parsers)
                )
            ):
                for parser in parsers:
                    yield from parser.read(lines[: common_ends[0] + 1])
                lines, parsers = lines[common_ends[0] + 1 :], parsers[:1]
                parsers[0].if_open = None
            for parser in parsers:
                yield from parser.read(lines)
        yield from (parser.release("end") for parser in parsers)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches at input split boundaries."""
    for batch in filter(len, batches):
        is_boundary = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file", "split")
            )
        )
        offsets = [0, *(np.flatnonzero(is_boundary) + 1), len(batch)]
        yield from (
            batch[start:end] for start, end in zip(offsets, offsets[1:], strict=False)
        )


def _resolve_fragments(fragments: DataFrame, max_bytes: int) -> DataFrame:
    """Resolve each split's start state and reassemble records. Fail fast on unclosed quotes or oversized records."""
    fragments = fragments.withColumn("place", concat_ws(" ", "file", "split"))
    kind = col("kind")
    matches_start_state = coalesce(col("if_open") == col("starts_open"), lit(True))

    def count_open_ends(starts_open: bool) -> Column:
        return count_if(
            (kind == "end")
            & (col("size") > 0)
            & ~col("if_open").eqNullSafe(not starts_open)
        )

    boundary_fragments = fragments.where(kind.isin("rest", "end", "long"))
    splits = boundary_fragments.groupBy("file", "split", "place").agg(
        count_open_ends(False).alias("if_closed"),
        count_open_ends(True).alias("if_open"),
        bool_or(kind == "rest").alias("closes"),
    )
    # A split sets, preserves or flips the quote state, so each state is the last one set with all later flips applied.
    file_window = Window.partitionBy("file").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn(
        "swaps", count_if(col("if_closed") > col("if_open")).over(file_window)
    )
    last_known_state = last(
        when(col("if_closed") == col("if_open"), col("if_open") + col("swaps")), True
    )
    splits = splits.withColumn(
        "ends_open", (last_known_state.over(file_window) + col("swaps")) % 2 == 1
    )
    splits = splits.withColumn(
        "starts_open", lag("ends_open", 1, False).over(file_window)
    )
    # A record that spans splits is keyed by the split it starts in.
    start_split = last(when(~col("starts_open") | col("closes"), col("split")), True)
    splits = splits.withColumns(
        {
            "entered": start_split.over(preceding_window),
            "left": start_split.over(file_window),
        }
    )
    splits = materialize(splits.select("place", "starts_open", "entered", "left"))

    spanning_fragments = lookup_join(boundary_fragments, splits, "place").where(
        matches_start_state & (col("size") > 0)
    )
    by_record = spanning_fragments.groupBy(
        "file", when(kind == "rest", col("entered")).when(kind == "end", col("left"))
    )
    validated = by_record.agg(
        (bool_or(kind == "rest") & (F.sum("size") <= max_bytes)).alias("sound")
    )
    if invalid_record := validated.where(~col("sound")).first():
        raise ValueError(
            f"{invalid_record.file} has a quote that is not closed within {max_bytes} bytes."
        )

    complete_records = fragments.where(kind == "record")
    if splits.where("starts_open").isEmpty():
        return complete_records.where(~col("if_open").eqNullSafe(True))
    sorted_fragments = sort_array(collect_list(struct("split", "text")))
    reassembled = by_record.agg(
        array_join(sorted_fragments["text"], "\n").alias("text")
    )
    resolved = lookup_join(
        complete_records.where(col("if_open").isNotNull()), splits, "place"
    ).where(matches_start_state)
    return union_by_name(
        df.select("file", "text")
        for df in (
            complete_records.where(col("if_open").isNull()),
            resolved,
            reassembled,
        )
    )
