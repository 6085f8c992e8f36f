"""Split CSV files into records in parallel, using the same grammar regardless of file size.

A quote only opens a quoted field at the start of the field. The field may span lines only if it is properly closed:
its next unescaped (not doubled) quote must be followed by a comma or a line end. Otherwise the record ends at the end
of the line, so a stray or unclosed quote corrupts one record without affecting those after it.

A task that starts in the middle of a file cannot know whether it is inside quotes. Each line with quotes is therefore
evaluated for both starting states, and a prefix scan over the resulting flags resolves the actual state. Only multiline
records are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelftrace.operators.timeline import Timeline
from shelftrace.scratch import stage_to_parquet
from shelftrace.session import configure
from shelftrace.sources.filesystem import escape_glob

_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
_FIELD = f'(?>"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf'(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'

_BLOCK_KEYS = ["file_name", "block"]


def _read_numbered_lines(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[DataFrame, Timeline]:
    """Return all lines with a 0-based ``line_no``, and a ``Timeline`` that scans each file block by block."""
    raw_df = (
        configure(spark)
        .read.text([escape_glob(path) for path in paths], lineSep="\n")
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            "value",
        )
    )
    lines = stage_to_parquet(raw_df, "lines")
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_sizes = lines.groupBy(*_BLOCK_KEYS).agg(
        F.min("serial").alias("first"), F.count("*").alias("lines")
    )
    line_offset = F.zeroifnull(F.sum("lines").over(preceding_window)) - F.col("first")
    block_offsets = stage_to_parquet(
        block_sizes.select(*_BLOCK_KEYS, line_offset.alias("shift")), "blocks"
    )
    timeline = Timeline(
        "file_name",
        "line_no",
        span=None if block_offsets.filter("block > 0").isEmpty() else "block",
    )
    return (
        lines.join(block_offsets, _BLOCK_KEYS).withColumn(
            "line_no", F.col("serial") + F.col("shift")
        ),
        timeline,
    )


def _assign_multiline_record_numbers(lines: DataFrame, timeline: Timeline) -> DataFrame:
    """Map each line of a multiline record to that record's ``record_no``."""
    line = F.col("value")
    opens = F.col("opens")
    closes = F.col("closes")
    stays = F.col("stays")
    # Whether a line ends inside quotes is given by ``opens`` if it starts outside them, and by ``stays`` if inside.
    quote_flags = {
        "opens": line.rlike(rf"\A{_UNCLOSED_QUOTE_PATTERN}"),
        "closes": line.rlike(rf'\A{_QUOTED_TEXT}"(?:,|\r?\z)'),
    }
    transitions_df = (
        lines.filter(line.rlike(rf'\A{_QUOTED_TEXT}"'))
        .withColumns(quote_flags)
        .withColumn(
            "stays",
            F.when(
                closes, line.rlike(rf'\A{_QUOTED_TEXT}",{_UNCLOSED_QUOTE_PATTERN}')
            ).otherwise(opens),
        )
        .select(*_BLOCK_KEYS, "line_no", opens, closes, stays)
    )

    # The last line where ``opens == stays`` anchors the quote state. Each later line that inverts it toggles it.
    toggle_count = F.zeroifnull("swaps")
    toggles_df = timeline.look_back(
        transitions_df, {"swaps": (opens & ~stays).cast("int")}, F.sum
    )
    anchored_df = timeline.look_back(
        toggles_df, {"anchor": F.when(opens == stays, opens.cast("int") + toggle_count)}
    )
    resolved_df = anchored_df.withColumn(
        "continues", closes & ((F.zeroifnull("anchor") + toggle_count) % 2 == 1)
    )
    look_back_exprs = {
        "record_no": F.when(~F.col("continues"), F.col("line_no")),
        "opened_at": F.col("line_no"),
    }
    start_line_no = F.when(
        F.col("opened_at") == F.col("record_no"), F.col("record_no")
    ).otherwise(F.col("opened_at") + 1)
    field_line_numbers = F.explode(F.sequence(start_line_no, "line_no")).alias(
        "line_no"
    )
    return (
        timeline.look_back(resolved_df, look_back_exprs)
        .filter("continues")
        .select("file_name", "record_no", field_line_numbers)
    )


def read_raw_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``file_name``, ``record_no`` and ``record_text`` of every record in one or more files or directories.

    ``record_no`` is the line number on which the record starts, so the header is record 0. Blank lines are skipped.
    """
    lines, timeline = _read_numbered_lines(spark, paths)
    multiline_index = stage_to_parquet(
        _assign_multiline_record_numbers(lines, timeline), "pieces"
    )
    single_line_df = lines.join(
        multiline_index, ["file_name", "line_no"], "left_anti"
    ).withColumnRenamed("line_no", "record_no")
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "value")))["value"], "\n"
    )
    multiline_df = (
        lines.join(multiline_index, ["file_name", "line_no"])
        .groupBy("file_name", "record_no")
        .agg(record_text)
    )
    records = single_line_df.select("file_name", "record_no", "value").union(
        multiline_df
    )
    return (
        records.withColumn("record_text", F.rtrim("value", F.lit("\r")))
        .drop("value")
        .filter("record_text != ''")
    )
