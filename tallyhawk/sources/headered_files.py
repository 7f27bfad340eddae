"""Read CSV files with differing layouts and multiline quoted fields, resolving columns from each file's header.

Spark's multiline reader uses one task per file, and a single unclosed quote corrupts the records after it. This reader
still splits large files into blocks. Each block computes its net effect on the quote state, and a prefix scan over one
row per block gives each block's initial state. An unclosed quote affects only its own line.
"""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    collect_list,
    count_if,
    expr,
    lag,
    sort_array,
    struct,
    when,
)

from tallyhawk.functions import csv_syntax
from tallyhawk.operators.joins import join_skewed
from tallyhawk.session import run_concurrently
from tallyhawk.sources.export_files import (
    BLOCK,
    IS_HEADER,
    ExportFolder,
    count_lines,
    add_line_numbers,
)
from tallyhawk.sources.scratch import materialize


@dataclass(frozen=True)
class HeaderedFolder:
    """Like `ExportFolder`, but resolves columns by name in any order. Extras are ignored and missing labels are null.

    A record may span any number of lines. If a line's quotes are not a valid continuation of an open quoted field, or
    the file ends, the field is treated as unclosed and its lines are validated individually.
    """

    spark: SparkSession
    path: str
    by_header: ClassVar[bool] = True

    def checksums(self) -> DataFrame:
        """Return the file checksums, inverted so that files staged by column position are not treated as known."""
        return (
            ExportFolder(self.spark, self.path)
            .checksums()
            .withColumn("checksum", bitwise_not("checksum"))
        )

    def read(self, files: DataFrame | None = None) -> DataFrame:
        """Read lines with their file's `header`. Merge each multiline record into its first line and blank the rest."""
        raw_lines = ExportFolder(self.spark, self.path).read_raw(files)
        lines = materialize(raw_lines.withColumn("turn", _quote_transition()))
        numbered_lines = add_line_numbers(lines, materialize(count_lines(lines)))
        header_lines = lines.filter(IS_HEADER).withColumn(
            "line", csv_syntax.strip_carriage_return()
        )
        spans, headers = run_concurrently(
            self.spark,
            lambda: materialize(
                _find_multiline_spans(numbered_lines.filter("turn IS NOT NULL"))
            ),
            lambda: materialize(
                header_lines.select(
                    "file_name", csv_syntax.parse_header_names().alias("header")
                )
            ),
        )
        records = _merge_multiline_records(numbered_lines, spans).withColumns(
            {
                "line": csv_syntax.strip_carriage_return(),
                "stamp": expr(f"if({IS_HEADER}, ~stamp, 0)"),
            }
        )
        return join_skewed(
            records, headers, ["file_name"], row_id="position", same_keys=lines
        )


def _quote_transition() -> Column:
    """Return whether a line `opens` a record and whether it `closes` one, or null if the quote state is unchanged."""
    transition = struct(
        csv_syntax.opens_record().alias("opens"),
        csv_syntax.closes_record().alias("closes"),
    )
    return when(~expr(IS_HEADER) & ~csv_syntax.continues_record(), transition)


def _find_multiline_spans(transition_lines: DataFrame) -> DataFrame:
    """Return `line_no` and `first_line` for each line of a multiline record, given the lines with a non-null `turn`.

    A multiline record runs from an opening line to the next transition line, provided that line closes it. A line like
    `",x,"` can either open or close, so it toggles the state. Any other transition sets the state unconditionally.
    """
    block_window = Window.partitionBy(*BLOCK).orderBy("line_no")
    file_window = Window.partitionBy("file_name").orderBy("block")
    transitions = transition_lines.selectExpr(
        *BLOCK,
        "line_no",
        "turn.closes",
        "turn.opens AS is_open",
        "NOT (turn.opens AND turn.closes) AS is_settled",
    )
    line_states = _scan_quote_state(transitions, block_window).withColumn(
        "previous", lag("state").over(block_window)
    )
    block_transitions = (
        line_states.groupBy(*BLOCK)
        .agg(F.max("state").alias("state"))
        .select(*BLOCK, "state.*")
    )
    entry_states = _scan_quote_state(block_transitions, file_window).select(
        *BLOCK, lag("state").over(file_window).alias("entry")
    )

    was_open = "(previous.is_open <=> true) != (entry.is_open <=> true AND NOT previous.is_settled <=> true)"
    closing_lines = (
        line_states.filter("closes").join(entry_states, list(BLOCK)).filter(was_open)
    )
    spans = closing_lines.selectExpr(
        "file_name",
        "coalesce(previous.line_no, entry.line_no) AS first_line",
        "line_no",
    )
    return spans.selectExpr(
        "file_name", "first_line", "explode(sequence(first_line, line_no)) AS line_no"
    )


def _scan_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add a `state` column with the combined effect of all transitions up to and including each row.

    A transition with `is_settled` sets the quote state to `is_open`. Any other toggles it only if `is_open` is true.
    """
    running_counts = transitions.withColumn("n_open", count_if("is_open").over(window))
    count_before_reset = F.max(
        expr("if(is_settled, n_open - int(is_open), NULL)")
    ).over(window)
    is_open = "(n_open - coalesce(before_settled, 0)) % 2 = 1 AS is_open"
    state = expr(
        f"struct(line_no, {is_open}, before_settled IS NOT NULL AS is_settled)"
    )
    return running_counts.withColumn("before_settled", count_before_reset).withColumn(
        "state", state
    )


def _merge_multiline_records(numbered_lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge each multiline record into its first line. Its other lines are left empty to preserve line numbers."""
    lines_with_spans = numbered_lines.join(spans, ["file_name", "line_no"], "left")
    parts = sort_array(
        collect_list(struct("block", "position", "line", "stamp"))
    ).alias("parts")
    line_expr = r"if(i = 0, array_join(parts.line, '\n'), '') AS line"
    merged_lines = (
        lines_with_spans.filter("first_line IS NOT NULL")
        .groupBy("file_name", "first_line")
        .agg(parts)
        .selectExpr(
            "file_name",
            f"inline(transform(parts, (p, i) -> struct(p.block, p.position, {line_expr}, p.stamp)))",
        )
    )
    return (
        lines_with_spans.filter("first_line IS NULL")
        .select(*merged_lines.columns)
        .union(merged_lines)
    )
