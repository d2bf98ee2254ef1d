"""Assign each dump line to its record without processing a whole file or a whole record in a single task.

Record boundaries depend only on line order. Files are therefore split into *blocks* of ``BLOCK_LINES`` lines, and each
block is split at Id lines into *fragments*, identified by the ``piece`` column. Most fragments are complete records.
The first and last in a block may belong to longer records, so only their one-row summaries are shuffled by file and
merged. The merged headers are then sent back to the blocks, so the text of a line is shuffled once, on a key that never
has more than one block of rows.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from rankshelf.functions.expressions import named_exprs, evaluate_once
from rankshelf.functions.record_format import (
    ALL_KINDS,
    HEADER_KINDS,
    ID_TAG,
    LIST_KINDS,
    extract_header_line,
    parse_header_fields,
    is_list_line,
    classify_line,
)
from rankshelf.operators.filters import Asins, filter_products
from rankshelf.operators.joins import skew_join
from rankshelf.sources.scratch import Workspace

BLOCK_LINES = 32_768
DUMP_SORT_KEYS = ("file_id", "first_line_no")

# Sentinel to include in ``kinds`` so that blocks with no lines of the requested kinds are also covered.
EVERY_BLOCK = "every block"


@dataclass(frozen=True)
class Records:
    """The records in the dump ``lines``, as returned by ``split_records``.

    ``pieces`` has one row per fragment, with the *header* of its record: ``file_id``, ``first_line_no``, the typed
    fields, their line numbers (``<kind>_line_no``) and the line counts ``n_review_lines`` and ``n_path_lines``. Fields
    and counts are present only for the requested line kinds.
    """

    lines: DataFrame
    pieces: DataFrame
    block_lines: int
    covers_every_block: bool

    def where(self, condition: Column | str) -> "Records":
        """Keep the records whose header satisfies ``condition``."""
        return replace(self, pieces=self.pieces.where(condition))

    def with_asin(self) -> "Records":
        """Keep the records with a non-null asin, including duplicates."""
        return self.where("asin IS NOT NULL")

    def first_per_asin(self) -> "Records":
        """Deduplicate by asin, keeping the first record in dump order."""
        record_rank = expr(
            f"rank() OVER (PARTITION BY asin ORDER BY {', '.join(DUMP_SORT_KEYS)})"
        )
        return replace(
            self,
            pieces=self.with_asin()
            .pieces.withColumn("place", record_rank)
            .where("place = 1")
            .drop("place"),
        )

    def with_rejections(self, workspace: Workspace | None = None) -> "Records":
        """Add ``rejection``, the reason ``first_per_asin`` would drop each record: no_asin, repeated_asin or null."""
        materialized = self.saved(workspace)
        sort_key = f"struct({', '.join(DUMP_SORT_KEYS)})"
        asin_stats = (
            materialized.headers()
            .groupBy("asin")
            .agg(*named_exprs(n_records="count(*)", earliest=f"min({sort_key})"))
        )
        rejection = expr(
            f"CASE WHEN asin IS NULL THEN 'no_asin' WHEN {sort_key} > earliest THEN 'repeated_asin' END"
        )
        joined = skew_join(
            materialized.pieces, asin_stats.where("n_records > 1"), "asin", "left"
        )
        return replace(
            self,
            pieces=joined.withColumn("rejection", rejection).drop(
                "n_records", "earliest"
            ),
        )

    def of_products(
        self, asins: Asins, workspace: Workspace | None = None
    ) -> "Records":
        """Keep the records for ``asins``. Lines in blocks with no matching record are filtered out at the scan."""
        if asins is None:
            return self
        workspace = workspace or Workspace()
        selected = replace(self, pieces=filter_products(self.pieces, asins)).saved(
            workspace
        )
        fragment_starts = selected.pieces.selectExpr("file_id", "piece AS line_no")
        blocks = workspace.lookup(
            fragment_starts.select(
                "file_id", _block_start(self.block_lines).alias("block")
            ).distinct(),
            "blocks",
        )
        pruned_lines = self.lines.withColumn(
            "block", _block_start(self.block_lines)
        ).join(blocks, blocks.columns, "left_semi")
        return replace(selected, lines=pruned_lines.select(*self.lines.columns))

    def saved(self, workspace: Workspace | None = None) -> "Records":
        """Materialize the fragments in ``workspace`` so that jobs deriving several tables merge them only once."""
        return replace(
            self,
            pieces=(workspace or Workspace()).materialize(self.pieces, "dump-records"),
        )

    def headers(self) -> DataFrame:
        """Return one header row per record."""
        return self.pieces.where("piece = first_line_no")

    def with_headers(self, lines: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Keep the dump ``lines`` that belong to these records and add ``columns`` from each record's header.

        The result is partitioned by ``file_id`` and ``block``.
        """
        if not self.covers_every_block:
            raise ValueError(
                "Lines of any kind can only be placed in records that were split with EVERY_BLOCK"
            )
        return self._carry_headers(lines, columns)

    def list_lines(self, kind: str, columns: Sequence[str]) -> DataFrame:
        """Return the records' review or path lines, with the header ``columns`` and a 1-based ``position``."""
        lines = self._carry_headers(
            self.lines.where(is_list_line("line_text", kind)),
            [*columns, f"{kind}_shift"],
        )
        return lines.withColumn("position", expr(f"nth_in_block + {kind}_shift"))

    def _carry_headers(self, lines: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Union each fragment's header with the lines of its block, and forward-fill it to the end of the fragment."""
        header_sql = f"struct(piece_end, {', '.join(columns)}) AS header"
        header_rows = self.pieces.selectExpr("file_id", "piece AS line_no", header_sql)
        combined = _repartition_by_block(
            lines.unionByName(header_rows, allowMissingColumns=True), self.block_lines
        )
        running_window = "OVER (PARTITION BY block, file_id ORDER BY line_no, header IS NULL ROWS UNBOUNDED PRECEDING)"
        filled = combined.selectExpr(
            "*",
            f"last(header, true) {running_window} AS own",
            f"count_if(header IS NULL) {running_window} AS nth_in_block",
        )
        matched_lines = filled.where("header IS NULL AND line_no <= own.piece_end")
        return matched_lines.selectExpr(
            *lines.columns,
            "block",
            "nth_in_block",
            *(f"own.{column}" for column in columns),
        )


def split_records(
    lines: DataFrame, kinds: Collection[str] = ALL_KINDS, block_lines: int = BLOCK_LINES
) -> Records:
    """Split a line table ``(file_id, line_no, line_text)`` into records. Input rows may be in any order.

    Id and ASIN lines are always read. Other lines whose kind is not in ``kinds`` are dropped before the first shuffle.
    """
    header_kinds = [kind for kind in HEADER_KINDS if kind in {ID_TAG, "ASIN", *kinds}]
    list_kinds = [kind for kind in LIST_KINDS if kind in kinds]
    classified = _classify_lines(lines, [*header_kinds, *list_kinds])
    if EVERY_BLOCK in kinds:
        block_starts = lines.select(
            "file_id",
            _block_start(block_lines).alias("line_no"),
            lit(EVERY_BLOCK).alias("kind"),
        )
        classified = classified.unionByName(
            block_starts.distinct(), allowMissingColumns=True
        )
    fragments = _aggregate_fragments(
        _assign_fragments(classified, list_kinds, block_lines), header_kinds, list_kinds
    )
    parsed = _parse_header_columns(
        _merge_fragments(fragments, header_kinds, list_kinds, block_lines), header_kinds
    )
    return Records(lines, parsed, block_lines, EVERY_BLOCK in kinds)


def parse_record_texts(
    df: DataFrame, kinds: Collection[str] = HEADER_KINDS
) -> DataFrame:
    """Parse the asin and the header fields for ``kinds`` from ``record_text``, which holds one full record per row."""
    header_kinds = [kind for kind in HEADER_KINDS if kind in {"ASIN", *kinds}]
    header_lines = {
        f"{kind}_line": extract_header_line("record_text", kind)
        for kind in header_kinds
    }
    return _parse_header_columns(df.withColumns(header_lines), header_kinds)


def _parse_header_columns(df: DataFrame, header_kinds: Sequence[str]) -> DataFrame:
    """Replace the ``<kind>_line`` columns with their parsed fields."""
    fields = {
        name: value
        for kind in header_kinds
        for name, value in parse_header_fields(kind, f"{kind}_line").items()
    }
    return df.withColumns(fields).drop(*(f"{kind}_line" for kind in header_kinds))


def _block_start(block_lines: int) -> Column:
    """Return the starting line number of a line's block, which serves as the block ID."""
    return expr(f"line_no - pmod(line_no, {int(block_lines)})")


def _repartition_by_block(lines: DataFrame, block_lines: int) -> DataFrame:
    return lines.withColumn("block", _block_start(block_lines)).repartition(
        "block", "file_id"
    )


def _classify_lines(lines: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Add ``kind`` and keep the lines matching ``kinds``. List lines are only counted, so their text is set to null."""
    classified = lines.withColumn(
        "kind", evaluate_once(classify_line("line_text", kinds))
    ).where("kind IS NOT NULL")
    return classified.selectExpr(
        "file_id",
        "line_no",
        "kind",
        f"IF(kind IN {LIST_KINDS}, NULL, line_text) AS line_text",
    )


def _assign_fragments(
    classified_lines: DataFrame, list_kinds: Sequence[str], block_lines: int
) -> DataFrame:
    """Add ``piece``, the starting line number of each line's fragment, and running list-line counts per block."""
    block_window = "PARTITION BY block, file_id ORDER BY line_no"
    running_window = f"OVER ({block_window} ROWS UNBOUNDED PRECEDING)"
    return _repartition_by_block(classified_lines, block_lines).selectExpr(
        "*",
        f"lead(kind = '{ID_TAG}', 1, true) OVER ({block_window}) AS ends_piece",
        f"coalesce(max(IF(kind = '{ID_TAG}', line_no, NULL)) {running_window}, block) AS piece",
        *(
            f"count_if(kind = '{kind}') {running_window} AS {kind}_in_block"
            for kind in list_kinds
        ),
    )


def _aggregate_fragments(
    fragment_lines: DataFrame, header_kinds: Sequence[str], list_kinds: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per fragment, with its first line of each header kind and its list-line counts.

    The counts come from the running counts at the fragment's Id line and last line, so other list lines are skipped.
    """
    aggregations = {}
    for kind in header_kinds:
        aggregations[f"{kind}_line"] = (
            f"min_by(line_text, line_no) FILTER (WHERE kind = '{kind}')"
        )
        aggregations[f"{kind}_line_no"] = f"min(line_no) FILTER (WHERE kind = '{kind}')"
    for kind in list_kinds:
        max_count_sql = aggregations[f"{kind}_in_block"] = f"max({kind}_in_block)"
        aggregations[f"{kind}_count"] = (
            f"{max_count_sql} - coalesce({max_count_sql} FILTER (WHERE kind = '{ID_TAG}'), 0)"
        )
    required_lines = (
        fragment_lines.where(f"kind NOT IN {LIST_KINDS} OR ends_piece")
        if list_kinds
        else fragment_lines
    )
    return required_lines.groupBy("block", "file_id", "piece").agg(
        *named_exprs(**aggregations)
    )


def _merge_fragments(
    fragments: DataFrame,
    header_kinds: Sequence[str],
    list_kinds: Sequence[str],
    block_lines: int,
) -> DataFrame:
    """Add each fragment's full record header and the offsets that convert per-block counts to record positions.

    ``lane`` is a window partition key: the block ID for records that start and end before their block's last fragment,
    and null for all other fragments, which share one partition per file. Fragments before a file's first Id line are
    the file banner and are dropped.
    """
    starts_record = f"{ID_TAG}_line_no IS NOT NULL"
    record_start_sql = f"max(IF({starts_record}, piece, NULL)) OVER (PARTITION BY lane, file_id ORDER BY piece)"
    record_fragments = (
        fragments.withColumn(
            "next_piece",
            expr("lead(piece) OVER (PARTITION BY block, file_id ORDER BY piece)"),
        )
        .withColumn(
            "lane", expr(f"IF({starts_record} AND next_piece IS NOT NULL, block, NULL)")
        )
        .withColumn("first_line_no", expr(record_start_sql))
        .where("first_line_no IS NOT NULL")
    )
    window_prefix = "PARTITION BY first_line_no, lane, file_id ORDER BY piece ROWS BETWEEN UNBOUNDED PRECEDING AND"
    full_window = f"OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    running_window = f"OVER ({window_prefix} CURRENT ROW)"
    return record_fragments.selectExpr(
        "file_id",
        "piece",
        f"coalesce(next_piece - 1, block + {int(block_lines) - 1}) AS piece_end",
        "first_line_no",
        *(
            f"first({kind}_line, true) {full_window} AS {kind}_line"
            for kind in header_kinds
        ),
        *(
            f"min({kind}_line_no) {full_window} AS {kind}_line_no"
            for kind in header_kinds
        ),
        *(f"sum({kind}_count) {full_window} AS n_{kind}_lines" for kind in list_kinds),
        *(
            f"sum({kind}_count) {running_window} - {kind}_in_block AS {kind}_shift"
            for kind in list_kinds
        ),
    )
