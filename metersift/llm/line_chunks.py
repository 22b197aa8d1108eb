"""Deduplicates runs of lines across a corpus, using only DataFrame and SQL functions.

Texts are split by content-defined chunking, with a boundary at each local minimum of a rolling hash over the line
hashes. A boundary depends only on nearby lines, so a duplicated passage is split the same way wherever it appears.
Minima are never adjacent, so every chunk has at least two lines (three on average), and a common line such as a
heading is never removed on its own.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metersift.functions.sql import aggregate
from metersift.llm.corpus import (
    KEY,
    WHITESPACE_CHARS,
    with_document_key,
    with_chained_columns,
)

# A chunk is identified by ``line``, the zero-based index of its first line.
_CHUNK = "slice(_lines, line + 1, _lengths[line])"
_CONTENT = rf"concat_ws('\n', {_CHUNK})"
_TEXT_OR_NULL = "IF(_version = xxhash64(string(NULL)), NULL, _text)"


def _with_chunks(df: DataFrame, window: int) -> DataFrame:
    """Add ``_lines``, ``_cuts`` (chunk start indices) and ``_lengths`` (the length of each line's chunk)."""
    window_hashes = ", ".join(f"get(_hashes, i - {lag})" for lag in range(window))
    is_boundary = "i BETWEEN 2 AND size(_lines) - 2 AND get(_rolled, i) < least(get(_rolled, i - 1), get(_rolled, i + 1))"
    length_expr = "coalesce(get(_cuts, i + 1), size(_lines)) - line"
    column_exprs = {
        "_lines": r"split(text, '\n')",
        "_hashes": "transform(_lines, line -> xxhash64(line))",
        "_rolled": f"transform(_hashes, (line, i) -> xxhash64({window_hashes}))",
        "_cuts": f"filter(sequence(0, size(_lines) - 1), i -> i = 0 OR {is_boundary})",
        "_lengths": f"flatten(transform(_cuts, (line, i) -> array_repeat({length_expr}, {length_expr})))",
    }
    return with_chained_columns(df, column_exprs)


def _explode_chunks(chunks_expr: str, value_expr: str) -> str:
    """Return a SQL expression that emits one row per chunk, with ``line`` and the aliased ``value_expr``."""
    return f"inline(transform({chunks_expr}, line -> struct(line, {value_expr})))"


def line_chunks(docs: DataFrame, window: int = 2) -> DataFrame:
    """Return each chunk's ``doc_id``, start ``line`` and ``content``. The rolling hash spans ``window`` lines."""
    return _with_chunks(with_document_key(docs), window).selectExpr(
        "doc_id", _explode_chunks("_cuts", f"{_CONTENT} AS content")
    )


def _deduplicate_chunks(docs: DataFrame, window: int) -> DataFrame:
    """Return ``KEY``, the deduplicated ``_text``, ``n_lines`` and ``n_removed_lines`` for each document.

    Both passes track the chunks to keep, one per hash or content, rather than the duplicates to drop. Map-side
    aggregation then reduces even a very frequent chunk to one row per task, and no join has a skewed key.
    """
    texts_df = with_document_key(docs).select(*KEY, "text")
    hashes_df = _with_chunks(texts_df, window).selectExpr(
        *KEY, _explode_chunks("_cuts", f"xxhash64({_CONTENT}) AS hash")
    )
    position_aggs = {name: f"min({name})" for name in [*KEY, "line"]}
    unique_df = aggregate(
        hashes_df, ["hash"], {"copies": "count(*)", **position_aggs}
    ).filter("copies = 1")

    # The texts are shuffled only once, here. The byte comparison and the text rewrite both reuse this shuffle.
    annotated_df = texts_df.dropDuplicates(KEY).join(
        aggregate(unique_df, KEY, {"_unique": "collect_list(line)"}), KEY, "left"
    )
    annotated_df = _with_chunks(annotated_df, window)
    is_multiline = (
        f"size(filter({_CHUNK}, own -> own RLIKE r'[^{WHITESPACE_CHARS}]')) >= 2"
    )
    candidates_expr = f"filter(array_except(_cuts, coalesce(_unique, array())), line -> {is_multiline})"

    candidates_df = annotated_df.selectExpr(
        *KEY, _explode_chunks(candidates_expr, f"{_CONTENT} AS content")
    )
    first_occurrences_df = aggregate(
        candidates_df, ["content"], {"first": "min(struct(_id, _version, line))"}
    ).select("first.*")
    resolved_df = annotated_df.join(
        aggregate(first_occurrences_df, KEY, {"_first": "collect_list(line)"}),
        KEY,
        "left",
    )
    retained_expr = f"array_except(_cuts, array_except({candidates_expr}, coalesce(_first, array())))"
    return with_chained_columns(resolved_df, {"_kept": retained_expr}).selectExpr(
        *KEY,
        rf"concat_ws('\n', transform(_kept, line -> {_CONTENT})) AS _text",
        "bigint(size(_lines)) AS n_lines",
        "size(_lines) - aggregate(_kept, 0L, (total, line) -> total + _lengths[line]) AS n_removed_lines",
    )


def dedup_lines(docs: DataFrame, window: int = 2) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed_lines`` and the deduplicated ``text`` for every row.

    A chunk is removed if it has at least two non-blank lines and an identical chunk occurs earlier in the corpus, in
    any document. The first occurrence is kept. Hashes only select candidates, which are then compared byte for byte.
    Null text stays null. Rows with the same ``doc_id`` and ``text`` count as one document and are not deduplicated
    against each other.
    """
    joined_df = with_document_key(docs).join(_deduplicate_chunks(docs, window), KEY)
    return joined_df.selectExpr(
        "doc_id", "n_lines", "n_removed_lines", f"{_TEXT_OR_NULL} AS text"
    )


def remove_repeated_lines(docs: DataFrame, window: int = 2) -> DataFrame:
    """Return ``docs`` with text deduplicated as in :func:`dedup_lines`, dropping documents with no lines left.

    If an ``n_chars`` column exists, it is recomputed for rows whose text changed.
    """
    metadata_df = with_document_key(docs).select(
        *KEY, F.col("_row").withField("text", F.lit("")).alias("_row")
    )
    joined_df = metadata_df.join(_deduplicate_chunks(docs, window), KEY).filter(
        "n_removed_lines < n_lines"
    )
    updated_row = F.col("_row").withField("text", F.expr(_TEXT_OR_NULL))
    if "n_chars" in docs.columns:
        length = F.length("_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField(
            "n_chars",
            F.when(F.col("n_removed_lines") > 0, length).otherwise(
                F.col("_row.n_chars")
            ),
        )
    return joined_df.select(updated_row.alias("_row")).select("_row.*")
