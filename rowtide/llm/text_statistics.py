"""Per-document counts that quality rules and quality models are built on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.llm.saved import with_workers
from rowtide.llm.word_arrays import Hasher, SPACES, repeated, text_blocks, window_hashes

WINDOW = 8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_distinct_words", "n_stutters", "n_upper", "n_lower", "n_marks", "n_digits",
          "n_lines", "n_long_words", "n_bare_symbols"]


def _table(characters: str) -> np.ndarray:
    found = np.zeros(256, np.int8)
    found[list(characters.encode())] = 1
    return found


SYMBOLS = _table("#*$%&|<>")
UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LOWER = _table("abcdefghijklmnopqrstuvwxyz")
MARKS = _table("!?;:\"'()[]{}@^_~=+/\\")
DIGITS = _table("0123456789")
#: Bytes that begin a character and lie in a word.
WORD_CHARACTERS = np.ones(256, np.int8)
WORD_CHARACTERS[128:192] = 0
WORD_CHARACTERS[SPACES] = 0


def count_text(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text; null and empty texts give zeros.

    Words are runs of characters that are not ASCII white space.  n_symbols counts
    ``# * $ % & | < >``; n_dup_lines lines with a word that equal an earlier line of the text;
    n_repeat_words words inside an eight-word window that the text holds more than once;
    n_stutters words that repeat the one before; n_bare_symbols words of one symbol.
    """
    out = {name: np.zeros(len(column), np.int64) for name in COUNTS}
    for block in text_blocks(column):
        hasher, rows = Hasher(block), block.rows
        words, lines = hasher.words(), hasher.lines()
        here = slice(block.first_row, block.first_row + rows)

        def put(name, values):
            out[name][here] = values

        put("n_words", words.per_row(rows))
        for name, table in (("word_chars", WORD_CHARACTERS), ("n_symbols", SYMBOLS),
                            ("n_upper", UPPER), ("n_lower", LOWER), ("n_marks", MARKS),
                            ("n_digits", DIGITS)):
            put(name, block.row_sums(table[block.data]))

        written = np.concatenate([[0], np.cumsum(~SPACES[block.data])])
        full = written[lines.end] > written[lines.start]
        _, again = repeated(lines.row[full], lines.hash[full])
        put("n_lines", np.bincount(lines.row[full], minlength=rows))
        put("n_dup_lines", np.bincount(lines.row[full][again], minlength=rows))

        windows, first = window_hashes(words, WINDOW)
        twice, _ = repeated(words.row[first], windows)
        cover = np.zeros(len(words.row) + 1, np.int64)
        np.add.at(cover, first[twice], 1)
        np.add.at(cover, first[twice] + WINDOW, -1)
        put("n_repeat_words", words.per_row(rows, np.cumsum(cover)[:-1] > 0))

        _, seen = repeated(words.row, words.hash)
        put("n_distinct_words", words.per_row(rows, ~seen))
        stutter = np.zeros(len(words.row), bool)
        stutter[1:] = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
        put("n_stutters", words.per_row(rows, stutter))
        length = words.end - words.start
        put("n_long_words", words.per_row(rows, length > 25))
        put("n_bare_symbols", words.per_row(
            rows, (length == 1) & (SYMBOLS[block.data[words.start]] > 0)))
    return out


def text_counts(documents: DataFrame, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """One row per document: its id and the counts of ``COUNTS`` over its whole text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_text(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(counts[c]) for c in COUNTS)],
                names=[id_column, *COUNTS])

    rows = with_workers(documents).select(id_column, text_column)
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(count, ", ".join([f"`{id_column}` {kind}", *(f"{c} long" for c in COUNTS)]))


def shares(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Counts as shares of the text, which do not depend on its length: one row per document."""
    words = np.maximum(counts["n_words"], 1).astype(float)
    letters = np.maximum(counts["word_chars"], 1).astype(float)
    lines = np.maximum(counts["n_lines"], 1).astype(float)
    return np.stack([
        counts["n_symbols"] / letters,
        counts["n_upper"] / letters,
        counts["n_marks"] / letters,
        counts["n_digits"] / letters,
        counts["n_dup_lines"] / lines,
        counts["n_repeat_words"] / words,
        counts["n_stutters"] / words,
        counts["n_bare_symbols"] / words,
        counts["n_long_words"] / words,
        np.log(letters / words),
    ], axis=1)
