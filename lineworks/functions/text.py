"""Column expressions for text lines: line cleaning, the two tokenizers, term folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that end a whitespace token: space, TAB, LF, CR and form feed.
# Vertical tab and no-break space are not among them and stay inside tokens.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"

# Word characters of the word tokenizer: ASCII letters, digits and underscore.
WORD_CHARS = "A-Za-z0-9_"
WORD_TOKEN = f"[{WORD_CHARS}]+"

BYTE_ORDER_MARK = "﻿"


def clean_line(line: Column | str = "line", line_no: Column | str = "line_no") -> Column:
    """The line as a line reader delivers it.

    One leading U+FEFF is dropped on the first line of a file, then one trailing
    CR (the rest of a CRLF ending). Nothing else changes.
    """
    line = F.col(line) if isinstance(line, str) else line
    line_no = F.col(line_no) if isinstance(line_no, str) else line_no
    no_bom = F.when(
        (line_no == 1) & line.startswith(BYTE_ORDER_MARK), F.substring(line, 2, 1 << 30)
    ).otherwise(line)
    return F.regexp_replace(no_bom, F.lit("\r\\z"), F.lit(""))


def whitespace_tokens(line: Column | str = "line") -> Column:
    """Array of whitespace-delimited tokens, case and punctuation kept."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(line, F.lit(WHITESPACE_TOKEN), 0)


def word_tokens(line: Column | str = "line", keep_empty: bool = True) -> Column:
    """Array of word tokens: maximal runs of ASCII letters, digits and underscore.

    With ``keep_empty`` an empty-string token comes first when the line is empty,
    or starts with a non-word character and still holds a word character, as a
    split at runs of non-word characters yields it.
    """
    line = F.col(line) if isinstance(line, str) else line
    words = F.regexp_extract_all(line, F.lit(WORD_TOKEN), 0)
    if not keep_empty:
        return words
    leading_empty = (line == "") | (
        line.rlike(f"^[^{WORD_CHARS}]") & line.rlike(f"[{WORD_CHARS}]")
    )
    return F.when(leading_empty, F.array_prepend(words, F.lit(""))).otherwise(words)


def fold_term(term: Column | str) -> Column:
    """Lower-case a search term with the simple Unicode mapping.

    Spark's ``lower`` applies the full mapping, under which U+0130 becomes two
    characters; the simple mapping gives ``i``. Every other character that can
    fold onto an ASCII word character (A-Z, the Kelvin sign) maps alike in both.
    """
    term = F.col(term) if isinstance(term, str) else term
    return F.lower(F.translate(term, "İ", "i"))


UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column | str) -> Column:
    """Map A-Z to a-z and nothing else.

    Word tokens are ASCII, so folding a whole line this way before tokenizing
    gives the same tokens as folding each token afterwards, without a lambda
    per token; Unicode lower-casing of the line would not (the Kelvin sign
    would turn into a word character).
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.translate(text, UPPER_ASCII, LOWER_ASCII)
