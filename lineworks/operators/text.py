"""Text operators over clean corpus lines ``(line_id, path, line_no, line)``.

Two tokenizers exist and they disagree on purpose: whitespace tokens split only
at space, TAB, LF, CR and form feed; word tokens are runs of ASCII letters,
digits and underscore with an empty leading token (see
``lineworks.functions.text``). Totals are computed from array sizes, so they
need no explode and no shuffle; per-word results explode once and rely on
Spark's partial aggregation before the exchange.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.functions.text import (
    WORD_CHARS,
    ascii_lower,
    fold_term,
    whitespace_tokens,
    word_tokens,
)
from lineworks.session import broadcast_if_small


# ---------------------------------------------------------------- token rows


def whitespace_token_rows(lines: DataFrame) -> DataFrame:
    """One row per whitespace token: ``(line_id, pos, word)``; blank lines give none."""
    return lines.select("line_id", F.posexplode(whitespace_tokens("line")).alias("pos", "word"))


def word_token_rows(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """One row per word token: ``(line_id, pos, word)``.

    ``pos`` counts the empty leading token; with ``keep_empty=False`` those
    tokens are dropped and the other positions stay as they were.
    """
    rows = lines.select("line_id", F.posexplode(word_tokens("line")).alias("pos", "word"))
    return rows if keep_empty else rows.where(F.col("word") != "")


def tokens_containing(tokens: DataFrame, needle: str = "rr") -> DataFrame:
    """Token rows whose word contains ``needle`` as a literal, case-sensitive substring."""
    if not needle:
        raise ValueError("needle must be a non-empty string")
    return tokens.where(F.col("word").contains(needle))


# ---------------------------------------------------------------- whitespace counts


def word_frequency(lines: DataFrame) -> DataFrame:
    """Occurrences of each whitespace token: ``(word, n)``."""
    words = lines.select(F.explode(whitespace_tokens("line")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def _single_count(lines: DataFrame, n, key: str) -> DataFrame:
    total = lines.agg(n.alias("n"))
    return total.where(F.col("n") > 0).select(F.lit(key).alias("key"), F.col("n").cast("bigint"))


def word_total(lines: DataFrame) -> DataFrame:
    """Number of whitespace tokens under key ``count``; no row when there are none."""
    return _single_count(lines, F.sum(F.size(whitespace_tokens("line"))), "count")


def substring_word_count(lines: DataFrame, needle: str = "rr") -> DataFrame:
    """Token occurrences containing ``needle``, under key ``count``; no row when none."""
    if not needle:
        raise ValueError("needle must be a non-empty string")
    hits = F.size(F.filter(whitespace_tokens("line"), lambda w: w.contains(needle)))
    return _single_count(lines, F.sum(hits), "count")


def substring_word_split(
    lines: DataFrame, needle: str = "rr", labels: tuple[str, str] = ("RR", "notRR")
) -> DataFrame:
    """Token occurrences with and without ``needle`` as two labelled rows; empty classes omitted."""
    if not needle:
        raise ValueError("needle must be a non-empty string")
    tokens = whitespace_tokens("line")
    hits = F.size(F.filter(tokens, lambda w: w.contains(needle)))
    sums = lines.agg(
        F.coalesce(F.sum(hits), F.lit(0)).alias("hit"),
        F.coalesce(F.sum(F.size(tokens)), F.lit(0)).alias("all"),
    )
    both = sums.select(
        F.explode(
            F.array(
                F.struct(F.lit(labels[0]).alias("key"), F.col("hit").alias("n")),
                F.struct(F.lit(labels[1]).alias("key"), (F.col("all") - F.col("hit")).alias("n")),
            )
        ).alias("c")
    )
    return both.select("c.key", F.col("c.n").cast("bigint").alias("n")).where(F.col("n") > 0)


def word_frequency_by_file(lines: DataFrame) -> DataFrame:
    """Occurrences of each whitespace token in each file: ``(path, word, n)``."""
    words = lines.select("path", F.explode(whitespace_tokens("line")).alias("word"))
    return words.groupBy("path", "word").agg(F.count("*").alias("n"))


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent whitespace tokens, ranked by count then word bytes.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of ``k`` rows per partition, so the ranking never sorts all words.
    """
    top = word_frequency(lines).orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc()))
    )
    return ranked.select(F.col("rank").cast("int"), "word", "n")


# ---------------------------------------------------------------- word-token report


def word_pairs(lines: DataFrame) -> DataFrame:
    """Every word token paired with 1, duplicates kept: ``(word, n)``."""
    return lines.select(F.explode(word_tokens("line")).alias("word"), F.lit(1).cast("bigint").alias("n"))


def word_pair_sums(lines: DataFrame) -> DataFrame:
    """Occurrences of each word token, the empty token included: ``(word, n)``."""
    words = lines.select(F.explode(word_tokens("line")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def text_profile(lines: DataFrame) -> DataFrame:
    """One row ``(n_lines, n_words, n_distinct_words)`` from a single scan.

    Each line contributes its word tokens or, when it has none, one null row,
    so lines, tokens and distinct tokens come out of one aggregate. Empty input
    gives a row of zeros.
    """
    rows = lines.select(F.posexplode_outer(word_tokens("line")).alias("pos", "word"))
    return rows.agg(
        F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).cast("bigint").alias("n_lines"),
        F.count("word").cast("bigint").alias("n_words"),
        F.count_distinct("word").cast("bigint").alias("n_distinct_words"),
    )


def line_count(lines: DataFrame) -> DataFrame:
    """Number of lines, one row even for empty input."""
    return lines.agg(F.count("*").cast("bigint").alias("n"))


def word_token_total(lines: DataFrame) -> DataFrame:
    """Number of word tokens, empty ones included."""
    return lines.agg(F.coalesce(F.sum(F.size(word_tokens("line"))), F.lit(0)).cast("bigint").alias("n"))


def distinct_word_count(lines: DataFrame) -> DataFrame:
    """Exact number of distinct word tokens."""
    words = lines.select(F.explode(word_tokens("line")).alias("word"))
    return words.agg(F.count_distinct("word").cast("bigint").alias("n"))


def case_folded_word_frequency(lines: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased word token, empty tokens left out."""
    words = lines.select(F.explode(word_tokens(ascii_lower("line"), keep_empty=False)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


# ---------------------------------------------------------------- halves of files


def first_half_thresholds(lines: DataFrame, block: int = 65536) -> DataFrame:
    """Per path, the line_no of its ``ceil(L/2)``-th line in line_no order.

    Works without a window over a whole file: line counts per block of line
    numbers locate the block holding the middle line, and only that block's
    line numbers (at most ``block`` of them per path) are ranked.
    """
    keyed = lines.select("path", "line_no", F.floor(F.col("line_no") / block).alias("blk"))
    blocks = keyed.groupBy("path", "blk").agg(F.count("*").alias("n"))
    by_path = Window.partitionBy("path")
    ordered = by_path.orderBy("blk")
    blocks = (
        blocks.withColumn("total", F.sum("n").over(by_path))
        .withColumn("upto", F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("target", F.ceil(F.col("total") / 2))
        .where((F.col("upto") >= F.col("target")) & (F.col("upto") - F.col("n") < F.col("target")))
        .select("path", "blk", (F.col("target") - (F.col("upto") - F.col("n"))).alias("offset"))
    )
    candidates = keyed.join(blocks, ["path", "blk"])
    rn = F.row_number().over(Window.partitionBy("path", "blk").orderBy("line_no"))
    return (
        candidates.withColumn("rn", rn)
        .where(F.col("rn") == F.col("offset"))
        .select("path", F.col("line_no").alias("last_first_half_line_no"))
    )


def word_frequency_by_half(lines: DataFrame) -> DataFrame:
    """Occurrences of each word token in the first and second half of every file.

    The cut is one row per file. Where it is small enough to send to every task,
    words are counted before the only shuffle of the corpus, which is by word.
    """
    cut = broadcast_if_small(first_half_thresholds(lines).checkpoint())
    halves = lines.join(cut, "path").select(
        "path",
        F.when(F.col("line_no") <= F.col("last_first_half_line_no"), 1).otherwise(2).alias("half"),
        F.explode(word_tokens("line")).alias("word"),
    )
    return halves.groupBy("path", "half", "word").agg(F.count("*").alias("n")).select(
        "path", F.col("half").cast("int").alias("half"), "word", "n"
    )


# ---------------------------------------------------------------- search


def _word_term_pattern(term: str) -> str | None:
    """Regex that finds ``term`` as a whole word token, ASCII case-insensitively.

    Returns None when the folded term can never equal a word token.
    """
    folded = term.replace("İ", "i").lower()
    if not re.fullmatch(f"[{WORD_CHARS}]+", folded):
        return None
    return f"(?i)(?<![{WORD_CHARS}]){folded}(?![{WORD_CHARS}])"


def search_lines(lines: DataFrame, term: str) -> DataFrame:
    """Lines holding ``term`` as a whole word token, ignoring case; each line once.

    Word tokens are ASCII, so a case-insensitive ASCII match bounded by non-word
    characters is exactly token equality after folding, and it runs as one
    regex per line without building token arrays.
    """
    if term is None or term == "":
        raise ValueError("search term must be a non-empty string")
    pattern = _word_term_pattern(term)
    if pattern is None:
        return lines.where(F.lit(False))
    return lines.where(F.col("line").rlike(pattern))


def line_word_set(lines: DataFrame, *keep: str) -> DataFrame:
    """Distinct lower-cased non-empty word tokens of each line, one row each."""
    folded = F.array_distinct(word_tokens(ascii_lower("line"), keep_empty=False))
    return lines.select(*keep, F.explode(folded).alias("word"))


def term_search_batch(lines: DataFrame, search_terms: DataFrame) -> DataFrame:
    """``(term, line_id)`` for every distinct folded term and line holding it as a word.

    The folded terms are joined to the distinct folded tokens of each line: an
    equi-join that Spark broadcasts when the term list is small and otherwise
    shuffles, with adaptive skew handling for very common words.
    """
    terms = (
        search_terms.where(F.col("term").isNotNull() & (F.col("term") != ""))
        .select(fold_term("term").alias("word"))
        .where(F.col("word").rlike(f"^[{WORD_CHARS}]+$"))
        .distinct()
    )
    hits = line_word_set(lines, "line_id").join(terms, "word")
    return hits.select(F.col("word").alias("term"), "line_id")


def term_hit_counts(lines: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Per search request, the number of lines holding its term; null for an empty term."""
    counts = term_search_batch(lines, search_terms).groupBy("term").agg(F.count("*").alias("hits"))
    requests = search_terms.select("term_id", "term", fold_term("term").alias("folded"))
    joined = requests.join(counts, requests["folded"] == counts["term"], "left")
    n = F.when(
        requests["term"].isNull() | (requests["term"] == ""), F.lit(None).cast("bigint")
    ).otherwise(F.coalesce(counts["hits"], F.lit(0)).cast("bigint"))
    return joined.select(requests["term_id"], requests["term"], n.alias("n_lines"))


def search_index(lines: DataFrame) -> DataFrame:
    """For each folded word and file: lines holding it and its first line number."""
    words = line_word_set(lines, "path", "line_no")
    return words.groupBy("word", "path").agg(
        F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


# ---------------------------------------------------------------- line reports


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Non-empty line texts occurring more than once, with occurrences and files."""
    grouped = lines.where(F.col("line") != "").groupBy("line").agg(
        F.count("*").alias("n_occurrences"), F.count_distinct("path").alias("n_files")
    )
    return grouped.where(F.col("n_occurrences") > 1)


def file_text_profile(lines: DataFrame) -> DataFrame:
    """Per path: lines, whitespace tokens, distinct tokens, characters, longest line.

    One scan: every line yields its tokens (or one null row when it has none);
    the line's own figures ride on its first row only.
    """
    rows = lines.select(
        "path",
        F.length("line").alias("len"),
        F.posexplode_outer(whitespace_tokens("line")).alias("pos", "word"),
    )
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    return rows.groupBy("path").agg(
        F.count_if(first).cast("bigint").alias("n_lines"),
        F.count("word").cast("bigint").alias("n_words"),
        F.count_distinct("word").cast("bigint").alias("n_distinct_words"),
        F.coalesce(F.sum(F.when(first, F.col("len"))), F.lit(0)).cast("bigint").alias("n_chars"),
        F.max("len").cast("int").alias("max_line_chars"),
    )


def text_file_validation(raw: DataFrame) -> DataFrame:
    """Per path: byte order mark on the first line, CR line ends, blank lines."""
    line = F.col("line")
    stripped = F.regexp_replace(F.regexp_replace(line, F.lit("^﻿"), F.lit("")), F.lit("\r\\z"), F.lit(""))
    agg = raw.groupBy("path").agg(
        F.count("*").alias("n_lines"),
        F.min_by(line.startswith("﻿"), F.col("line_no")).alias("has_bom"),
        F.count_if(line.endswith("\r")).cast("bigint").alias("n_cr_lines"),
        F.count_if(stripped == "").cast("bigint").alias("n_blank"),
    )
    ending = (
        F.when(F.col("n_cr_lines") == F.col("n_lines"), F.lit("crlf"))
        .when(F.col("n_cr_lines") == 0, F.lit("lf"))
        .otherwise(F.lit("mixed"))
    )
    return agg.select("path", "n_lines", "has_bom", "n_cr_lines", ending.alias("line_ending"), "n_blank")


def ranked_file_search(lines: DataFrame, requests: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` files most relevant to the words of each request: ``(term_id, rank, path, score)``.

    ``requests`` has ``term_id`` and ``term``. A file scores ``(1 + ln n) * ln(1 + F / f)``
    for each distinct word of the request that it holds: ``n`` times, in ``f`` of all
    ``F`` files. Only requested words are counted, and requests of the same words are
    ranked once. Equal scores are ordered by path.
    """
    asked = requests.select("term_id", F.array_sort(F.array_distinct(word_tokens(ascii_lower("term"), keep_empty=False))).alias("words"))
    asked = asked.where(F.size("words") > 0).checkpoint()
    questions = asked.select("words").distinct().withColumn("word", F.explode("words"))
    wanted = questions.select("word").distinct()
    words = lines.select("path", F.explode(word_tokens(ascii_lower("line"), keep_empty=False)).alias("word"))
    counts = words.join(broadcast_if_small(wanted), "word").groupBy("word", "path").agg(F.count("*").alias("n")).checkpoint()
    n_files = lines.select("path").distinct().count()
    files = counts.groupBy("word").agg(F.count("*").alias("f"))
    weights = counts.join(files, "word").select(
        "word", "path", ((1 + F.log("n")) * F.log(1 + F.lit(float(n_files)) / F.col("f"))).alias("weight")
    )
    scores = questions.join(weights, "word").groupBy("words", "path").agg(F.round(F.sum("weight"), 6).alias("score"))
    order = Window.partitionBy("words").orderBy(F.desc("score"), "path")
    best = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return asked.join(best, "words").select("term_id", "rank", "path", "score")


def word_collocations(lines: DataFrame, min_n: int = 5) -> DataFrame:
    """Neighbouring words that stand together more often than chance: ``(first, second, n, pmi)``.

    Pairs never cross lines. ``pmi`` is the logarithm of how much more often the pair
    occurs than its words' own frequencies suggest; only pairs above 0 that occur at
    least ``min_n`` times are returned, but all pairs count for the frequencies.
    """
    words = lines.select(word_tokens(ascii_lower("line"), keep_empty=False).alias("w")).where(F.size("w") > 1)
    following = F.arrays_zip(F.slice("w", 1, F.size("w") - 1).alias("first"), F.slice("w", 2, F.size("w") - 1).alias("second"))
    pairs = words.select(F.inline(following)).groupBy("first", "second").agg(F.count("*").alias("n")).checkpoint()
    total = float(pairs.agg(F.sum("n")).first()[0] or 0)
    firsts = pairs.groupBy("first").agg(F.sum("n").cast("double").alias("n1"))
    seconds = pairs.groupBy("second").agg(F.sum("n").cast("double").alias("n2"))
    rated = pairs.where(F.col("n") >= min_n).join(firsts, "first").join(seconds, "second")
    pmi = F.log(F.col("n") * F.lit(total) / (F.col("n1") * F.col("n2")))
    return rated.select("first", "second", "n", pmi.alias("pmi")).where(F.col("pmi") > 0)
