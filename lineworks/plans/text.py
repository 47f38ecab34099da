"""Text jobs over the ``text_lines`` and ``search_terms`` tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.text import word_tokens
from lineworks.operators import approx as A
from lineworks.operators import search
from lineworks.operators import text as T
from lineworks.sinks.text import expand_counts, write_key_value_text, write_pair_text
from lineworks.sources.tables import read_table
from lineworks.sources.text import corpus_lines as clean_corpus_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_corpus_lines(read_table(spark, data_dir, "text_lines"))


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines: byte order mark and CR of a line reader handled, blank lines kept."""
    return _lines(spark, data_dir)


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per whitespace token occurrence: (line_id, pos, word)."""
    return T.whitespace_token_rows(_lines(spark, data_dir))


def nonword_tokens(spark: SparkSession, data_dir: str, keep_empty: bool = True) -> DataFrame:
    """One row per word token, the empty leading token included unless keep_empty is false: (line_id, pos, word)."""
    return T.word_token_rows(_lines(spark, data_dir), keep_empty)


def tokens_containing(spark: SparkSession, data_dir: str, needle: str = "rr") -> DataFrame:
    """Whitespace token occurrences containing needle as a literal, case-sensitive substring."""
    return T.tokens_containing(T.whitespace_token_rows(_lines(spark, data_dir)), needle)


def word_count_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Occurrences of each whitespace token; with ``output``, sorted ``word<TAB>n`` text."""
    counts = T.word_frequency(_lines(spark, data_dir))
    if output is not None:
        counts = counts.checkpoint()
        write_key_value_text(counts, output, key="word", value="n")
    return counts


def word_total_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Number of whitespace tokens under key 'count'; with output, 'count<TAB>n' text."""
    total = T.word_total(_lines(spark, data_dir))
    if output is not None:
        total = total.checkpoint()
        write_key_value_text(total, output)
    return total


def rr_word_count_job(spark: SparkSession, data_dir: str, needle: str = "rr", output: str | None = None) -> DataFrame:
    """Token occurrences containing needle under key 'count'; with output, 'count<TAB>n' text."""
    n = T.substring_word_count(_lines(spark, data_dir), needle)
    if output is not None:
        n = n.checkpoint()
        write_key_value_text(n, output)
    return n


def rr_split_job(spark: SparkSession, data_dir: str, needle: str = "rr", output: str | None = None) -> DataFrame:
    """Token occurrences with and without needle as RR and notRR; with output, sorted key<TAB>n text."""
    split = T.substring_word_split(_lines(spark, data_dir), needle)
    if output is not None:
        split = split.checkpoint()
        write_key_value_text(split, output)
    return split


def text_report(lines: DataFrame, pairs_output: str | None = None, counts_output: str | None = None) -> DataFrame:
    """Lines, word tokens and distinct word tokens; optionally the pair and count files.

    Without outputs this is one aggregate. With outputs the input is still read
    once: every line contributes its tokens plus one null marker, a single
    ``groupBy(word)`` gives the counts (the marker's count is the line count),
    the counts are checkpointed, and the report, the ``(word,n)`` file and the
    ``(word,1)`` file are all derived from that checkpoint.
    """
    if pairs_output is None and counts_output is None:
        return T.text_profile(lines)
    marked = F.concat(F.array(F.lit(None).cast("string")), word_tokens("line"))
    counts = lines.select(F.explode(marked).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    counts = counts.checkpoint()
    words = counts.where(F.col("word").isNotNull())
    if counts_output is not None:
        write_pair_text(words, counts_output)
    if pairs_output is not None:
        write_pair_text(expand_counts(words), pairs_output)
    return counts.agg(
        F.coalesce(F.sum(F.when(F.col("word").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum(F.when(F.col("word").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_words"),
        F.count("word").cast("bigint").alias("n_distinct_words"),
    )


def text_report_job(
    spark: SparkSession, data_dir: str, pairs_output: str | None = None, counts_output: str | None = None
) -> DataFrame:
    """Lines, word tokens and distinct word tokens; with outputs, also the (word,1) and (word,n) files."""
    return text_report(_lines(spark, data_dir), pairs_output, counts_output)


def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines, blank ones included (one row, zero for no input)."""
    return T.line_count(_lines(spark, data_dir))


def nonword_token_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of word tokens, empty ones included."""
    return T.word_token_total(_lines(spark, data_dir))


def distinct_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct word tokens, the empty string counting as a value."""
    return T.distinct_word_count(_lines(spark, data_dir))


def word_pairs_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every word token paired with 1; with output, (word,1) text lines."""
    pairs = T.word_pairs(_lines(spark, data_dir))
    if output is not None:
        write_pair_text(pairs, output)
    return pairs


def word_pair_sums_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Occurrences of each word token, the empty token included; with output, (word,n) text lines."""
    sums = T.word_pair_sums(_lines(spark, data_dir))
    if output is not None:
        sums = sums.checkpoint()
        write_pair_text(sums, output)
    return sums


def line_search_job(spark: SparkSession, data_dir: str, term: str = "the") -> DataFrame:
    """Lines holding term as a whole word token, ignoring case; an empty term is an error."""
    return T.search_lines(_lines(spark, data_dir), term)


def word_frequency_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each whitespace token in each file."""
    return T.word_frequency_by_file(_lines(spark, data_dir))


def word_frequency_by_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word token in the first and second half of every file."""
    return T.word_frequency_by_half(_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent whitespace tokens, ranked by count then by word bytes."""
    return T.top_words(_lines(spark, data_dir), k)


def case_folded_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each lower-cased word token, empty tokens left out."""
    return T.case_folded_word_frequency(_lines(spark, data_dir))


def term_search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every distinct requested term, the lines holding it as a whole word, ignoring case."""
    return T.term_search_batch(_lines(spark, data_dir), read_table(spark, data_dir, "search_terms"))


def term_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every search request, the number of lines holding its term; null for an empty term."""
    return T.term_hit_counts(_lines(spark, data_dir), read_table(spark, data_dir, "search_terms"))


def search_index(spark: SparkSession, data_dir: str, output: str | None = None, buckets: int = 64) -> DataFrame:
    """Folded word index per file; with ``output``, a Parquet table laid out for lookups.

    The table is partitioned by a hash bucket of the word and sorted by word
    inside each bucket, so a lookup reads one bucket folder and, through
    Parquet min/max statistics, only the row groups that can hold the word.
    """
    index = T.search_index(_lines(spark, data_dir))
    if output is not None:
        bucketed = index.withColumn("word_bucket", F.pmod(F.xxhash64("word"), F.lit(buckets)))
        bucketed.repartition("word_bucket").sortWithinPartitions("word", "path").write.mode(
            "errorifexists"
        ).partitionBy("word_bucket").parquet(output)
        return spark.read.parquet(output).select(index.columns)
    return index


def lookup_word(spark: SparkSession, index_path: str, word: str, buckets: int = 64) -> DataFrame:
    """Rows of a written search index for one word (folded like the index)."""
    folded = word.replace("İ", "i").lower()
    bucket = spark.range(1).select(F.pmod(F.xxhash64(F.lit(folded)), F.lit(buckets))).first()[0]
    table = spark.read.parquet(index_path)
    return table.where((F.col("word_bucket") == bucket) & (F.col("word") == folded)).drop("word_bucket")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty line texts occurring more than once, with occurrences and number of files."""
    return T.repeated_lines(_lines(spark, data_dir))


def file_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, whitespace tokens, distinct tokens, characters and longest line."""
    return T.file_text_profile(_lines(spark, data_dir))


def text_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: byte order mark, CR line ends, line-ending kind and blank lines, on the stored lines."""
    return T.text_file_validation(read_table(spark, data_dir, "text_lines"))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct word tokens from a HyperLogLog++ sketch."""
    return A.approx_distinct_words(_lines(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent whitespace tokens with estimated counts from a bounded frequent-items sketch."""
    return A.approx_top_words(_lines(spark, data_dir))


def line_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of clean lines, about fraction of them."""
    return A.line_sample(_lines(spark, data_dir), fraction, seed)


def ranked_file_search_job(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """For each search request, phrases included, the files most relevant to its words."""
    return T.ranked_file_search(_lines(spark, data_dir), read_table(spark, data_dir, "search_terms"), top)


def word_collocations_job(spark: SparkSession, data_dir: str, min_n: int = 5) -> DataFrame:
    """Neighbouring words that stand together more often than chance would have it."""
    return T.word_collocations(_lines(spark, data_dir), min_n)


def phrase_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every requested phrase, the lines that hold its words side by side, ignoring case."""
    return search.phrase_search(search.word_positions(_lines(spark, data_dir)), read_table(spark, data_dir, "search_terms"))


def spelling_suggestions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every searched word, the corpus words one typing error away."""
    return search.spelling_suggestions(T.case_folded_word_frequency(_lines(spark, data_dir)), read_table(spark, data_dir, "search_terms"))
