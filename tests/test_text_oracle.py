"""Text jobs against independent DuckDB formulations on the real tables."""

import pytest

from lineworks.plans import text as jobs
from lineworks.plans import text_sql as sql
from tests.oracle import assert_same, duck

CASES = [
    ("corpus_lines", jobs.corpus_lines, sql.CORPUS_LINES_SQL),
    ("whitespace_tokens", jobs.whitespace_tokens, sql.WHITESPACE_TOKENS_SQL),
    ("nonword_tokens", jobs.nonword_tokens, sql.NONWORD_TOKENS_SQL),
    ("tokens_containing", jobs.tokens_containing, sql.TOKENS_CONTAINING_SQL),
    ("word_count_job", jobs.word_count_job, sql.WORD_COUNT_SQL),
    ("word_total_job", jobs.word_total_job, sql.WORD_TOTAL_SQL),
    ("rr_word_count_job", jobs.rr_word_count_job, sql.RR_WORD_COUNT_SQL),
    ("rr_split_job", jobs.rr_split_job, sql.RR_SPLIT_SQL),
    ("text_report_job", jobs.text_report_job, sql.TEXT_REPORT_SQL),
    ("word_pairs_job", jobs.word_pairs_job, sql.WORD_PAIRS_SQL),
    ("line_count", jobs.line_count, sql.LINE_COUNT_SQL),
    ("nonword_token_total", jobs.nonword_token_total, sql.NONWORD_TOKEN_TOTAL_SQL),
    ("distinct_token_count", jobs.distinct_token_count, sql.DISTINCT_TOKEN_COUNT_SQL),
    ("word_pair_sums_job", jobs.word_pair_sums_job, sql.WORD_PAIR_SUMS_SQL),
    ("line_search_job", jobs.line_search_job, sql.LINE_SEARCH_THE_SQL),
    ("word_frequency_by_file", jobs.word_frequency_by_file, sql.WORD_FREQUENCY_BY_FILE_SQL),
    ("word_frequency_by_half", jobs.word_frequency_by_half, sql.WORD_FREQUENCY_BY_HALF_SQL),
    ("top_words", jobs.top_words, sql.TOP_WORDS_SQL),
    ("case_folded_word_frequency", jobs.case_folded_word_frequency, sql.CASE_FOLDED_WORD_FREQUENCY_SQL),
    ("term_search_batch", jobs.term_search_batch, sql.TERM_SEARCH_BATCH_SQL),
    ("term_hit_counts", jobs.term_hit_counts, sql.TERM_HIT_COUNTS_SQL),
    ("search_index", jobs.search_index, sql.SEARCH_INDEX_SQL),
    ("repeated_lines", jobs.repeated_lines, sql.REPEATED_LINES_SQL),
    ("file_text_profile", jobs.file_text_profile, sql.FILE_TEXT_PROFILE_SQL),
    ("text_file_validation", jobs.text_file_validation, sql.TEXT_FILE_VALIDATION_SQL),
    ("ranked_file_search_job", jobs.ranked_file_search_job, sql.RANKED_FILE_SEARCH_SQL),
    ("word_collocations_job", jobs.word_collocations_job, sql.WORD_COLLOCATIONS_SQL),
    ("phrase_search_job", jobs.phrase_search_job, sql.PHRASE_SEARCH_SQL),
    ("spelling_suggestions_job", jobs.spelling_suggestions_job, sql.SPELLING_SUGGESTIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, folder, name, job, query):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), query)
