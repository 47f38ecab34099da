"""DuckDB SQL stating what the text jobs return, over views named like the tables.

These are independent formulations used to check the Spark jobs on real
tables; they are not used by the jobs themselves.
"""

# Clean lines: one leading U+FEFF dropped on line 1, then one trailing CR.
CLEAN_LINES = """
WITH b AS (
  SELECT line_id, path, line_no,
         CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l
  FROM text_lines
), clean AS (
  SELECT line_id, path, line_no,
         CASE WHEN suffix(l, chr(13)) THEN substr(l, 1, length(l) - 1) ELSE l END AS line
  FROM b
), ws AS (
  SELECT line_id, path, line_no, line, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS toks FROM clean
), wt AS (
  SELECT line_id, path, line_no, line,
         CASE WHEN line = '' OR (regexp_matches(line, '^[^A-Za-z0-9_]') AND regexp_matches(line, '[A-Za-z0-9_]'))
              THEN list_prepend('', regexp_extract_all(line, '[A-Za-z0-9_]+'))
              ELSE regexp_extract_all(line, '[A-Za-z0-9_]+') END AS toks
  FROM clean
)
"""

CORPUS_LINES_SQL = CLEAN_LINES + "SELECT line_id, path, line_no, line FROM clean"

WHITESPACE_TOKENS_SQL = CLEAN_LINES + """
SELECT line_id, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS word FROM ws
"""

NONWORD_TOKENS_SQL = CLEAN_LINES + """
SELECT line_id, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS word FROM wt
"""

TOKENS_CONTAINING_SQL = "SELECT * FROM (" + WHITESPACE_TOKENS_SQL + ") WHERE contains(word, 'rr')"

WORD_COUNT_SQL = CLEAN_LINES + """
SELECT word, count(*) AS n FROM (SELECT unnest(toks) AS word FROM ws) GROUP BY word
"""

WORD_TOTAL_SQL = CLEAN_LINES + """
SELECT 'count' AS key, CAST(sum(len(toks)) AS BIGINT) AS n FROM ws HAVING sum(len(toks)) > 0
"""

RR_WORD_COUNT_SQL = CLEAN_LINES + """
SELECT 'count' AS key, count(*) AS n FROM (SELECT unnest(toks) AS word FROM ws)
WHERE contains(word, 'rr') HAVING count(*) > 0
"""

RR_SPLIT_SQL = CLEAN_LINES + """
SELECT CASE WHEN contains(word, 'rr') THEN 'RR' ELSE 'notRR' END AS key, count(*) AS n
FROM (SELECT unnest(toks) AS word FROM ws) GROUP BY 1
"""

TEXT_REPORT_SQL = CLEAN_LINES + """
SELECT (SELECT count(*) FROM wt) AS n_lines,
       (SELECT CAST(coalesce(sum(len(toks)), 0) AS BIGINT) FROM wt) AS n_words,
       (SELECT count(DISTINCT word) FROM (SELECT unnest(toks) AS word FROM wt)) AS n_distinct_words
"""

WORD_PAIRS_SQL = CLEAN_LINES + "SELECT unnest(toks) AS word, CAST(1 AS BIGINT) AS n FROM wt"

WORD_PAIR_SUMS_SQL = CLEAN_LINES + """
SELECT word, count(*) AS n FROM (SELECT unnest(toks) AS word FROM wt) GROUP BY word
"""

LINE_SEARCH_THE_SQL = CLEAN_LINES + """
SELECT line_id, path, line_no, line FROM wt WHERE list_contains(list_transform(toks, lambda w: lower(w)), 'the')
"""

WORD_FREQUENCY_BY_FILE_SQL = CLEAN_LINES + """
SELECT path, word, count(*) AS n FROM (SELECT path, unnest(toks) AS word FROM ws) GROUP BY path, word
"""

WORD_FREQUENCY_BY_HALF_SQL = CLEAN_LINES + """
, ranked AS (
  SELECT path, toks, row_number() OVER (PARTITION BY path ORDER BY line_no) AS r,
         count(*) OVER (PARTITION BY path) AS total
  FROM wt
)
SELECT path, CAST(CASE WHEN r <= ceil(total / 2.0) THEN 1 ELSE 2 END AS INTEGER) AS half, word, count(*) AS n
FROM (SELECT path, r, total, unnest(toks) AS word FROM ranked)
GROUP BY 1, 2, 3
"""

TOP_WORDS_SQL = CLEAN_LINES + """
, c AS (SELECT word, count(*) AS n FROM (SELECT unnest(toks) AS word FROM ws) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, encode(word)) AS INTEGER) AS rank, word, n
FROM c QUALIFY rank <= 100
"""

CASE_FOLDED_WORD_FREQUENCY_SQL = CLEAN_LINES + """
SELECT lower(word) AS word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word FROM clean) GROUP BY 1
"""

# Terms folded with the simple mapping: U+0130 to i, then lower.
TERM_SEARCH_BATCH_SQL = CLEAN_LINES + """
, terms AS (
  SELECT DISTINCT lower(replace(term, chr(304), 'i')) AS term FROM search_terms
  WHERE term IS NOT NULL AND term <> ''
), words AS (
  SELECT DISTINCT line_id, lower(unnest(regexp_extract_all(line, '[A-Za-z0-9_]+'))) AS word FROM clean
)
SELECT t.term, w.line_id FROM terms t JOIN words w ON w.word = t.term
"""

TERM_HIT_COUNTS_SQL = CLEAN_LINES + """
, words AS (
  SELECT DISTINCT line_id, lower(unnest(regexp_extract_all(line, '[A-Za-z0-9_]+'))) AS word FROM clean
), hits AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT s.term_id, s.term,
       CASE WHEN s.term IS NULL OR s.term = '' THEN NULL ELSE coalesce(h.n, 0) END AS n_lines
FROM search_terms s LEFT JOIN hits h ON h.word = lower(replace(s.term, chr(304), 'i'))
"""

SEARCH_INDEX_SQL = CLEAN_LINES + """
, words AS (
  SELECT DISTINCT line_id, path, line_no, lower(unnest(regexp_extract_all(line, '[A-Za-z0-9_]+'))) AS word
  FROM clean
)
SELECT word, path, count(*) AS n_lines, min(line_no) AS first_line_no FROM words GROUP BY word, path
"""

REPEATED_LINES_SQL = CLEAN_LINES + """
SELECT line, count(*) AS n_occurrences, count(DISTINCT path) AS n_files
FROM clean WHERE line <> '' GROUP BY line HAVING count(*) > 1
"""

FILE_TEXT_PROFILE_SQL = CLEAN_LINES + """
, per_line AS (
  SELECT path, count(*) AS n_lines, CAST(sum(len(toks)) AS BIGINT) AS n_words,
         CAST(sum(length(line)) AS BIGINT) AS n_chars, CAST(max(length(line)) AS INTEGER) AS max_line_chars
  FROM ws GROUP BY path
), distinct_words AS (
  SELECT path, count(DISTINCT word) AS n_distinct_words FROM (SELECT path, unnest(toks) AS word FROM ws) GROUP BY path
)
SELECT p.path, p.n_lines, p.n_words, coalesce(d.n_distinct_words, 0) AS n_distinct_words, p.n_chars, p.max_line_chars
FROM per_line p LEFT JOIN distinct_words d USING (path)
"""

TEXT_FILE_VALIDATION_SQL = """
WITH f AS (
  SELECT path, count(*) AS n_lines,
         starts_with(arg_min(line, line_no), chr(65279)) AS has_bom,
         count(*) FILTER (WHERE suffix(line, chr(13))) AS n_cr_lines,
         count(*) FILTER (WHERE regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\\r$', '') = '') AS n_blank
  FROM text_lines GROUP BY path
)
SELECT path, n_lines, has_bom, n_cr_lines,
       CASE WHEN n_cr_lines = n_lines THEN 'crlf' WHEN n_cr_lines = 0 THEN 'lf' ELSE 'mixed' END AS line_ending,
       n_blank
FROM f
"""

LINE_COUNT_SQL = CLEAN_LINES + "SELECT count(*) AS n FROM clean"

NONWORD_TOKEN_TOTAL_SQL = CLEAN_LINES + "SELECT CAST(coalesce(sum(len(toks)), 0) AS BIGINT) AS n FROM wt"

DISTINCT_TOKEN_COUNT_SQL = CLEAN_LINES + "SELECT count(DISTINCT word) AS n FROM (SELECT unnest(toks) AS word FROM wt)"

RANKED_FILE_SEARCH_SQL = CLEAN_LINES + """
, asked AS (
  SELECT DISTINCT term_id, unnest(regexp_extract_all(lower(replace(replace(term, chr(8490), ' '), chr(304), ' ')), '[a-z0-9_]+')) AS word
  FROM search_terms
), held AS (
  SELECT path, lower(word) AS word, count(*) AS n
  FROM (SELECT path, unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word FROM clean) GROUP BY 1, 2
), rated AS (
  SELECT word, path, (1 + ln(n)) * ln(1 + (SELECT count(DISTINCT path) FROM clean) / count(*) OVER (PARTITION BY word)) AS w FROM held
), scored AS (SELECT term_id, path, round(sum(w), 6) AS score FROM asked JOIN rated USING (word) GROUP BY 1, 2)
SELECT term_id, row_number() OVER (PARTITION BY term_id ORDER BY score DESC, path) AS rank, path, score
FROM scored QUALIFY rank <= 10
"""

WORD_COLLOCATIONS_SQL = CLEAN_LINES + """
, w AS (SELECT list_transform(regexp_extract_all(line, '[A-Za-z0-9_]+'), lambda x: lower(x)) AS w FROM clean),
p AS (SELECT w[i] AS first, w[i + 1] AS second FROM (SELECT w, unnest(range(1, len(w))) AS i FROM w)),
c AS (SELECT first, second, count(*) AS n FROM p GROUP BY 1, 2),
s AS (
  SELECT *, sum(n) OVER () AS total, sum(n) OVER (PARTITION BY first) AS n1, sum(n) OVER (PARTITION BY second) AS n2 FROM c
)
SELECT first, second, n, ln(CAST(n AS DOUBLE) * total / (CAST(n1 AS DOUBLE) * n2)) AS pmi
FROM s WHERE n >= 5 AND CAST(n AS DOUBLE) * total > CAST(n1 AS DOUBLE) * n2
"""

REQUESTED_WORDS = CLEAN_LINES + """
, asked AS (
  SELECT DISTINCT regexp_extract_all(lower(regexp_replace(term, '[^A-Za-z0-9_]+', ' ', 'g')), '[a-z0-9_]+') AS words FROM search_terms
  WHERE regexp_matches(term, '[A-Za-z0-9_]')
)
"""

PHRASE_SEARCH_SQL = REQUESTED_WORDS + """
, lw AS (SELECT line_id, list_transform(regexp_extract_all(line, '[A-Za-z0-9_]+'), lambda w: lower(w)) AS ws FROM clean),
starts AS (SELECT line_id, ws, unnest(range(1, len(ws) + 1)) AS i FROM lw),
firsts AS (SELECT line_id, ws, i, ws[i] AS word FROM starts)
SELECT array_to_string(words, ' ') AS phrase, line_id, count(*) AS n
FROM firsts JOIN asked ON word = words[1] AND ws[i:i + len(words) - 1] = words GROUP BY ALL
"""

SPELLING_SUGGESTIONS_SQL = REQUESTED_WORDS + """
, searched AS (SELECT DISTINCT unnest(words) AS searched FROM asked),
corpus AS (SELECT lower(word) AS suggestion, count(*) AS n FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word FROM clean) GROUP BY 1)
SELECT searched, suggestion, n FROM searched JOIN corpus
ON abs(length(searched) - length(suggestion)) <= 1 AND levenshtein(searched, suggestion) = 1
"""
