"""DuckDB SQL reference implementations of three jobs, used by the tests to verify job output."""

from swapmeet.llm.columns import WORD_PATTERN
from swapmeet.llm.quality import STOP_WORDS

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                'abcdefghijklmnopqrstuvwxyz'), '{WORD_PATTERN}') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

_STOP_WORDS_SQL = ", ".join(f"'{word}', '{word.capitalize()}'" for word in STOP_WORDS)

QUALITY_VERDICTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{WORD_PATTERN}') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM texts
), windows AS (
    SELECT *, word = lag(word) OVER in_order AS stutter,
           string_agg(word, ' ') OVER (in_order ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM words WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT *, place <= n - 4 AND count(*) OVER (PARTITION BY doc_id, five) > 1 AS twice FROM windows
), covered AS (
    SELECT *, bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS repeated
    FROM repeats
), word_counts AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
           count(*) FILTER (repeated) AS n_repeat_words, count(*) FILTER (stutter) AS n_stutters,
           count(*) FILTER (word IN ({_STOP_WORDS_SQL})) AS n_stop_words
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
), counts AS (
    SELECT word_counts.*, len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals, len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines
    FROM texts JOIN word_counts USING (doc_id)
), verdicts AS (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           if(n_words = 0, '', concat_ws(',',
               if(word_chars / n_words NOT BETWEEN 2.5 AND 12, 'word_length', NULL),
               if(n_symbols / n_words > 0.2, 'symbols_per_word', NULL),
               if(n_capitals / word_chars > 0.5, 'capital_share', NULL),
               if(n_words >= 40 AND n_stop_words / n_words < 0.05, 'stop_word_share', NULL),
               if(n_stutters / n_words > 0.3, 'stutter_share', NULL),
               if(n_dup_lines / n_lines > 0.4, 'duplicate_line_share', NULL),
               if(n_words / n_lines < 2, 'line_length', NULL))) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND failed_rules = '' AS kept, failed_rules
FROM verdicts
"""
