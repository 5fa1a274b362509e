"""DuckDB reference SQL for the parts of the corpus queries that SQL can express. Used only by tests."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_WORD_POSITIONS = (
    "(SELECT row, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts)"
)


def _ngram(size: int) -> str:
    """Build the SQL expression for the n-gram at each position. It has fewer than `size` words near the end of a text."""
    next_words = (
        f"lead(word, {offset}) OVER (PARTITION BY row ORDER BY place)"
        for offset in range(1, size)
    )
    return f"concat_ws(' ', word, {', '.join(next_words)})"


# Reference for `lattice_scores`, excluding the lattice scores themselves.
WORD_COUNT_SCORES = f"""
WITH RECURSIVE checksums(doc_id, bits, crc) AS (
    SELECT DISTINCT doc_id, 0, 4294967295::BIGINT FROM documents
    UNION ALL
    SELECT doc_id, bits + 1, xor(fed >> 1, (fed & 1) * 3988292384)
    FROM (SELECT *, xor(crc, if(bits % 8 = 0, ascii((doc_id::VARCHAR)[bits // 8 + 1]), 0)) AS fed FROM checksums)
    WHERE bits < 8 * length(doc_id::VARCHAR)
), folds AS (
    SELECT doc_id, xor(crc, 4294967295) % 10 = 0 AS held_out FROM checksums WHERE bits = 8 * length(doc_id::VARCHAR)
), texts AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(held_out, true) AS held_out, {_LOWERCASE_TEXT} AS text
    FROM documents LEFT JOIN folds USING (doc_id)
), tokens AS (
    SELECT row, doc_id, held_out, unnest(list_append(regexp_extract_all(text, {_WORD}), '')) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row, doc_id, held_out, n
"""

# Reference for `quality_verdicts`, excluding results that depend on the adaptive thresholds.
BASE_QUALITY = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words
    FROM documents
), windows AS (
    SELECT row, place AS first, {_ngram(3)} AS three FROM {_WORD_POSITIONS} QUALIFY three LIKE '% % %'
), repeats AS (
    SELECT row, count(DISTINCT first + step) AS repeated
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row, three) > 1), range(3) AS steps(step)
    GROUP BY row
), lines AS (
    SELECT row, count(*) - count(DISTINCT line) AS duplicated
    FROM (SELECT row, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, {_WORD})
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicated, 0) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (row) LEFT JOIN lines USING (row)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD}) AS words FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row, {_ngram(5)} AS shingle FROM {_WORD_POSITIONS} QUALIFY place = 0 OR shingle LIKE '% % % % %'
), sizes AS (
    SELECT row, count(*) AS size FROM shingles GROUP BY row
), links AS MATERIALIZED (
    SELECT a.row, b.row AS other
    FROM (shingles JOIN sizes USING (row)) AS a JOIN (shingles JOIN sizes USING (row)) AS b USING (shingle)
    GROUP BY a.row, b.row, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(origin, row) AS (
    SELECT row, row FROM texts UNION SELECT origin, other FROM reached JOIN links USING (row)
), components AS (
    SELECT origin AS row, min(doc_id) AS component_id FROM reached JOIN texts USING (row) GROUP BY origin
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM texts LEFT JOIN sizes USING (row) JOIN components USING (row)
"""
