-- The result of the rule_verdicts plan, for DuckDB.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS three_words
    FROM numbered
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, [place, place + 1, place + 2] AS places
    FROM windows
    WHERE three_words IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three_words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(places) AS place FROM repeated)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           length(regexp_replace(text, '[^\p{L}\p{M}]', '', 'g')) AS n_letters,
           len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           if(n_words < 50, 1, 0)
               + if(2 * n_repeat_words > n_words, 2, 0)
               + if(10 * n_symbols > n_words, 4, 0)
               + if(2 * n_dup_lines > n_lines, 8, 0)
               + if(word_chars < 2 * n_words OR word_chars > 15 * n_words, 16, 0)
               + if(5 * n_capitals > 3 * n_letters, 32, 0)
               + if(2 * n_letters < word_chars, 64, 0) AS failures
    FROM split LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failures % 4 > 0 AS base_failed, failures = 0 AS kept, failures, 3 AS policy
FROM measured
