-- The measures and fixed checks of document_quality, without its likelihood ratio.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest([concat_ws(' ', three[1], three[2], three[3]) FOR three IN list_zip(words, words[2:], words[3:], true)]) AS phrase
    FROM texts
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + shift) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) AS shifts(shift)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, text, words, coalesce(n_repeat_words, 0) AS n_repeat_words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       n_repeat_words,
       len(words) < 50 OR 100 * n_repeat_words > 50 * len(words) AS base_failed
FROM measured
