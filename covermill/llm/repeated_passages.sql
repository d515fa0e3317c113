WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS position,
           len(words) AS word_count
    FROM (${document_words})
), windows AS (
    SELECT doc_id, position,
           md5(string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
           )) AS content
    FROM words
    QUALIFY position + 50 <= word_count
), shared AS (
    SELECT doc_id, position, min(doc_id) OVER same AS source, source < doc_id AS is_copy
    FROM windows
    WINDOW same AS (PARTITION BY content)
    QUALIFY source < max(doc_id) OVER same
), gaps AS (
    SELECT *, position - lag(position) OVER (PARTITION BY doc_id, is_copy ORDER BY position) AS gap
    FROM shared
), numbered AS (
    SELECT *, count(*) FILTER (gap > 50) OVER (PARTITION BY doc_id, is_copy ORDER BY position) AS passage
    FROM gaps
)
SELECT doc_id, min(position) AS start_word, max(position) + 50 AS end_word, is_copy,
       min(source) AS source_doc_id
FROM numbered
GROUP BY doc_id, is_copy, passage
