WITH texts AS (
    SELECT doc_id, item_id, row_number() OVER () AS text_no,
           coalesce(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
phrases AS (
    SELECT doc_id, item_id, text_no, width, start, words[start + 1:start + width] AS phrase
    FROM (
        SELECT *, unnest(range(len(words) - width + 1)) AS start
        FROM texts, (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE doc_id IS NULL)
        WHERE width > 0 AND (doc_id IS NOT NULL OR width = least(len(words), 10))
    )
),
hits AS (
    SELECT doc.doc_id, doc.start, doc.width, item.item_id::VARCHAR AS item_id, item.text_no,
           doc.start - item.start AS diagonal,
           doc.start - row_number() OVER (
               PARTITION BY doc.doc_id, item.text_no, diagonal ORDER BY doc.start) AS match_no
    FROM phrases AS doc JOIN phrases AS item USING (phrase)
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL
),
affected AS (
    SELECT doc_id,
           len(list_distinct(flatten(list(range(start, stop))))) AS hit_words,
           list_sort(list_distinct(list(item_id))) AS item_ids,
           max(stop - start) AS longest,
           min(start) AS first_match_start
    FROM (
        SELECT doc_id, item_id, min(start) AS start, max(start + width) AS stop
        FROM hits
        GROUP BY doc_id, item_id, text_no, diagonal, match_no
    )
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(hit_words, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit > 0 AS contaminated,
       coalesce(longest, 0) AS longest_match,
       first_match_start
FROM texts LEFT JOIN affected USING (doc_id)
WHERE doc_id IS NOT NULL
