SELECT page_id,
       strlen(payload) AS payload_bytes,
       -- Five bits at a time, each group read from the two hexadecimal digits that hold it.
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(digest, first_bit // 4 + 1, 2))::INTEGER
                    >> (3 - first_bit % 4)) % 32]
           FOR first_bit IN range(0, 160, 5)
       ], '') AS payload_digest,
       if(page_id = response_id, 'response', 'revisit') AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
           max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM pages
)
