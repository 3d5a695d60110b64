-- Next-page link of every raw page.
WITH p AS (
  SELECT page_id,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN
           json_extract_string(
             list_filter(json_extract(body, '$.link[*]'),
                         lambda l: json_extract_string(l, '$.relation') = 'next')[1], '$.url')
         END AS next_url
  FROM fhir_pages)
SELECT page_id, next_url, next_url IS NOT NULL AS has_next FROM p
