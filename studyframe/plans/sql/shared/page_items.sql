-- uses: readable_pages
SELECT * EXCLUDE (items), generate_subscripts(items, 1) - 1 AS item_pos, coalesce(unnest(items), 'null') AS item
FROM (SELECT * EXCLUDE (body), json_extract(body, '$.data[*]') AS items FROM readable_pages)
