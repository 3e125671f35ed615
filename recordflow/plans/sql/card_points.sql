-- The point of every card that has both coordinates.
WITH points AS (
    SELECT DISTINCT card_id, 'POINT(' || lng_text || ' ' || lat_text || ')' AS point_text,
           CASE WHEN regexp_full_match(lng_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(lng_text AS DOUBLE)) THEN try_cast(lng_text AS DOUBLE) END AS x,
           CASE WHEN regexp_full_match(lat_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(lat_text AS DOUBLE)) THEN try_cast(lat_text AS DOUBLE) END AS y
    FROM listing_cards
)
SELECT card_id, point_text, x IS NOT NULL AND y IS NOT NULL AS valid,
       CASE WHEN y IS NOT NULL THEN x END AS lng, CASE WHEN x IS NOT NULL THEN y END AS lat
FROM points WHERE point_text IS NOT NULL
