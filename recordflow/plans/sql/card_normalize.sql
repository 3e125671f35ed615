-- The typed record of every card without a fault.
WITH cards AS (
    SELECT DISTINCT *, regexp_replace(price_text, '[^0-9.]', '', 'g') AS p,
           regexp_replace(living_area_text, '[^0-9.]', '', 'g') AS a,
           [rooms_total_text, rooms_bed_text, rooms_bath_text] AS room_texts
    FROM listing_cards
),
typed AS (
    SELECT *,
           round(try_cast('0' || regexp_extract(ltrim(p, '0'), '^[0-9]*(\.[0-9]{1,1})?') AS DECIMAL(38, 5)), 0) AS price,
           round(try_cast('0' || regexp_extract(ltrim(a, '0'), '^[0-9]*(\.[0-9]{1,5})?') AS DECIMAL(38, 5)), 4) AS area,
           [try_cast(regexp_replace(t, '[\s\v]', '', 'g') AS SMALLINT) FOR t IN room_texts] AS rooms,
           CASE WHEN regexp_full_match(lng_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(lng_text AS DOUBLE)) THEN try_cast(lng_text AS DOUBLE) END AS x,
           CASE WHEN regexp_full_match(lat_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(lat_text AS DOUBLE)) THEN try_cast(lat_text AS DOUBLE) END AS y
    FROM cards
),
judged AS (
    SELECT *, CASE
        WHEN price_present AND NOT regexp_full_match(coalesce(p, ''), '[0-9]+\.?[0-9]*|\.[0-9]+') THEN 'bad_number'
        WHEN len([t FOR t IN room_texts IF NOT regexp_full_match(t, '[\s\v]*[+-]?[0-9]+[\s\v]*')]) > 0 THEN 'bad_int'
        WHEN NOT regexp_full_match(a, '[0-9]+\.?[0-9]*|\.[0-9]+') THEN 'bad_number'
        WHEN listing_id IS NULL THEN 'null_key'
        WHEN NOT price_present THEN 'price_missing'
        WHEN try_cast(price AS BIGINT) IS NULL OR list_count(rooms) < list_count(room_texts)
             OR (a IS NOT NULL AND try_cast(area AS DECIMAL(12, 4)) IS NULL) THEN 'out_of_range'
        WHEN lng_text || lat_text IS NOT NULL AND (x IS NULL OR y IS NULL) THEN 'bad_point'
    END AS reject_reason
    FROM typed
)
SELECT card_id, listing_id, deal_type, title, property_type, price::BIGINT AS price,
       CASE WHEN regexp_matches(price_text, '[()?!USD.*$]') THEN 'USD' ELSE 'PYG' END AS currency,
       rooms[1] AS rooms_total, rooms[2] AS rooms_bed, rooms[3] AS rooms_bath, area::DECIMAL(12, 4) AS living_area,
       coalesce(length(rtrim(split_part(a, '.', 2), '0')) > 4, false) AS area_rounded, detail_url,
       CASE WHEN y IS NOT NULL THEN x END AS lng, CASE WHEN x IS NOT NULL THEN y END AS lat
FROM judged WHERE reject_reason IS NULL
