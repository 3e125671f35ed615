-- The amount and currencies of every price text.
WITH cards AS (
    SELECT DISTINCT card_id, price_text, regexp_replace(coalesce(price_text, ''), '[^0-9.]', '', 'g') AS p
    FROM listing_cards WHERE price_present
),
parsed AS (
    SELECT *, regexp_full_match(p, '[0-9]+\.?[0-9]*|\.[0-9]+') AS readable,
           round(try_cast('0' || regexp_extract(ltrim(p, '0'), '^[0-9]*(\.[0-9]{1,1})?') AS DECIMAL(38, 5)), 0) AS amount
    FROM cards
)
SELECT card_id,
       CASE WHEN NOT readable THEN 'bad_number'
            WHEN try_cast(amount AS BIGINT) IS NULL THEN 'out_of_range' ELSE 'ok' END AS status,
       CASE WHEN readable THEN try_cast(amount AS BIGINT) END AS price,
       CASE WHEN regexp_matches(price_text, '[()?!USD.*$]') THEN 'USD' ELSE 'PYG' END AS currency,
       CASE WHEN regexp_matches(price_text, 'USD|[$]') THEN 'USD' ELSE 'PYG' END AS strict_currency
FROM parsed
