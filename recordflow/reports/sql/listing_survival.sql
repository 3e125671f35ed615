-- The Kaplan-Meier curve of the spells with delayed entry, by the deal type that each listing was last seen with.
WITH marked AS (
    SELECT *, coalesce(observed_at > lag(observed_at) OVER l + INTERVAL 360 HOURS, true) AS opens,
           first(deal_type) OVER (PARTITION BY listing_id ORDER BY observed_at DESC, record_id DESC) AS last_deal
    FROM (SELECT DISTINCT * FROM listing_records) WHERE listing_id IS NOT NULL
    WINDOW l AS (PARTITION BY listing_id ORDER BY observed_at, record_id)
),
seen AS (
    SELECT listing_id, last_deal AS deal_type, min(observed_at) AS first_seen, max(observed_at) AS last_seen
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY listing_id ORDER BY observed_at, record_id) AS spell FROM marked)
    GROUP BY listing_id, last_deal, spell
),
spells AS (
    SELECT deal_type, last_seen + INTERVAL 360 HOURS < feed_end AS gone,
           if(since < first_seen AND first_seen - INTERVAL 360 HOURS <= feed_start, since, first_seen) AS began,
           (epoch_us(first_seen) - epoch_us(began)) // 604800000000 AS entry,
           (epoch_us(last_seen) - epoch_us(began)) // 604800000000 AS weeks
    FROM (SELECT min(observed_at) AS feed_start, max(observed_at) AS feed_end FROM listing_records), seen
    LEFT JOIN (SELECT listing_id, min(created_at) AS since FROM listing_version GROUP BY ALL) USING (listing_id)
),
steps AS (
    SELECT w.deal_type, w.weeks, count(*) AS at_risk, count(*) FILTER (s.gone AND s.weeks = w.weeks) AS ended
    FROM (SELECT DISTINCT deal_type, weeks FROM spells) w
    JOIN spells s ON s.deal_type IS NOT DISTINCT FROM w.deal_type AND w.weeks BETWEEN s.entry AND s.weeks
    GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY deal_type ORDER BY weeks) AS survival FROM steps
