WITH regular AS (
    SELECT date_id, count(*) AS n FROM facts GROUP BY date_id QUALIFY 20 * n >= max(n) OVER ()
), stretches AS (
    SELECT *, max(opens) OVER (ORDER BY date_id) AS history_start
    FROM (
        SELECT *, if(date_id - lag(date_id) OVER (ORDER BY date_id) <= 31, NULL, date_id) AS opens
        FROM regular
    )
), history AS (
    SELECT history_start, (SELECT max(date_id) FROM facts) AS anchor
    FROM stretches
    GROUP BY history_start
    ORDER BY sum(n) DESC, history_start DESC
    LIMIT 1
), expected AS (
    SELECT store_id, region, anchor,
           unnest(
               generate_series(greatest(history_start, opening_date), anchor, INTERVAL 1 DAY)
           )::DATE AS date_id
    FROM known_stores, history
), missing AS (
    SELECT *, date_id - row_number() OVER (PARTITION BY store_id ORDER BY date_id)::INTEGER AS gap
    FROM expected ANTI JOIN facts USING (store_id, date_id)
)
SELECT store_id, region, min(date_id) AS gap_start, max(date_id) AS gap_end,
       count(*)::INTEGER AS missing_days, gap_end = anchor AS still_silent
FROM missing
GROUP BY store_id, region, anchor, gap
HAVING missing_days >= 3
