-- uses: usable_quotes closes
WITH best AS (
    FROM usable_quotes
    QUALIFY row_number() OVER (PARTITION BY date, ticker ORDER BY fetched_at DESC, download_id DESC, close DESC) = 1
)
SELECT date, ticker, coalesce(best.close, closes.close) AS close, closes.close AS previous_close,
       CASE WHEN closes.close IS NULL THEN 'inserted' WHEN best.close <> closes.close THEN 'restated' ELSE 'kept' END AS action
FROM closes FULL JOIN best USING (date, ticker)
