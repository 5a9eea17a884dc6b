-- uses: usable_quotes
FROM usable_quotes
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC, fetched_at DESC, download_id DESC, close DESC) = 1
