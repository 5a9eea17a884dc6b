-- uses: study_comments
WITH comments AS (FROM study_comments), allocations AS (@portfolio_weights)
SELECT * FROM (@benchmark_comparison)
