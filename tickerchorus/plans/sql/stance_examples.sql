-- uses: clean_comments stance_labels
SELECT DISTINCT comment_id, label, (year, month) >= (2024, 7) AS held_out
FROM clean_comments LEFT JOIN stance_labels USING (comment_id)
