SELECT * FROM comments WHERE subreddit IN ('stocks', 'wallstreetbets') AND year = 2024 AND month BETWEEN 1 AND 6
