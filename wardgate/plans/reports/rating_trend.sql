WITH rated AS (
    SELECT date_trunc('month', date_submitted)::DATE AS month_start, rating,
        EXISTS (FROM reviews_comment c WHERE c.review_id = r.review_id AND rtrim(comment_text, ' ') <> '') AS commented
    FROM keyed_reviews r WHERE date_submitted IS NOT NULL AND rating BETWEEN 1 AND 5
)
SELECT month_start, count(*) AS reviews, count(*) FILTER (rating = 1) AS stars_1,
    count(*) FILTER (rating = 2) AS stars_2, count(*) FILTER (rating = 3) AS stars_3,
    count(*) FILTER (rating = 4) AS stars_4, count(*) FILTER (rating = 5) AS stars_5,
    avg(commented::INT) AS commented_share, avg(rating) AS mean_rating,
    (SELECT avg(rating) FROM rated e
        WHERE datediff('month', e.month_start, m.month_start) BETWEEN 0 AND 2) AS moving_mean
FROM rated m GROUP BY month_start
