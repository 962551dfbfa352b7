WITH counts AS (FROM ${review_counts}),
matrix AS (SELECT unnest((SELECT list(DISTINCT review_date) FROM counts)) AS review_date, region
           FROM counts GROUP BY region)
SELECT review_date, region, coalesce(reviews, 0) AS reviews
FROM matrix LEFT JOIN counts USING (review_date, region)
