-- The shoelace formula, measured from each feature's lowest coordinates.
WITH shifted AS (
    SELECT *, min(x) OVER feature AS origin_x, min(y) OVER feature AS origin_y, x - origin_x AS u, y - origin_y AS v
    FROM ${boundary_reproject}
    WINDOW feature AS (PARTITION BY feature_id)
    QUALIFY bool_and(x IS NOT NULL AND y IS NOT NULL) OVER feature
),
edges AS (
    SELECT *, coalesce(lead(u) OVER ring, first(u) OVER ring) AS next_u,
           coalesce(lead(v) OVER ring, first(v) OVER ring) AS next_v, u * next_v - next_u * v AS sweep
    FROM shifted WINDOW ring AS (PARTITION BY feature_id, polygon_no, ring_no ORDER BY point_no)
),
weighted AS (
    SELECT *, sweep * if(ring_no = 1, 1, -1) * sign(sum(sweep) OVER (PARTITION BY feature_id, polygon_no, ring_no)) AS w
    FROM edges
),
shapes AS (
    SELECT feature_id, sum(w) / 2 AS area, origin_x + sum(w * (u + next_u)) / (6 * area) AS centroid_x,
           origin_y + sum(w * (v + next_v)) / (6 * area) AS centroid_y
    FROM weighted GROUP BY feature_id, origin_x, origin_y HAVING area > 0
)
SELECT feature_id, area, centroid_x, centroid_y FROM ${boundary_outlines} LEFT JOIN shapes USING (feature_id)
