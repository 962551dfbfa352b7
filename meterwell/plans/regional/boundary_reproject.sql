WITH polygons AS (SELECT feature_id, generate_subscripts(outline, 1) AS polygon_no, unnest(outline) AS polygon
                  FROM ${boundary_outlines}),
rings AS (SELECT feature_id, polygon_no, generate_subscripts(polygon, 1) AS ring_no, unnest(polygon) AS ring
          FROM polygons),
points AS (SELECT * EXCLUDE (ring), generate_subscripts(ring, 1) AS point_no, unnest(ring) AS point FROM rings)
SELECT feature_id, polygon_no::INT AS polygon_no, ring_no::INT AS ring_no, point_no::INT AS point_no,
       6378137 * radians(point[1]) AS x,
       CASE WHEN abs(point[2]) < 90 THEN 6378137 * ln(tan(pi() / 4 + radians(point[2]) / 2)) END AS y
FROM points
