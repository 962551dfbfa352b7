SELECT year, substr(object_cluster, 4) AS segment,
       sum(volume) FILTER (object_cluster LIKE 'HB%') AS hb, sum(volume) FILTER (object_cluster LIKE 'HO%') AS ho,
       sum(volume) FILTER (object_cluster LIKE 'ZB%') AS zb, sum(volume) FILTER (object_cluster LIKE 'ZO%') AS zo
FROM ${segment_yearly_consumption}
GROUP BY ALL
