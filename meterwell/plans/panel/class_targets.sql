SELECT *, avg(volume) OVER (PARTITION BY customer_class, year) AS year_mean
FROM (SELECT left(object_cluster, 2) AS customer_class, region, year, sum(volume) AS volume
      FROM ${segment_yearly_consumption} JOIN service_regions USING (region)
      WHERE modelled AND customer_class IN ('HB', 'ZB')
      GROUP BY ALL)
