SELECT feature_id, replace(if(district_code IS NULL, municipality, district_name), 'Stadsdeel ', '') AS region_name,
       housing_stock, centroid_x, centroid_y
FROM ${boundary_read} feature JOIN ${boundary_centroids} USING (feature_id)
WHERE water = 'NEE' AND EXISTS (
    FROM service_regions served
    WHERE served.municipality = feature.municipality
      AND CASE coverage WHEN 'whole' THEN district_code IS NULL
                        WHEN 'districts' THEN district_code IS NOT NULL
                        WHEN 'single' THEN district_code IS NOT NULL AND district_name = region END
)
