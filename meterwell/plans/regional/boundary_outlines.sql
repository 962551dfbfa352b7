-- The readable features, each with its list of polygons.
WITH readable AS (
    SELECT feature_id, layer, CASE WHEN json_valid(feature_json) THEN feature_json END AS feature FROM boundary_features
)
SELECT *, feature ->> '$.geometry.type' AS geometry_type,
       coalesce(CASE geometry_type
                    WHEN 'Polygon' THEN try_cast('[' || (feature ->> '$.geometry.coordinates') || ']' AS DOUBLE[][][][])
                    WHEN 'MultiPolygon' THEN try_cast(feature ->> '$.geometry.coordinates' AS DOUBLE[][][][])
                END, []) AS outline
FROM readable
WHERE json_type(feature) = 'OBJECT'
