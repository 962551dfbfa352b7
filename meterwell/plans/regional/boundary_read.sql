SELECT feature_id, layer, feature ->> '$.properties.gemeentenaam' AS municipality,
       feature ->> '$.properties.wijkcode' AS district_code, feature ->> '$.properties.wijknaam' AS district_name,
       feature ->> '$.properties.water' AS water,
       try_cast(feature ->> '$.properties.woningvoorraad' AS BIGINT) AS housing_stock, geometry_type,
       len(outline)::INT AS polygons, len(flatten(outline))::INT AS rings, len(flatten(flatten(outline)))::INT AS points
FROM ${boundary_outlines}
