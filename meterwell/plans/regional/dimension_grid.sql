SELECT unnest(range(2010, 2021))::INT AS year, object_type, region
FROM (SELECT region, unnest(['HHB', 'HHO', 'GZB', 'KZB', 'KZO']) AS object_type
      FROM service_regions WHERE coverage IS NOT NULL)
