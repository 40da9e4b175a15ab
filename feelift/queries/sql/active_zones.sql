SELECT platform.entity_id, country_code, city.name AS city_name, city.id AS city_id,
    area.shape AS zone_shape, area.name AS zone_name, area.id AS zone_id,
    list_min([p.lon FOR p IN area.shape[1]]) AS west, list_max([p.lon FOR p IN area.shape[1]]) AS east,
    list_min([p.lat FOR p IN area.shape[1]]) AS south, list_max([p.lat FOR p IN area.shape[1]]) AS north
FROM countries, unnest(platforms) a(platform), unnest(cities) b(city), unnest(city.zones) c(area)
WHERE city.is_active AND area.is_active
