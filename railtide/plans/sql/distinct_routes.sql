SELECT route_id, route_short_name, route_long_name, route_color, agency_id, agency_name
FROM routes JOIN agencies USING (agency_id)
QUALIFY route_id = min(route_id) OVER (PARTITION BY route_short_name)
