"""DuckDB SQL equivalents of the queries in `plans.geocoding`."""

from geoenrich.plans.shared_sql import (
    ADDRESS_LOOKUP_JOIN,
    HAS_BAD_COORDINATES,
    HOTELS_IN_BOUNDS,
    REQUEST_TEXT,
    RESPONSES,
    TOWN_JOIN_CONDITION,
    TOWNS,
    answers,
    json_point_sql,
    haversine_km_sql,
    number,
    with_geohash,
)

_HOTELS_TO_GEOCODE = f"(select id, {REQUEST_TEXT} as request_text from hotels where {HAS_BAD_COORDINATES} and {REQUEST_TEXT} != '')"

GEOCODE_REQUESTS = f"""
select request_text, count(*) as hotel_rows, count(distinct id) as hotel_ids, min(id) as first_id,
    (select count(*) from geocoder_responses logged where logged.request_text = asking.request_text)
        as recorded_attempts
from {_HOTELS_TO_GEOCODE} asking group by request_text
"""

GEOCODE_PARSE_RESPONSES = f"""
select response_id, request_text,
    case when http_status is null then 'no_connection'
        when json_type(document) is distinct from 'OBJECT' then 'bad_json'
        when coalesce(results, 0) = 0 then 'no_result'
        when point is null then 'no_point'
        else 'ok' end as outcome,
    if(outcome = 'ok', point.lat, null) as lat, if(outcome = 'ok', point.lng, null) as lng,
    if(outcome in ('no_connection', 'bad_json'), null, coalesce(results, 0))::int as result_count
from {RESPONSES}
"""

_CANDIDATES = with_geohash(f"""(
    select request_text, response_id, place, unnest({json_point_sql("result", "$.geometry")})
    from (
        select request_text, response_id, unnest(document -> '$.results[*]') as result,
            unnest(range(results::int)) as place
        from {RESPONSES}))""")
GEOCODE_AMBIGUOUS_ADDRESSES = f"""
select request_text, count(distinct response_id) as responses, count(*) as candidates,
    count(distinct geohash) as cells, count(distinct geohash) filter (place = 0) as first_cells,
    first(geohash order by held desc, geohash) as top_cell, max(held) as top_candidates
from (
    select *, count(*) over (partition by request_text, geohash) as held
    from {_CANDIDATES} where geohash is not null)
group by request_text having cells > 1
"""

GEOCODE_WITH_RETRIES = f"""
with numbered as (
    select *, row_number() over (partition by request_text order by fetched_at, response_id) as turn
    from {RESPONSES}),
settled as (
    from numbered where turn <= 4 and http_status is not null
    qualify turn = min(turn) over (partition by request_text))
select request_text, coalesce(turn, 4)::int as attempts,
    case when turn is null then 'unreachable'
        when point is not null then 'ok'
        when http_status = 200 and results = 0 then 'not_found'
        else 'error' end as status,
    point.lat, point.lng
from (select distinct request_text from {_HOTELS_TO_GEOCODE}) left join settled using (request_text)
"""

GEOCODE_CACHE_REFRESH = f"""
with cached as {answers("fetched_at < timestamp '2016-12-01'")}
select *, 'cached' as origin from cached
union all
select *, 'added' from {answers("fetched_at >= timestamp '2016-12-01'")}
semi join {_HOTELS_TO_GEOCODE} using (request_text)
anti join cached using (request_text)
"""

GEOCODE_WITH_FALLBACK = f"""
select id,
    coalesce({number("hotels.latitude")}, found.lat, town.lat) as latitude,
    coalesce({number("hotels.longitude")}, found.lng, town.lng) as longitude,
    case when not {HAS_BAD_COORDINATES} then 'own'
        when found.lat is not null then 'geocoder'
        when town.lat is not null then 'gazetteer'
        else 'none' end as source
from hotels left join {ADDRESS_LOOKUP_JOIN} left join {TOWNS} town on {TOWN_JOIN_CONDITION}
"""

GEOCODE_ANSWER_CHECK = f"""
select id, request_text, lat, lng,
    if(coalesce(north, east) is null, null,
        {haversine_km_sql("coalesce(north, lat)", "coalesce(east, lng)", "lat", "lng")}) as own_side_km,
    if(town_lat is null, null, {haversine_km_sql("town_lat", "town_lng", "lat", "lng")}) as town_km,
    case when own_side_km > 10 then 'contradicts_own_side'
        when town_km > 100 then 'far_from_town'
        when own_side_km is null and town_km is null then 'unchecked'
        else 'confirmed' end as verdict
from (
    select id, request_text, found.lat, found.lng, town.lat as town_lat, town.lng as town_lng,
        {number("latitude")} as north, {number("longitude")} as east
    from hotels join {ADDRESS_LOOKUP_JOIN} left join {TOWNS} town on {TOWN_JOIN_CONDITION}
    where {HAS_BAD_COORDINATES} and request_text != '')
"""

HOTEL_REVERSE_GEOCODE = f"""
with towns as materialized (from gazetteer where abs(lat) <= 90 and abs(lng) <= 180),
nearest as (
    select latitude, longitude, place_id, city as town_city, country as town_country,
        {haversine_km_sql("latitude", "longitude", "lat", "lng")} as distance_km
    from (select distinct latitude, longitude from {HOTELS_IN_BOUNDS}), towns
    where distance_km <= 50
    qualify row_number() over (
        partition by latitude, longitude order by round(distance_km * 1000), place_id) = 1)
select id, latitude, longitude, place_id, distance_km,
    if(trim(city, ' ') != '', city, town_city) as city,
    if(trim(country, ' ') != '', country, town_country) as country
from {HOTELS_IN_BOUNDS} left join nearest using (latitude, longitude)
"""

HOTEL_TOWN_MATCH = """
with listed as (
    select id, city, country, coalesce(lower(trim(city, ' ')), '') as spelt,
        coalesce(lower(trim(country, ' ')), '') as land
    from hotels),
pairs as (
    select spelt, land, gazetteer.*, lower(trim(city, ' ')) as name,
        array_to_string(list_distinct(string_split(spelt || name, '')), '') as letters
    from (select distinct spelt, land from listed) join gazetteer
        on land in ('', lower(trim(country, ' ')))
        and abs(length(spelt) - length(trim(city, ' '))) <= 2
    where spelt != '' and name != ''),
-- DuckDB counts edits of bytes, so each letter is first replaced by a single byte.
measured as (
    select *,
        levenshtein(translate(spelt, letters, bytes), translate(name, letters, bytes)) as edits
    from pairs, (select string_agg(chr(code::int), '') as bytes from range(1, 128) codes(code))),
best as (
    select spelt, land, place_id, city as town_city, country as town_country, edits::int as edits,
        count(*) over (partition by spelt, land, edits) as equals
    from measured where edits <= 2
    qualify row_number() over (
        partition by spelt, land order by edits, population desc nulls last, place_id) = 1)
select id, city, country, place_id, town_city, town_country, edits,
    coalesce(equals, 0) as best_candidates
from listed left join best using (spelt, land)
"""
