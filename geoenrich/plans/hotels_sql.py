"""DuckDB reference queries for `plans.hotels`."""

from geoenrich.plans.shared_sql import (
    ADDRESS_LOOKUP_JOIN,
    TOWN_LOOKUP_JOIN,
    CSV_LINES,
    DECIMAL_PATTERN,
    HAS_BAD_COORDINATES,
    LOCATED_HOTELS,
    HOTELS_IN_BOUNDS,
    REVISED_HOTELS,
    HOTELS_WITH_SOURCE_COORDINATES,
    parse_integer_sql,
    haversine_km_sql,
    number,
    repair_coordinate_sql,
    with_geohash,
)

_FIELDS = ["name", "address", "city", "country", "latitude", "longitude"]


def _state(coordinate: str) -> str:
    return f"""case when {number(coordinate)} is not null then 'good'
        when coalesce(trim({coordinate}, ' '), '') = '' then 'missing' else 'malformed' end"""


def _town_distance_sql(lat: str, lng: str) -> str:
    distance = haversine_km_sql(lat, lng, "lat", "lng")
    return f"if(abs({lat}) <= 90 and abs({lng}) <= 180, {distance}, null)"


CLEAN_HOTELS = f"""
select id, name, address, city, country, latitude, longitude,
    case when not was_bad then 'kept' when geohash is null then 'unresolved' else 'filled' end
        as status,
    geohash
from {LOCATED_HOTELS}
"""

HOTEL_CSV_INFER_TYPES = f"""
with cells as (
    select unnest([file_name, '*']) as file_name, {["id", *_FIELDS]}[place] as column_name,
        if(line_no != 1 and line_text is distinct from header and trim(line_text, ' ') != '',
            fields[place], null) as value
    from {CSV_LINES}, range(1, 8) places(place)
    union all select '*', unnest({["id", *_FIELDS]}), null)
select file_name, column_name, count(value) as filled,
    case when filled = 0 then 'string'
        when count({parse_integer_sql("value", "int")}) = filled then 'int'
        when count({parse_integer_sql("value")}) = filled then 'bigint'
        when bool_and(
            regexp_full_match(value, {DECIMAL_PATTERN}) or value in ('NaN', 'Infinity', '-Infinity'))
            then 'double'
        else 'string' end as inferred_type
from cells group by file_name, column_name
"""

HOTEL_CSV_DAMAGED_LINES = rf"""
select file_name, line_no,
    case when trim(line_text, ' ') = '' then 'blank'
        when line_text = header then 'header'
        when regexp_full_match(matches[-1], ',"(?:[^"\\]|\\.|\\$)*') then 'open_quote'
        when len(fields) < 7 then 'too_few_fields'
        when len(fields) > 7 then 'too_many_fields'
        when {parse_integer_sql("fields[1]")} is null then 'bad_id' end as reason,
    line_text
from {CSV_LINES} where line_no != 1 and reason is not null
"""

HOTELS_BAD_COORDINATES = f"""
select *, {_state("latitude")} as latitude_state, {_state("longitude")} as longitude_state
from hotels where {HAS_BAD_COORDINATES}
"""

_DIFFERING_FIELDS = ", ".join(
    f"if(count(distinct [{name}]) > 1, '{name}', null)" for name in _FIELDS
)
HOTEL_REPEATED_IDS = f"""
select id, count(*) as row_count, count(distinct [{", ".join(_FIELDS)}]) as versions,
    count(*) filter ({HAS_BAD_COORDINATES}) as bad_rows, concat_ws(',', {_DIFFERING_FIELDS}) as differing
from hotels group by id having row_count > 1
"""

HOTEL_QUALITY_BY_COUNTRY = f"""
select coalesce(lower(trim(country, ' ')), '') as country,
    count(*) as hotel_rows, count(distinct id) as hotel_ids,
    count(*) filter (not {HAS_BAD_COORDINATES}) as complete,
    count(*) filter ('missing' in ({_state("latitude")}, {_state("longitude")})) as missing,
    hotel_rows - complete - missing as malformed,
    count(found.lat) filter ({HAS_BAD_COORDINATES}) as filled
from hotels left join {ADDRESS_LOOKUP_JOIN} group by 1
"""

HOTEL_COORDINATE_REPAIR = f"""
select id, north.value as latitude, east.value as longitude,
    coalesce(north.form, 'none') as latitude_form, coalesce(east.form, 'none') as longitude_form
from (
    select id, {repair_coordinate_sql("latitude", "NS", 90)} as north,
        {repair_coordinate_sql("longitude", "EW", 180)} as east
    from hotels where {HAS_BAD_COORDINATES})
"""

HOTEL_MISPLACED_COORDINATES = f"""
select id, latitude, longitude, place_id, {_town_distance_sql("latitude", "longitude")} as distance_km,
    case when latitude = 0 and longitude = 0 then 'zero'
        when {_town_distance_sql("longitude", "latitude")} <= 100 then 'swapped'
        when {_town_distance_sql("(-latitude)", "longitude")} <= 100 then 'lat_sign'
        when {_town_distance_sql("latitude", "(-longitude)")} <= 100 then 'lng_sign'
        when distance_km is null then 'out_of_range'
        else 'far' end as cause
from {HOTELS_WITH_SOURCE_COORDINATES} join {TOWN_LOOKUP_JOIN}
where distance_km is null or distance_km > 100
"""

HOTEL_DUPLICATE_GROUPS = f"""
with recursive points as (
    select id, nullif(replace(lower(name), ' ', ''), '') as house, latitude, longitude
    from {HOTELS_IN_BOUNDS} where latitude != 0 or longitude != 0),
links as (
    select distinct one.id as id, two.id as partner
    from points one join points two using (house)
    where {haversine_km_sql("one.latitude", "one.longitude", "two.latitude", "two.longitude")} <= 0.1),
reached(id, member) as (
    select id, id from hotels
    union select reached.id, partner from reached join links on links.id = member)
select id, min(member) as group_id, count(distinct member) as group_size from reached group by id
"""

HOTEL_UPSERT = (
    f"select id, {', '.join(_FIELDS)}, revision_id, revised_at from {REVISED_HOTELS}"
)

_DEDUPLICATED_REVISIONS = with_geohash(
    f"""(
    select id, revised_at, {number("latitude")} as lat, {number("longitude")} as lng
    from hotel_revisions
    qualify row_number() over (partition by id, revised_at order by revision_id desc) = 1)"""
)
HOTEL_CELL_HISTORY = f"""
with runs as (
    select *, row_number() over (partition by id order by revised_at)
        - row_number() over (partition by id, geohash order by revised_at) as run
    from {_DEDUPLICATED_REVISIONS})
select id, valid_from, lead(valid_from) over (partition by id order by valid_from) as valid_to,
    geohash, revisions
from (
    select id, geohash, min(revised_at) as valid_from, count(*) as revisions
    from runs group by id, geohash, run)
"""
