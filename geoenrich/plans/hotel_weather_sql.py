"""DuckDB SQL equivalents of the queries in `plans.hotel_weather`."""

from geoenrich.plans.shared_sql import (
    DAILY_MEANS,
    LOCATED_HOTELS,
    HOTELS_IN_BOUNDS,
    PLAUSIBLE_READINGS,
    HOTELS_WITH_SOURCE_COORDINATES,
    NEIGHBOUR_OFFSETS,
    haversine_km_sql,
    number,
    with_geohash,
)

_HOTEL_CELLS = f"""(
    select distinct id, geohash, coalesce(lower(trim(country, ' ')), '') as country,
        coalesce(lower(trim(city, ' ')), '') as city
    from {LOCATED_HOTELS})"""
_HOTEL_POINTS = (
    f"(select distinct id, latitude, longitude, geohash from {HOTELS_IN_BOUNDS})"
)


def _nearest_sites_sql(readings_sql: str, count: int, max_distance_km: int) -> str:
    return f"""(
        with sites as materialized (
            select distinct lat, lng from {readings_sql} where abs(lat) <= 90 and abs(lng) <= 180)
        select id, latitude, longitude, lat, lng,
            {haversine_km_sql("latitude", "longitude", "lat", "lng")} as distance_km
        from {_HOTEL_POINTS}, sites where distance_km <= {max_distance_km}
        qualify {count} >= row_number() over (
            partition by id, latitude, longitude order by round(distance_km * 1000), lat, lng))"""


def _ring_cte(number: int) -> str:
    return f"""ring_{number} as materialized (
        from ring_{number - 1} union all
        from (
            select year_month, (x + dx + 1024) % 1024 as x, y + dy as y, avg(mean_c), {number}
            from ring_{number - 1}, {NEIGHBOUR_OFFSETS} where y + dy between 0 and 1023 group by 1, 2, 3
        ) anti join ring_{number - 1} using (year_month, x, y))"""


HOTEL_MONTHLY_CLIMATE = f"""
select id, geohash, wthr_date[:7] as year_month, count(*) as days, avg(daily.mean_c) as mean_c,
    min(daily.mean_c) as min_c, max(daily.mean_c) as max_c,
    count(*) filter (round(daily.mean_c, 6) < 0) as frost_days
from (select distinct id, geohash from {_HOTEL_CELLS}) join {DAILY_MEANS} daily using (geohash)
group by all
"""

CITY_COUNTRY_DAILY_TEMPERATURE = f"""
with members as (
    select 'city' as level, country, city, id, geohash from {_HOTEL_CELLS}
    union select 'country', country, '', id, geohash from {_HOTEL_CELLS})
select level, country, city, wthr_date, count(distinct id) as hotels,
    avg(daily.mean_c) as mean_c, min(daily.mean_c) as min_c, max(daily.mean_c) as max_c
from members join {DAILY_MEANS} daily using (geohash) group by all
"""

TOP_HOTELS_TEMPERATURE_SWING = f"""
select country, year_month,
    row_number() over (partition by country, year_month order by swing_c desc, id, geohash)::int
        as ranking,
    id, geohash, swing_c
from (
    select country, wthr_date[:7] as year_month, id, geohash,
        round(max(mean_c) - min(mean_c), 6) as swing_c
    from {_HOTEL_CELLS} join {DAILY_MEANS} using (geohash) group by all)
qualify ranking <= 10
"""

_VERSIONS = with_geohash(
    f"(select *, {number('latitude')} as lat, {number('longitude')} as lng from hotel_revisions)"
)
HOTEL_WEATHER_AS_OF = f"""
with means as {DAILY_MEANS},
in_force as (
    from {_VERSIONS} join (select distinct dated from means) on revised_at <= dated
    qualify row_number() over (
        partition by id, dated order by revised_at desc, revision_id desc) = 1)
select id, wthr_date, revision_id, name, geohash, mean_c
from in_force join means using (geohash, dated)
"""

HOTEL_NEAREST_SITE = f"""
select id, latitude, longitude, lat as site_lat, lng as site_lng, distance_km,
    hotel.geohash = site.geohash as same_cell
from {_HOTEL_POINTS} hotel
left join {with_geohash(_nearest_sites_sql("weather", 1, 100))} site using (id, latitude, longitude)
"""

HOTEL_WEATHER_DISTANCE_WEIGHTED = f"""
select id, latitude, longitude, wthr_date, count(*)::int as sites_used,
    sum(value / pow(greatest(distance_km, 1), 2)) / sum(1 / pow(greatest(distance_km, 1), 2))
        as estimate_c
from {_nearest_sites_sql(PLAUSIBLE_READINGS, 3, 50)}
join (select lat, lng, wthr_date, avg(avg_tmpr_c) as value from {PLAUSIBLE_READINGS} group by all)
    using (lat, lng)
group by all
"""

HOTEL_WEATHER_NEIGHBOUR_FILL = f"""
with means as {DAILY_MEANS},
borrowed as (
    select (x + dx + 1024) % 1024 as x, y + dy as y, wthr_date, avg(mean_c), 'neighbours', count(*)
    from means, {NEIGHBOUR_OFFSETS} group by 1, 2, 3)
select id, geohash, wthr_date, mean_c, source, cells_used::int as cells_used
from (select distinct id, geohash, x, y from {HOTELS_WITH_SOURCE_COORDINATES})
join (
    select x, y, wthr_date, mean_c, 'own' as source, 1 as cells_used from means
    union all from borrowed anti join means using (x, y, wthr_date)
) using (x, y)
"""

WEATHER_SPREAD_TO_HOTEL_CELLS = f"""
with ring_0 as materialized (
    select wthr_date[:7] as year_month, x, y, avg(avg_tmpr_c) as mean_c, 0 as filled_round
    from {PLAUSIBLE_READINGS} group by 1, 2, 3),
{", ".join(map(_ring_cte, range(1, 6)))}
select geohash, year_month, mean_c, filled_round
from (select distinct geohash, x, y from {HOTELS_WITH_SOURCE_COORDINATES})
cross join (select distinct year_month from ring_0)
left join ring_5 using (year_month, x, y)
"""
