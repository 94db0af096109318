"""DuckDB SQL equivalents of the queries in `plans.cells`."""

from geoenrich.plans.shared_sql import (
    DAILY_MEANS,
    LOCATED_READINGS,
    PLAUSIBLE_READINGS,
    HOTELS_WITH_SOURCE_COORDINATES,
    NEIGHBOUR_OFFSETS,
    encode_geohash_sql,
    with_geohash,
)

_HOTELS_WITH_GEOHASH8 = with_geohash(
    f"(select latitude as lat, longitude as lng from {HOTELS_WITH_SOURCE_COORDINATES})",
    length=8,
)

GEOHASH_READINGS = f"""
select wthr_date, lat, lng, avg_tmpr_f, avg_tmpr_c,
    fine.geohash[:4] as geohash, fine.geohash[:7] as geohash_7, fine.geohash as geohash_12
from {with_geohash("weather", length=12)} fine
"""

CELL_BOUNDS_NEIGHBOURS = f"""
with cells as (
    select geohash, x, y, count(distinct (lat, lng)) as sites from {LOCATED_READINGS} group by all),
around as (
    select *, {encode_geohash_sql("((x + dx + 1024) % 1024)", "(y + dy)")} as neighbour
    from cells, {NEIGHBOUR_OFFSETS} where y + dy between 0 and 1023)
select geohash, y * 180 / 1024 - 90 as south, (y + 1) * 180 / 1024 - 90 as north,
    x * 360 / 1024 - 180 as west, (x + 1) * 360 / 1024 - 180 as east, sites,
    list(neighbour order by neighbour) as neighbours,
    count(*) filter (neighbour in (select geohash from cells))::int as reporting_neighbours
from around group by geohash, x, y, sites
"""

GEOHASH_PRECISION_TRADEOFF = f"""
with lengths as (select range::int as hash_length from range(1, 8)),
days as (
    select hash_length, geohash[:hash_length] as cell, wthr_date,
        max(avg_tmpr_c) - min(avg_tmpr_c) as spread
    from {with_geohash(f"(select * exclude (x, y, geohash) from {PLAUSIBLE_READINGS})", length=7)}, lengths
    group by all),
housed as (
    select hash_length, geohash[:hash_length] as cell, count(*) as held
    from {_HOTELS_WITH_GEOHASH8}, lengths group by all),
cells as (
    select hash_length, cell, count(*) as dates, sum(spread) as spread from days group by all)
select hash_length, count(cell) as weather_cells, coalesce(sum(dates), 0)::bigint as cell_days,
    coalesce(sum(held), 0)::bigint as hotels_covered,
    coalesce(sum(held * dates), 0)::bigint as hotel_days, sum(spread) / sum(dates) as mean_spread_c
from lengths left join cells using (hash_length) left join housed using (hash_length, cell)
group by hash_length
"""

WEATHER_CELL_PYRAMID = f"""
select wthr_date[:7] as year_month, readings.geohash[:size] as geohash, count(*) as readings,
    count(distinct readings.geohash) as cells, count(distinct wthr_date) as days,
    avg(avg_tmpr_c) as mean_c, min(avg_tmpr_c) as min_c, max(avg_tmpr_c) as max_c
from {PLAUSIBLE_READINGS} readings, range(1, 5) sizes(size) group by 1, 2
"""

ADAPTIVE_CELLS = f"""
with counted as (
    select geohash[:size] as cell, count(*) as hotel_rows
    from {_HOTELS_WITH_GEOHASH8}, range(1, 9) sizes(size) group by all),
observed as (
    select geohash[:size] as cell, count(*) as readings
    from {with_geohash("weather", length=8)}, range(1, 9) sizes(size) group by all)
select cell as geohash, hotel_rows, coalesce(readings, 0) as readings
from counted left join observed using (cell)
where (hotel_rows <= 20 or len(cell) = 8)
    and (len(cell) = 1 or cell[:-2] in (select cell from counted where hotel_rows > 20))
"""

HOTEL_REGIONS = f"""
with recursive members as (select distinct id, geohash, x, y from {HOTELS_WITH_SOURCE_COORDINATES}),
cells as (select geohash, x, y, count(*) as hotels from members group by all),
links as (
    select one.geohash as cell, other.geohash as neighbour
    from cells one, {NEIGHBOUR_OFFSETS}, cells other
    where other.x = (one.x + dx + 1024) % 1024 and other.y = one.y + dy),
reached(geohash, cell) as (
    select geohash, geohash from cells
    union select geohash, neighbour from reached join links using (cell)),
labelled as (
    select geohash, min(cell) as region, count(*) as region_cells from reached group by all)
select geohash, hotels, region, region_cells, region_hotels
from cells join labelled using (geohash)
join (
    select region, count(distinct id) as region_hotels
    from members join labelled using (geohash) group by all
) using (region)
"""

APPROX_HOT_CELLS = f"""
select geohash, count(*) as readings_estimate, sum(count(*)) over ()::bigint as total_readings
from {LOCATED_READINGS} group by geohash qualify readings_estimate * 1000 >= total_readings
"""

CELL_MOVING_AVERAGE = f"""
with means as {DAILY_MEANS}
select today.geohash, today.wthr_date, any_value(today.mean_c) as mean_c,
    count(*)::int as window_days, avg(past.mean_c) as week_mean_c,
    max(today.mean_c - past.mean_c) filter (today.dated - past.dated = 1) as change_c
from means today
join means past on past.geohash = today.geohash and today.dated - past.dated between 0 and 6
group by today.geohash, today.wthr_date
"""

CELL_GAP_INTERPOLATION = f"""
with means as {DAILY_MEANS},
calendar as (
    select geohash, unnest(generate_series(min(dated), max(dated), interval 1 day))::date as dated
    from means group by geohash)
select calendar.geohash, calendar.dated::varchar as wthr_date,
    earlier.mean_c + (later.mean_c - earlier.mean_c) * (calendar.dated - earlier.dated)
        / greatest(later.dated - earlier.dated, 1) as mean_c,
    greatest(later.dated - earlier.dated - 1, 0)::int as gap_days
from calendar
asof join means earlier on earlier.geohash = calendar.geohash and calendar.dated >= earlier.dated
asof join means later on later.geohash = calendar.geohash and calendar.dated <= later.dated
"""

CELL_FROST_SPELLS = f"""
with frost as (
    select *, dated - row_number() over (partition by geohash order by dated)::int as spell
    from {DAILY_MEANS} where round(mean_c, 6) < 0),
housed as (select geohash, count(distinct id) as ids from {HOTELS_WITH_SOURCE_COORDINATES} group by all)
select geohash, min(wthr_date) as first_date, max(wthr_date) as last_date, count(*)::int as days,
    min(mean_c) as lowest_c, coalesce(ids, 0) as hotels
from frost left join housed using (geohash) group by geohash, spell, ids having count(*) >= 3
"""

CELL_TEMPERATURE_TREND = f"""
with points as (
    select geohash, mean_c, dated - min(dated) over (partition by geohash) as elapsed
    from {DAILY_MEANS}),
fits as (
    select geohash, covar_pop(mean_c, elapsed) / var_pop(elapsed) as slope_c_per_day,
        avg(mean_c) - slope_c_per_day * avg(elapsed) as start_c
    from points group by geohash having count(*) >= 10)
select geohash, count(*) as days, slope_c_per_day, start_c,
    sqrt(avg(pow(mean_c - start_c - slope_c_per_day * elapsed, 2))) as rmse_c
from points join fits using (geohash) group by geohash, slope_c_per_day, start_c
"""
