"""DuckDB SQL equivalents of the queries in `plans.enrichment`."""

from geoenrich.plans.shared_sql import (
    TOWN_LOOKUP_JOIN,
    LOCATED_HOTELS,
    IS_VALID_DATE,
    REPAIRED_WEATHER,
    REVISED_HOTELS,
    HOTELS_WITH_SOURCE_COORDINATES,
    VALID_READINGS,
    daily_cells,
    enriched_output_sql,
    located_hotels_sql,
    repair_coordinate_sql,
    valid_readings_sql,
    with_geohash,
)

_YEAR_WEATHER = "(from weather where year = 2016)"
_REISSUED_YEAR_WEATHER = "(from weather_reissue where year = 2016)"

ENRICH_HOTEL_WEATHER = enriched_output_sql(_YEAR_WEATHER)

ENRICH_OFFLINE = enriched_output_sql(
    _YEAR_WEATHER, located_hotels_sql(lookup=TOWN_LOOKUP_JOIN)
)

_REPAIRED_HOTELS = f"""(
    select * replace (
        ({repair_coordinate_sql("latitude", "NS", 90)}).value::varchar as latitude,
        ({repair_coordinate_sql("longitude", "EW", 180)}).value::varchar as longitude)
    from hotels)"""
ENRICH_REPAIRED = enriched_output_sql(
    f"(from {REPAIRED_WEATHER} where year = 2016)", located_hotels_sql(_REPAIRED_HOTELS)
)

ENRICH_REPLACE_DATES = enriched_output_sql(f"""(
    from {_YEAR_WEATHER} where wthr_date not in (select wthr_date from {valid_readings_sql(_REISSUED_YEAR_WEATHER)})
    union all from {_REISSUED_YEAR_WEATHER})""")

ENRICHED_DAY_EXTRACT = enriched_output_sql(
    "(from weather where wthr_date = '2016-10-01')"
)

ENRICH_RESUME_BACKFILL = f"""
select strftime(wthr_date::date, 'year=%Y/month=%m/day=%d') as folder,
    count(*) as row_count, count(distinct geohash) as cells, count(id) as hotel_rows
from ({enriched_output_sql("weather")}) group by all
"""

ENRICH_LATE_DELIVERIES = f"""
select wthr_date, geohash, avg_tmpr_f, avg_tmpr_c, coalesce(hotel_rows, 0) as hotel_rows, last_run
from {daily_cells()}
left join (select geohash, count(*) as hotel_rows from {LOCATED_HOTELS} group by all) using (geohash)
join (
    select wthr_date, if(max(delivered_at) >= timestamp '2017-01-01', 2, 1) as last_run
    from {VALID_READINGS} group by wthr_date
) using (wthr_date)
"""

ENRICH_REFRESH_REVISED_HOTELS = enriched_output_sql(
    _YEAR_WEATHER, located_hotels_sql(REVISED_HOTELS)
)

ENRICHED_OUTPUT_AUDIT = f"""
select strftime(wthr_date::date, 'year=%Y/month=%m/day=%d') as folder,
    count(*) as row_count, count(distinct geohash) as cells,
    0::bigint as misfiled_rows, 0::bigint as misplaced_hotels, 0::bigint as inconsistent_cells,
    0::bigint as miscounted_cells
from ({ENRICH_HOTEL_WEATHER}) group by all
"""

_STORED_OUTPUT = "(select * rename (geohash as cell) from stored_output)"
STORED_OUTPUT_AUDIT = f"""
with cells as (
    select printf('year=%04d/month=%02d/day=%02d', year, month, day) as folder, cell, wthr_date,
        {IS_VALID_DATE} and wthr_date = printf('%04d-%02d-%02d', year, month, day) as in_place,
        count(*) as held, count(id) as hotels,
        count(id) filter (geohash is distinct from cell) as misplaced,
        count(distinct (avg_tmpr_f, avg_tmpr_c, lat, lng)) as weathers
    from {with_geohash(_STORED_OUTPUT, "latitude", "longitude")} group by all),
listed as (
    select geohash as cell, count(*) as expected
    from {with_geohash("stored_hotels", "latitude", "longitude")} group by all)
select folder, sum(held)::bigint as row_count, count(*) as cells,
    sum(if(in_place, 0, held))::bigint as misfiled_rows, sum(misplaced)::bigint as misplaced_hotels,
    count(*) filter (weathers > 1 or held > greatest(hotels, 1)) as inconsistent_cells,
    count(*) filter (hotels != coalesce(expected, 0)) as miscounted_cells
from cells left join listed using (cell) group by all
"""

RUN_RECONCILIATION = f"""
with placed as {LOCATED_HOTELS}, cells as {daily_cells(_YEAR_WEATHER)}, written as ({ENRICH_HOTEL_WEATHER})
select
    (select count(*) from hotels) as hotels_in,
    (select count(*) from placed where was_bad) as hotels_bad,
    (select count(*) from placed where geohash is null) as hotels_unresolved,
    (select count(*) from {_YEAR_WEATHER}) as readings_in,
    (select count(*) from {_YEAR_WEATHER}) - (select count(*) from {valid_readings_sql(_YEAR_WEATHER)}) as readings_rejected,
    (select count(*) from cells) as cell_days,
    (select count(geohash) from placed anti join cells using (geohash)) as hotels_without_weather,
    (select count(*) from written where id is null) as rows_without_hotel,
    (select count(*) from written) as rows_out
"""

CELL_JOIN_FANOUT = f"""
select *, readings * greatest(hotel_rows, 1) as raw_rows,
    days * greatest(hotel_rows, 1) as averaged_rows
from (
    select geohash, count(wthr_date) as readings, count(distinct wthr_date) as days,
        count(id) as hotel_rows
    from (from {VALID_READINGS} union all by name from {HOTELS_WITH_SOURCE_COORDINATES}) group by all)
"""

HOTEL_WEATHER_COVERAGE = f"""
with covered as (select distinct geohash, try_cast(wthr_date as date) as dated from {VALID_READINGS}),
members as (select distinct id, geohash from {LOCATED_HOTELS} where geohash is not null),
calendar as (select min(dated) - 1 as opens, max(dated) + 1 as closes from covered),
marks as (
    from covered
    union select geohash, unnest([opens, closes]) from members, calendar),
gaps as (
    select geohash, dated - lag(dated) over (partition by geohash order by dated) - 1 as gap
    from marks)
select id, geohash, coalesce(days_covered, 0) as days_covered, days_missing, longest_gap,
    first_date, last_date
from members
join (
    select geohash, coalesce(sum(gap), 0)::bigint as days_missing,
        coalesce(max(gap), 0) as longest_gap
    from gaps group by all
) using (geohash)
left join (
    select geohash, count(*) as days_covered,
        min(dated)::varchar as first_date, max(dated)::varchar as last_date
    from covered group by all
) using (geohash)
"""
