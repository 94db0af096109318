"""DuckDB reference queries for `plans.weather`."""

from geoenrich.plans.shared_sql import (
    HAS_FINITE_COORDINATES,
    PLAUSIBLE_READINGS,
    IS_VALID_DATE,
    REPAIRED_WEATHER,
    VALID_READINGS,
    daily_cells,
    daily_means,
    valid_readings_sql,
)

WEATHER_DAILY_CELLS = f"select * from {daily_cells()}"

WEATHER_ARCHIVE_YEAR_SCAN = """
select year, month, day, count(*) as readings, count(distinct wthr_date) as dates,
    count(*) filter (wthr_date is distinct from printf('%04d-%02d-%02d', year, month, day))
        as misfiled,
    max(delivered_at) as last_delivered_at
from weather where year = 2016 group by year, month, day
"""

WEATHER_QUARANTINE = f"""
select *,
    case when wthr_date is null then 'no_date'
        when not {IS_VALID_DATE} then 'bad_date'
        when lat is null or lng is null then 'no_coordinate'
        when not {HAS_FINITE_COORDINATES} then 'not_finite' end as reason
from weather where reason is not null
"""

WEATHER_DATE_CATALOG = f"""
select wthr_date, dated is not null as is_valid,
    strftime(dated, '%Y') as date_year, strftime(dated, '%m') as date_month,
    strftime(dated, '%d') as date_day, strftime(dated, 'year=%Y/month=%m/day=%d') as folder,
    count(*) as readings, sum((arrived - dated >= 2)::int)::bigint as late_readings,
    max(arrived - dated)::int as max_delay_days
from (
    select coalesce(wthr_date, '') as wthr_date, delivered_at::date as arrived,
        if({IS_VALID_DATE}, try_cast(wthr_date as date), null) as dated
    from weather)
group by wthr_date, dated
"""

WEATHER_DELIVERY_DELAYS = f"""
select *, sum(readings) over (partition by year_month order by delay_days)
    / sum(readings) over (partition by year_month) as arrived_share
from (
    select wthr_date[:7] as year_month,
        (delivered_at::date - try_cast(wthr_date as date))::int as delay_days, count(*) as readings
    from {VALID_READINGS} group by all)
"""

WEATHER_REPAIRS = f"""
select * exclude year, concat_ws(',',
    if(wthr_date is distinct from old_wthr_date, 'date', null),
    if([lat, lng] is distinct from [old_lat, old_lng], 'place', null),
    if([avg_tmpr_f, avg_tmpr_c] is distinct from [old_avg_tmpr_f, old_avg_tmpr_c],
        'temperature', null)) as changed
from {REPAIRED_WEATHER} where changed != ''
"""

WEATHER_TEMPERATURE_AUDIT = f"""
select lat, lng, count(*) as readings,
    count(*) filter (gaps = 2) as both_missing,
    count(*) filter (gaps = 1) as one_missing,
    count(*) filter (gaps = 0 and not plausible) as implausible,
    count(*) filter (plausible and off_by > 0.15) as mismatched,
    count(*) filter (plausible and off_by <= 0.15) as sound
from (
    select lat, lng, (avg_tmpr_c is null)::int + (avg_tmpr_f is null)::int as gaps,
        avg_tmpr_c between -90 and 60 and avg_tmpr_f between -130 and 140 as plausible,
        abs(avg_tmpr_c - (avg_tmpr_f - 32) / 1.8) as off_by
    from weather where {HAS_FINITE_COORDINATES})
group by lat, lng
"""

SITE_TEMPERATURE_BIAS = f"""
with compared as (
    select *, mean_c - median(mean_c) over peers as excess
    from (
        select wthr_date, geohash, lat, lng, avg(avg_tmpr_c) as mean_c
        from {PLAUSIBLE_READINGS} group by all)
    window peers as (partition by wthr_date, geohash)
    qualify count(*) over peers >= 3)
select lat, lng, geohash, count(*) as days, avg(excess) as bias_c, stddev_pop(excess) as sd_c,
    if(abs(bias_c) > 1.5 + 3 * sd_c / sqrt(days), if(bias_c > 0, 'warm', 'cold'), 'sound')
        as verdict
from compared group by lat, lng, geohash having days >= 10
"""

READING_OUTLIERS = f"""
with centred as (
    select wthr_date, geohash, lat, lng, avg_tmpr_c, median(avg_tmpr_c) over peers as median_c
    from {VALID_READINGS} where isfinite(avg_tmpr_c)
    window peers as (partition by wthr_date, geohash)
    qualify count(*) over peers >= 5)
select *, median(abs(avg_tmpr_c - median_c)) over (partition by wthr_date, geohash) as mad_c
from centred
qualify round(abs(avg_tmpr_c - median_c), 6) > greatest(5, round(6 * mad_c, 6))
"""

WEATHER_LATEST_READINGS = f"""
select wthr_date, lat, lng, avg_tmpr_f, avg_tmpr_c, delivered_at,
    count(distinct delivered_at) over (partition by wthr_date, lat, lng) as deliveries
from {valid_readings_sql("(from weather union all from weather_reissue)")}
qualify row_number() over (
    partition by wthr_date, lat, lng
    order by delivered_at desc, avg_tmpr_c desc nulls last, avg_tmpr_f desc nulls last) = 1
"""

WEATHER_REISSUE_DIFF = f"""
with restated as {daily_means("weather_reissue")},
earlier as (from {daily_means()} semi join restated using (wthr_date))
select wthr_date, geohash,
    coalesce(earlier.readings, 0) as old_readings, coalesce(restated.readings, 0) as new_readings,
    earlier.mean_c as old_c, restated.mean_c as new_c,
    case when old_c is null then 'added'
        when new_c is null then 'removed'
        when abs(new_c - old_c) > 0.000001 then 'changed'
        else 'same' end as verdict
from earlier full join restated using (wthr_date, geohash)
"""
