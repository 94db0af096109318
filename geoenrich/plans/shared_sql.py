"""Shared DuckDB SQL fragments, written against views named after the input tables.

The SQL in this package is a reference implementation for validating the Spark plans, so it
favours simplicity over scalability.
"""

GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
DECIMAL_PATTERN = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"


def number(text: str) -> str:
    """Return SQL that parses a string as a finite decimal number, or null if invalid."""
    value = f"try_cast({text} as double)"
    return f"if(regexp_full_match({text}, {DECIMAL_PATTERN}) and isfinite({value}), {value}, null)"


def repair_coordinate_sql(coordinate: str, hemispheres: str, max_degrees: int) -> str:
    """Return SQL that parses a coordinate using the first matching notation.

    The expression yields a struct of `value` and `form`, or null if no notation matches.
    """
    trimmed = f"trim({coordinate}, ' ')"
    unsigned_pattern = r"\d+(?:\.\d+)?"
    dms_pattern = rf"""^(\d+)°(\d+)''({unsigned_pattern})"(?i:[{hemispheres}])$"""
    sign = f"if(upper(right({trimmed}, 1)) = '{hemispheres[1]}', -1, 1)"

    def extract_number(pattern: str, group: int = 1) -> str:
        digits = f"regexp_extract({trimmed}, '{pattern}', {group})"
        return f"try_cast(replace({digits}, ',', '.') as double)"

    notations = {
        "comma": extract_number(r"^([+-]?\d+,\d+)$"),
        "degree": extract_number(f"^([+-]?{unsigned_pattern})°$"),
        "letter": f"{sign} * {extract_number(f'^({unsigned_pattern})°? ?(?i:[{hemispheres}])$')}",
        "dms": f"""if({extract_number(dms_pattern, 2)} < 60 and {extract_number(dms_pattern, 3)} < 60,
            {sign} * ({extract_number(dms_pattern)} + {extract_number(dms_pattern, 2)} / 60 + {extract_number(dms_pattern, 3)} / 3600), null)""",
    }
    when_clauses = " ".join(
        f"when abs({value}) <= {max_degrees} then struct_pack(value := {value}, form := '{notation}')"
        for notation, value in notations.items()
    )
    return f"""case when {number(coordinate)} is not null
        then struct_pack(value := {number(coordinate)}, form := 'number') {when_clauses} end"""


def encode_geohash_sql(x: str, y: str, length: int = 4) -> str:
    """Return SQL that encodes grid column `x` and grid row `y` as a geohash."""
    x_bits = (5 * length + 1) // 2
    y_bits = 5 * length // 2
    axes = [(y, y_bits) if n % 2 else (x, x_bits) for n in range(5 * length)]
    bits = [
        f"(({axis} >> {width - 1 - n // 2}) & 1)"
        for n, (axis, width) in enumerate(axes)
    ]
    digits = (
        " + ".join(
            f"{bit} * {16 >> offset}"
            for offset, bit in enumerate(bits[start : start + 5])
        )
        for start in range(0, len(bits), 5)
    )
    return " || ".join(
        f"substr('{GEOHASH_ALPHABET}', 1 + {digit}, 1)" for digit in digits
    )


def with_geohash(
    relation: str, lat: str = "lat", lng: str = "lng", length: int = 4
) -> str:
    """Return a subquery that adds grid column `x`, grid row `y` and `geohash` to a relation."""

    def grid_index_sql(degrees: str, max_degrees: int, bits: int) -> str:
        midpoint = 2 ** (bits - 1)
        index = f"floor(greatest(least({degrees}, {max_degrees}), -{max_degrees}) * {midpoint} / {max_degrees})::bigint"
        return f"if(isfinite({degrees}), least({index}, {midpoint - 1}) + {midpoint}, null)"

    x = grid_index_sql(lng, 180, (5 * length + 1) // 2)
    y = grid_index_sql(lat, 90, 5 * length // 2)
    with_grid_indices = f"(select *, {x} as x, {y} as y from {relation})"
    return f"(select *, {encode_geohash_sql('x', 'y', length)} as geohash from {with_grid_indices})"


def haversine_km_sql(lat: str, lng: str, other_lat: str, other_lng: str) -> str:
    """Return SQL for the great-circle distance in kilometres, using the haversine formula."""
    return f"""(2 * 6371 * asin(least(1, sqrt(pow(sin(radians({lat} - {other_lat}) / 2), 2)
        + cos(radians({lat})) * cos(radians({other_lat}))
        * pow(sin(radians({lng} - {other_lng}) / 2), 2)))))"""


IS_VALID_DATE = r"""coalesce(regexp_full_match(wthr_date, '\d{4}-\d\d-\d\d')
    and try_cast(wthr_date as date) >= date '0001-01-01', false)"""
HAS_FINITE_COORDINATES = "coalesce(isfinite(lat) and isfinite(lng), false)"
REQUEST_TEXT = "concat_ws(', ', address, city, country)"
HAS_BAD_COORDINATES = f"({number('latitude')} is null or {number('longitude')} is null)"
NEIGHBOUR_OFFSETS = (
    "(from range(-1, 2) east(dx), range(-1, 2) north(dy) where dx != 0 or dy != 0)"
)


def valid_readings_sql(weather: str = "weather") -> str:
    """Return a subquery of geohashed readings with a valid date and finite coordinates."""
    return with_geohash(
        f"(from {weather} where {IS_VALID_DATE} and {HAS_FINITE_COORDINATES})"
    )


def daily_means(weather: str = "weather") -> str:
    """Return a subquery that averages plausible Celsius temperatures by cell and date."""
    return f"""(
        select geohash, x, y, wthr_date, try_cast(wthr_date as date) as dated,
            count(*) as readings, avg(avg_tmpr_c) as mean_c
        from {valid_readings_sql(weather)} where avg_tmpr_c between -90 and 60 group by all)"""


VALID_READINGS = valid_readings_sql()
PLAUSIBLE_READINGS = f"(from {VALID_READINGS} where avg_tmpr_c between -90 and 60)"
LOCATED_READINGS = with_geohash(f"(from weather where {HAS_FINITE_COORDINATES})")
DAILY_MEANS = daily_means()

REPAIRED_WEATHER = rf"""(
    with read as (
        select *, trim(wthr_date, ' ') as text,
            case when regexp_full_match(text, '\d\d?[-.]\d\d?[-.][1-9]\d{{3}}')
                then try_strptime(replace(text, '.', '-'), '%d-%m-%Y')
                when regexp_full_match(
                    text, '[1-9]\d{{3}}[-/]\d\d?[-/]\d\d?([ T]\d\d:[\d:.+Z-]*)?')
                then try_strptime(replace(regexp_extract(text, '[^ T]*'), '/', '-'), '%Y-%m-%d')
                end::date as dated,
            if(lng > 180 and lng <= 360, lng - 360, lng) as east,
            abs(lat) <= 90 and abs(east) <= 180 and (lat != 0 or lng != 0) as known,
            if(avg_tmpr_f between -130 and 140, avg_tmpr_f, null) as f,
            if(avg_tmpr_c between -90 and 60, avg_tmpr_c, null) as c,
            case when abs(c - (f - 32) / 1.8) <= 0.15 then [f, c]
                when f between -90 and 60 and abs(f - (avg_tmpr_c - 32) / 1.8) <= 0.15
                then [avg_tmpr_c, f]
                when f is null then [c * 1.8 + 32, c]
                when c is null then [f, (f - 32) / 1.8] end as units
        from weather)
    select if({IS_VALID_DATE}, wthr_date, if(dated <= delivered_at, dated::varchar, null)) as wthr_date,
        if(known, lat, null) as lat, if(known, east, null) as lng,
        units[1] as avg_tmpr_f, units[2] as avg_tmpr_c,
        read.wthr_date as old_wthr_date, read.lat as old_lat, read.lng as old_lng,
        read.avg_tmpr_f as old_avg_tmpr_f, read.avg_tmpr_c as old_avg_tmpr_c, year
    from read)"""


def json_point_sql(document: str, path: str) -> str:
    """Return SQL for the lat/lng struct at a JSON path, or null unless both are numbers."""
    is_numeric = " and ".join(
        f"json_type({document}, '{path}.{field}') in ('DOUBLE', 'BIGINT', 'UBIGINT')"
        for field in ("lat", "lng")
    )
    lat, lng = (
        f"try_cast({document} ->> '{path}.{field}' as double)"
        for field in ("lat", "lng")
    )
    return f"if({is_numeric}, struct_pack(lat := {lat}, lng := {lng}), null)"


RESPONSES = f"""(
    select *, {json_point_sql("document", "$.results[0].geometry")} as point,
        if(json_type(document, '$.results') = 'ARRAY',
            json_array_length(document, '$.results'), null) as results
    from (select *, if(json_valid(body), body, null) as document from geocoder_responses))"""


def answers(condition: str = "true") -> str:
    """Return a subquery of the latest point per address among responses matching `condition`."""
    return f"""(
        select request_text, point.lat, point.lng, response_id
        from {RESPONSES} where point is not null and {condition}
        qualify row_number() over (
            partition by request_text order by fetched_at desc, response_id desc) = 1)"""


TOWNS = f"""(
    select lower(trim(country, ' ')) as town_country, lower(trim(city, ' ')) as town_city,
        place_id, lat, lng
    from gazetteer where {HAS_FINITE_COORDINATES}
    qualify row_number() over (
        partition by town_country, town_city order by population desc nulls last, place_id) = 1)"""
TOWN_JOIN_CONDITION = (
    "town_country = lower(trim(country, ' ')) and town_city = lower(trim(city, ' '))"
)

ADDRESS_LOOKUP_JOIN = f"{answers()} found on request_text = {REQUEST_TEXT}"
TOWN_LOOKUP_JOIN = f"{TOWNS} found on {TOWN_JOIN_CONDITION}"


def located_hotels_sql(
    hotels: str = "hotels", lookup: str = ADDRESS_LOOKUP_JOIN
) -> str:
    """Return a subquery that fills missing or malformed hotel coordinates from `lookup`.

    Adds the `was_bad` flag and the geohash.
    """
    filled = f"""(
        select listed.* replace (
                coalesce({number("latitude")}, found.lat) as latitude,
                coalesce({number("longitude")}, found.lng) as longitude),
            {HAS_BAD_COORDINATES} as was_bad
        from {hotels} listed left join {lookup})"""
    return with_geohash(filled, "latitude", "longitude")


LOCATED_HOTELS = located_hotels_sql()
HOTELS_WITH_SOURCE_COORDINATES = with_geohash(
    f"""(select * replace ({number("latitude")} as latitude, {number("longitude")} as longitude)
        from hotels where not {HAS_BAD_COORDINATES})""",
    "latitude",
    "longitude",
)
HOTELS_IN_BOUNDS = f"(from {HOTELS_WITH_SOURCE_COORDINATES} where abs(latitude) <= 90 and abs(longitude) <= 180)"

LATEST_REVISIONS = """(
    from hotel_revisions
    qualify row_number() over (partition by id order by revised_at desc, revision_id desc) = 1)"""
REVISED_HOTELS = f"""(
    from hotels where id not in (select id from hotel_revisions)
    union all by name from {LATEST_REVISIONS})"""

# `matches` holds each raw field with its leading comma; `fields` holds the unquoted values.
CSV_LINES = r"""(
    select *, list_transform(matches, lambda m: nullif(if(m[2] = '"',
            regexp_replace(
                regexp_extract(m, '^,"((?:[^"\\]|\\.|\\$)*)', 1), '\\(["\\])', '\1', 'g'),
            m[2:]), '')) as fields,
        max(line_text) filter (line_no = 1) over (partition by file_name) as header
    from (
        select *,
            regexp_extract_all(',' || line_text, ',(?:"(?:[^"\\]|\\.|\\$)*)?[^,]*') as matches
        from hotel_csv_lines))"""


def parse_integer_sql(text: str, data_type: str = "bigint") -> str:
    """Return SQL that parses a string as an integer, or null if invalid or out of range."""
    return rf"if(regexp_full_match({text}, '[+-]?\d+'), try_cast({text} as {data_type}), null)"


def daily_cells(weather: str = "weather") -> str:
    """Return a subquery that aggregates valid readings by date and cell.

    Each row carries the coordinates of the cell's most south-westerly site.
    """
    return f"""(
        select wthr_date, geohash, count(*) as readings,
            avg(avg_tmpr_f) as avg_tmpr_f, avg(avg_tmpr_c) as avg_tmpr_c,
            arg_min(lat, lat * pi() + lng) as lat, arg_min(lng, lat * pi() + lng) as lng
        from {valid_readings_sql(weather)} group by all)"""


def enriched_output_sql(
    weather: str, hotels: str = LOCATED_HOTELS, extra_columns: str = ""
) -> str:
    """Return SQL for the main job's output, with `extra_columns` appended to the select list."""
    return f"""
        select geohash, wthr_date, avg_tmpr_f, avg_tmpr_c, lat, lng,
            id, name, address, city, country, latitude, longitude{extra_columns}
        from {daily_cells(weather)} left join {hotels} using (geohash)"""
