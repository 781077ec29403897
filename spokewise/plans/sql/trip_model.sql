-- Shared building blocks of the trip model, as DuckDB common table expressions.
lines AS (
    SELECT DISTINCT source_file, line_no, doc FROM trip_docs
),
trip_objects AS (
    SELECT source_file, line_no, doc
    FROM lines
    WHERE json_type(CASE WHEN coalesce(json_valid(doc), false) THEN doc END) = 'OBJECT'
),
typed_trips AS (
    SELECT
        source_file,
        line_no,
        TRY_CAST(doc ->> '$.STARTTIME' AS TIMESTAMP) AS starttime,
        TRY_CAST(doc ->> '$.ENDTIME' AS TIMESTAMP) AS endtime,
        date_diff('minute', TRY_CAST(doc ->> '$.STARTTIME' AS TIMESTAMP),
                  TRY_CAST(doc ->> '$.ENDTIME' AS TIMESTAMP)) AS duration,
        TRY_CAST(doc ->> '$.START_STATION_ID' AS BIGINT) AS start_station_id,
        TRY_CAST(doc ->> '$.END_STATION_ID' AS BIGINT) AS end_station_id,
        doc ->> '$.BIKE.BIKEID' AS bikeid,
        doc ->> '$.BIKE.BIKE_TYPE' AS bike_type,
        TRY_CAST(doc ->> '$.RIDER.RIDERID' AS BIGINT) AS riderid,
        (doc ->> '$.RIDER.FIRST_NAME') || ' ' || (doc ->> '$.RIDER.LAST_NAME') AS rider_name,
        CAST(try_strptime(doc ->> '$.RIDER.DOB', '%Y/%m/%d') AS DATE) AS dob,
        doc ->> '$.RIDER.GENDER' AS gender,
        doc ->> '$.RIDER.MEMBER_TYPE' AS member_type,
        doc ->> '$.RIDER.PAYMENT.TYPE' AS payment,
        coalesce(doc ->> '$.RIDER.PAYMENT.CC_TYPE', doc ->> '$.RIDER.PAYMENT.PHONE_TYPE') AS payment_type,
        coalesce(doc ->> '$.RIDER.PAYMENT.PHONE_NUM', doc ->> '$.RIDER.PAYMENT.CC_NUM') AS payment_num
    FROM trip_objects
),
masked_trips AS (
    SELECT
        source_file, line_no, starttime, endtime, duration, start_station_id, end_station_id,
        bikeid, bike_type,
        CAST(-999999 AS BIGINT) AS riderid,
        '**masked**' AS rider_name,
        CAST(date_trunc('month', dob) AS DATE) AS dob,
        '**masked**' AS gender,
        member_type, payment,
        '**masked**' AS payment_type,
        '**masked**' AS payment_num
    FROM typed_trips
),
station_objects AS (
    SELECT generate_subscripts(l, 1) AS pos, unnest(l) AS v
    FROM (SELECT json_extract(body, '$.data.stations[*]') AS l FROM geo_feeds WHERE feed = 'station')
),
station_records AS (
    SELECT
        pos,
        TRY_CAST(v ->> '$.station_id' AS BIGINT) AS station_id,
        TRY_CAST(v ->> '$.region_id' AS BIGINT) AS region_id,
        v ->> '$.name' AS station_name,
        TRY_CAST(v ->> '$.lat' AS DOUBLE) AS station_lat,
        TRY_CAST(v ->> '$.lon' AS DOUBLE) AS station_lon,
        v ->> '$.station_type' AS station_type,
        TRY_CAST(v ->> '$.capacity' AS BIGINT) AS station_capacity,
        CASE WHEN json_type(v -> '$.rental_methods') = 'ARRAY'
             THEN from_json(v -> '$.rental_methods', '["VARCHAR"]') END AS rental_methods
    FROM station_objects
),
region_records AS (
    SELECT TRY_CAST(v ->> '$.region_id' AS BIGINT) AS region_id, v ->> '$.name' AS region_name
    FROM (SELECT unnest(json_extract(body, '$.data.regions[*]')) AS v FROM geo_feeds WHERE feed = 'region')
),
neighborhood_objects AS (
    SELECT generate_subscripts(l, 1) AS nid, unnest(l) AS v
    FROM (SELECT json_extract(body, '$.features[*]') AS l FROM geo_feeds WHERE feed = 'neighborhood')
),
neighborhood_records AS (
    SELECT
        nid,
        v ->> '$.properties.neighborhood' AS nhood_name,
        v ->> '$.properties.borough' AS borough_name,
        v ->> '$.geometry.type' AS geometry_type,
        CASE v ->> '$.geometry.type'
            WHEN 'Polygon' THEN [from_json(v -> '$.geometry.coordinates', '[[["DOUBLE"]]]')]
            WHEN 'MultiPolygon' THEN from_json(v -> '$.geometry.coordinates', '[[[["DOUBLE"]]]]')
        END AS polygons
    FROM neighborhood_objects
),
polygon_parts AS (
    SELECT nid, generate_subscripts(polygons, 1) AS pi, unnest(polygons) AS poly FROM neighborhood_records
),
polygon_rings AS (
    SELECT nid, pi, generate_subscripts(poly, 1) AS ri, unnest(poly) AS ring FROM polygon_parts
),
ring_edges AS (
    SELECT nid, pi, ri, len(ring) AS n,
           ring[vi][1] AS xa, ring[vi][2] AS ya,
           ring[(vi % len(ring)) + 1][1] AS xb, ring[(vi % len(ring)) + 1][2] AS yb
    FROM (SELECT nid, pi, ri, ring, generate_subscripts(ring, 1) AS vi FROM polygon_rings)
),
ring_tests AS (
    SELECT s.pos, e.nid, e.pi, e.ri,
           count_if(((e.ya > s.station_lat) != (e.yb > s.station_lat))
                    AND s.station_lon < (e.xb - e.xa) * (s.station_lat - e.ya) / (e.yb - e.ya) + e.xa) % 2 = 1
               AS odd,
           bool_or((e.xb - e.xa) * (s.station_lat - e.ya) - (e.yb - e.ya) * (s.station_lon - e.xa) = 0
                   AND s.station_lon BETWEEN least(e.xa, e.xb) AND greatest(e.xa, e.xb)
                   AND s.station_lat BETWEEN least(e.ya, e.yb) AND greatest(e.ya, e.yb)) AS on_edge
    FROM station_records s, ring_edges e
    WHERE s.station_lat IS NOT NULL AND s.station_lon IS NOT NULL AND e.n >= 3
    GROUP BY ALL
),
polygon_tests AS (
    SELECT pos, nid, pi,
           bool_or(ri = 1 AND odd AND NOT on_edge) AND NOT bool_or(ri > 1 AND (odd OR on_edge)) AS inside
    FROM ring_tests
    GROUP BY ALL
),
containing AS (
    SELECT DISTINCT t.pos, n.nhood_name, n.borough_name, t.nid
    FROM polygon_tests t JOIN neighborhood_records n USING (nid)
    WHERE t.inside
),
station_neighborhoods AS (
    SELECT s.*, c.nhood_name, c.borough_name
    FROM station_records s LEFT JOIN containing c ON s.pos = c.pos
),
stations AS (
    SELECT s.station_id, s.station_name, s.station_lat, s.station_lon, s.station_type,
           s.station_capacity, s.rental_methods, r.region_name, s.nhood_name, s.borough_name
    FROM station_neighborhoods s JOIN region_records r ON s.region_id = r.region_id
),
weather_daily AS (
    SELECT
        'New York' AS state,
        date_valid_std AS observation_date,
        doy_std AS day_of_year,
        avg(min_temperature_air_2m_f) AS temp_min_f,
        avg(max_temperature_air_2m_f) AS temp_max_f,
        avg(avg_temperature_air_2m_f) AS temp_avg_f,
        avg(CAST(trunc(CAST((min_temperature_air_2m_f - 32) * 5 / 9 AS DECIMAL(38, 9)) * 100) / 100 AS DOUBLE)) AS temp_min_c,
        avg(CAST(trunc(CAST((max_temperature_air_2m_f - 32) * 5 / 9 AS DECIMAL(38, 9)) * 100) / 100 AS DOUBLE)) AS temp_max_c,
        avg(CAST(trunc(CAST((avg_temperature_air_2m_f - 32) * 5 / 9 AS DECIMAL(38, 9)) * 100) / 100 AS DOUBLE)) AS temp_avg_c,
        avg(tot_precipitation_in) AS tot_precip_in,
        avg(tot_snowfall_in) AS tot_snowfall_in,
        avg(tot_snowdepth_in) AS tot_snowdepth_in,
        avg(avg_wind_direction_100m_deg) AS wind_dir,
        avg(avg_wind_speed_100m_mph) AS wind_speed_mph,
        CAST(trunc(CAST(avg(avg_wind_speed_100m_mph * 1.61) AS DECIMAL(38, 9)) * 10) / 10 AS DOUBLE) AS wind_speed_kph,
        CAST(trunc(CAST(avg(tot_precipitation_in * 25.4) AS DECIMAL(38, 9)) * 10) / 10 AS DOUBLE) AS tot_precip_mm,
        CAST(trunc(CAST(avg(tot_snowfall_in * 25.4) AS DECIMAL(38, 9)) * 10) / 10 AS DOUBLE) AS tot_snowfall_mm,
        CAST(trunc(CAST(avg(tot_snowdepth_in * 25.4) AS DECIMAL(38, 9)) * 10) / 10 AS DOUBLE) AS tot_snowdepth_mm
    FROM weather_history
    WHERE postal_code IN ('10016', '10031', '10452', '07310', '11215')
    GROUP BY date_valid_std, doy_std
),
trips_stations AS (
    SELECT
        t.source_file, t.line_no, t.starttime, t.endtime, t.duration,
        t.start_station_id, s.station_name AS start_station, s.region_name AS start_region,
        s.borough_name AS start_borough, s.nhood_name AS start_nhood, s.station_lat AS start_lat,
        s.station_lon AS start_lon,
        t.end_station_id, e.station_name AS end_station, e.region_name AS end_region,
        e.borough_name AS end_borough, e.nhood_name AS end_nhood, e.station_lat AS end_lat,
        e.station_lon AS end_lon,
        t.bikeid, t.bike_type, t.dob, t.gender, t.member_type, t.payment, t.payment_type, t.payment_num
    FROM typed_trips t
    LEFT JOIN stations s ON t.start_station_id = s.station_id
    LEFT JOIN stations e ON t.end_station_id = e.station_id
),
enriched AS (
    SELECT ts.*, w.temp_avg_c, w.temp_avg_f, w.wind_dir, w.wind_speed_mph, w.wind_speed_kph
    FROM trips_stations ts LEFT JOIN weather_daily w ON CAST(ts.starttime AS DATE) = w.observation_date
),
enriched_km AS (
    SELECT *,
        CASE WHEN start_lat IS NULL OR start_lon IS NULL OR end_lat IS NULL OR end_lon IS NULL THEN NULL
        ELSE 2 * 6371008.8 * asin(sqrt(least(1.0,
            pow(sin((radians(end_lat) - radians(start_lat)) / 2), 2)
            + cos(radians(start_lat)) * cos(radians(end_lat))
              * pow(sin((radians(end_lon) - radians(start_lon)) / 2), 2))))
        END AS dist_m
    FROM enriched
)
