SELECT country, postal_code, date_valid_std, doy_std, min_temperature_air_2m_f, max_temperature_air_2m_f,
       avg_temperature_air_2m_f, tot_precipitation_in, tot_snowfall_in, tot_snowdepth_in,
       avg_wind_direction_100m_deg, avg_wind_speed_100m_mph
FROM weather_history
