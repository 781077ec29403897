SELECT postal_code, date_valid_std, avg_temperature_air_2m_f AS avg_f,
       CAST(trunc(CAST((avg_temperature_air_2m_f - 32) * 5 / 9 AS DECIMAL(38, 9)) * 100) / 100 AS DOUBLE) AS avg_c,
       avg_temperature_air_2m_f - 273.15 AS k_to_c,
       CAST(trunc(CAST((avg_temperature_air_2m_f - 273.15) * 9 / 5 + 32 AS DECIMAL(38, 9)) * 100) / 100 AS DOUBLE) AS k_to_f
FROM weather_history
