SELECT series_id, date, i, demand_mw, lower_bound, upper_bound, confidence, historical_avg, temperature, humidity, wind_speed,
  weather_condition,
  least(100, greatest(0, 50 + CASE weather_condition WHEN 'sunny' THEN 35 WHEN 'cloudy' THEN -15 WHEN 'rainy' THEN -30
                                                    WHEN 'stormy' THEN -30 ELSE 0 END
    + CASE WHEN temperature BETWEEN 25 AND 40 THEN 10 WHEN temperature < 20 THEN -10 ELSE 0 END
    + CASE WHEN humidity < 40 THEN 5 WHEN humidity >= 80 THEN -20 ELSE 0 END)) AS Solar,
  least(100, greatest(0, 30 + least(55, greatest(0, 2.5 * wind_speed))
    + CASE weather_condition WHEN 'windy' THEN 15 WHEN 'stormy' THEN 10 ELSE 0 END)) AS Wind,
  least(100, greatest(0, 40 + CASE weather_condition WHEN 'rainy' THEN 35 WHEN 'stormy' THEN 20 ELSE 0 END
    + CASE WHEN humidity > 80 THEN 15 ELSE 0 END)) AS Hydro,
  least(100, greatest(0, 55 + CASE WHEN demand_mw > 4000 THEN 20 WHEN demand_mw > 3000 THEN 10 ELSE 0 END)) AS Thermal,
  least(100, greatest(0, 50 + CASE WHEN demand_mw > 4000 THEN 15 WHEN demand_mw > 3000 THEN 8 ELSE 0 END)) AS Nuclear
FROM {heuristic}
