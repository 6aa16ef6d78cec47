-- uses: daily_summary, day_weather
SELECT line_id, service_date, row_no IS NOT NULL AS has_weather,
       if(has_weather,
          coalesce(weather_name, '알 수 없음(코드:' || weather_code || ')', '알 수 없음')
              || if(w.precipitation_sum >= 0.1, printf('(강수량:%.1fmm)', w.precipitation_sum), '')
              || if(wind_speed_10m_max >= 8, printf('(강풍:%.1fm/s)', wind_speed_10m_max), ''),
          '날씨 정보 없음') AS weather_summary,
       if(has_weather, w.precipitation_sum, 0) AS precipitation_sum
FROM daily_summary LEFT JOIN day_weather w USING (line_id, service_date) LEFT JOIN weather_codes USING (weather_code)
