SELECT cards.*
FROM headline_figures, LATERAL (
    VALUES
        ('average_traffic', printf('%.1f', avg_traffic), printf('%.1f', std_traffic)),
        ('active_locations', active_locations::VARCHAR, status),
        ('data_points', total_data_points::VARCHAR, last_update),
        (
            'store',
            CASE WHEN five_minute_records = 0 AND hourly_records = 0 THEN 'No data' ELSE 'Receiving data' END,
            five_minute_records || ' five-minute and ' || hourly_records || ' hourly records'
        ),
        ('refreshed', strftime(as_of AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), 'UTC')
) AS cards (card, value, note)
