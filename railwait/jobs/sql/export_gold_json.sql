SELECT arrival_id, line_name, station, seconds FROM predictions WHERE seconds IS NOT NULL
