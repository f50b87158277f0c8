SELECT station, count(*) AS arrivals,
       [count_if(seconds < 300) / count(*), count_if(seconds BETWEEN 300 AND 599) / count(*),
        count_if(seconds BETWEEN 600 AND 899) / count(*),
        count_if(seconds BETWEEN 900 AND 1199) / count(*),
        count_if(seconds BETWEEN 1200 AND 1499) / count(*),
        count_if(seconds >= 1500) / count(*)] AS profile
FROM predictions
WHERE station IS NOT NULL AND seconds IS NOT NULL
GROUP BY station
HAVING count(*) >= 30
