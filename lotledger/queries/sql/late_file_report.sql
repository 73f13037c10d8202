WITH arrivals AS (
    SELECT arrived_at,
           try_strptime(regexp_extract(file_name, '\d{8}_\d{6}'), '%Y%m%d_%H%M%S') AS stamp,
           floor((epoch_us(arrived_at) - epoch_us(stamp)) / 1e6)::BIGINT AS lag_seconds
    FROM capture_files
    WHERE ends_with(file_name, '.csv')
)
SELECT stamp::DATE AS capture_date,
       count(*) AS files,
       count(*) FILTER (arrived_at::DATE > stamp::DATE) AS late_files,
       median(lag_seconds) AS median_lag_seconds,
       max(lag_seconds) AS max_lag_seconds,
       max(arrived_at) AS complete_at
FROM arrivals
WHERE year(stamp) >= 1
GROUP BY 1
