-- uses: recent_runs
SELECT CAST(timezone('America/Argentina/Buenos_Aires', started_at) AS DATE) AS run_date, status, count(*) AS runs
FROM recent_runs GROUP BY 1, 2
