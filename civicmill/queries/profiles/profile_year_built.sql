-- uses: cleaned_lots
SELECT yearbuilt, yearbuilt_status, count(*) AS records FROM cleaned_lots GROUP BY ALL
