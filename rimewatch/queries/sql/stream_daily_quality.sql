-- uses: mart_quality_daily
SELECT * FROM mart_quality_daily
