SELECT * FROM sql_facility_los QUALIFY rank() OVER (ORDER BY avg_los DESC) = 1
