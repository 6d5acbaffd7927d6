-- The years that the calendar covers.
SELECT year(min(issued)) AS first_year, year(max(issued)) AS last_year FROM dated_rows
